"""Groups of near copies: circulant MinHash, banding, and Jaccard on full sets.

A text's set holds the distinct runs of ``width`` consecutive words.  A first
permutation places each on a ring; a second one gives every place of the ring
a rank.  Turning the ring by one place after another yields all coordinates of
the signature: coordinate ``k`` is the least rank met by the set turned by
``k``.  The ranks that one element meets lie side by side in memory, so all its
coordinates cost about one look-up.

Documents that agree on a whole band of coordinates are candidates.  A pair
counts only if the full sets are similar enough.  Groups are never expanded
into all pairs: documents with equal sets are one, and within a bucket
documents are first compared with a few pivots; only what that leaves in
different groups is compared further, in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaussfit.llm import corpus, words
from gaussfit.llm.components import components
from gaussfit.workspace import written

WIDTH = 5
SIMILARITY = 0.8
#: 32 bands of 5 coordinates miss a pair of similarity 0.8 three times in a million.
BANDS, ROWS = 32, 5
#: Places on the ring, as bits.
RING_BITS = 20
#: Documents in a block.
BLOCK = 64
#: Documents of a bucket with which its others are compared first.
PIVOTS = 4


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of ``width`` words as sorted 64-bit hashes.

    A-Z is lower-cased; blanks separate words.  A text with fewer words has its
    whole sequence as its only element; one without words has none.
    """
    own, _, before = words.word_hashes(words.lower_ascii(data), offsets)
    runs = own
    for k in range(1, width):
        runs = words.mix(runs[:len(own) - k] * np.uint64(0x9E3779B97F4A7C15)) + own[k:] if len(own) > k else own[:0]
    for start, stop in zip(before[:-1], before[1:]):
        if stop - start >= width:
            yield np.unique(runs[start:stop - width + 1])
        elif stop > start:
            whole = hashlib.blake2b(own[start:stop].tobytes(), digest_size=8).digest()
            yield np.frombuffer(whole, np.uint64)
        else:
            yield own[:0]


class Circulant:
    """The two permutations, and signatures made with them."""

    def __init__(self, coordinates: int, seed: int = 1):
        rng = np.random.Generator(np.random.PCG64(seed))
        ranks = rng.permutation(1 << RING_BITS).astype(np.uint32)
        ring = np.concatenate([ranks, ranks[:coordinates]])
        self._turned = np.lib.stride_tricks.sliding_window_view(ring, coordinates)
        self._first = np.uint64(rng.integers(1, 2**63))

    def signature(self, elements: np.ndarray) -> np.ndarray:
        places = (words.mix(elements ^ self._first) >> np.uint64(64 - RING_BITS)).astype(np.int64)
        parts = [self._turned[places[i:i + 4096]].min(axis=0) for i in range(0, len(places), 4096)]
        return parts[0] if len(parts) == 1 else np.minimum.reduce(parts)


def signatures(docs: DataFrame, width: int = WIDTH, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id, n_shingles, set_key, buckets`` for every document.

    ``set_key`` is the same for equal sets only (128 bits) and null for an empty
    set; ``buckets`` holds one 64-bit key for each band.
    """
    def work(batches):
        maker = Circulant(bands * rows)
        weights = np.random.Generator(np.random.PCG64(2)).integers(1, 2**63, (bands, rows), np.uint64)
        for batch, data, offsets in corpus.text_slices(batches):
            sizes, keys, buckets = [], [], []
            for elements in shingle_sets(data, offsets, width):
                sizes.append(len(elements))
                if not len(elements):
                    keys.append(None)
                    buckets.append(None)
                    continue
                keys.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest())
                ranks = maker.signature(elements).reshape(bands, rows).astype(np.uint64)
                mixed = (words.mix(ranks + weights) * (weights | np.uint64(1))).sum(axis=1)
                buckets.append(words.mix(mixed).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(
        work, "doc_id long, n_shingles long, set_key binary, buckets array<long>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc, elements`` with the whole set of every document."""
    def work(batches):
        for batch, data, offsets in corpus.text_slices(batches):
            sets = list(shingle_sets(data, offsets, width))
            lengths = np.cumsum([0, *map(len, sets)])
            values = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), corpus.ragged(values, lengths, pa.int64())], ["doc", "elements"])

    return docs.select("doc_id", "text").mapInArrow(work, "doc long, elements array<long>")


def _similar(a: str, b: str, similarity: float) -> str:
    """SQL: whether the sets ``a`` and ``b`` reach ``similarity``, in whole numbers."""
    percent = round(100 * similarity)  # 100 * shared >= percent * (size of a + size of b - shared)
    return f"{100 + percent} * size(array_intersect({a}, {b})) >= {percent} * (size({a}) + size({b}))"


def _against_pivots(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links of a few documents of each bucket with the others in it.

    Documents have one order for all buckets, so that buckets which share members mostly share pivots too.
    """
    pivots = members.groupBy("bucket").agg(F.array_distinct(F.array(*[
        F.min_by("doc", F.xxhash64("doc", F.lit(k))) for k in range(PIVOTS)])).alias("pivots"))
    star = members.join(pivots.select("bucket", F.explode("pivots").alias("pivot")), "bucket").where(
        "doc != pivot").select("doc", "pivot").distinct()
    # the pivot's set first: a pivot with many partners is only copied there, and compared where the others lie
    return star.join(sets.select(F.col("doc").alias("pivot"), F.col("elements").alias("other")), "pivot").join(
        sets, "doc").where(_similar("elements", "other", similarity)).select(F.col("doc").alias("a"), F.col("pivot").alias("b"))


def _across_groups(grouped: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between the groups in a bucket (``bucket``, ``doc``, ``component``), by their components.

    Buckets with one group are left out.  In the others, the documents outside
    of the largest group are compared with all others, block by block.  Two
    groups with a similar pair in two blocks become one row there.
    """
    sizes = grouped.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    several = sizes.groupBy("bucket").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"),
                                          F.max(F.struct("n", "component")).alias("main")).where("groups > 1 AND n > 2")
    rows = written(grouped.join(several, "bucket").select(
        "bucket", "doc", "component", F.expr("component != main.component").alias("rest"),
        F.expr(f"(if(component = main.component, main.n, n - main.n) + {BLOCK - 1}) div {BLOCK}").alias("blocks")), "open")
    blocks = written(rows.join(sets, "doc").groupBy(
        "bucket", "rest", F.expr("pmod(xxhash64(doc), blocks)").alias("block")).agg(
        F.collect_list(F.struct("component", "elements")).alias("docs")), "blocks")
    pairs = blocks.where("rest").drop("rest").join(blocks.select(
        "bucket", F.col("rest").alias("other_rest"), F.col("block").alias("other"), F.col("docs").alias("others")), "bucket").where(
        "NOT other_rest OR block <= other").withColumn("same", F.expr("other_rest AND block = other"))
    # within one block, each pair is met in both directions
    similar = ("o.component != d.component AND (NOT same OR o.component < d.component) AND "
               + _similar("o.elements", "d.elements", similarity))
    found = F.explode(F.expr("array_distinct(flatten(transform(docs, d -> transform("
                             f"filter(others, o -> {similar}), o -> struct(d.component AS a, o.component AS b)))))"))
    return pairs.select(found.alias("link")).select("link.a", "link.b").distinct()


def _groups(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """``node, component`` for all documents that are linked with another one of their bucket (``bucket``, ``doc``).

    Comparing with a few pivots joins most of a group at the cost of a few
    comparisons a row; then only documents still in different groups are compared.
    """
    groups = components(written(_against_pivots(members, sets, similarity), "pivot-links"))
    grouped = members.join(groups, F.col("doc") == F.col("node"), "left").select(
        "bucket", "doc", F.coalesce("component", "doc").alias("component"))
    links = written(_across_groups(grouped, sets, similarity), "more-links")
    if links.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def near_copies(docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY,
                bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """The group of near copies that each document belongs to.

    Documents are linked when their sets of ``width``-word runs have a Jaccard
    similarity of at least ``similarity`` (in whole per cent).  Returns for each
    row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to, its own included) and ``kept`` (whether that is its
    own).  A text that is null or has no word is linked with nothing.  Rows that
    repeat an id count as one document; a row without an id stays by itself.
    """
    signed = written(signatures(docs, width, bands, rows), "signatures")
    classes = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("doc"))
    keyed = signed.select(F.col("doc_id").alias("doc"), "set_key", "buckets").join(
        classes, ["doc", "set_key"], "left_semi").select("doc", F.explode("buckets").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = written(keyed.join(shared, "bucket").distinct(), "buckets")
    candidates = written(members.select(F.col("doc").alias("doc_id")).distinct(), "candidates")
    sets = written(full_sets(docs.join(candidates, "doc_id", "left_semi"), width), "sets")
    groups = _groups(members, sets, similarity)
    of_class = classes.join(groups, classes["doc"] == groups["node"], "left").select(
        "set_key", F.coalesce("component", "doc").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.drop("buckets").join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def without_near_copies(docs: DataFrame, width: int = WIDTH, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns as they are."""
    dropped = near_copies(docs, width, similarity).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def documents_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies over all documents, on pairs of words."""
    return near_copies(corpus.read(spark, folder, "documents"), width=2)
