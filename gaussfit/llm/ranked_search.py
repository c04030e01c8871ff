"""Ranked lexical search: the best documents of a whole corpus for each of many items.

Documents are cut down to the terms that any item has.  These restricted vectors,
ordered by how many documents hold a term, rarest first, form a tree: vectors that
begin alike share a path, and copies share all of it.  Every node knows the
largest term frequencies and the smallest length factor below it, which bound
each score there.  An item walks the tree depth first, best branch first, and
passes over branches that cannot reach its best documents so far.

A task builds trees over its own documents, one after the other, and returns its
best documents for every item; a ranking of those gives the result.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaussfit.llm import corpus, words
from gaussfit.workspace import written

#: Documents returned for each item.
TOP = 10
#: Bytes of item texts searched at a time; further items take another turn over the restricted vectors.
ITEM_BYTES = 16 << 20
#: Terms and frequencies in one tree.
TREE_SIZE = 1_000_000

#: Documents that hang from one node without further branches.
TWIGS = 8

#: Everything in ASCII that is no letter and no digit separates terms.
SEPARATORS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's terms in order, as 64-bit hashes; A-Z is lower-cased."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    for _, data, offsets in corpus.text_slices([batch]):
        hashes, _, before = words.word_hashes(words.lower_ascii(data), offsets, SEPARATORS)
        yield from (hashes[a:b] for a, b in zip(before[:-1], before[1:]))


def restricted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, counts``: a document's number of terms, and how often it has which term of ``vocabulary``.

    ``vocabulary`` is sorted; ``terms`` are places in it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batches):
        known = shared.value
        for batch in batches:
            sizes, places, counts = [], [], []
            for own in terms(batch.column("text")):
                at = np.searchsorted(known, own)
                at[at == len(known)] = 0
                place, count = np.unique(at[known[at] == own], return_counts=True)
                sizes.append(len(own))
                places.append(place)
                counts.append(count)
            ends = np.cumsum([0, *map(len, places)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), corpus.ragged(np.concatenate(places), ends, pa.int32()),
                 corpus.ragged(np.concatenate(counts), ends, pa.int32())], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        work, "doc_id long, n long, terms array<int>, counts array<int>")


class Node:
    """A branch: the largest frequency of each term below it, the smallest length factor and the smallest id.

    Without ``branches`` it stands for the documents ``ids``, which are equal in
    terms, frequencies and length.
    """

    def __init__(self, terms: np.ndarray, peaks: np.ndarray, least: int, ids: list[int]):
        self.terms, self.peaks, self.least, self.ids, self.branches = terms, peaks, least, ids, []
        self.first = ids[0] if ids else None

    @classmethod
    def above(cls, branches: list[Node]) -> Node:
        sizes = [len(b.terms) for b in branches]
        terms, peaks = (np.concatenate([getattr(b, x) for b in branches]) for x in ("terms", "peaks"))
        order = np.argsort(terms, kind="stable")
        own, starts = np.unique(terms[order], return_index=True)
        node = cls(own, np.maximum.reduceat(peaks[order], starts), min(b.least for b in branches), [])
        # for each term in turn: the branches that have it, and what it can bring there
        node._starts, node._which = np.append(starts, len(order)), np.repeat(np.arange(len(branches)), sizes)[order]
        node._gains = gain(peaks, np.repeat([b.least for b in branches], sizes))[order]
        node.branches, node._firsts = branches, np.array([b.first for b in branches])
        node.first = int(node._firsts.min())
        return node

    def reachable(self, terms: np.ndarray, weights: np.ndarray, lowest: tuple[int, int]) -> list[tuple[int, int, Node]]:
        """The branches that can hold a better ``(score, -doc_id)`` than ``lowest``, best last.

        Each comes with that bound; for a branch of equal documents it is what the first of them has.
        """
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        met = self.terms[at] == terms
        start, size = self._starts[at[met]], np.diff(self._starts)[at[met]]
        places = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
        # whole numbers below 2 ** 53, so that sums are exact
        scores = np.bincount(self._which[places], self._gains[places] * np.repeat(weights[met], size), len(self.branches))
        near = np.flatnonzero(scores >= max(lowest[0], 1))
        near = near[np.lexsort((-self._firsts[near], scores[near]))]
        found = zip(scores[near].astype(np.int64).tolist(), (-self._firsts[near]).tolist(), near.tolist())
        return [(score, first, self.branches[i]) for score, first, i in found if (score, first) > lowest]


def gain(counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term's occurrences in a document bring for each unit of its weight; ``m`` grows with the document."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * m)


def tree(leaves: list[tuple[list[int], Node]], depth: int = 0) -> Node:
    """The node above documents that share their first ``depth`` terms; each leaf comes with its ordered terms.

    Up to ``TWIGS`` documents hang from a node directly, since looking at them costs no more than a bound above them.
    """
    while len(leaves) > TWIGS:
        groups = defaultdict(list)
        for leaf in leaves:
            groups[leaf[0][depth] if len(leaf[0]) > depth else None].append(leaf)
        depth += 1
        ended = groups.pop(None, [])  # the same terms, in other frequencies or another length
        if ended or len(groups) > 1:  # a path without forks is one step
            few = [node for g in (ended, *groups.values()) if g is ended or len(g) <= TWIGS for _, node in g]
            return Node.above(few + [tree(g, depth) for g in groups.values() if len(g) > TWIGS])
    return Node.above([node for _, node in leaves])


def search(root: Node, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
    """Brings the heap ``best`` of ``(score, -doc_id)`` up to date with the documents below ``root``."""
    waiting = root.reachable(terms, weights, best[0] if len(best) == k else (0, 0))
    while waiting:
        score, first, node = waiting.pop()
        if len(best) == k and (score, first) <= best[0]:
            continue
        for doc in node.ids:
            if len(best) < k:
                heapq.heappush(best, (score, -doc))
            else:
                heapq.heappushpop(best, (score, -doc))
        if node.branches:
            waiting += node.reachable(terms, weights, best[0] if len(best) == k else (0, 0))


def _trees(batches: Iterable[pa.RecordBatch], order: np.ndarray, factor: Callable[[int], int], k: int) -> Iterator[Node]:
    """Trees over the rows of restricted vectors, each of bounded size.

    ``order`` gives each term's place on a path, ``factor`` the length factor of a number of terms.
    """
    docs, size = defaultdict(list), 0

    def grown() -> Node:
        leaves = []
        for (places, counts, m), ids in docs.items():
            places = np.frombuffer(places, np.int32)
            node = Node(places, np.frombuffer(counts, np.int32).astype(np.int64), m, sorted(ids)[:k])  # of equals, k can count
            leaves.append((np.sort(order[places]).tolist(), node))
        return tree(leaves)

    for batch in batches:
        ends = batch.column("terms").offsets.to_numpy()
        places, counts = (batch.column(c).values.to_numpy() for c in ("terms", "counts"))
        for doc, n, a, b in zip(batch.column("doc_id").to_pylist(), batch.column("n").to_pylist(), ends[:-1], ends[1:]):
            docs[places[a:b].tobytes(), counts[a:b].tobytes(), factor(n)].append(doc)
            size += b - a
            if size >= TREE_SIZE:
                yield grown()
                docs.clear()
                size = 0
    if docs:
        yield grown()


def _best(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """``item, doc_id, score, rank``: the ``k`` best documents for each row of ``items`` (``item``, ``text``)."""
    of_item = [np.unique(x) for x in terms(items["text"].combine_chunks())]
    vocabulary = np.unique(np.concatenate([*of_item, np.zeros(1, np.uint64)]))  # never empty
    vectors = written(restricted(docs, vocabulary), "restricted")
    n_docs, n_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), np.int64)
    df[holding["term"].to_numpy()] = holding["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()])
    wanted = [(at := np.searchsorted(vocabulary, own), weights[at]) for own in of_item]
    shared = docs.sparkSession.sparkContext.broadcast((wanted, np.argsort(np.argsort(df, kind="stable"))))
    names = items["item"].to_pylist()

    def work(batches):
        wanted, order = shared.value
        best = [[] for _ in wanted]
        for root in _trees(batches, order, lambda n: 10 + 90 * n * n_docs // n_terms, k):
            for (places, weight), own in zip(wanted, best):
                search(root, places, weight, own, k)
        found = [(name, -doc, s) for name, own in zip(names, best) for s, doc in own]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], [], []))], ["item", "doc_id", "score"])

    found = vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(work, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "ranked")
    shared.destroy()
    return ranked


def ranked_search(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id, rank, doc_id, score``.

    Terms are runs of letters and digits, with everything beyond ASCII counted as
    letters and A-Z lower-cased.  A term that few documents hold weighs more; what
    further occurrences add shrinks, the sooner the shorter the document is.  All
    documents with a score above 0 are ranked, equal scores by ``doc_id``; there are
    fewer rows where fewer documents match.

    A null text has no terms.  Items that repeat an ``item_id`` are searched as one,
    with the terms of all.  Rows of ``docs`` count each, repeated ones too; those
    without an id count for the statistics but are not returned.
    """
    items = written(items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).select(
        "item_id", F.monotonically_increasing_id().alias("item"), "text"), "items")
    groups = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    parts = []
    for g in range(groups):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == g).where(F.length("text") > 0).select("item", "text").toArrow()
        if own.num_rows:
            parts.append(_best(docs, own, k))
    nothing = docs.sparkSession.createDataFrame([], "item long, doc_id long, score long, rank int")
    return reduce(DataFrame.unionByName, parts, nothing).join(items, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to each benchmark item, to judge what a corpus gives away."""
    return ranked_search(corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "benchmark"))


#: What ``benchmark_documents`` returns, over the tables ``documents`` and ``benchmark``.
BENCHMARK_DOCUMENTS_SQL = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM documents
), counted AS (
    SELECT doc_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term, count(*) AS tf
    FROM doc_terms GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM counted GROUP BY doc_id
), totals AS (
    SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM counted, totals GROUP BY term, n_docs
), item_words AS (
    SELECT item_id, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM benchmark
), item_terms AS (
    SELECT DISTINCT item_id, translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM item_words
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_terms))))::BIGINT AS score
    FROM item_terms JOIN counted USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER w AS rank, doc_id, score FROM scored WHERE score > 0
WINDOW w AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY row_number() OVER w <= 10
"""
