"""Exact copies of texts, found by naming blocks with integers.

Texts are cut into blocks of a fixed number of bytes.  The distinct blocks are
sorted and numbered, so that each text becomes a sequence of integers; then the
distinct adjacent pairs of integers are sorted and numbered in turn, until one
integer is left of each text.  Two texts with equally many blocks get the same
last integer exactly when they are equal, byte by byte: a number stands for
one content only, so no hash collision can join different texts.

The text crosses the network once, to number the blocks.  Their numbers find
the way back to the documents by a 128-bit key of each block; should two
different blocks ever share a key, the keys are drawn anew with another seed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaussfit.llm import corpus, words
from gaussfit.llm.licences import lower_ascii
from gaussfit.workspace import written

BLOCK_BYTES = 4096


def _key(block: bytes, seed: int, key_bytes: int) -> bytes:
    return hashlib.blake2b(block, digest_size=key_bytes, salt=seed.to_bytes(8, "little")).digest()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of rows with their texts, A-Z lower-cased; null counts as empty."""
    for rows, data, offsets in corpus.text_slices(batches):
        whole = words.lower_ascii(data).tobytes()
        yield rows, [whole[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def _cut(text: bytes, size: int) -> list[bytes]:
    return [text[i:i + size] for i in range(0, len(text), size)] or [b""]


def _summaries(docs: DataFrame, size: int, seed: int, key_bytes: int) -> DataFrame:
    """One row per document: its id, the text's SHA-256 and its blocks' keys in order."""
    def work(batches):
        for rows, texts in _texts(batches):
            keys = [[_key(b, seed, key_bytes) for b in _cut(t, size)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                 pa.array(keys, pa.list_(pa.binary()))], ["doc_id", "text_sha256", "blocks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(work, f"doc_id {kind}, text_sha256 string, blocks array<binary>").withColumn(
        "row", F.monotonically_increasing_id())


def _numbered(distinct: DataFrame, *keys: str) -> DataFrame:
    """``distinct`` with a ``name``: its place in the order of ``keys`` within its partition.

    The partition's number leads, so names never repeat.  Equal rows must have
    been merged; the caller writes the result before reading it twice.
    """
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _block_names(docs: DataFrame, size: int, seed: int, key_bytes: int) -> DataFrame:
    """``key, name`` of every distinct block."""
    def work(batches):
        for _, texts in _texts(batches):
            blocks = list({b for t in texts for b in _cut(t, size)})
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    def keyed(batches):
        for batch in batches:
            keys = [_key(b, seed, key_bytes) for b in batch.column("block").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch.column("name")],
                                             ["key", "name"])

    distinct = docs.mapInArrow(work, "block binary").distinct()
    return _numbered(distinct, "block").mapInArrow(keyed, "key binary, name long")


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES, key_bytes: int = 16) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with the one integer name of its text.

    Returns ``doc_id``, ``text_sha256``, ``n_blocks`` and ``name``: two rows have
    the same ``n_blocks`` and ``name`` exactly when their texts are equal but for
    the case of A-Z.  A null text counts as empty; repeated rows stay repeated.
    """
    docs = docs.select("doc_id", "text")
    seed = 0
    while True:
        names = written(_block_names(docs, block_bytes, seed, key_bytes), "block-names")
        if names.groupBy("key").count().where("count > 1").isEmpty():
            break
        seed += 1
    rows = written(_summaries(docs, block_bytes, seed, key_bytes), "text-blocks")
    level = written(
        rows.select("row", F.size("blocks").alias("size"), F.posexplode("blocks").alias("place", "key"))
        .join(names, "key").select("row", "size", "place", "name"), "names")
    longest = rows.agg(F.max(F.size("blocks"))).first()[0] or 0
    last = level.where("size = 1")
    while longest > 1:
        half = F.shiftright("place", 1)
        pairs = written(level.where("size > 1").groupBy("row", "size", half.alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")),
            "name-pairs")
        names = written(_numbered(pairs.select("left", "right").distinct(), "left", "right"), "pair-names")
        level = pairs.join(names, ["left", "right"]).select(
            "row", F.expr("(size + 1) div 2").cast("int").alias("size"), "place", "name")
        last = last.unionByName(level.where("size = 1"))
        longest = (longest + 1) // 2
    return rows.withColumn("n_blocks", F.size("blocks")).join(last, "row").select(
        "doc_id", "text_sha256", "n_blocks", "name")


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest ``doc_id``.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Returns a row for each row of ``docs``: ``doc_id``, ``keep_id`` (the
    id that stays), ``group_size``, ``kept`` and ``text_sha256``.  Repeated rows
    count each; all rows of the id that stays are marked as kept.  A row without
    an id stays only if no row of its group has one.
    """
    named = text_names(docs, block_bytes)
    groups = named.groupBy("n_blocks", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def without_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns as they are.

    Rows go by id and text, so another text under the same id stays.  Rows without
    an id cannot be told apart and stay.
    """
    dropped = exact_copies(docs, block_bytes).where("NOT kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text")).distinct()
    text = F.sha2(lower_ascii(F.coalesce(docs["text"], F.lit(""))), 256)
    return docs.join(dropped, (docs["doc_id"] == F.col("_id")) & (text == F.col("_text")), "left_anti")


def documents_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents, and the row of each that stays."""
    return exact_copies(corpus.read(spark, folder, "documents"))
