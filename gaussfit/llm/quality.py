"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
text.  Text like the good sample compresses better with the first, text like the
bad sample with the second; the difference in size, divided by the size of the
text, says to which it is closer.  A logistic curve, fitted to labelled
documents that no dictionary has seen, turns it into the chance that a document
is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaussfit.llm import corpus
from gaussfit.workspace import written

#: Labelled documents of each class that are learned from: half for the dictionary, half for the curve.
MAX_LABELLED = 3000
#: Bytes of a dictionary, and of the parts in which texts are compressed.
DICTIONARY_BYTES, PART_BYTES = 100_000, 1024
#: Parts that a dictionary is trained on, about: a hundred times its own size, taken evenly from whole texts.
MAX_PARTS = 10_000
THRESHOLD = 0.3


def _parts(text: bytes) -> list[bytes]:
    return [text[i:i + PART_BYTES] for i in range(0, len(text), PART_BYTES)]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch, data, offsets in corpus.text_slices(batches):
        whole = data.tobytes()
        yield batch, [whole[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


class Closeness:
    """How much closer texts are to the good dictionary than to the bad one."""

    def __init__(self, good: bytes, bad: bytes):
        self._with = [zstandard.ZstdCompressor(
            level=3, write_content_size=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(d)) for d in (good, bad)]

    def __call__(self, text: bytes) -> float:
        """Bytes that the good dictionary saves over the bad one, by the bytes of the text; 0 for an empty one."""
        if not text:
            return 0.0
        good, bad = (sum(len(c.compress(p)) for p in _parts(text)) for c in self._with)
        return (bad - good) / len(text)


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on ``samples``; with too few to train on, their text itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through labels ``y`` at ``x``, by Newton steps with a slight pull to 0."""
    scale = float(np.std(x)) or 1.0
    design = np.stack([x / scale, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (y - p) - 0.1 * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0] / scale), float(w[1])


def quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None, threshold: float = THRESHOLD,
            max_labelled: int = MAX_LABELLED, max_parts: int = MAX_PARTS) -> DataFrame:
    """``doc_id``, ``score`` (chance of good quality) and ``predicted`` for every row of ``docs``.

    Labels (``doc_id``, ``quality``) are used where ``learn`` holds for the
    ``doc_id``, at most ``max_labelled`` of each class, chosen by a hash of the id.
    Each dictionary sees at most ``max_parts`` parts of their texts, chosen by a hash
    of the part, so every passage of a long text has the same chance.
    Scores depend on the text alone; a null text scores as an empty one.  Without
    labels of both classes every score is 0.5.
    """
    labels = labels.where(learn) if learn is not None else labels
    labels = labels.where("doc_id IS NOT NULL").select("doc_id", "quality")
    pick = [labels.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled) for q in (0, 1)]
    sample = pick[0].union(pick[1]).withColumn("fits_curve", F.crc32(F.concat(F.lit("curve"), "doc_id")) % 2 == 0)
    sample = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "fits_curve", "text")

    def split(batches):
        for batch, texts in _texts(batches):
            rows = [(q, p) for q, text in zip(batch.column("quality").to_pylist(), texts) for p in _parts(text)]
            yield pa.RecordBatch.from_arrays([pa.array([q for q, _ in rows], pa.int32()),
                                              pa.array([p for _, p in rows], pa.binary())], ["quality", "part"])

    parts = written(sample.where("NOT fits_curve").mapInArrow(split, "quality int, part binary"), "labelled-parts")
    known = {q: sorted(map(bytes, parts.where(F.col("quality") == q).orderBy(F.xxhash64("part"), "part").limit(
        max_parts).toArrow()["part"].to_pylist())) for q in (0, 1)}
    if not known[0] or not known[1]:
        return docs.select("doc_id", F.lit(0.5).alias("score"), F.lit(int(threshold <= 0.5)).alias("predicted"))
    good, bad = _dictionary(known[1]), _dictionary(known[0])

    def measure(batches):
        close = Closeness(good, bad)
        for batch, texts in _texts(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([close(t) for t in texts], pa.float64())], ["key", "closeness"])

    labelled = sample.where("fits_curve").select("quality", "text").mapInArrow(measure, "key int, closeness double").toPandas()
    slope, offset = fit_curve(labelled["closeness"].to_numpy(), labelled["key"].to_numpy(float))
    kind = docs.schema["doc_id"].dataType.simpleString()
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.col("closeness") + F.lit(offset))))
    return docs.select("doc_id", "text").mapInArrow(measure, f"key {kind}, closeness double").select(
        F.col("key").alias("doc_id"), score.alias("score"), (score >= threshold).cast("int").alias("predicted"))


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; every fifth one, by a checksum of its id, is kept out of the learning."""
    held_out = corpus.held_out(F.col("doc_id"), 5, 0)
    return quality(corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "labels"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
