"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are inner products.  Each vector is kept with the mean and the deviation
of each of its segments.  For two segments of equal length, the product of their
means plus or minus the product of their deviations, times the length, bounds
their share of the score.  Long segments sort out most pairs cheaply, shorter
ones refine the bounds for what is left, and only the rest is scored exactly.

Anchors are few against all rows.  They are sent to the tasks in groups of
bounded size; each task keeps the best rows of its part for every anchor, and a
ranking of those gives the result.  Nothing is left out on the way.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaussfit.workspace import written

#: Scores are exact: components count in whole steps, this many to one.
STEPS = 256
#: A row with a larger component (in steps) is left out, since its scores could not be exact.
LARGEST = 1 << 20
#: Segments of a vector, and how many of them make one of the coarser level.
SEGMENTS, MERGED = 16, 4
#: Anchors sent to the tasks at a time.
ANCHORS_AT_ONCE = 8192
#: Pairs of rows and anchors looked at together.
_PAIRS = 1 << 20


class Summary(NamedTuple):
    """Segment statistics of many vectors, scaled by the root of the segments' length."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Summary:
        parts = vectors.reshape(len(vectors), SEGMENTS, -1)
        root = math.sqrt(parts.shape[2])
        return cls(parts.mean(axis=2) * root, parts.std(axis=2) * root)

    def coarser(self) -> Summary:
        """The same for segments that are longer by the factor ``MERGED``."""
        means, spread = (x.reshape(len(x), -1, MERGED) for x in self)
        return Summary(means.mean(axis=2) * math.sqrt(MERGED), np.sqrt((spread**2).sum(axis=2) + means.var(axis=2) * MERGED))

    def bounds(self, other: Summary) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that each vector can have with each of ``other``."""
        middle, spread = self.means @ other.means.T, self.deviations @ other.deviations.T
        spread += 1 + 1e-12 * np.abs(spread).max(initial=0)  # for rounding; scores are whole numbers
        return middle - spread, middle + spread


class Wanted(NamedTuple):
    """Anchors, and between which scores the rows lie that each of their places takes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def summarised(rows: DataFrame, width: int, steps: int = STEPS) -> DataFrame:
    """``id, label, vector, means, deviations`` of the rows that can be scored.

    ``vector`` has ``width`` whole numbers; shorter vectors are filled up with zeros.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("int"))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * steps) <= LARGEST, F.lit(False)))
    filled = F.concat(whole, F.array_repeat(F.lit(0), F.lit(width) - F.size("embedding")))

    def work(batches):
        for batch in batches:
            own = Summary.of(_matrix(batch.column("vector"), width))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), SEGMENTS).cast(pa.list_(pa.float64())) for x in own]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], ["id", "label", "vector", "means", "deviations"])

    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), filled.alias("vector")).mapInArrow(
        work, "id long, label long, vector array<int>, means array<double>, deviations array<double>")


class _Best:
    """The ``k`` best rows found so far for each place of each anchor."""

    def __init__(self, places: int, k: int):
        self.k = k
        self.place, self.score, self.row = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.needed = np.full(places, -np.inf)  #: the score that a further row must reach

    def add(self, place: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        if not len(place):
            return
        place, score, row = (np.concatenate(x) for x in zip((self.place, self.score, self.row), (place, score, row)))
        order = np.lexsort((row, -score, place))
        place, score, row = place[order], score[order], row[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        self.needed[place[rank == self.k - 1]] = score[rank == self.k - 1]
        self.place, self.score, self.row = (x[rank < self.k] for x in (place, score, row))


def _best_rows(rows: DataFrame, wanted: Wanted, same_label: bool, k: int) -> DataFrame:
    """``anchor, place, row, score, rank``: the ``k`` best rows for each place of each anchor."""
    shared = rows.sparkSession.sparkContext.broadcast(tuple(wanted))

    def work(batches):
        w = Wanted(*shared.value)
        (n, places), width = w.low.shape, w.vectors.shape[1]
        fine = Summary.of(w.vectors)
        levels, best = (fine.coarser(), fine), _Best(n * places, k)
        step = max(1, _PAIRS // n)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                vectors = _matrix(part.column("vector"), width)
                own = Summary(*(_matrix(part.column(c), SEGMENTS) for c in ("means", "deviations")))
                open_ = ((labels[:, None] == w.labels) == same_label) & (ids[:, None] != w.ids)
                least = np.maximum(w.low, best.needed.reshape(n, places))
                for level, mine in zip(levels, (own.coarser(), own)):
                    left = np.flatnonzero(open_.any(axis=1))
                    low, high = Summary(*(x[left] for x in mine)).bounds(level)
                    open_[left] &= (high >= least.min(axis=1)) & (low <= w.high.max(axis=1))
                left = np.flatnonzero(open_.any(axis=1))
                scores = vectors[left] @ w.vectors.T
                for p in range(places):
                    r, a = np.nonzero(open_[left] & (scores >= least[:, p]) & (scores <= w.high[:, p]))
                    best.add(a * places + p, scores[r, a], ids[left[r]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(w.ids[best.place // places]), pa.array(best.place % places), pa.array(best.row),
             pa.array(best.score.astype(np.int64))], ["anchor", "place", "row", "score"])

    found = rows.mapInArrow(work, "anchor long, place long, row long, score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "row")
    ranked = written(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "best-rows")
    shared.destroy()
    return ranked


def _search(rows: DataFrame, anchors: DataFrame, width: int, k: int, percent: tuple[int, int] | None = None) -> DataFrame:
    """``_best_rows`` for all ``anchors``, a group of bounded size at a time.

    Takes rows of the anchor's own label, or with ``percent`` rows of other labels
    that score between these shares of each of the anchor's ``scores``.
    """
    groups = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    found = []
    for g in range(groups):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == g).toArrow()
        if not own.num_rows:
            continue
        low, high = np.full((own.num_rows, 1), -np.inf), np.full((own.num_rows, 1), np.inf)
        if percent:
            scores = _matrix(own["scores"], own["scores"].combine_chunks().value_lengths()[0].as_py())
            low, high = np.ceil(percent[0] * scores / 100), np.floor(percent[1] * scores / 100)
            low[np.isnan(scores)], high[np.isnan(scores)] = np.inf, -np.inf  # nothing beside a missing positive
        found.append(_best_rows(rows, Wanted(own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"], width), low, high),
                                percent is None, k))
    nothing = rows.sparkSession.createDataFrame([], "anchor long, place long, row long, score long, rank int")
    return reduce(DataFrame.unionByName, found, nothing)


def hard_negatives(rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10,
                   percent: tuple[int, int] = (30, 90), steps: int = STEPS) -> DataFrame:
    """Hard negatives of the rows for which ``is_anchor`` holds.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``.  An anchor's positives
    are the ``n_positives`` other rows of its label that score highest.  For each
    of them, the ``n_negatives`` highest rows of other labels are returned whose
    score lies between the two percentages of the positive's: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.  Fewer are
    returned where there are fewer; equal scores go by ``vec_id``.

    Components are rounded down to whole steps, ``steps`` to one.  Rows without an
    id, a label or a vector take no part, nor do those with a component that is
    missing, not finite or above ``LARGEST`` steps.  Short vectors count as filled up
    with zeros.  Repeated rows each count; an anchor's id is searched once.
    """
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-max(longest, 1) // SEGMENTS) * SEGMENTS
    vectors = written(summarised(rows, width, steps), "summarised-vectors")
    chosen = rows.where(is_anchor).select(F.col("vec_id").cast("long").alias("id")).distinct()
    anchors = written(vectors.join(chosen, "id").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select(
        "id", "own.*"), "anchors")
    positives = _search(vectors, anchors, width, n_positives)
    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"])
    scored = positives.groupBy(F.col("anchor").alias("id")).agg(scores.alias("scores")).withColumn(
        "scores", F.concat("scores", F.array_repeat(F.lit(None).cast("long"), F.lit(n_positives) - F.size("scores"))))
    negatives = _search(vectors, anchors.join(scored, "id"), width, n_negatives, percent)
    pairs = positives.select("anchor", (F.col("rank") - 1).alias("place"), F.col("row").alias("positive_id"),
                             F.col("score").alias("positive_score"))
    return negatives.join(pairs, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
