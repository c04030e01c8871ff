"""Mixing sources to target weights by thresholds on hashes, without sorting documents.

Every document has a hash that never changes.  A source's share of the mix is
the documents whose hash lies under a threshold: word counts are summed by
source and hash bucket, running totals show the bucket in which the budget
ends, and only that bucket is divided again, until single documents are left.
A larger budget therefore takes all that a smaller one takes, and a rerun takes
the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaussfit.llm import corpus
from gaussfit.workspace import written

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: How often a document may be taken at most.
MAX_REPEATS = 3
#: Bits of the hash that one histogram resolves, and how many histograms there are.
BITS, LEVELS = 12, 5
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` from ``source`` and ``size`` of every document.

    Targets share all words by weight.  None exceeds ``max_repeats`` times its
    source; what a source cannot take goes to the others by weight, until none
    is above.  That end is one level ``target / weight`` for all sources below
    their limit, found with running totals over the sources.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    limited = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int"))).withColumn(
        "limit", max_repeats * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    levelled = limited.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return levelled.select("source", "source_size", F.least("limit", common * F.col("weight")).alias("target"))


def _same_source():
    return F.col("d.source").eqNullSafe(F.col("b.source"))


def _hash(seed: int):
    return F.xxhash64(F.lit(seed), "d.doc_id")


def _thresholds(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """A row for each source: its size and target, whole ``copies`` of all its documents, and the ``limit``
    under which the hashes of documents taken once more lie."""
    targets = written(source_targets(sizes, weights, max_repeats), "targets")
    # whole copies of everything, and a budget for one more copy of some
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    budgets = targets.withColumn("copies", copies).select(
        "source", "copies", (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"))

    open_budgets = budgets.select("source", "budget", F.lit(0).cast("long").alias("prefix"))
    rest = sizes.select("source", "size", "hash")
    for level in range(1, LEVELS + 1):
        prefix = F.shiftrightunsigned("hash", 64 - BITS * level)
        buckets = rest.groupBy("source", prefix.alias("prefix")).agg(F.sum("size").alias("size"))
        running = Window.partitionBy("source").orderBy("prefix")
        buckets = buckets.withColumn("upto", F.sum("size").over(running))
        edge = buckets.alias("d").join(open_budgets.alias("b"), _same_source()).where("d.upto > b.budget").groupBy(
            "b.source", "b.budget").agg(F.min(F.struct("d.prefix", "d.upto", "d.size")).alias("edge"))
        open_budgets = written(edge.select(
            "source", (F.col("budget") - F.col("edge.upto") + F.col("edge.size")).alias("budget"),
            F.col("edge.prefix").alias("prefix"), F.col("edge.size").alias("size")), "thresholds")
        if level < LEVELS:
            rest = rest.alias("d").join(
                open_budgets.alias("b"), _same_source() & (prefix == F.col("b.prefix"))).select("d.source", "d.size", "d.hash")
    # the last bucket is in when that brings the total nearer to the target
    limit = F.col("prefix") + F.when(F.col("size") <= 2 * F.col("budget"), 1).otherwise(0)
    limits = open_budgets.select("source", limit.alias("limit"))
    return written(targets.alias("t").join(budgets.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source"))).join(
        limits.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left").select(
        "t.source", "t.source_size", "t.target", "b.copies", "l.limit"), "mix-plan")


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return written(docs.alias("d").select("doc_id", "source", size.alias("size"), _hash(seed).alias("hash")), "sizes")


def _times(hashed):
    """How often a document is taken, by the thresholds ``b`` of its source."""
    once_more = F.shiftrightunsigned(hashed, 64 - LEVELS * BITS) < F.col("b.limit")
    return (F.col("b.copies") + F.coalesce(once_more.cast("long"), F.lit(0))).cast("int")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its
    source) and ``taken``: a whole multiple of ``size``.  The taken words of a
    source miss its target by half of the document at the threshold at most.
    A null text has no words; rows without a source are a source of their own.
    Rows that repeat an id are taken or left together.
    """
    sizes = _sizes(docs, seed)
    return sizes.alias("d").join(_thresholds(sizes, weights, max_repeats).alias("b"), _same_source()).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times(F.col("hash"))).alias("taken"))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
          seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: a row for each time that a document is taken, all columns as they are.

    Texts stay where they are: each source's thresholds filter its documents in place.
    """
    plan = _thresholds(_sizes(docs, seed), weights, max_repeats)
    times = F.array_repeat(F.lit(True), _times(_hash(seed)))
    return docs.alias("d").join(plan.alias("b"), _same_source()).select("d.*", F.explode(times).alias("_taken")).drop("_taken")


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2 and 1 in turn, in the order of their names."""
    return mix(corpus.read(spark, folder, "documents"))
