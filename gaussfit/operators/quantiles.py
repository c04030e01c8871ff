"""Exact quantiles of many groups, found by selection instead of sorting a group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaussfit.workspace import written

#: Rank error of the first estimates, as a share of a group.
ERROR = 0.0005


def exact_quantiles(rows: DataFrame, group: str, value: str, shares: tuple[float, ...]) -> DataFrame:
    """``group, n, quantiles``: the quantiles of ``value`` at ``shares``, linear between neighbours.

    A sketch of each group tells between which two values a quantile must lie.
    Values below are only counted, and those between are counted by value, both
    before and after the shuffle; so a group with a third of all rows is spread over
    the tasks, and only its few values near the quantile meet.  Should a sketch be
    off, its group is looked at again between wider bounds, at last between all values.
    ``value`` must not be null or NaN.
    """
    error, found, left = ERROR, None, rows.select(group, value)
    while True:
        part = _between(left, group, value, shares, error)
        settled = written(part, "quantiles")
        done = settled.where(F.forall("quantiles", lambda q: q.isNotNull()))
        found = done if found is None else found.unionByName(done)
        open_groups = settled.where(F.exists("quantiles", lambda q: q.isNull())).select(group)
        if open_groups.isEmpty():
            return found
        left, error = left.join(open_groups, group, "left_semi"), error * 30


def _between(rows: DataFrame, group: str, value: str, shares: tuple[float, ...], error: float) -> DataFrame:
    """As :func:`exact_quantiles`, with null for a quantile that is not between its estimated bounds."""
    def estimate(share: float):
        if share <= 0 or share >= 1:
            return F.min(value) if share <= 0 else F.max(value)
        return F.percentile_approx(value, share, F.lit(int(4 / error) if error < 1 else 4))

    bounds = [F.struct(F.lit(i).alias("i"), estimate(s - error).alias("low"), estimate(s + error).alias("high"))
              for i, s in enumerate(shares)]
    sized = written(rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.array(*bounds).alias("bounds")), "quantile-bounds")
    side = F.when(F.col(value) < F.col("b.low"), 0).when(F.col(value) <= F.col("b.high"), 1).otherwise(2)
    counts = rows.join(sized.select(group, F.explode("bounds").alias("b")), group).groupBy(
        group, F.col("b.i").alias("i"), side.alias("side"), F.when(side == 1, F.col(value)).alias("v")).agg(
        F.count(F.lit(1)).alias("n_v"), F.min(value).alias("least"), F.max(value).alias("most"))
    order = Window.partitionBy(group, "i").orderBy("side", "v")
    share = F.element_at(F.array(*map(F.lit, shares)), F.col("i") + 1)
    placed = counts.withColumn("upto", F.sum("n_v").over(order)).join(sized.select(group, "n"), group).withColumn(
        "at", share * (F.col("n") - 1))

    def picked(place: Column) -> Column:
        # beside the bounds only the neighbouring value is known
        known = (F.when(F.col("side") == 1, F.col("v")).when((F.col("side") == 0) & (place == F.col("upto") - 1), F.col("most"))
                 .when((F.col("side") == 2) & (place == F.col("upto") - F.col("n_v")), F.col("least")))
        return F.min_by(known, F.when(F.col("upto") > place, F.col("upto")))

    ends = placed.groupBy(group, "n", "i").agg(
        picked(F.floor("at")).alias("a"), picked(F.ceil("at")).alias("b"), F.first("at").alias("at"))
    quantile = F.col("a") + (F.col("at") - F.floor("at")) * (F.col("b") - F.col("a"))
    by_share = F.array_sort(F.collect_list(F.struct("i", quantile.alias("q"))))
    return ends.groupBy(group, "n").agg(F.transform(by_share, lambda x: x["q"]).alias("quantiles"))
