"""Validation of the points at which surfaces are evaluated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaussfit.functions.columns import is_finite
from gaussfit.operators.profiling import bounding_boxes

QUERY_COLUMNS = ["query_id", "surface_id", "x", "y", "z", "batch", "requested_at"]


_REST = [c for c in QUERY_COLUMNS if c != "query_id"]


def usable_queries(query_points: DataFrame, upto: str = "requested_at") -> DataFrame:
    """One row per query id with finite coordinates, columns up to ``upto``.

    Copies of a query collapse by taking the greatest row in column order;
    keeping only the leading columns selects exactly the same values for
    them, so callers that need fewer columns read fewer from the scan.
    """
    rest = _REST[: _REST.index(upto) + 1]
    return (
        query_points.select("query_id", *rest)
        .where(is_finite(F.col("x")) & is_finite(F.col("y")))
        .groupBy("query_id")
        .agg(F.max(F.struct(*rest)).alias("q"))
        .select("query_id", *[F.col(f"q.{c}").alias(c) for c in rest])
    )


def query_point_validation(query_points: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per usable query with an ``outside`` flag.

    ``outside`` is true when the point lies outside the closed bounding box
    of its surface's curated points, or the surface has none.
    """
    usable = usable_queries(query_points)
    boxes = bounding_boxes(clean)
    inside = (
        F.col("x").between(F.col("x_min"), F.col("x_max"))
        & F.col("y").between(F.col("y_min"), F.col("y_max"))
    )
    return (
        usable.join(boxes, "surface_id", "left")
        .withColumn("outside", F.coalesce(~inside, F.lit(True)))
        .select(*QUERY_COLUMNS, "outside")
    )
