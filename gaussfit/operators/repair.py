"""Points made fit for training: exchanged coordinates put right, gross heights set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaussfit.functions.columns import is_finite
from gaussfit.operators.quantiles import exact_quantiles

#: Heights this many quartile distances outside the quartiles are errors.
FENCE = 10.0


def _inside(x, y):
    """Whether a position lies in the surface's extent, widened by its own size on every side."""
    width, height = F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min")
    return (x.between(F.col("x_min") - width, F.col("x_max") + width)
            & y.between(F.col("y_min") - height, F.col("y_max") + height))


def repair_points(clean: DataFrame, surfaces: DataFrame, fence: float = FENCE) -> DataFrame:
    """``point_id, surface_id, x, y, z, swapped, gross`` for every curated point.

    ``x`` and ``y`` are exchanged where only this brings the point near its
    surface's declared extent.  ``gross`` marks heights far outside the surface's
    quartiles; a surface whose quartiles are equal has none.
    """
    bounds = ["x_min", "x_max", "y_min", "y_max"]
    whole = F.lit(True)
    for c in bounds:
        whole &= is_finite(F.col(c))
    points = clean.select("point_id", "surface_id", "x", "y", "z")
    quartiles = exact_quantiles(points, "surface_id", "z", (0.25, 0.75)).select(
        "surface_id", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"))
    about = quartiles.join(surfaces.where(whole).select("surface_id", *bounds), "surface_id", "left")
    x, y, reach = F.col("x"), F.col("y"), F.lit(fence) * (F.col("q3") - F.col("q1"))
    exchanged = F.coalesce(~_inside(x, y) & _inside(y, x), F.lit(False))
    gross = (reach > 0) & ~F.col("z").between(F.col("q1") - reach, F.col("q3") + reach)
    return points.join(about, "surface_id").select(
        "point_id", "surface_id", F.when(exchanged, y).otherwise(x).alias("x"), F.when(exchanged, x).otherwise(y).alias("y"),
        "z", exchanged.alias("swapped"), gross.alias("gross"))
