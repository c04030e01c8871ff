"""Per-surface profiles of the curated points.

Every aggregate here is keyed by ``surface_id`` (or finer).  One surface may
hold a large share of all points; Spark's map-side partial aggregation makes
that harmless because each task ships one partial row per key, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaussfit.functions.columns import norm_zero

GRID_CELLS = 16


def bounding_boxes(clean: DataFrame) -> DataFrame:
    """``surface_id, x_min, x_max, y_min, y_max`` of the curated points."""
    return clean.groupBy("surface_id").agg(
        F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max"),
    )


def surface_extents(clean: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Counts, distinct locations, bounding box and height range per surface."""
    stats = clean.groupBy("surface_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct(norm_zero(F.col("x")), norm_zero(F.col("y"))).alias("n_locations"),
        F.min("x").alias("x_min"), F.max("x").alias("x_max"),
        F.min("y").alias("y_min"), F.max("y").alias("y_max"),
        F.min("z").alias("z_min"), F.max("z").alias("z_max"),
        F.avg("z").alias("mean_z"),
    )
    ids = surfaces.select("surface_id").where(F.col("surface_id").isNotNull()).distinct()
    return (
        ids.join(stats, "surface_id", "left")
        .fillna(0, subset=["n_points", "n_locations"])
        .select("surface_id", "n_points", "n_locations", "x_min", "x_max",
                "y_min", "y_max", "z_min", "z_max", "mean_z")
    )


def surface_extent_mismatch(clean: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Surfaces with curated points outside their declared (closed) extent."""
    declared = (
        surfaces.where(
            F.col("x_min").isNotNull() & F.col("x_max").isNotNull()
            & F.col("y_min").isNotNull() & F.col("y_max").isNotNull()
        )
        .select("surface_id",
                F.col("x_min").alias("dx_min"), F.col("x_max").alias("dx_max"),
                F.col("y_min").alias("dy_min"), F.col("y_max").alias("dy_max"))
        .dropDuplicates(["surface_id"])
    )
    inside = (
        F.col("x").between(F.col("dx_min"), F.col("dx_max"))
        & F.col("y").between(F.col("dy_min"), F.col("dy_max"))
    )
    return (
        clean.join(declared, "surface_id")
        .groupBy("surface_id")
        .agg(F.count(F.lit(1)).alias("n_points"),
             F.count(F.when(~inside, 1)).alias("n_outside"))
        .where(F.col("n_outside") > 0)
        .withColumn("share_outside", F.col("n_outside") / F.col("n_points"))
    )


def conflicting_locations(clean: DataFrame) -> DataFrame:
    """Locations sampled more than once with different heights."""
    return (
        clean.groupBy("surface_id", norm_zero(F.col("x")).alias("x"), norm_zero(F.col("y")).alias("y"))
        .agg(F.count(F.lit(1)).alias("n_points"),
             F.min("z").alias("z_min"), F.max("z").alias("z_max"))
        .where((F.col("n_points") >= 2) & (F.col("z_min") < F.col("z_max")))
        .withColumn("z_spread", F.col("z_max") - F.col("z_min"))
    )


def grid_cell(value: str, lo: str, hi: str, cells: int = GRID_CELLS):
    """Cell index of ``value`` on ``cells`` equal cells spanning [lo, hi]."""
    span = F.col(hi) - F.col(lo)
    raw = F.floor(F.lit(float(cells)) * (F.col(value) - F.col(lo)) / span).cast("int")
    return F.when(span == 0, F.lit(0)).otherwise(F.least(F.lit(cells - 1), raw))


def with_grid_cells(clean: DataFrame, cells: int = GRID_CELLS) -> DataFrame:
    """Adds ``ix, iy`` over each surface's bounding box."""
    boxes = bounding_boxes(clean)
    return (
        clean.join(boxes, "surface_id")
        .withColumn("ix", grid_cell("x", "x_min", "x_max", cells))
        .withColumn("iy", grid_cell("y", "y_min", "y_max", cells))
        .drop("x_min", "x_max", "y_min", "y_max")
    )


def grid_density(clean: DataFrame, cells: int = GRID_CELLS) -> DataFrame:
    """Point count and mean height per non-empty grid cell of each surface."""
    return (
        with_grid_cells(clean, cells)
        .groupBy("surface_id", "ix", "iy")
        .agg(F.count(F.lit(1)).alias("n_points"), F.avg("z").alias("mean_z"))
    )


# Below this estimate the distinct count is computed exactly; the HLL++ error
# at rsd 0.02 cannot move a true count of 100 anywhere near it.
EXACT_BELOW = 1000


def approx_distinct_locations(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct (x, y) per surface; exact for small surfaces.

    HLL++ sketches merge map-side, so the hot surface costs one sketch per
    task.  Surfaces whose estimate is small are re-counted exactly, which is
    cheap precisely because they are small.
    """
    loc = F.struct(norm_zero(F.col("x")), norm_zero(F.col("y")))
    approx = clean.groupBy("surface_id").agg(F.approx_count_distinct(loc, rsd).alias("approx"))
    small = approx.where(F.col("approx") <= EXACT_BELOW).select("surface_id")
    exact = (
        clean.join(small, "surface_id", "left_semi")
        .groupBy("surface_id")
        .agg(F.count_distinct(norm_zero(F.col("x")), norm_zero(F.col("y"))).alias("exact"))
    )
    return (
        approx.join(exact, "surface_id", "left")
        .select("surface_id", F.coalesce("exact", "approx").cast("bigint").alias("approx_locations"))
    )


def approx_z_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of height per surface from a mergeable quantile sketch."""
    q = F.percentile_approx("z", [0.25, 0.5, 0.75], accuracy)
    return clean.groupBy("surface_id").agg(q.alias("q")).select(
        "surface_id",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )
