"""Curation of raw sample deliveries.

Raw ``sample_points`` rows are re-delivered (exact duplicates), corrected (the
same ``point_id`` with a later ``ingested_at``) and dirty (nulls, NaN, the
-9999 no-data sentinel, unknown surfaces).  The current version of a point is
its row with the greatest ``(ingested_at, source_file, line_no)``; a point is
kept only when that version is valid, so an invalid correction withdraws the
point instead of resurrecting an older value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaussfit.functions.columns import NODATA_Z, hours_between, is_finite, utc_date

SAMPLE_COLUMNS = [
    "point_id", "surface_id", "x", "y", "z",
    "captured_at", "ingested_at", "source_file", "line_no",
]
CLEAN_COLUMNS = ["point_id", "surface_id", "x", "y", "z", "captured_at", "ingested_at"]
QUARANTINE_COLUMNS = ["point_id", "surface_id", "source_file", "line_no", "ingested_at", "reason"]

# Order of the fields decides which version of a point is the latest.
_VERSION_ORDER = ["ingested_at", "source_file", "line_no"]
_VERSION_REST = ["surface_id", "x", "y", "z", "captured_at"]


def version_struct() -> Column:
    """A struct whose ordering is the version order of a sample row."""
    return F.struct(*[F.col(c) for c in _VERSION_ORDER + _VERSION_REST])


def latest_versions(sample_points: DataFrame) -> DataFrame:
    """One row per ``point_id``: its latest delivered row, valid or not.

    A ``max`` over a struct is an aggregate, so Spark combines map-side before
    the shuffle on ``point_id``; exact duplicates collapse for free.
    """
    return (
        sample_points
        .groupBy("point_id")
        .agg(F.max(version_struct()).alias("v"))
        .select("point_id", *[F.col(f"v.{c}").alias(c) for c in _VERSION_ORDER + _VERSION_REST])
    )


def point_history(sample_points: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Every valid version of each point with the period in which it was current.

    A version lasts from its ``ingested_at`` to that of the point's next one,
    valid or not; ``valid_to`` is null for the last.  Of versions ingested at the
    same time only the latest counts.
    """
    rest = [c for c in _VERSION_ORDER + _VERSION_REST if c != "ingested_at"]
    versions = sample_points.groupBy("point_id", "ingested_at").agg(F.max(F.struct(*rest)).alias("v"))
    following = F.lead("ingested_at").over(Window.partitionBy("point_id").orderBy("ingested_at"))
    return (
        versions.withColumn("valid_to", following)
        .select("point_id", "ingested_at", "valid_to", *[F.col(f"v.{c}").alias(c) for c in _VERSION_REST])
        .join(known_surfaces(surfaces), "surface_id", "left")
        .where(rejection_reason(F.col("_known")).isNull())
        .select("point_id", "surface_id", "x", "y", "z", "captured_at", F.col("ingested_at").alias("valid_from"), "valid_to")
    )


def known_surfaces(surfaces: DataFrame) -> DataFrame:
    """Distinct non-null surface ids."""
    ids = surfaces.select("surface_id").where(F.col("surface_id").isNotNull()).distinct()
    return ids.withColumn("_known", F.lit(True))


def rejection_reason(known: Column) -> Column:
    """The first validation rule a sample row fails, or null when it is valid."""
    return (
        F.when(known.isNull(), F.lit("unknown_surface"))
        .when(~is_finite(F.col("x")) | ~is_finite(F.col("y")), F.lit("missing_xy"))
        .when(F.col("z").isNull(), F.lit("missing_z"))
        .when(F.col("z") == F.lit(NODATA_Z), F.lit("nodata_z"))
        .when(~is_finite(F.col("z")), F.lit("nonfinite_z"))
    )


def classify_latest(sample_points: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Latest version of every point with a ``reason`` (null when valid)."""
    latest = latest_versions(sample_points.select(*SAMPLE_COLUMNS))
    return (
        latest.join(known_surfaces(surfaces), "surface_id", "left")
        .withColumn("reason", rejection_reason(F.col("_known")))
        .drop("_known")
    )


def clean_sample_points(sample_points: DataFrame, surfaces: DataFrame) -> DataFrame:
    """The current valid version of each point (curated points)."""
    return (
        classify_latest(sample_points, surfaces)
        .where(F.col("reason").isNull())
        .select(*CLEAN_COLUMNS)
    )


def sample_point_quarantine(sample_points: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Latest versions that fail validation, with the first failed rule."""
    return (
        classify_latest(sample_points, surfaces)
        .where(F.col("reason").isNotNull())
        .select(*QUARANTINE_COLUMNS)
    )


def correction_audit(sample_points: DataFrame) -> DataFrame:
    """Points whose distinct deliveries disagree on (x, y, z).

    The rows are clustered once by ``point_id``; de-duplication and the
    per-point aggregate then reuse that partitioning (one shuffle).
    """
    by_point = sample_points.select(*SAMPLE_COLUMNS).repartition("point_id")
    distinct_rows = by_point.dropDuplicates()
    order = [F.col(c) for c in _VERSION_ORDER]
    agg = distinct_rows.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct(*order, F.col("z"))).alias("first"),
        F.max(F.struct(*order, F.col("z"))).alias("last"),
        F.count_distinct(F.struct("x", "y", "z")).alias("n_xyz"),
    )
    return agg.where(F.col("n_xyz") >= 2).select(
        "point_id",
        "versions",
        F.col("first.ingested_at").alias("first_ingested_at"),
        F.col("last.ingested_at").alias("last_ingested_at"),
        F.col("first.z").alias("first_z"),
        F.col("last.z").alias("last_z"),
        (F.col("last.z") - F.col("first.z")).alias("z_delta"),
    )


def _invalid_values() -> Column:
    return (
        ~is_finite(F.col("x")) | ~is_finite(F.col("y")) | ~is_finite(F.col("z"))
        | (F.col("z") == F.lit(NODATA_Z))
    )


def file_ingest_summary(sample_points: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows, invalid and superseded rows."""
    from pyspark.sql import Window

    counted = (
        sample_points.select(*SAMPLE_COLUMNS)
        .repartition("point_id")
        .groupBy(*SAMPLE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("mult"))
    )
    newest = F.max(version_struct()).over(Window.partitionBy("point_id"))
    flagged = counted.withColumn("is_latest", version_struct().eqNullSafe(newest))
    return flagged.groupBy("source_file").agg(
        F.sum("mult").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(_invalid_values(), 1)).alias("invalid_rows"),
        F.count(F.when(~F.col("is_latest"), 1)).alias("superseded_rows"),
    )


LATE_HOURS = 72.0


def ingest_latency_report(sample_points: DataFrame) -> DataFrame:
    """Per surface and UTC ingest day: rows, late rows and the worst lag."""
    distinct_rows = sample_points.select(*SAMPLE_COLUMNS).dropDuplicates()
    lag = hours_between(F.col("ingested_at"), F.col("captured_at"))
    return (
        distinct_rows
        .withColumn("ingest_day", utc_date(F.col("ingested_at")))
        .withColumn("lag_hours", lag)
        .groupBy("surface_id", "ingest_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag_hours") > F.lit(LATE_HOURS), 1)).alias("late_rows"),
            F.max("lag_hours").alias("max_lag_hours"),
        )
    )
