"""Jobs that curate and profile the raw sample deliveries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from gaussfit.operators import curation, profiling, repair
from gaussfit.sources.tables import Tables
from gaussfit.workspace import run_dir, written


def clean_points(spark: SparkSession, folder: str) -> DataFrame:
    """Curated points of ``folder`` (lazy)."""
    t = Tables(spark, folder)
    return curation.clean_sample_points(t.sample_points, t.surfaces)


def curate_samples(spark: SparkSession, folder: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes ``<out_dir>/points`` and ``<out_dir>/quarantine`` and reads them back.

    The latest version of every point is computed once and split into the
    curated table and the quarantine of rejected versions with their reason.
    """
    t = Tables(spark, folder)
    classified = curation.classify_latest(t.sample_points, t.surfaces).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        (classified.where("reason IS NULL").select(*curation.CLEAN_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/points"))
        (classified.where("reason IS NOT NULL").select(*curation.QUARANTINE_COLUMNS)
         .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{out_dir}/points"), spark.read.parquet(f"{out_dir}/quarantine")


def clean_sample_points(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the curation job into a fresh folder and returns the curated table."""
    points, _ = curate_samples(spark, folder, run_dir(spark, "curated"))
    return points


CLEAN_SAMPLE_POINTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id
           ORDER BY ingested_at DESC, source_file DESC, line_no DESC,
                    surface_id DESC, x DESC, y DESC, z DESC, captured_at DESC) AS rn
  FROM sample_points)
SELECT point_id, surface_id, x, y, z, captured_at, ingested_at
FROM ranked
WHERE rn = 1
  AND surface_id IN (SELECT surface_id FROM surfaces)
  AND isfinite(x) AND isfinite(y) AND isfinite(z) AND z <> -9999
"""


def repair_training_points(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the points that fits can use, and a quarantine of those with gross height errors; returns the points."""
    marked = written(repair.repair_points(clean_sample_points(spark, folder), Tables(spark, folder).surfaces), "repair")
    out = run_dir(spark, "repaired")
    marked.where("NOT gross").drop("gross").write.parquet(f"{out}/points")
    marked.where("gross").drop("gross").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/points")


# Coordinates exchanged where only that brings a point near the declared
# extent; heights over ten quartile distances outside the quartiles dropped.
REPAIR_TRAINING_POINTS_SQL = "WITH clean AS (" + CLEAN_SAMPLE_POINTS_SQL + """),
q AS (SELECT surface_id, quantile_cont(z, 0.25) AS q1, quantile_cont(z, 0.75) AS q3 FROM clean GROUP BY surface_id),
e AS (SELECT surface_id, 2 * x_min - x_max AS x0, 2 * x_max - x_min AS x1, 2 * y_min - y_max AS y0, 2 * y_max - y_min AS y1
      FROM surfaces WHERE isfinite(x_min) AND isfinite(x_max) AND isfinite(y_min) AND isfinite(y_max)),
m AS (SELECT c.*, q1, q3, coalesce(NOT (x BETWEEN x0 AND x1 AND y BETWEEN y0 AND y1)
                                   AND y BETWEEN x0 AND x1 AND x BETWEEN y0 AND y1, false) AS swapped
      FROM clean c JOIN q USING (surface_id) LEFT JOIN e USING (surface_id))
SELECT point_id, surface_id, CASE WHEN swapped THEN y ELSE x END AS x, CASE WHEN swapped THEN x ELSE y END AS y, z, swapped
FROM m WHERE q1 = q3 OR z BETWEEN q1 - 10 * (q3 - q1) AND q3 + 10 * (q3 - q1)
"""


def point_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the table of all valid point versions, from which any earlier training set can be restored."""
    t = Tables(spark, folder)
    return written(curation.point_history(t.sample_points, t.surfaces), "point-history")


POINT_HISTORY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id, ingested_at
           ORDER BY source_file DESC, line_no DESC, surface_id DESC, x DESC, y DESC, z DESC, captured_at DESC) AS rn
  FROM sample_points),
versions AS (
  SELECT *, lead(ingested_at) OVER (PARTITION BY point_id ORDER BY ingested_at) AS valid_to
  FROM ranked WHERE rn = 1)
SELECT point_id, surface_id, x, y, z, captured_at, ingested_at AS valid_from, valid_to
FROM versions
WHERE surface_id IN (SELECT surface_id FROM surfaces)
  AND isfinite(x) AND isfinite(y) AND isfinite(z) AND z <> -9999
"""


def sample_point_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return curation.sample_point_quarantine(t.sample_points, t.surfaces)


SAMPLE_POINT_QUARANTINE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id
           ORDER BY ingested_at DESC, source_file DESC, line_no DESC,
                    surface_id DESC, x DESC, y DESC, z DESC, captured_at DESC) AS rn
  FROM sample_points),
latest AS (SELECT * FROM ranked WHERE rn = 1),
tagged AS (
  SELECT point_id, surface_id, source_file, line_no, ingested_at,
    CASE WHEN surface_id NOT IN (SELECT surface_id FROM surfaces WHERE surface_id IS NOT NULL)
              OR surface_id IS NULL THEN 'unknown_surface'
         WHEN x IS NULL OR y IS NULL OR NOT isfinite(x) OR NOT isfinite(y) THEN 'missing_xy'
         WHEN z IS NULL THEN 'missing_z'
         WHEN z = -9999 THEN 'nodata_z'
         WHEN NOT isfinite(z) THEN 'nonfinite_z' END AS reason
  FROM latest)
SELECT * FROM tagged WHERE reason IS NOT NULL
"""


def correction_audit(spark: SparkSession, folder: str) -> DataFrame:
    return curation.correction_audit(Tables(spark, folder).sample_points)


# Versions that tie on (ingested_at, source_file, line_no) are ordered by z,
# a missing z lowest.
CORRECTION_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT point_id, surface_id, x, y, z, captured_at, ingested_at, source_file, line_no
           FROM sample_points),
v AS (
  SELECT point_id, ingested_at, z,
         count(*) OVER w AS versions,
         row_number() OVER (PARTITION BY point_id
                            ORDER BY ingested_at, source_file, line_no, z NULLS FIRST) AS up,
         row_number() OVER (PARTITION BY point_id
                            ORDER BY ingested_at DESC, source_file DESC, line_no DESC, z DESC NULLS LAST) AS down
  FROM d WINDOW w AS (PARTITION BY point_id)),
moved AS (SELECT point_id FROM d GROUP BY point_id
          HAVING count(DISTINCT (x + 0.0, y + 0.0, z + 0.0)) >= 2)
SELECT f.point_id, f.versions,
       f.ingested_at AS first_ingested_at, l.ingested_at AS last_ingested_at,
       f.z AS first_z, l.z AS last_z, l.z - f.z AS z_delta
FROM v f JOIN v l ON f.point_id = l.point_id AND f.up = 1 AND l.down = 1
WHERE f.point_id IN (SELECT point_id FROM moved)
"""


def file_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return curation.file_ingest_summary(Tables(spark, folder).sample_points)


FILE_INGEST_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM sample_points),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY point_id
           ORDER BY ingested_at DESC, source_file DESC, line_no DESC,
                    surface_id DESC, x DESC, y DESC, z DESC, captured_at DESC) AS rn
  FROM d),
raw AS (SELECT source_file, count(*) AS rows FROM sample_points GROUP BY source_file)
SELECT r.source_file, raw.rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE x IS NULL OR y IS NULL OR z IS NULL OR NOT isfinite(x)
                        OR NOT isfinite(y) OR NOT isfinite(z) OR z = -9999) AS invalid_rows,
       count(*) FILTER (WHERE rn > 1) AS superseded_rows
FROM ranked r JOIN raw USING (source_file)
GROUP BY r.source_file, raw.rows
"""


def ingest_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    return curation.ingest_latency_report(Tables(spark, folder).sample_points)


INGEST_LATENCY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM sample_points)
SELECT surface_id,
       CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_day,
       count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(captured_at) > 72 * 3600000000) AS late_rows,
       max((epoch_us(ingested_at) - epoch_us(captured_at)) / 3600000000.0) AS max_lag_hours
FROM d GROUP BY 1, 2
"""

_CLEAN_CTE = "WITH clean AS (" + CLEAN_SAMPLE_POINTS_SQL + ")\n"


def surface_extents(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiling.surface_extents(clean_points(spark, folder), t.surfaces)


SURFACE_EXTENTS_SQL = _CLEAN_CTE + """
SELECT s.surface_id, count(c.point_id) AS n_points,
       count(DISTINCT (c.x + 0.0, c.y + 0.0)) FILTER (WHERE c.point_id IS NOT NULL) AS n_locations,
       min(c.x) AS x_min, max(c.x) AS x_max, min(c.y) AS y_min, max(c.y) AS y_max,
       min(c.z) AS z_min, max(c.z) AS z_max, avg(c.z) AS mean_z
FROM (SELECT DISTINCT surface_id FROM surfaces WHERE surface_id IS NOT NULL) s
LEFT JOIN clean c USING (surface_id)
GROUP BY s.surface_id
"""


def surface_extent_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return profiling.surface_extent_mismatch(clean_points(spark, folder), t.surfaces)


SURFACE_EXTENT_MISMATCH_SQL = _CLEAN_CTE + """
SELECT c.surface_id, count(*) AS n_points,
       count(*) FILTER (WHERE NOT (c.x BETWEEN s.x_min AND s.x_max AND c.y BETWEEN s.y_min AND s.y_max)) AS n_outside,
       n_outside / count(*) AS share_outside
FROM clean c JOIN surfaces s USING (surface_id)
WHERE s.x_min IS NOT NULL AND s.x_max IS NOT NULL AND s.y_min IS NOT NULL AND s.y_max IS NOT NULL
GROUP BY c.surface_id
HAVING n_outside > 0
"""


def conflicting_locations(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.conflicting_locations(clean_points(spark, folder))


CONFLICTING_LOCATIONS_SQL = _CLEAN_CTE + """
SELECT surface_id, x + 0.0 AS x, y + 0.0 AS y, count(*) AS n_points,
       min(z) AS z_min, max(z) AS z_max, max(z) - min(z) AS z_spread
FROM clean GROUP BY 1, 2, 3
HAVING count(*) >= 2 AND min(z) < max(z)
"""


def grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.grid_density(clean_points(spark, folder))


GRID_DENSITY_SQL = _CLEAN_CTE + """
, box AS (SELECT surface_id, min(x) x_min, max(x) x_max, min(y) y_min, max(y) y_max
          FROM clean GROUP BY 1),
cells AS (
  SELECT c.surface_id, c.z,
    CASE WHEN b.x_max = b.x_min THEN 0
         ELSE least(15, CAST(floor(16.0 * (c.x - b.x_min) / (b.x_max - b.x_min)) AS INTEGER)) END AS ix,
    CASE WHEN b.y_max = b.y_min THEN 0
         ELSE least(15, CAST(floor(16.0 * (c.y - b.y_min) / (b.y_max - b.y_min)) AS INTEGER)) END AS iy
  FROM clean c JOIN box b USING (surface_id))
SELECT surface_id, ix, iy, count(*) AS n_points, avg(z) AS mean_z FROM cells GROUP BY 1, 2, 3
"""


def approx_distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_locations(clean_points(spark, folder))


def approx_z_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_z_quantiles(clean_points(spark, folder))
