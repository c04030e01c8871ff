"""Jobs that score points with saved models and report on the errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaussfit.operators import queries, scoring, volumes
from gaussfit.plans.curation import CLEAN_SAMPLE_POINTS_SQL, SURFACE_EXTENTS_SQL, clean_points
from gaussfit.plans.models import CURRENT_UNITS_SQL, SELECT_LATEST_MODEL_SQL, VALID_MODELS_SQL
from gaussfit.sources.tables import Tables
from gaussfit.workspace import written


def validated_queries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return queries.query_point_validation(t.query_points, clean_points(spark, folder))


query_point_validation = validated_queries

# Distinct usable queries, flagged outside the closed box of their surface's
# curated points (or when the surface has none).
QUERY_POINT_VALIDATION_SQL = "WITH clean AS (" + CLEAN_SAMPLE_POINTS_SQL + """),
box AS (SELECT surface_id, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
        FROM clean GROUP BY surface_id),
q AS (SELECT DISTINCT query_id, surface_id, x, y, z, batch, requested_at
      FROM query_points WHERE isfinite(x) AND isfinite(y))
SELECT q.query_id, q.surface_id, q.x, q.y, q.z, q.batch, q.requested_at,
       coalesce(NOT (q.x BETWEEN b.x_min AND b.x_max AND q.y BETWEEN b.y_min AND b.y_max), true)
         AS outside
FROM q LEFT JOIN box b ON q.surface_id = b.surface_id
"""


def score_query_points(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scoring.score_query_points(queries.usable_queries(t.query_points, "y"), t.saved_models)


# f(x, y) = intercept + sum_j w_j exp(-|(x, y) - c_j|^2 / sigma_j^2) of a
# query's current model, every unit counted.
_SCORED_QUERIES_SQL = CURRENT_UNITS_SQL + """,
q AS (SELECT DISTINCT query_id, surface_id, x, y
      FROM query_points WHERE isfinite(x) AND isfinite(y)),
qa AS (SELECT q.query_id, u.model_id, u.unit_id,
              exp(-((q.x - u.cx) * (q.x - u.cx) + (q.y - u.cy) * (q.y - u.cy)) / (u.s * u.s)) AS a,
              u.w
       FROM q JOIN units u ON q.surface_id = u.surface_id)
"""

SCORE_QUERY_POINTS_SQL = _SCORED_QUERIES_SQL + """
, f AS (SELECT query_id, sum(w * a) AS s FROM qa GROUP BY query_id)
SELECT q.query_id, q.surface_id, q.x, q.y, c.model_id, c.intercept + coalesce(f.s, 0.0) AS prediction
FROM q LEFT JOIN current c ON c.surface_id = q.surface_id LEFT JOIN f ON f.query_id = q.query_id
"""


def surface_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Slope of each query's current surface at the query."""
    t = Tables(spark, folder)
    return scoring.surface_slope(queries.usable_queries(t.query_points, "y"), t.saved_models)


SURFACE_SLOPE_SQL = _SCORED_QUERIES_SQL + """
, d AS (SELECT qa.query_id, sum(-2 * (q.x - u.cx) / (u.s * u.s) * qa.w * qa.a) AS dx,
               sum(-2 * (q.y - u.cy) / (u.s * u.s) * qa.w * qa.a) AS dy
        FROM qa JOIN q USING (query_id) JOIN units u USING (model_id, unit_id) GROUP BY 1)
SELECT q.query_id, q.surface_id, c.model_id, d.dx AS dz_dx, d.dy AS dz_dy, sqrt(d.dx * d.dx + d.dy * d.dy) AS slope
FROM q LEFT JOIN current c ON c.surface_id = q.surface_id LEFT JOIN d ON d.query_id = q.query_id
"""


def nearest_sample_check(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions beside measured heights, to see where a model strays from the survey or has no data near."""
    return scoring.nearest_sample_check(
        written(score_query_points(spark, folder), "scored-queries"), written(clean_points(spark, folder), "curated-points"))


NEAREST_SAMPLE_CHECK_SQL = "WITH clean AS (" + CLEAN_SAMPLE_POINTS_SQL + "), scored AS (" + SCORE_QUERY_POINTS_SQL + """),
n AS (SELECT query_id, min((sqrt((s.x - c.x) * (s.x - c.x) + (s.y - c.y) * (s.y - c.y)), c.point_id, c.z)) AS near
      FROM scored s JOIN clean c USING (surface_id) GROUP BY query_id)
SELECT query_id, surface_id, prediction, near[2] AS nearest_point_id, near[3] AS nearest_z, near[1] AS distance
FROM scored LEFT JOIN n USING (query_id)
"""


def cut_fill_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Earth moved between consecutive models of each surface, as for a quarry that is surveyed again."""
    t = Tables(spark, folder)
    return volumes.cut_fill_volumes(t.saved_models, t.surfaces)


def predict_truncated(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scoring.predict_truncated(queries.usable_queries(t.query_points, "y"), t.saved_models)


def query_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scoring.query_coverage(queries.usable_queries(t.query_points, "y"), t.saved_models)


QUERY_COVERAGE_SQL = _SCORED_QUERIES_SQL + """
SELECT query_id, model_id, max(a) AS max_activation,
       arg_max(unit_id, (a, -unit_id)) AS nearest_unit, max(a) >= 0.01 AS covered
FROM qa GROUP BY query_id, model_id
"""


def asof_score_queries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scoring.asof_score_queries(validated_queries(spark, folder), t.saved_models)


def training_residuals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scoring.training_residuals(clean_points(spark, folder), t.saved_models).select(
        "point_id", "model_id", "z", "prediction", "residual")


TRAINING_RESIDUALS_SQL = CURRENT_UNITS_SQL + """
, pa AS (SELECT c.point_id, c.z, m.model_id, m.intercept
         FROM clean c JOIN current m ON c.surface_id = m.surface_id),
f AS (SELECT c.point_id,
             sum(u.w * exp(-((c.x - u.cx) * (c.x - u.cx) + (c.y - u.cy) * (c.y - u.cy)) / (u.s * u.s)))
               AS s
      FROM clean c JOIN units u ON c.surface_id = u.surface_id GROUP BY c.point_id),
r AS (SELECT pa.point_id, pa.model_id, pa.z, pa.intercept + coalesce(f.s, 0.0) AS prediction
      FROM pa LEFT JOIN f ON f.point_id = pa.point_id)
SELECT point_id, model_id, z, prediction, z - prediction AS residual FROM r
"""


def model_error_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scoring.model_error_stats(scoring.training_residuals(clean_points(spark, folder),
                                                                t.saved_models))


MODEL_ERROR_STATS_SQL = """
WITH t AS (""" + TRAINING_RESIDUALS_SQL + """)
SELECT t.model_id, any_value(m.surface_id) AS surface_id, count(*) AS n_points,
       sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
       max(abs(residual)) AS max_abs_error, avg(t.z) AS mean_z
FROM t JOIN saved_models m ON m.model_id = t.model_id
GROUP BY t.model_id
"""


def residual_outliers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    res = scoring.training_residuals(clean_points(spark, folder), t.saved_models)
    return scoring.residual_outliers(res, scoring.model_error_stats(res))


RESIDUAL_OUTLIERS_SQL = """
WITH t AS (""" + TRAINING_RESIDUALS_SQL + """),
e AS (SELECT model_id, sqrt(avg(residual * residual)) AS rmse FROM t GROUP BY model_id)
SELECT t.point_id, t.model_id, t.residual, abs(t.residual) / e.rmse AS ratio
FROM t JOIN e ON e.model_id = t.model_id
WHERE e.rmse > 0 AND abs(t.residual) > 3 * e.rmse
"""


def residual_grid(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    res = scoring.training_residuals(clean_points(spark, folder), t.saved_models)
    return scoring.residual_grid(res)


# Cells of a 16 x 16 grid over the box of each surface's curated points; the
# upper edge belongs to the last cell and a flat side has a single cell.
RESIDUAL_GRID_SQL = """
WITH t AS (""" + TRAINING_RESIDUALS_SQL + """),
clean AS (""" + CLEAN_SAMPLE_POINTS_SQL + """),
box AS (SELECT surface_id, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
        FROM clean GROUP BY surface_id),
cells AS (
  SELECT c.surface_id, t.model_id, t.residual,
    CASE WHEN b.x_max = b.x_min THEN 0
         ELSE least(15, CAST(floor(16.0 * (c.x - b.x_min) / (b.x_max - b.x_min)) AS INTEGER)) END AS ix,
    CASE WHEN b.y_max = b.y_min THEN 0
         ELSE least(15, CAST(floor(16.0 * (c.y - b.y_min) / (b.y_max - b.y_min)) AS INTEGER)) END AS iy
  FROM t JOIN clean c ON c.point_id = t.point_id JOIN box b ON b.surface_id = c.surface_id)
SELECT surface_id, ix, iy, any_value(model_id) AS model_id, count(*) AS n_points,
       sqrt(avg(residual * residual)) AS rmse, avg(residual) AS mean_residual
FROM cells GROUP BY surface_id, ix, iy
"""


def grid_resample(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scoring.grid_resample(clean_points(spark, folder), t.saved_models)


# The current model on a 21 x 21 lattice spanning the box of the curated points.
GRID_RESAMPLE_SQL = CURRENT_UNITS_SQL + """
, box AS (SELECT surface_id, min(x) AS x_min, max(x) AS x_max, min(y) AS y_min, max(y) AS y_max
          FROM clean GROUP BY surface_id),
lattice AS (
  SELECT b.surface_id, m.model_id, m.intercept, CAST(ri.i AS INTEGER) AS i, CAST(rj.j AS INTEGER) AS j,
         b.x_min + ri.i * (b.x_max - b.x_min) / 20 AS x, b.y_min + rj.j * (b.y_max - b.y_min) / 20 AS y
  FROM box b JOIN current m ON m.surface_id = b.surface_id, range(21) ri(i), range(21) rj(j))
SELECT l.surface_id, l.i, l.j, l.x, l.y, l.model_id,
       any_value(l.intercept)
         + sum(u.w * exp(-((l.x - u.cx) * (l.x - u.cx) + (l.y - u.cy) * (l.y - u.cy)) / (u.s * u.s)))
         AS prediction
FROM lattice l JOIN units u ON u.model_id = l.model_id
GROUP BY l.surface_id, l.i, l.j, l.x, l.y, l.model_id
"""


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return scoring.compare_model_versions(clean_points(spark, folder), t.saved_models)


# Every valid model unrolled into its units (j counted from 0).
_ALL_UNITS_SQL = "WITH v AS (" + VALID_MODELS_SQL + """),
units AS (SELECT model_id, surface_id, intercept, centers[u][1] AS cx, centers[u][2] AS cy,
                 sigma[u] AS s, coefficients[u] AS w
          FROM v, range(1, len(centers) + 1) r(u))
"""

COMPARE_MODEL_VERSIONS_SQL = _ALL_UNITS_SQL + """,
clean AS (""" + CLEAN_SAMPLE_POINTS_SQL + """),
f AS (SELECT c.point_id, u.model_id,
             any_value(u.intercept)
               + sum(u.w * exp(-((c.x - u.cx) * (c.x - u.cx) + (c.y - u.cy) * (c.y - u.cy))
                               / (u.s * u.s))) AS f
      FROM clean c JOIN units u ON c.surface_id = u.surface_id GROUP BY c.point_id, u.model_id),
pairs AS (SELECT surface_id, model_id AS next_model_id,
                 lag(model_id) OVER (PARTITION BY surface_id ORDER BY trained_at, model_id)
                   AS prev_model_id
          FROM v)
SELECT p.surface_id, p.prev_model_id, p.next_model_id, count(*) AS n_points,
       sqrt(avg((b.f - a.f) * (b.f - a.f))) AS rms_change, max(abs(b.f - a.f)) AS max_change
FROM pairs p JOIN f a ON a.model_id = p.prev_model_id
JOIN f b ON b.model_id = p.next_model_id AND b.point_id = a.point_id
GROUP BY p.surface_id, p.prev_model_id, p.next_model_id
"""

# Each query scored by the valid model of its surface trained last at or
# before the request (ties to the greatest model id).
ASOF_SCORE_QUERIES_SQL = _ALL_UNITS_SQL + """,
q AS (SELECT DISTINCT query_id, surface_id, x, y, requested_at
      FROM query_points WHERE isfinite(x) AND isfinite(y)),
pick AS (SELECT q.query_id, arg_max(v.model_id, (v.trained_at, v.model_id)) AS model_id
         FROM q JOIN v ON v.surface_id = q.surface_id AND v.trained_at <= q.requested_at
         GROUP BY q.query_id),
f AS (SELECT q.query_id,
             any_value(u.intercept)
               + sum(u.w * exp(-((q.x - u.cx) * (q.x - u.cx) + (q.y - u.cy) * (q.y - u.cy))
                               / (u.s * u.s))) AS prediction
      FROM q JOIN pick p ON p.query_id = q.query_id JOIN units u ON u.model_id = p.model_id
      GROUP BY q.query_id)
SELECT q.query_id, q.surface_id, p.model_id, f.prediction
FROM q LEFT JOIN pick p ON p.query_id = q.query_id LEFT JOIN f ON f.query_id = q.query_id
"""


def query_check_errors(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    vq = validated_queries(spark, folder)
    return scoring.query_check_errors(scoring.score_query_points(vq, t.saved_models), vq)


QUERY_CHECK_ERRORS_SQL = """
WITH v AS (""" + QUERY_POINT_VALIDATION_SQL + """),
p AS (""" + SCORE_QUERY_POINTS_SQL + """),
j AS (SELECT v.surface_id, v.z - p.prediction AS e, v.outside
      FROM v JOIN p ON p.query_id = v.query_id
      WHERE p.prediction IS NOT NULL AND isfinite(v.z))
SELECT surface_id, count(*) AS n_checked, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       count(*) FILTER (WHERE outside) AS n_outside,
       sqrt(avg(e * e) FILTER (WHERE NOT outside)) AS rmse_inside
FROM j GROUP BY surface_id
"""


def surface_fit_report(spark: SparkSession, folder: str) -> DataFrame:
    """One overview row per surface: samples, current model, its error, query load."""
    from gaussfit.operators import models as model_ops
    from gaussfit.operators import profiling

    t = Tables(spark, folder)
    clean = clean_points(spark, folder)
    raw = (t.sample_points.dropDuplicates().groupBy("surface_id")
           .agg(F.count(F.lit(1)).alias("raw_rows")))
    ext = profiling.surface_extents(clean, t.surfaces).select(
        "surface_id", F.col("n_points").alias("clean_points"), F.col("n_locations").alias("locations"))
    latest = model_ops.select_latest_model(t.saved_models).select("surface_id", "model_id")
    err = scoring.model_error_stats(scoring.training_residuals(clean, t.saved_models)).select(
        "model_id", "rmse")
    q = (validated_queries(spark, folder).groupBy("surface_id")
         .agg(F.count(F.lit(1)).alias("queries"),
              F.count(F.when(F.col("outside"), 1)).alias("queries_outside")))
    surf = t.surfaces.select("surface_id", "code").where(F.col("surface_id").isNotNull()) \
        .dropDuplicates(["surface_id"])
    return (
        surf.join(raw, "surface_id", "left").join(ext, "surface_id", "left")
        .join(latest, "surface_id", "left").join(err, "model_id", "left")
        .join(q, "surface_id", "left")
        .fillna(0, subset=["raw_rows", "clean_points", "locations", "queries", "queries_outside"])
        .select("surface_id", "code", "raw_rows", "clean_points", "locations", "model_id", "rmse",
                "queries", "queries_outside")
    )


SURFACE_FIT_REPORT_SQL = """
WITH raw AS (SELECT surface_id, count(*) AS raw_rows FROM (SELECT DISTINCT * FROM sample_points)
             GROUP BY surface_id),
ext AS (""" + SURFACE_EXTENTS_SQL + """),
latest AS (""" + SELECT_LATEST_MODEL_SQL + """),
err AS (""" + MODEL_ERROR_STATS_SQL + """),
qv AS (""" + QUERY_POINT_VALIDATION_SQL + """),
qs AS (SELECT surface_id, count(*) AS queries, count(*) FILTER (WHERE outside) AS queries_outside
       FROM qv GROUP BY surface_id)
SELECT s.surface_id, s.code, coalesce(raw.raw_rows, 0) AS raw_rows,
       coalesce(ext.n_points, 0) AS clean_points, coalesce(ext.n_locations, 0) AS locations,
       latest.model_id, err.rmse, coalesce(qs.queries, 0) AS queries,
       coalesce(qs.queries_outside, 0) AS queries_outside
FROM surfaces s
LEFT JOIN raw ON raw.surface_id = s.surface_id
LEFT JOIN ext ON ext.surface_id = s.surface_id
LEFT JOIN latest ON latest.surface_id = s.surface_id
LEFT JOIN err ON err.model_id = latest.model_id
LEFT JOIN qs ON qs.surface_id = s.surface_id
"""
