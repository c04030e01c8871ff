"""Scoring points with saved models, and the diagnostics built on it.

Scoring is a narrow map while all models together are small: every row is
evaluated where it lies, against the broadcast parameters of the model chosen for
it.  Larger collections of models meet the rows in a shuffle.  Only the reports that aggregate residuals shuffle, and then only
partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaussfit.functions.columns import is_finite
from gaussfit.operators import batched
from gaussfit.operators.models import collect_models, current_models, valid_models
from gaussfit.operators.nearest import BoxTree
from gaussfit.operators.profiling import bounding_boxes, with_grid_cells

# exp(-30) relative to the total weight mass is the stated truncation error;
# it corresponds to skipping units farther than sqrt(30) ~ 5.5 widths.
TRUNCATION_EXPONENT = 30.0
COVERAGE_THRESHOLD = 0.01


def score_with_current(points: DataFrame, saved_models: DataFrame, *, cutoff=None,
                       coverage=False) -> DataFrame:
    """Appends ``model_id`` and ``prediction`` from each surface's current model."""
    table = collect_models(current_models(saved_models), key="surface_id")
    out = batched.score(points, table, "surface_id", ["x", "y"], cutoff=cutoff, coverage=coverage)
    return out.withColumnRenamed("model_key", "model_id")


def score_query_points(validated_queries: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Prediction at every validated query; null where the surface has no model."""
    q = validated_queries.select("query_id", "surface_id", "x", "y")
    return score_with_current(q, saved_models).select(
        "query_id", "surface_id", "x", "y", "model_id", "prediction")


def surface_slope(validated_queries: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Partial derivatives and slope of the current model's surface at every query; null without a model.

    Queries meet their surface's model in a join; the sums over its units are
    expressions on the joined row.
    """
    unit = F.arrays_zip("centers", "sigma", "coefficients")
    models = current_models(saved_models).select("surface_id", "model_id", unit.alias("units"))

    def derivative(axis: int):
        def add(total, u):
            dx, dy, s2 = F.col("x") - u["centers"][0], F.col("y") - u["centers"][1], u["sigma"] * u["sigma"]
            return total - 2 * (dx, dy)[axis] / s2 * u["coefficients"] * F.exp(-(dx * dx + dy * dy) / s2)

        return F.aggregate("units", F.lit(0.0), add)

    return (
        validated_queries.select("query_id", "surface_id", "x", "y").join(models, "surface_id", "left")
        .select("query_id", "surface_id", "model_id", derivative(0).alias("dz_dx"), derivative(1).alias("dz_dy"))
        .withColumn("slope", F.hypot("dz_dx", "dz_dy"))
    )


def nearest_sample_check(scored: DataFrame, clean: DataFrame) -> DataFrame:
    """Each scored query beside the nearest curated point of its surface, however far that is."""
    tree = BoxTree.over(clean, "surface_id", "point_id", ["z"])
    return scored.join(tree.nearest(scored), ["surface_id", "x", "y"], "left").select(
        "query_id", "surface_id", "prediction", F.col("nearest.point_id").alias("nearest_point_id"),
        F.col("nearest.z").alias("nearest_z"), F.sqrt("d2").alias("distance"))


def predict_truncated(validated_queries: DataFrame, saved_models: DataFrame,
                      exponent: float = TRUNCATION_EXPONENT) -> DataFrame:
    """Scores skipping units whose exponent exceeds ``exponent``.

    The error is at most ``exp(-exponent) * sum_j |w_j|``.
    """
    q = validated_queries.select("query_id", "surface_id", "x", "y")
    return (
        score_with_current(q, saved_models, cutoff=exponent)
        .where(F.col("model_id").isNotNull())
        .select("query_id", "model_id", "prediction")
    )


def query_coverage(validated_queries: DataFrame, saved_models: DataFrame,
                   threshold: float = COVERAGE_THRESHOLD) -> DataFrame:
    """Strongest unit activation at each query and whether it reaches ``threshold``."""
    q = validated_queries.select("query_id", "surface_id", "x", "y")
    return (
        score_with_current(q, saved_models, coverage=True)
        .where(F.col("model_id").isNotNull())
        .select("query_id", "model_id", "max_activation", "nearest_unit",
                (F.col("max_activation") >= F.lit(threshold)).alias("covered"))
    )


def training_residuals(clean: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Prediction and residual of every curated point under its current model."""
    pts = clean.select("point_id", "surface_id", "x", "y", "z")
    return (
        score_with_current(pts, saved_models)
        .where(F.col("model_id").isNotNull())
        .select("point_id", "surface_id", "model_id", "x", "y", "z", "prediction",
                (F.col("z") - F.col("prediction")).alias("residual"))
    )


def model_error_stats(residuals: DataFrame) -> DataFrame:
    """RMSE, mean absolute error and worst error per model."""
    r = F.col("residual")
    return residuals.groupBy("model_id").agg(
        F.first("surface_id").alias("surface_id"),
        F.count(F.lit(1)).alias("n_points"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(F.abs(r)).alias("mae"),
        F.max(F.abs(r)).alias("max_abs_error"),
        F.avg("z").alias("mean_z"),
    )


def residual_outliers(residuals: DataFrame, stats: DataFrame, t: float = 3.0) -> DataFrame:
    """Points whose |residual| exceeds ``t`` times their model's RMSE."""
    rmse = stats.select("model_id", "rmse")
    return (
        residuals.join(rmse, "model_id")
        .where((F.col("rmse") > 0) & (F.abs("residual") > F.lit(t) * F.col("rmse")))
        .select("point_id", "model_id", "residual",
                (F.abs("residual") / F.col("rmse")).alias("ratio"))
    )


def residual_grid(residuals: DataFrame, cells: int = 16) -> DataFrame:
    """Residual RMSE and mean per cell of each surface's bounding-box grid."""
    r = F.col("residual")
    return (
        with_grid_cells(residuals, cells)
        .groupBy("surface_id", "ix", "iy")
        .agg(F.first("model_id").alias("model_id"), F.count(F.lit(1)).alias("n_points"),
             F.sqrt(F.avg(r * r)).alias("rmse"), F.avg(r).alias("mean_residual"))
    )


def grid_resample(clean: DataFrame, saved_models: DataFrame, n: int = 21) -> DataFrame:
    """The current model of each surface evaluated on an n x n lattice of its box."""
    boxes = bounding_boxes(clean)
    idx = F.sequence(F.lit(0), F.lit(n - 1))
    steps = float(n - 1)
    lattice = (
        boxes.select("*", F.explode(idx).alias("i"))
        .select("*", F.explode(idx).alias("j"))
        .select("surface_id", F.col("i").cast("int"), F.col("j").cast("int"),
                (F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / steps).alias("x"),
                (F.col("y_min") + F.col("j") * (F.col("y_max") - F.col("y_min")) / steps).alias("y"))
    )
    return (
        score_with_current(lattice, saved_models)
        .where(F.col("model_id").isNotNull())
        .select("surface_id", "i", "j", "x", "y", "model_id", "prediction")
    )


def query_check_errors(scored: DataFrame, validated_queries: DataFrame) -> DataFrame:
    """Error at queries that carry an observed check height, per surface."""
    checks = validated_queries.where(is_finite(F.col("z"))).select("query_id", "z", "outside")
    err = F.col("z") - F.col("prediction")
    inside_sq = F.when(~F.col("outside"), err * err)
    return (
        scored.where(F.col("prediction").isNotNull())
        .join(checks, "query_id")
        .groupBy("surface_id")
        .agg(F.count(F.lit(1)).alias("n_checked"),
             F.sqrt(F.avg(err * err)).alias("rmse"),
             F.avg(F.abs(err)).alias("mae"),
             F.count(F.when(F.col("outside"), 1)).alias("n_outside"),
             F.sqrt(F.avg(inside_sq)).alias("rmse_inside"))
    )


def model_intervals(saved_models: DataFrame) -> DataFrame:
    """Each valid model with the time span in which it is its surface's newest.

    ``[trained_at, valid_to)``; the window runs over the model catalogue,
    which is small, never over points.
    """
    w = Window.partitionBy("surface_id").orderBy("trained_at", "model_id")
    return (
        valid_models(saved_models)
        .select("surface_id", "model_id", "trained_at")
        .withColumn("next_at", F.lead("trained_at").over(w))
        .withColumn("next_id", F.lead("model_id").over(w))
    )


def asof_models(queries: DataFrame, saved_models: DataFrame, time_col: str = "requested_at") -> DataFrame:
    """Appends the model that was current at each row's ``time_col``.

    An interval join: each surface's versions are turned into disjoint
    validity spans and joined on ``surface_id`` plus a range condition, so
    each row matches at most one model.  Ties in ``trained_at`` resolve to the
    greatest model id: an earlier id's span is empty when the next version
    has the same time.
    """
    spans = (model_intervals(saved_models).select(
        F.col("surface_id").alias("_sid"), F.col("model_id"),
        F.col("trained_at").alias("_from"), F.col("next_at").alias("_to")))
    t = F.col(time_col)
    cond = (
        (F.col("surface_id") == F.col("_sid")) & (F.col("_from") <= t)
        & (F.col("_to").isNull() | (t < F.col("_to")))
    )
    return queries.join(spans, cond, "left").drop("_sid", "_from", "_to")


def asof_score_queries(validated_queries: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Scores each query with the model current when it was requested."""
    q = asof_models(validated_queries.select("query_id", "surface_id", "x", "y", "requested_at"),
                    saved_models)
    table = collect_models(valid_models(saved_models), key="model_id")
    scored = batched.score(q.withColumn("_key", F.col("model_id")), table, "_key", ["x", "y"])
    return scored.select("query_id", "surface_id", "model_id", "prediction")


def compare_model_versions(clean: DataFrame, saved_models: DataFrame) -> DataFrame:
    """How much each surface's prediction changed between consecutive versions.

    ``f_next - f_prev`` is itself an RBF network (both unit sets, weights of
    the older one negated, intercepts subtracted), so every version pair is
    scored in one narrow pass with no join of predictions.
    """
    w = Window.partitionBy("surface_id").orderBy("trained_at", "model_id")
    parts = ["model_id", "centers", "sigma", "coefficients", "intercept"]
    versions = valid_models(saved_models).select("surface_id", *parts, F.lag(F.struct(*parts)).over(w).alias("prev")).where(
        "prev IS NOT NULL").select(
        "surface_id", F.col("prev.model_id").alias("prev_model_id"), "model_id",
        F.concat("centers", "prev.centers").alias("centers"), F.concat("sigma", "prev.sigma").alias("sigma"),
        F.concat("coefficients", F.transform("prev.coefficients", lambda c: -c)).alias("coefficients"),
        (F.col("intercept") - F.col("prev.intercept")).alias("intercept"))
    table = collect_models(versions)
    pairs = versions.select("surface_id", "prev_model_id", F.col("model_id").alias("next_model_id"))
    pts = clean.select("surface_id", "x", "y")
    scored = batched.score(pts, table, "surface_id", ["x", "y"]).where(F.col("model_key").isNotNull())
    change = F.col("prediction")
    stats = scored.groupBy(F.col("model_key").alias("next_model_id")).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sqrt(F.avg(change * change)).alias("rms_change"),
        F.max(F.abs(change)).alias("max_change"),
    )
    return pairs.join(stats, "next_model_id").select(
        "surface_id", "prev_model_id", "next_model_id", "n_points", "rms_change", "max_change")
