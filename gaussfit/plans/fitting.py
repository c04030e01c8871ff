"""Jobs that train RBF networks: per surface, for tuning and for evaluation.

All of them go through :func:`gaussfit.operators.fitting.fit_groups`, which
trains every (group, width factor) pair of a job in the same passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaussfit.operators import batched, requests
from gaussfit.operators.fitting import (
    FitResult, GroupSpec, check_settings, fit_groups, fixed_lattice_centres, residual_rmse, spread,
)
from gaussfit.operators.profiling import bounding_boxes
from gaussfit.plans.curation import CLEAN_SAMPLE_POINTS_SQL, clean_points
from gaussfit.sources.model_store import save_model_table
from gaussfit.sources.tables import Tables
from gaussfit.workspace import run_dir

from contextlib import contextmanager


@contextmanager
def cached(df: DataFrame):
    """``df`` persisted for the actions of one job, released afterwards."""
    df = df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def small_result(df: DataFrame) -> DataFrame:
    """A small job result computed now (via Arrow) so its inputs can be released."""
    return df.sparkSession.createDataFrame(df.toArrow())


# The standard resampling settings: 200 units, width factor 3, seed 1995.
PROGRAM_UNITS = 200
PROGRAM_WIDTH = 3.0
PROGRAM_SEED = 1995


def surface_rows(clean: DataFrame) -> DataFrame:
    """Training rows ``key, features, label`` keyed by surface."""
    return clean.select(F.col("surface_id").alias("key"), F.array("x", "y").alias("features"),
                        F.col("z").alias("label"))


def units_2d(result: FitResult, spark: SparkSession, key_name: str = "surface_id") -> DataFrame:
    """Unit table with ``center_x, center_y`` of a two-feature fit."""
    return result.units_frame(spark).select(
        F.col("group").alias(key_name), "width_factor", "model_key", "unit_id",
        F.col("center")[0].alias("center_x"), F.col("center")[1].alias("center_y"),
        "member_count", "sigma", "weight")


def fit_table(points: DataFrame, k: int = 1, alpha: float = 1.0, seed: int = 0,
              centers=None, features=("x", "y"), label: str = "z") -> tuple[FitResult, DataFrame]:
    """Fits one network to a whole table of points; returns the fit and its rows."""
    check_settings(k, alpha)
    rows = points.select(F.lit(0).cast("bigint").alias("key"),
                         F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
                         F.col(label).cast("double").alias("label"))
    if rows.limit(1).count() == 0:
        raise ValueError("cannot fit an RBF network to an empty table")
    result = fit_groups(rows, {0: GroupSpec(int(k), int(seed), (float(alpha),), centers)})
    return result, rows


def rbf_fit_surface(spark: SparkSession, folder: str, surface_id: int, k: int = 1,
                    alpha: float = 1.0, seed: int = 0) -> DataFrame:
    """One surface's network: ``unit_id, center_x, center_y, member_count, sigma, weight``."""
    clean = clean_points(spark, folder).where(F.col("surface_id") == F.lit(surface_id))
    result, _ = fit_table(clean, k, alpha, seed)
    return units_2d(result, spark).select("unit_id", "center_x", "center_y", "member_count",
                                          "sigma", "weight")


def busiest_surface(clean: DataFrame) -> int:
    """The surface with the most curated points (ties to the smallest id)."""
    row = (clean.groupBy("surface_id").count()
           .orderBy(F.desc("count"), F.asc("surface_id")).first())
    if row is None:
        raise ValueError("no curated points")
    return int(row["surface_id"])


def rbf_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest surface fitted at the standard resampling settings."""
    with cached(clean_points(spark, folder)) as clean:
        sid = busiest_surface(clean)
        result, _ = fit_table(clean.where(F.col("surface_id") == F.lit(sid)),
                              PROGRAM_UNITS, PROGRAM_WIDTH, PROGRAM_SEED)
    return units_2d(result, spark).select("unit_id", "center_x", "center_y", "member_count",
                                          "sigma", "weight")


def validate_fit_requests(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return requests.validate_fit_requests(t.fit_requests, t.surfaces, clean_points(spark, folder)) \
        .drop("requested_at", "requested_by")


def requester_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    v = requests.validate_fit_requests(t.fit_requests, t.surfaces, clean_points(spark, folder))
    return requests.requester_activity(v)


# Requests after defaults (1 unit, width factor 1, seed 0) with the first
# failed rule, in the order the validation checks them.
_VALIDATED_REQUESTS_SQL = "WITH clean AS (" + CLEAN_SAMPLE_POINTS_SQL + """),
r AS (SELECT request_id, surface_id, coalesce(num_units, 1) AS num_units,
             coalesce(width_factor, 1.0) AS width_factor, coalesce(seed, 0) AS seed,
             requested_at, requested_by
      FROM fit_requests),
checked AS (
  SELECT r.*,
         CASE WHEN num_units < 1 THEN 'num_units below 1'
              WHEN NOT isfinite(width_factor) OR width_factor <= 0
                THEN 'width_factor not finite and positive'
              WHEN NOT EXISTS (SELECT 1 FROM surfaces s WHERE s.surface_id = r.surface_id)
                THEN 'unknown surface'
              WHEN NOT EXISTS (SELECT 1 FROM clean c WHERE c.surface_id = r.surface_id)
                THEN 'surface has no clean points'
         END AS reason
  FROM r)
"""

VALIDATE_FIT_REQUESTS_SQL = _VALIDATED_REQUESTS_SQL + """
SELECT request_id, surface_id, num_units, width_factor, seed, reason IS NULL AS valid, reason
FROM checked
"""

REQUESTER_ACTIVITY_SQL = _VALIDATED_REQUESTS_SQL + """
SELECT lower(regexp_replace(requested_by, '^\\s+|\\s+$', '', 'g')) AS requester,
       count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS valid_requests,
       count(DISTINCT surface_id) AS surfaces,
       min(requested_at) AS first_request, max(requested_at) AS last_request
FROM checked GROUP BY 1
"""


def _request_specs(chosen: DataFrame) -> tuple[dict, dict]:
    specs, request_of = {}, {}
    for r in chosen.collect():
        sid = int(r["surface_id"])
        specs[sid] = GroupSpec(int(r["num_units"]), int(r["seed"]), (float(r["width_factor"]),))
        request_of[sid] = int(r["request_id"])
    return specs, request_of


def fit_surfaces_by_request(spark: SparkSession, clean: DataFrame, chosen_requests: DataFrame,
                            model_dir: str | None = None) -> DataFrame:
    """Fits every surface of ``chosen_requests`` on ``clean`` in shared passes.

    With ``model_dir`` each surface's model is saved there (one write job for
    all of them, partitioned by ``surface_id``).
    """
    specs, request_of = _request_specs(chosen_requests)
    rows = surface_rows(clean.join(chosen_requests.select("surface_id"), "surface_id", "left_semi"))
    result = fit_groups(rows, specs)
    req = spark.createDataFrame([(s, r) for s, r in request_of.items()],
                                "surface_id long, request_id long")
    units = units_2d(result, spark).join(req, "surface_id")
    if model_dir is not None:
        save_fitted_models(result, request_of, specs, model_dir, spark)
    return units.select("surface_id", "unit_id", "request_id", "center_x", "center_y",
                        "member_count", "sigma", "weight")


def save_fitted_models(result: FitResult, request_of: dict, specs: dict, base: str,
                       spark: SparkSession) -> None:
    rows = []
    for m in result.models:
        rows.append((m.group, f"rbf_{m.group}_{request_of.get(m.group, 0)}", float(m.alpha),
                     int(specs[m.group].seed), int(specs[m.group].k), float(m.intercept),
                     m.centers.tolist(), m.sigma.tolist(), m.weights.tolist()))
    df = spark.createDataFrame(rows, (
        "surface_id long, uid string, width_factor double, seed long, num_units int, "
        "intercept double, centers array<array<double>>, sigma array<double>, "
        "coefficients array<double>"))
    save_model_table(df, base, "surface_id")


def fit_per_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Every surface fitted with its newest valid request; models are saved.

    The curated points feed several actions (request validation, group
    sizes, the fit passes), so they are computed once and cached for the
    job; the returned units are built from the fitted parameters.
    """
    t = Tables(spark, folder)
    clean = clean_points(spark, folder).persist()
    try:
        chosen = requests.newest_valid_requests(
            requests.validate_fit_requests(t.fit_requests, t.surfaces, clean))
        out = fit_surfaces_by_request(spark, clean, chosen, run_dir(spark, "models"))
        out = spark.createDataFrame(out.collect(), out.schema)
    finally:
        clean.unpersist()
    return out


def kmeans_centers(spark: SparkSession, folder: str) -> DataFrame:
    """k-means centres per surface with its newest valid request's k and seed."""
    from gaussfit.operators.kmeans import kmeans_groups

    from gaussfit.operators.fitting import cluster_by_group

    t = Tables(spark, folder)
    clean = clean_points(spark, folder)
    chosen = requests.newest_valid_requests(
        requests.validate_fit_requests(t.fit_requests, t.surfaces, clean))
    specs, request_of = _request_specs(chosen)
    rows = surface_rows(clean.join(chosen.select("surface_id"), "surface_id", "left_semi"))
    rows = cluster_by_group(rows, "key", "features").persist()
    try:
        centres = kmeans_groups(rows, {g: (s.k, s.seed) for g, s in specs.items()}, "key", "features")
    finally:
        rows.unpersist()
    out = [(g, request_of[g], j, float(c[0]), float(c[1]))
           for g, C in centres.items() for j, c in enumerate(C)]
    return spark.createDataFrame(out, "surface_id long, request_id long, unit_id int, "
                                      "center_x double, center_y double")


START_QUALITY_RUNS = 5


def kmeans_centers_cost(spark: SparkSession, folder: str,
                        runs: int = START_QUALITY_RUNS) -> DataFrame:
    """Each surface's k-means cost at its requested seed beside the best of several seeds.

    The surface's newest valid request fixes k and the seed; the requested
    seed and the ``runs - 1`` seeds after it cluster the curated points
    independently.  Every run of every surface is one group of the shared
    k-means passes (key ``surface * runs + run``), so the rows are read
    ``runs`` times per pass but no surface is clustered on its own.  A
    ``cost_ratio`` near 1 says the requested start clustered as well as the
    best run; a large one flags a surface whose fit may be improved by
    another seed.
    """
    from gaussfit.operators.fitting import cluster_by_group
    from gaussfit.operators.kmeans import kmeans_groups

    if runs < 1:
        raise ValueError(f"runs must be at least 1, got {runs}")
    t = Tables(spark, folder)
    with cached(clean_points(spark, folder)) as clean:
        chosen = requests.newest_valid_requests(
            requests.validate_fit_requests(t.fit_requests, t.surfaces, clean))
        specs, request_of = _request_specs(chosen)
        base = surface_rows(clean.join(chosen.select("surface_id"), "surface_id", "left_semi"))
        per_run = (base.select("key", "features", F.explode(F.sequence(F.lit(0), F.lit(runs - 1)))
                               .alias("run"))
                   .select((F.col("key") * runs + F.col("run")).alias("key"), "features"))
        rows = cluster_by_group(per_run, "key", "features").persist()
        held: list = []
        try:
            params = {g * runs + r: (s.k, s.seed + r) for g, s in specs.items() for r in range(runs)}
            centres = kmeans_groups(rows, params, "key", "features")
            costs = (batched.nearest_centre(rows, centres, "key", ["features"], held=held)
                     .groupBy("key").agg(F.sum("d2").alias("cost"), F.count(F.lit(1)).alias("n"))
                     .collect())
        finally:
            rows.unpersist()
            batched.release(held)
    by_surface: dict = {}
    for r in costs:
        g, run = divmod(int(r["key"]), runs)
        by_surface.setdefault(g, {})[run] = (float(r["cost"]), int(r["n"]))
    out = []
    for g, found in sorted(by_surface.items()):
        spec = specs[g]
        cost, n = found[0]
        best_run = min(found, key=lambda run: (found[run][0], run))
        best = found[best_run][0]
        ratio = cost / best if best > 0 else 1.0
        out.append((g, request_of[g], spec.k, spec.seed, len(centres[g * runs]), n, cost,
                    best, spec.seed + best_run, ratio))
    return spark.createDataFrame(
        out, "surface_id long, request_id long, num_units int, seed long, units int, "
             "n_points long, cost double, best_cost double, best_seed long, cost_ratio double")


def fixed_center_fit(spark: SparkSession, folder: str, alpha: float = PROGRAM_WIDTH) -> DataFrame:
    """Every surface fitted with nine lattice centres over its bounding box."""
    with cached(clean_points(spark, folder)) as clean:
        specs = {}
        for b in bounding_boxes(clean).collect():
            C = fixed_lattice_centres(b["x_min"], b["x_max"], b["y_min"], b["y_max"])
            specs[int(b["surface_id"])] = GroupSpec(9, 0, (alpha,), C)
        result = fit_groups(surface_rows(clean), specs)
    return units_2d(result, spark).select("surface_id", "unit_id", "center_x", "center_y",
                                          "member_count", "sigma", "weight")


def holdout_evaluation(spark: SparkSession, folder: str, k: int = PROGRAM_UNITS,
                       alpha: float = PROGRAM_WIDTH, seed: int = PROGRAM_SEED) -> DataFrame:
    """Train on points with ``point_id % 5 != 0``, test on the rest, per surface."""
    with cached(clean_points(spark, folder)) as clean:
        return small_result(_holdout(spark, clean, k, alpha, seed))


def _holdout(spark: SparkSession, clean: DataFrame, k: int, alpha: float, seed: int) -> DataFrame:
    test = F.pmod(F.col("point_id"), F.lit(5)) == 0
    counts = (clean.groupBy("surface_id")
              .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(test, 1)).alias("n_test"))
              .where((F.col("n") >= 10) & (F.col("n_test") > 0) & (F.col("n_test") < F.col("n")))
              .collect())
    specs = {int(r["surface_id"]): GroupSpec(k, seed, (alpha,)) for r in counts}
    eligible = spark.createDataFrame([(s,) for s in specs], "surface_id long")
    pts = clean.join(eligible, "surface_id", "left_semi").withColumn("is_test", test)
    rows = surface_rows(pts.where(~F.col("is_test")))
    result = fit_groups(rows, specs)
    scored = batched.score(
        pts.select(F.col("surface_id").alias("key"), F.array("x", "y").alias("features"),
                   F.col("z").alias("label"), "is_test"),
        result.by_group(), "key", ["features"])
    err = F.col("label") - F.col("prediction")
    return (
        scored.groupBy(F.col("key").alias("surface_id"))
        .agg(F.count(F.when(~F.col("is_test"), 1)).alias("n_train"),
             F.count(F.when(F.col("is_test"), 1)).alias("n_test"),
             F.sqrt(F.avg(F.when(~F.col("is_test"), err * err))).alias("train_rmse"),
             F.sqrt(F.avg(F.when(F.col("is_test"), err * err))).alias("test_rmse"))
    )


def cross_validate(spark: SparkSession, clean: DataFrame, grid_k: list[int], grid_alpha: list[float],
                   seed: int = PROGRAM_SEED, folds: int = 3, min_points: int = 30) -> DataFrame:
    """Three-fold (by ``point_id % folds``) CV RMSE per surface and setting.

    Each (surface, held-out fold, k) is one k-means group trained on the
    other folds; every width factor reuses that group's centres.  Returns
    ``surface_id, num_units, width_factor, cv_rmse``.
    """
    eligible = [int(r["surface_id"]) for r in
                clean.groupBy("surface_id").count().where(F.col("count") >= min_points).collect()]
    specs = {}
    for s in eligible:
        for f in range(folds):
            for ki, k in enumerate(grid_k):
                specs[(s * folds + f) * len(grid_k) + ki] = GroupSpec(k, seed, tuple(grid_alpha))
    ids = spark.createDataFrame([(s,) for s in eligible], "surface_id long")
    pts = (clean.join(ids, "surface_id", "left_semi")
           .withColumn("fold", F.pmod(F.col("point_id"), F.lit(folds)).cast("int"))
           .withColumn("ki", F.explode(F.sequence(F.lit(0), F.lit(len(grid_k) - 1)))))
    def group(fold):
        return (F.col("surface_id") * folds + fold) * len(grid_k) + F.col("ki")

    train = (pts.withColumn("held", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
             .where(F.col("held") != F.col("fold"))
             .select(group(F.col("held")).alias("key"), F.array("x", "y").alias("features"),
                     F.col("z").alias("label")))
    result = fit_groups(train, specs)
    alpha_of = {m.model_key: m.alpha for m in result.models}
    test = pts.select(group(F.col("fold")).alias("key"), F.array("x", "y").alias("features"),
                      F.col("z").alias("label"), "surface_id", "ki")
    scored = batched.score(test, result.by_group(), "key", ["features"]).where(
        F.col("model_key").isNotNull())
    amap = spark.createDataFrame(list(alpha_of.items()), "model_key long, width_factor double")
    kmap = spark.createDataFrame([(i, k) for i, k in enumerate(grid_k)], "ki int, num_units int")
    err = F.col("label") - F.col("prediction")
    return (
        scored.join(amap, "model_key").join(kmap, "ki")
        .groupBy("surface_id", "num_units", "width_factor")
        .agg(F.sqrt(F.avg(err * err)).alias("cv_rmse"))
    )


def _mark_best(df: DataFrame, setting: str) -> DataFrame:
    from pyspark.sql import Window

    w = Window.partitionBy("surface_id").orderBy(F.asc("cv_rmse"), F.asc(setting))
    return df.withColumn("chosen", F.row_number().over(w) == 1)


def tune_width_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Width factor per surface by three-fold cross-validation (k = 200)."""
    with cached(clean_points(spark, folder)) as clean:
        cv = small_result(cross_validate(spark, clean, [PROGRAM_UNITS], [0.5, 1.0, 2.0, 3.0, 5.0]))
    return _mark_best(cv, "width_factor").select("surface_id", "width_factor", "cv_rmse", "chosen")


def tune_num_units(spark: SparkSession, folder: str) -> DataFrame:
    """Unit count per surface by three-fold cross-validation (width factor 3)."""
    with cached(clean_points(spark, folder)) as clean:
        cv = small_result(cross_validate(spark, clean, [9, 16, 50, 100, 200], [PROGRAM_WIDTH]))
    return _mark_best(cv, "num_units").select("surface_id", "num_units", "cv_rmse", "chosen")


def embeddings_rbf_fit(spark: SparkSession, folder: str, k: int = 10, alpha: float = PROGRAM_WIDTH,
                       seed: int = PROGRAM_SEED) -> DataFrame:
    """An RBF network on 64-dimensional embeddings with their numeric label."""
    emb = Tables(spark, folder).embeddings
    vec = F.transform("embedding", lambda v: v.cast("double"))
    rows = emb.select(F.lit(0).cast("bigint").alias("key"), vec.alias("features"),
                      F.col("label").cast("double").alias("label"))
    check = rows.select(F.size("features").alias("d"),
                        F.col("features").isNull().alias("null_vec"),
                        F.exists("features", lambda v: v.isNull()).alias("null_elem"),
                        F.col("label").isNull().alias("null_label"))
    lengths = check.groupBy("d").count().orderBy(F.desc("count"), F.asc("d")).collect()
    bad = check.where("null_vec OR null_elem OR null_label").limit(1).count()
    if not lengths:
        raise ValueError("no embeddings to fit")
    if bad or len(lengths) > 1:
        raise ValueError("embeddings with nulls or of unequal length cannot be fitted")
    check_settings(k, alpha)
    result = fit_groups(rows, {0: GroupSpec(k, seed, (alpha,))})
    return result.units_frame(spark).select("unit_id", "center", "member_count", "sigma", "weight")


def fit_report(points: DataFrame, k: int, alpha: float, seed: int = 0, centers=None,
               features=("x", "y"), label: str = "z") -> DataFrame:
    """One fitted network over a whole table, with its training RMSE per unit row.

    ``unit_id, center_x, center_y, member_count, sigma, weight, rmse``.
    """
    spark = points.sparkSession
    result, rows = fit_table(points, k, alpha, seed, centers, features, label)
    rmse = residual_rmse(rows, result)
    m = result.models[0]
    return units_2d(result, spark).withColumn("rmse", F.lit(rmse[m.model_key])).select(
        "unit_id", "center_x", "center_y", "member_count", "sigma", "weight", "rmse")


def kmeans_report(points: DataFrame, k: int, seed: int, features=("x", "y")) -> DataFrame:
    """k-means of a whole table: units numbered by ascending first coordinate."""
    from pyspark.sql import Window

    from gaussfit.operators.kmeans import kmeans_groups

    spark = points.sparkSession
    rows = spread(points.select(F.lit(0).cast("bigint").alias("key"),
                                F.array(*[F.col(c).cast("double") for c in features]).alias("features")
                                )).persist()
    try:
        C = kmeans_groups(rows, {0: (k, seed)}, "key", "features")[0]
        counts = {int(r["unit"]): int(r["count"]) for r in
                  batched.nearest_centre(rows, {0: C}, "key", ["features"])
                  .groupBy("unit").count().collect()}
    finally:
        rows.unpersist()
    units = spark.createDataFrame(
        [(float(c[0]), float(c[1]), counts.get(j, 0)) for j, c in enumerate(C)],
        "center_x double, center_y double, member_count long")
    w = Window.orderBy("center_x", "center_y")
    return units.select((F.row_number().over(w) - 1).cast("int").alias("unit_id"), "center_x",
                        "center_y", "member_count")


def fit_score_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest surface fitted as an ML chain; its queries scored before and after reload."""
    from gaussfit.plans import resample
    from gaussfit.plans.scoring import validated_queries

    clean = clean_points(spark, folder)
    sid = busiest_surface(clean)
    train = clean.where(F.col("surface_id") == sid)
    queries = validated_queries(spark, folder).where(F.col("surface_id") == sid)
    return resample.fit_score_chain(spark, train, queries, run_dir(spark, "chain"),
                                    PROGRAM_UNITS, PROGRAM_WIDTH, PROGRAM_SEED)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Curated points as ``point_id, features [x, y], label z``."""
    from gaussfit.operators.features import assemble_features as assemble

    return assemble(clean_points(spark, folder))
