"""Golden values and properties of the RBF fit (formulas: sigma^2 denominator,
RMS widths, least squares through the origin)."""

import numpy as np
import pytest

from gaussfit import RBFRegression, RBFRegressionModel

TWO_SQUARES = [(0., 0., 1.), (2., 0., 3.), (0., 2., 2.), (2., 2., 4.),
               (8., 0., -1.), (12., 0., -3.), (8., 4., 0.), (12., 4., -2.)]
GOLDEN = {
    1.0: dict(sigma=[1.414213562, 2.828427125], w=[6.797214072, -4.076314386],
              f=[6.797069944, -4.076314386, -0.314091281, 0.0], rmse=1.118307366),
    3.0: dict(sigma=[4.242640687, 8.485281374], w=[3.413712117, -1.666233581],
              f=[2.880226490, -1.630360039, -0.160395694, 0.0], rmse=1.153450684),
}
PROBES = [(1., 1.), (10., 2.), (5.5, 1.5), (1000., 1000.)]


def _assembled(spark, rows, partitions=1):
    from pyspark.ml.feature import VectorAssembler

    df = spark.createDataFrame(rows, "x double, y double, z double").repartition(partitions)
    return VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df)


@pytest.mark.parametrize("alpha", [1.0, 3.0])
def test_two_squares_golden(spark, alpha):
    df = _assembled(spark, TWO_SQUARES)
    model = RBFRegression(numUnits=2, widthFactor=alpha, labelCol="z",
                          centers=[[1., 1.], [10., 2.]]).fit(df)
    g = GOLDEN[alpha]
    assert np.allclose(model.getSigma(), g["sigma"], atol=1e-8)
    assert np.allclose(model.getCoefficients(), g["w"], atol=1e-8)
    probes = _assembled(spark, [(x, y, 0.0) for x, y in PROBES])
    pred = [r.prediction for r in model.transform(probes).orderBy("x").collect()]
    # ordered by x: (1, 1), (5.5, 1.5), (10, 2), (1000, 1000)
    assert np.allclose(pred, [g["f"][0], g["f"][2], g["f"][1], g["f"][3]], atol=1e-8)
    train = [r.prediction for r in model.transform(df).collect()]
    z = [r.z for r in df.collect()]
    rmse = float(np.sqrt(np.mean((np.array(z) - np.array(train)) ** 2)))
    assert abs(rmse - g["rmse"]) < 1e-8


def test_kmeans_finds_the_two_squares(spark):
    model = RBFRegression(numUnits=2, widthFactor=3.0, labelCol="z", seed=1995).fit(
        _assembled(spark, TWO_SQUARES))
    centres = sorted(map(tuple, model.getCenters()))
    assert np.allclose(centres, [(1., 1.), (10., 2.)])


def test_single_unit_is_the_mean(spark):
    model = RBFRegression(numUnits=1, labelCol="z").fit(_assembled(spark, TWO_SQUARES))
    assert np.allclose(model.getCenters()[0], [5.5, 1.5])


def test_lone_point_gets_smallest_positive_width(spark):
    rows = TWO_SQUARES + [(100., 100., 5.)]
    model = RBFRegression(numUnits=3, widthFactor=1.0, labelCol="z",
                          centers=[[1., 1.], [10., 2.], [100., 100.]]).fit(_assembled(spark, rows))
    assert np.allclose(model.getSigma(), [np.sqrt(2), np.sqrt(8), np.sqrt(2)])
    assert np.all(np.isfinite(model.getCoefficients()))


def test_fewer_distinct_points_than_units(spark):
    rows = [(0., 0., 1.), (5., 5., 2.), (9., 1., 3.)] * 4
    model = RBFRegression(numUnits=5, widthFactor=2.0, labelCol="z").fit(_assembled(spark, rows))
    assert len(model.getSigma()) == 3
    # every unit sits on its points: zero RMS width, replaced by alpha
    assert np.allclose(model.getSigma(), [2.0, 2.0, 2.0])


def test_fit_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), float(np.sin(a) + b)) for a, b in rng.random((300, 2)) * 4]
    fits = []
    for parts in (1, 4):
        m = RBFRegression(numUnits=6, widthFactor=2.0, labelCol="z", seed=11).fit(
            _assembled(spark, rows, parts))
        fits.append((np.array(m.getCenters()), np.array(m.getCoefficients())))
    order = [np.lexsort(c.T[::-1]) for c, _ in fits]
    assert np.allclose(fits[0][0][order[0]], fits[1][0][order[1]], atol=1e-9)
    assert np.allclose(fits[0][1][order[0]], fits[1][1][order[1]], atol=1e-6)


def test_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(5)
    X = rng.random((400, 2))
    z = np.sin(3 * X[:, 0]) * np.cos(3 * X[:, 1])
    rows = [(float(a), float(b), float(c)) for (a, b), c in zip(X, z)]
    C = np.array([[.2, .2], [.2, .8], [.8, .2], [.8, .8], [.5, .5]])
    m = RBFRegression(numUnits=5, widthFactor=2.0, labelCol="z", centers=C.tolist()).fit(
        _assembled(spark, rows, 3))
    D = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
    a = D.argmin(1)
    rms = np.sqrt(np.array([D[a == j, j].mean() for j in range(5)]))
    sigma = 2.0 * rms
    A = np.exp(-D / sigma ** 2)
    w = np.linalg.lstsq(A, z, rcond=None)[0]
    assert np.allclose(m.getSigma(), sigma, rtol=1e-10)
    assert np.allclose(m.getCoefficients(), w, rtol=1e-6, atol=1e-8)
    resid = z - A @ np.array(m.getCoefficients())
    assert np.all(np.abs(A.T @ resid) <= 1e-8 * np.linalg.norm(z) * np.linalg.norm(A, axis=0))


@pytest.mark.parametrize("bad", [dict(numUnits=0), dict(widthFactor=0.0), dict(widthFactor=-1.0)])
def test_invalid_settings_raise(spark, bad):
    with pytest.raises(ValueError):
        RBFRegression(labelCol="z", **bad).fit(_assembled(spark, TWO_SQUARES))


def test_empty_and_dirty_input_raise(spark):
    with pytest.raises(ValueError):
        RBFRegression(labelCol="z").fit(_assembled(spark, TWO_SQUARES).limit(0))
    dirty = spark.createDataFrame([([1.0, float("nan")], 1.0), ([0.0, 0.0], 2.0)],
                                  "features array<double>, label double")
    with pytest.raises(ValueError):
        RBFRegression().fit(dirty)


def test_extra_columns_do_not_clash(spark):
    from pyspark.sql import functions as F

    df = _assembled(spark, TWO_SQUARES).withColumn("prediction", F.lit(1.0)).withColumn(
        "sigma", F.lit(1.0)).withColumn("id", F.lit(1))
    m = RBFRegression(numUnits=2, labelCol="z", widthFactor=3.0, centers=[[1., 1.], [10., 2.]]).fit(df)
    assert np.allclose(m.getCoefficients(), GOLDEN[3.0]["w"], atol=1e-8)


def test_wrong_dimension_is_a_clear_error(spark):
    m = RBFRegressionModel([[0., 0.]], [1.0], [1.0])
    df = spark.createDataFrame([([1., 2., 3.],)], "features array<double>")
    with pytest.raises(ValueError, match="features"):
        m.transform(df).collect()


def test_model_and_pipeline_round_trip(spark, scratch):
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import VectorAssembler

    df = spark.createDataFrame(TWO_SQUARES, "x double, y double, z double")
    est = RBFRegression(numUnits=2, widthFactor=3.0, seed=4, labelCol="z")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["x", "y"], outputCol="features"), est])
    pipe.write().overwrite().save(f"{scratch}/unfitted")
    fitted = Pipeline.load(f"{scratch}/unfitted").fit(df)
    fitted.write().overwrite().save(f"{scratch}/fitted")
    again = PipelineModel.load(f"{scratch}/fitted")
    a = [r.prediction for r in fitted.transform(df).collect()]
    b = [r.prediction for r in again.transform(df).collect()]
    assert a == b
    m = again.stages[-1]
    assert m.getWidthFactor() == 3.0 and m.getOrDefault(m.seed) == 4
    fitted.stages[0].write().overwrite().save(f"{scratch}/assembler")
    with pytest.raises(ValueError):
        RBFRegressionModel.load(f"{scratch}/assembler")


def test_copy_with_param_map(spark):
    est = RBFRegression(numUnits=2, labelCol="z")
    m = est.fit(_assembled(spark, TWO_SQUARES), {est.widthFactor: 3.0, est.seed: 9})
    assert m.getWidthFactor() == 3.0
    assert est.copy().getNumUnits() == 2


def test_seed_is_honoured(spark):
    rng = np.random.default_rng(8)
    rows = [(float(a), float(b), float(a + b)) for a, b in rng.random((400, 2))]
    df = _assembled(spark, rows, 2)
    fits = {s: RBFRegression(numUnits=12, labelCol="z", seed=s).fit(df).getCenters() for s in (1, 2)}
    again = RBFRegression(numUnits=12, labelCol="z", seed=1).fit(df).getCenters()
    assert sorted(map(tuple, fits[1])) == sorted(map(tuple, again))
    assert sorted(map(tuple, fits[1])) != sorted(map(tuple, fits[2]))


def test_model_copy_keeps_uid_params_and_units(spark):
    m = RBFRegression(numUnits=2, widthFactor=3.0, labelCol="z",
                      centers=[[1., 1.], [10., 2.]]).fit(_assembled(spark, TWO_SQUARES))
    c = m.copy({m.predictionCol: "f"})
    assert c.uid == m.uid and c.getPredictionCol() == "f" and m.getPredictionCol() == "prediction"
    assert c.getCoefficients() == m.getCoefficients() and c.getWidthFactor() == 3.0


def test_start_quality_run_zero_is_the_requested_clustering(spark, data_dir):
    import os

    import duckdb

    from gaussfit.plans import curation, fitting

    folder = os.path.join(data_dir, "odd")
    report = {r.surface_id: r for r in fitting.kmeans_centers_cost(spark, folder, runs=3).collect()}
    centres: dict = {}
    for r in fitting.kmeans_centers(spark, folder).collect():
        centres.setdefault(r.surface_id, []).append((r.unit_id, r.center_x, r.center_y))
    assert set(report) == set(centres)
    con = duckdb.connect()
    for t in ("surfaces", "sample_points"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    pts: dict = {}
    for sid, x, y in con.execute(f"SELECT surface_id, x, y FROM ({curation.CLEAN_SAMPLE_POINTS_SQL})").fetchall():
        pts.setdefault(sid, []).append((x, y))
    for sid, r in report.items():
        X = np.array(pts[sid])
        C = np.array([c[1:] for c in sorted(centres[sid])])
        cost = ((X[:, None] - C[None]) ** 2).sum(-1).min(1).sum()
        assert r.n_points == len(X) and r.units == len(C) <= r.num_units
        assert r.cost == pytest.approx(cost, rel=1e-6, abs=1e-12)
        assert r.best_cost <= r.cost and r.cost_ratio >= 1.0
        assert r.seed <= r.best_seed < r.seed + 3
