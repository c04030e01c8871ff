"""The Arrow-batch kernels against brute-force NumPy, and plan shape checks."""

import datetime as dt

import numpy as np

from gaussfit.functions import kernels
from gaussfit.operators import batched


def _points(spark, n=500, seed=1):
    rng = np.random.default_rng(seed)
    X = rng.random((n, 2)) * 10 + np.array([5e5, 4e6])
    rows = [(int(i), int(i % 3), float(x), float(y), float(np.sin(x) + y % 7))
            for i, (x, y) in enumerate(X)]
    return spark.createDataFrame(rows, "id long, g long, x double, y double, z double"), X


def _models():
    rng = np.random.default_rng(2)
    out = {}
    for g in range(2):
        C = rng.random((7, 2)) * 10 + np.array([5e5, 4e6])
        out[g] = [batched.make_model(100 + g, C, rng.random(7) + 0.5, rng.normal(size=7), 0.25 * g)]
    return out


def test_score_matches_brute_force(spark):
    df, X = _points(spark)
    models = _models()
    got = {r.id: (r.model_key, r.prediction) for r in
           batched.score(df, models, "g", ["x", "y"]).collect()}
    for i, (x, y) in enumerate(X):
        g = i % 3
        if g not in models:
            assert got[i] == (None, None)
            continue
        key, C, inv_s2, w, b0 = models[g][0]
        d2 = ((np.array([x, y]) - C) ** 2).sum(1)
        assert got[i][0] == key
        assert abs(got[i][1] - (b0 + w @ np.exp(-d2 * inv_s2))) <= 1e-12 * (1 + np.abs(w).sum())


def test_truncation_bound(spark):
    df, _ = _points(spark)
    models = _models()
    exact = {r.id: r.prediction for r in batched.score(df, models, "g", ["x", "y"]).collect()}
    cut = {r.id: r.prediction for r in batched.score(df, models, "g", ["x", "y"], cutoff=30.0).collect()}
    mass = max(np.abs(m[0][3]).sum() for m in models.values())
    for k, v in exact.items():
        if v is not None:
            assert abs(cut[k] - v) <= np.exp(-30) * mass


def test_nearest_ties_to_lowest_index(spark):
    df = spark.createDataFrame([(0, 0.0, 0.0), (0, 1.0, 0.0)], "g long, x double, y double")
    C = np.array([[-1.0, 0.0], [1.0, 0.0], [-1.0, 0.0]])
    got = [(r.x, r.unit, r.d2) for r in batched.nearest_centre(df, {0: C}, "g", ["x", "y"]).collect()]
    assert sorted(got) == [(0.0, 0, 1.0), (1.0, 1, 0.0)]


def test_gram_matches_brute_force(spark):
    df, X = _points(spark)
    models = _models()
    rows = batched.gram_sums(df, models, "g", ["x", "y"], "z").collect()
    z = np.array([r.z for r in df.orderBy("id").collect()])
    for g, [(key, C, inv_s2, _w, _b)] in models.items():
        sel = np.arange(len(X)) % 3 == g
        A = np.exp(-((X[sel][:, None, :] - C[None]) ** 2).sum(-1) * inv_s2)
        M = np.column_stack([A, z[sel]])
        G = M.T @ M
        mine = {(r.i, r.j): r.value for r in rows if r.model_key == key}
        assert len(mine) == 8 * 9 // 2
        for (i, j), v in mine.items():
            assert abs(v - G[i, j]) <= 1e-9 * (1 + abs(G[i, j]))
        assert {r.n for r in rows if r.model_key == key} == {int(sel.sum())}


def test_chunked_broadcast_gives_same_rows(spark):
    df, _ = _points(spark)
    models = _models()
    one = sorted((r.id, r.prediction) for r in batched.score(df, models, "g", ["x", "y"]).collect())
    split = sorted((r.id, r.prediction) for r in
                   batched.score(df, models, "g", ["x", "y"], limit=1).collect())
    assert one == split


def test_scoring_plan_has_no_exchange(spark):
    df, _ = _points(spark)
    plan = batched.score(df, _models(), "g", ["x", "y"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_tsqr_weights_match_lstsq(spark):
    rng = np.random.default_rng(9)
    cases = {0: (6, 15), 1: (400, 40)}  # (points, units): more units than points, and many points
    rows, models, data = [], {}, {}
    for g, (n, k) in cases.items():
        X = rng.random((n, 2))
        z = rng.normal(size=n)
        C = rng.random((k, 2))
        s = rng.random(k) * 0.4 + 0.1
        models[g] = [batched.make_model(10 + g, C, s)]
        data[g] = (X, z, C, s)
        rows += [(g, float(a), float(b), float(c)) for (a, b), c in zip(X, z)]
    df = spark.createDataFrame(rows, "g long, x double, y double, z double").repartition(5)
    got = batched.least_squares(df, models, "g", ["x", "y"], "z").collect()
    for g, (X, z, C, s) in data.items():
        A = np.exp(-((X[:, None] - C[None]) ** 2).sum(-1) / s ** 2)
        ref = np.linalg.lstsq(A, z, rcond=None)[0]
        w = np.zeros(len(C))
        for r in got:
            if r.model_key == 10 + g:
                w[r.unit_id] = r.weight
        assert np.allclose(w, ref, rtol=1e-6, atol=1e-8 * (1 + np.abs(ref).max()))
        assert abs(np.linalg.norm(w) - np.linalg.norm(ref)) <= 1e-6 * (1 + np.linalg.norm(ref))


def test_sums_solve_is_minimum_norm():
    from gaussfit.functions.kernels import min_norm_solve

    rng = np.random.default_rng(4)
    A = rng.random((5, 12))
    z = rng.normal(size=5)
    assert np.allclose(min_norm_solve(A.T @ A, A.T @ z), np.linalg.lstsq(A, z, rcond=None)[0],
                       atol=1e-8)


def test_truncated_grid_skips_far_units_within_bound():
    from gaussfit.functions.kernels import sq_dists, truncated_sums

    rng = np.random.default_rng(12)
    X = rng.random((3000, 2)) * 100
    C = rng.random((400, 2)) * 100
    s = rng.random(400) * 2 + 0.2
    w = rng.normal(size=400)
    exact = np.exp(-sq_dists(X, C) / s ** 2) @ w
    got = truncated_sums(X, C, 1 / s ** 2, w, 30.0)
    assert np.abs(got - exact).max() <= np.exp(-30) * np.abs(w).sum()


def test_release_drops_every_held_broadcast(spark):
    df = spark.createDataFrame([(0, [0.0, 0.0]), (0, [3.0, 4.0])], "key long, features array<double>")
    held: list = []
    near = batched.nearest_centre(df, {0: np.array([[0.0, 0.0]])}, "key", ["features"], held=held)
    assert sorted(r.d2 for r in near.collect()) == [0.0, 25.0]
    assert len(held) == 1
    batched.release(held)
    assert held == []
    # the driver keeps its copy: the same plan still runs after release
    assert sorted(r.d2 for r in near.collect()) == [0.0, 25.0]
