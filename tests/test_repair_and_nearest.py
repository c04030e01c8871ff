"""Exact quantiles, nearest points and volumes against plain NumPy; all points are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaussfit.functions.volumes import volumes
from gaussfit.operators import quantiles
from gaussfit.operators.repair import repair_points
from gaussfit.operators.volumes import cut_fill_volumes


@pytest.mark.parametrize("error", [0.0005, 0.2, 1.0])
def test_quantiles_equal_numpy(spark, monkeypatch, error):
    monkeypatch.setattr(quantiles, "ERROR", error)
    rng = np.random.default_rng(3)
    groups = {1: rng.normal(size=5000), 2: [4.0], 3: [1.0, 9.0], 4: np.repeat([1.0, 2.0, 3.0], 700), 5: rng.integers(0, 4, 333), 6: [5.0] * 50}
    rows = spark.createDataFrame([(g, float(v)) for g, own in groups.items() for v in own], "g long, v double")
    got = {r.g: (r.n, r.quantiles) for r in quantiles.exact_quantiles(rows, "g", "v", (0.25, 0.75, 1.0)).collect()}
    assert got == {g: (len(own), pytest.approx(np.quantile(own, [0.25, 0.75, 1.0]).tolist(), abs=1e-12)) for g, own in groups.items()}


def test_a_sketch_that_misses_is_looked_at_again(spark, monkeypatch):
    rows = spark.createDataFrame([(1, float(v)) for v in range(1000)], "g long, v double")
    true = F.percentile_approx
    monkeypatch.setattr(quantiles.F, "percentile_approx", lambda v, share, n: true(v, min(share + 0.05, 1.0), n))
    assert quantiles.exact_quantiles(rows, "g", "v", (0.25,)).first().quantiles == [249.75]


def test_exchanged_coordinates_and_gross_heights(spark):
    surfaces = spark.createDataFrame([(1, 0.0, 10.0, 100.0, 120.0), (2, None, 1.0, 0.0, 1.0)],
                                     "surface_id long, x_min double, x_max double, y_min double, y_max double")
    rows = [(i, 1, 5.0, 110.0, float(i)) for i in range(9)] + [
        (20, 1, 110.0, 5.0, 4.0), (21, 1, 25.0, 85.0, 4.0), (22, 1, -10.0, 140.0, 4.0), (23, 1, 5.0, 110.0, 5000.0),
        (30, 2, 9.0, 0.5, 1.0), (31, 2, 9.0, 0.5, 1.0), (32, 2, 9.0, 0.5, 1.0), (33, 2, 0.0, 0.0, 1e6)]
    got = {r.point_id: r for r in repair_points(spark.createDataFrame(
        rows, "point_id long, surface_id long, x double, y double, z double"), surfaces).collect()}
    assert {i for i, r in got.items() if r.swapped} == {20} and (got[20].x, got[20].y) == (5.0, 110.0)
    assert {i for i, r in got.items() if r.gross} == {23}  # equal quartiles set no fence
    assert len(got) == len(rows)


def _fine_grid(box, centres, widths, weights, constant, n=3000):
    x, y = (low + (np.arange(n) + 0.5) / n * (high - low) for low, high in (box[:2], box[2:]))
    d = (np.exp(-((x[:, None] - centres[:, 0]) / widths) ** 2) * weights) @ np.exp(-((y[:, None] - centres[:, 1]) / widths) ** 2).T + constant
    cell = (box[1] - box[0]) * (box[3] - box[2]) / n**2
    return np.maximum(d, 0).sum() * cell, np.maximum(-d, 0).sum() * cell


@pytest.mark.parametrize("seed", range(4))
def test_volumes_are_within_a_thousandth(seed):
    rng = np.random.default_rng(seed)
    k, box = 30, (0.0, 4.0, -1.0, 2.0)
    units = rng.uniform(-1, 5, (k, 2)), rng.uniform(0.05, 1.5, k), rng.normal(0, 3, k), rng.normal()
    got, want = volumes(box, *units), _fine_grid(box, *units)
    assert np.allclose(got, want, rtol=0, atol=1e-3 * sum(want))


def test_volumes_between_models(spark):
    day = "2024-01-0"
    models = [(1, 5, f"{day}1", 0.0, [[0.5, 0.5]], [0.3], [1.0]), (2, 5, f"{day}2", 0.0, [[0.5, 0.5]], [0.3], [1.0]),
              (3, 5, f"{day}3", 2.0, [[0.5, 0.5]], [0.3], [1.0]), (4, 6, f"{day}1", 0.0, [[0.5, 0.5]], [0.3], [1.0]),
              (6, 5, f"{day}4", 2.0, [[0.5, 0.5]], [0.0], [1.0])]
    table = spark.createDataFrame(models, "model_id long, surface_id long, trained_at string, intercept double,"
                                          " centers array<array<double>>, sigma array<double>, coefficients array<double>").withColumn(
        "width_factor", F.lit(3.0))
    surfaces = spark.createDataFrame([(5, 0.0, 2.0, 0.0, 3.0), (6, 0.0, math.nan, 0.0, 1.0)],
                                     "surface_id long, x_min double, x_max double, y_min double, y_max double")
    assert sorted(tuple(r) for r in cut_fill_volumes(table, surfaces).collect()) == [
        (5, 1, 2, 6.0, 0.0, 0.0, 0.0), (5, 2, 3, 6.0, 12.0, 0.0, 12.0)]
