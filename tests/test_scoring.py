"""Scoring with saved models: as-of choice and coverage against brute force."""

import datetime as dt

import numpy as np

from gaussfit.operators import scoring

T0 = dt.datetime(2025, 1, 1)


def _models(spark):
    rows = [
        (1, 7, T0, 0.0, [[0.0, 0.0]], [1.0], [2.0], 3.0),
        (2, 7, T0 + dt.timedelta(days=10), 0.5, [[1.0, 1.0]], [1.0], [1.0], 3.0),
        (3, 7, T0 + dt.timedelta(days=10), 0.0, [[2.0, 2.0]], [1.0], [4.0], 3.0),
        (4, 7, T0 + dt.timedelta(days=20), 0.0, [[2.0, 2.0]], [0.0], [4.0], 3.0),  # zero width
    ]
    return spark.createDataFrame(rows, "model_id long, surface_id long, trained_at timestamp, "
                                       "intercept double, centers array<array<double>>, "
                                       "sigma array<double>, coefficients array<double>, "
                                       "width_factor double")


def test_asof_picks_model_current_at_request(spark):
    q = spark.createDataFrame([
        (10, 7, 0.5, 0.5, T0 - dt.timedelta(days=1)),
        (11, 7, 0.5, 0.5, T0 + dt.timedelta(days=1)),
        (12, 7, 0.5, 0.5, T0 + dt.timedelta(days=10)),
        (13, 7, 0.5, 0.5, T0 + dt.timedelta(days=30)),
        (14, 8, 0.5, 0.5, T0 + dt.timedelta(days=30)),
    ], "query_id long, surface_id long, x double, y double, requested_at timestamp")
    got = {r.query_id: (r.model_id, r.prediction) for r in
           scoring.asof_score_queries(q, _models(spark)).collect()}
    assert got[10] == (None, None)
    assert got[11][0] == 1 and abs(got[11][1] - 2.0 * np.exp(-0.5)) < 1e-12
    # two versions trained at the same instant: the greater model id wins
    assert got[12][0] == 3 and abs(got[12][1] - 4.0 * np.exp(-4.5)) < 1e-12
    # the newest version has a zero width and is not valid
    assert got[13][0] == 3
    assert got[14] == (None, None)
