"""Relational jobs against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import numpy as np
import pytest
from gaussfit.plans import curation, fitting

TABLES = ["surfaces", "sample_points", "query_points", "point_lines", "fit_requests",
          "saved_models", "point_changes", "orders"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(r):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in r))


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_fixed_center_fit_matches_numpy(spark, data_dir):
    import numpy as np

    from gaussfit.plans import fitting

    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for t in ("surfaces", "sample_points"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    pts = con.execute(f"SELECT surface_id, x, y, z FROM ({curation.CLEAN_SAMPLE_POINTS_SQL})").fetchall()
    by_surface = {}
    for sid, x, y, z in pts:
        by_surface.setdefault(sid, []).append((x, y, z))
    got = {}
    for r in fitting.fixed_center_fit(spark, folder).collect():
        got.setdefault(r.surface_id, []).append(r)
    assert set(got) == set(by_surface)
    for sid, rows in by_surface.items():
        P = np.array(rows)
        X, z = P[:, :2], P[:, 2]
        lo, hi = X.min(0), X.max(0)
        j = np.arange(9)
        C = np.column_stack([lo[0] + (2 * (j // 3) + 1) / 6 * (hi[0] - lo[0]),
                             lo[1] + (2 * (j % 3) + 1) / 6 * (hi[1] - lo[1])])
        D = ((X[:, None] - C[None]) ** 2).sum(-1)
        a = D.argmin(1)
        kept = [u for u in range(9) if (a == u).any()]
        rms = np.array([np.sqrt(D[a == u, u].mean()) for u in kept])
        sigma = 3.0 * rms
        pos = sigma[sigma > 0]
        sigma = np.where(sigma > 0, sigma, pos.min() if len(pos) else 3.0)
        A = np.exp(-D[:, kept] / sigma ** 2)
        w = np.linalg.lstsq(A, z, rcond=None)[0]
        mine = sorted(got[sid], key=lambda r: r.unit_id)
        assert [r.member_count for r in mine] == [int((a == u).sum()) for u in kept]
        assert np.allclose([r.sigma for r in mine], sigma, rtol=1e-9)
        scale = 1 + np.abs(w).max()
        assert np.allclose([r.weight for r in mine], w, rtol=1e-6, atol=1e-6 * scale), sid


def test_fit_per_surface_follows_the_rules_given_its_centres(spark, data_dir):
    import numpy as np

    from gaussfit.plans import fitting

    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for t in ("surfaces", "sample_points"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    pts = con.execute(f"SELECT surface_id, x, y, z FROM ({curation.CLEAN_SAMPLE_POINTS_SQL})").fetchall()
    by_surface = {}
    for sid, x, y, z in pts:
        by_surface.setdefault(sid, []).append((x, y, z))
    req = {r.request_id: r for r in fitting.validate_fit_requests(spark, folder).collect()}
    units = {}
    for r in fitting.fit_per_surface(spark, folder).collect():
        units.setdefault(r.surface_id, []).append(r)
    assert units
    for sid, rows in units.items():
        rows = sorted(rows, key=lambda r: r.unit_id)
        a_w = req[rows[0].request_id].width_factor
        P = np.array(by_surface[sid])
        X, z = P[:, :2], P[:, 2]
        C = np.array([(r.center_x, r.center_y) for r in rows])
        D = ((X[:, None] - C[None]) ** 2).sum(-1)
        a = D.argmin(1)
        assert [r.member_count for r in rows] == [int((a == u).sum()) for u in range(len(C))]
        rms = np.sqrt(np.array([D[a == u, u].mean() for u in range(len(C))]))
        sigma = a_w * rms
        pos = sigma[sigma > 0]
        sigma = np.where(sigma > 0, sigma, pos.min() if len(pos) else a_w)
        assert np.allclose([r.sigma for r in rows], sigma, rtol=1e-9)
        A = np.exp(-D / sigma ** 2)
        w = np.linalg.lstsq(A, z, rcond=None)[0]
        mine = np.array([r.weight for r in rows])
        pred_gap = np.abs(A @ mine - A @ w).max()
        assert pred_gap <= 1e-6 * (1 + np.abs(z).max()), sid
