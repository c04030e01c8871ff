"""Numeric kernels over Arrow record batches.

These run inside Spark tasks (``mapInArrow`` / ``applyInPandas``): Spark
partitions and shuffles the rows, the kernels do the dense per-batch
arithmetic with NumPy.  Model parameters arrive through a broadcast variable
as a mapping ``row key -> list of models``; a row is evaluated against every
model listed for its key (one output row each), so one pass can serve several
models that share their training rows.

The module depends on NumPy, pandas and PyArrow only, so that it can be
shipped to Python workers by value.

A model is a tuple ``(out_key, C, inv_s2, w, b0)``: centres ``C`` (k x d),
``1 / sigma**2`` per unit, output weights ``w`` and intercept ``b0`` (``w``
and ``b0`` may be None for kernels that only need the hidden layer).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

# At most this many (row, unit) distances are materialised at once per task
# (about 1 MB, so a block stays in cache).
BLOCK_ELEMS = 1 << 17


def features_matrix(batch: pa.RecordBatch, cols: list[str]) -> np.ndarray:
    """The feature columns of ``batch`` as an (n, d) float64 matrix.

    One list-typed column holds whole vectors; otherwise each column is one
    coordinate.  Nulls become NaN.
    """
    n = batch.num_rows
    if len(cols) == 1 and pa.types.is_list(batch.schema.field(cols[0]).type):
        arr = batch.column(cols[0])
        if n == 0:
            return np.zeros((0, 0))
        lengths = arr.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        d = int(lengths[0])
        if not (lengths == d).all():
            raise ValueError("feature vectors of unequal length in one batch")
        flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
        return flat.reshape(n, d)
    out = np.empty((n, len(cols)), dtype=np.float64)
    for t, c in enumerate(cols):
        out[:, t] = batch.column(c).to_numpy(zero_copy_only=False)
    return out


def sq_dists(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Squared distances (n x k) as sums of squared differences.

    Summing differences keeps full precision for coordinates with large
    offsets (projected metres), unlike ``|x|^2 - 2 x.c + |c|^2``.
    """
    if C.shape[1] == 0:
        return np.zeros((X.shape[0], C.shape[0]))
    D = np.subtract.outer(X[:, 0], C[:, 0])
    D *= D
    if C.shape[1] > 1:
        tmp = np.empty_like(D)
        for t in range(1, C.shape[1]):
            np.subtract.outer(X[:, t], C[:, t], out=tmp)
            tmp *= tmp
            D += tmp
    return D


def _row_blocks(n: int, k: int, min_rows: int = 1):
    step = max(min_rows, BLOCK_ELEMS // max(k, 1))
    for lo in range(0, n, step):
        yield lo, min(n, lo + step)


def _keys(batch: pa.RecordBatch, key_col: str) -> np.ndarray:
    col = batch.column(key_col)
    return col.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


def _groups(keys: np.ndarray):
    """(key, row positions) for each distinct key of a batch."""
    order = np.argsort(keys, kind="stable")
    uniq, starts = np.unique(keys[order], return_index=True)
    bounds = list(starts[1:]) + [len(keys)]
    for key, lo, hi in zip(uniq, starts, bounds):
        yield int(key), order[lo:hi]


def _append(batch, rows, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    base = batch.take(pa.array(rows, type=pa.int64()))
    arrays = list(base.columns) + list(columns.values())
    names = list(base.schema.names) + list(columns.keys())
    return pa.RecordBatch.from_arrays(arrays, names=names)


class Held:
    """Models at hand in a task, read like a broadcast variable."""

    def __init__(self, value: dict):
        self.value = value


def stored_models(rows: pa.Table, centres_only: bool) -> dict:
    """The kernels' model table from rows of saved models and their ``model_key``."""
    table: dict = {}
    for r in rows.to_pylist():
        C, s = np.array(r["centers"], dtype=np.float64), np.array(r["sigma"], dtype=np.float64)
        model = (r["model_id"], C, 1.0 / (s * s), np.array(r["coefficients"], dtype=np.float64), r["intercept"])
        if centres_only:
            table[r["model_key"]] = C
        else:
            table.setdefault(r["model_key"], []).append(model)
    return table


def nearest_batches(batches, models, key_col, feature_cols):
    """Appends ``unit`` (nearest centre, ties to the lowest index) and ``d2``.

    ``models`` maps a key to one centre matrix.  Rows whose key has no entry
    get nulls.
    """
    table = models.value
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        X = features_matrix(batch, feature_cols)
        unit = np.full(n, -1, dtype=np.int32)
        d2 = np.full(n, np.nan)
        for key, rows in _groups(_keys(batch, key_col)):
            C = table.get(key)
            if C is None or len(C) == 0:
                continue
            for lo, hi in _row_blocks(len(rows), len(C)):
                r = rows[lo:hi]
                D = sq_dists(X[r], C)
                j = np.argmin(D, axis=1)
                unit[r] = j
                d2[r] = D[np.arange(len(r)), j]
        missing = unit < 0
        yield _append(batch, np.arange(n), {
            "unit": pa.array(unit, mask=missing, type=pa.int32()),
            "d2": pa.array(d2, mask=missing, type=pa.float64()),
        })


def centroid_batches(batches, models, key_col, feature_cols):
    """Per-task partial statistics of each (key, nearest unit).

    For every unit that received rows in this task: member count, the sum of
    squared distances to the unit, and per coordinate ``t`` the sum
    ``s<t>``, minimum ``lo<t>`` and maximum ``hi<t>``.  Emitted once per task,
    so the shuffle carries O(k * d) numbers per task, not the rows.
    """
    table = models.value
    acc: dict[int, list] = {}
    d = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        X = features_matrix(batch, feature_cols)
        for key, rows in _groups(_keys(batch, key_col)):
            C = table.get(key)
            if C is None or len(C) == 0:
                continue
            k, d = C.shape
            slot = acc.get(key)
            if slot is None:
                slot = [np.zeros(k), np.zeros(k), np.zeros((k, d)),
                        np.full((k, d), np.inf), np.full((k, d), -np.inf)]
                acc[key] = slot
            for lo, hi in _row_blocks(len(rows), k):
                Xb = X[rows[lo:hi]]
                D = sq_dists(Xb, C)
                j = np.argmin(D, axis=1)
                slot[0] += np.bincount(j, minlength=k)
                slot[1] += np.bincount(j, weights=D[np.arange(len(j)), j], minlength=k)
                order = np.argsort(j, kind="stable")
                js = j[order]
                starts = np.flatnonzero(np.r_[True, js[1:] != js[:-1]])
                units = js[starts]
                Xs = Xb[order]
                slot[2][units] += np.add.reduceat(Xs, starts, axis=0)
                slot[3][units] = np.minimum(slot[3][units], np.minimum.reduceat(Xs, starts, axis=0))
                slot[4][units] = np.maximum(slot[4][units], np.maximum.reduceat(Xs, starts, axis=0))
    for key, (n, d2, sums, los, his) in acc.items():
        used = np.nonzero(n)[0]
        if len(used) == 0:
            continue
        arrays = [pa.array(np.full(len(used), key, dtype=np.int64)),
                  pa.array(used.astype(np.int32)), pa.array(n[used].astype(np.int64)),
                  pa.array(d2[used])]
        names = ["key", "unit", "n", "d2"]
        for prefix, m in (("s", sums), ("lo", los), ("hi", his)):
            for t in range(m.shape[1]):
                arrays.append(pa.array(m[used, t]))
                names.append(f"{prefix}{t}")
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def score_batches(batches, models, key_col, feature_cols, cutoff=None, coverage=False,
                  key_name="model_key", pred_name="prediction"):
    """Appends ``model_key`` and ``prediction`` for every model of the row's key.

    ``prediction = b0 + sum_j w_j exp(-|x - c_j|^2 / sigma_j^2)``.  With
    ``cutoff`` the terms whose exponent exceeds it are skipped.  With
    ``coverage`` it also appends ``max_activation`` and ``nearest_unit`` (the
    unit reaching the row most strongly, ties to the lowest index).  Rows
    whose key has no model keep one output row with nulls.
    """
    table = models.value
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        X = features_matrix(batch, feature_cols)
        rows_out, keys_out, pred_out, amax_out, near_out = [], [], [], [], []
        for key, rows in _groups(_keys(batch, key_col)):
            entries = table.get(key)
            if not entries:
                rows_out.append(rows)
                keys_out.append(np.full(len(rows), np.iinfo(np.int64).min))
                pred_out.append(np.full(len(rows), np.nan))
                amax_out.append(np.full(len(rows), np.nan))
                near_out.append(np.full(len(rows), -1, dtype=np.int32))
                continue
            for out_key, C, inv_s2, w, b0 in entries:
                pred = np.full(len(rows), float(b0))
                amax = np.zeros(len(rows))
                near = np.zeros(len(rows), dtype=np.int32)
                if cutoff is not None and not coverage:
                    pred += truncated_sums(X[rows], C, inv_s2, w, cutoff)
                    rows_out.append(rows)
                    keys_out.append(np.full(len(rows), out_key, dtype=np.int64))
                    pred_out.append(pred)
                    amax_out.append(amax)
                    near_out.append(near)
                    continue
                for lo, hi in _row_blocks(len(rows), len(C)):
                    E = sq_dists(X[rows[lo:hi]], C) * inv_s2[None, :]
                    A = np.exp(-E)
                    if cutoff is not None:
                        A[E > cutoff] = 0.0
                    pred[lo:hi] += A @ w
                    if coverage:
                        j = np.argmax(A, axis=1)
                        near[lo:hi] = j
                        amax[lo:hi] = A[np.arange(hi - lo), j]
                rows_out.append(rows)
                keys_out.append(np.full(len(rows), out_key, dtype=np.int64))
                pred_out.append(pred)
                amax_out.append(amax)
                near_out.append(near)
        rows = np.concatenate(rows_out)
        keys = np.concatenate(keys_out)
        nomodel = keys == np.iinfo(np.int64).min
        cols = {
            key_name: pa.array(keys, mask=nomodel, type=pa.int64()),
            pred_name: pa.array(np.concatenate(pred_out), mask=nomodel, type=pa.float64()),
        }
        if coverage:
            cols["max_activation"] = pa.array(np.concatenate(amax_out), mask=nomodel, type=pa.float64())
            cols["nearest_unit"] = pa.array(np.concatenate(near_out), mask=nomodel, type=pa.int32())
        yield _append(batch, rows, cols)


def truncated_sums(X: np.ndarray, C: np.ndarray, inv_s2: np.ndarray, w: np.ndarray,
                   cutoff: float) -> np.ndarray:
    """``sum_j w_j exp(-|x - c_j|^2 / sigma_j^2)`` over the units within reach.

    Unit j reaches at most ``sigma_j * sqrt(cutoff)``; beyond that its term
    is below ``exp(-cutoff) |w_j|`` and is skipped.  Points and units are
    binned on a grid whose cell is the largest reach, so each point only
    looks at the units of its own and the neighbouring cells (3^d cells).
    """
    n, d = X.shape
    out = np.zeros(n)
    if len(C) == 0 or n == 0:
        return out
    reach = np.sqrt(cutoff / inv_s2)
    h = float(reach.max())
    if not np.isfinite(h) or h <= 0 or d > 3:
        for lo, hi in _row_blocks(n, len(C)):
            E = sq_dists(X[lo:hi], C) * inv_s2[None, :]
            A = np.exp(-E)
            A[E > cutoff] = 0.0
            out[lo:hi] = A @ w
        return out
    ucell = np.floor(C / h).astype(np.int64)
    by_cell: dict = {}
    for j, cell in enumerate(map(tuple, ucell)):
        by_cell.setdefault(cell, []).append(j)
    pcell = np.floor(X / h).astype(np.int64)
    offsets = np.array(np.meshgrid(*[[-1, 0, 1]] * d)).reshape(d, -1).T
    order = np.lexsort(pcell.T[::-1])
    sorted_cells = pcell[order]
    starts = np.flatnonzero(np.r_[True, (sorted_cells[1:] != sorted_cells[:-1]).any(axis=1)])
    bounds = list(starts[1:]) + [n]
    for lo, hi in zip(starts, bounds):
        cell = sorted_cells[lo]
        units = [j for off in offsets for j in by_cell.get(tuple(cell + off), ())]
        if not units:
            continue
        units = np.array(sorted(units))
        idx = order[lo:hi]
        for blo, bhi in _row_blocks(len(idx), len(units)):
            sub = idx[blo:bhi]
            E = sq_dists(X[sub], C[units]) * inv_s2[units][None, :]
            A = np.exp(-E)
            A[E > cutoff] = 0.0
            out[sub] = A @ w[units]
    return out


def activation_batches(batches, models, key_col, feature_cols):
    """Appends ``model_key`` and the vector ``activations`` (unit order)."""
    table = models.value
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        X = features_matrix(batch, feature_cols)
        for key, rows in _groups(_keys(batch, key_col)):
            for out_key, C, inv_s2, _w, _b0 in table.get(key, []):
                k = len(C)
                A = np.empty((len(rows), k))
                for lo, hi in _row_blocks(len(rows), k):
                    A[lo:hi] = np.exp(-sq_dists(X[rows[lo:hi]], C) * inv_s2[None, :])
                offsets = pa.array(np.arange(0, (len(rows) + 1) * k, k, dtype=np.int32) if k else
                                   np.zeros(len(rows) + 1, dtype=np.int32))
                acts = pa.ListArray.from_arrays(offsets, pa.array(A.ravel(), type=pa.float64()))
                yield _append(batch, rows, {
                    "model_key": pa.array(np.full(len(rows), out_key, dtype=np.int64)),
                    "activations": acts,
                })


def gram_batches(batches, models, key_col, feature_cols, label_col, sign_col=None):
    """Per-partition least-squares sums, one output row per matrix entry.

    For every model the rows of its key contribute ``M^T M`` with
    ``M = [a_0 .. a_{k-1} | z]``.  The upper triangle ``i <= j <= k`` is
    emitted once per partition as ``(model_key, i, j, value, n)``; Spark then
    sums the partials, so the shuffle carries O(k^2) numbers per task
    whatever the row count.  With ``sign_col`` each row counts with its sign
    (+1 adds a point, -1 retracts it), and ``n`` is the signed count.
    """
    table = models.value
    acc: dict[int, list] = {}
    for batch in batches:
        if batch.num_rows == 0:
            continue
        X = features_matrix(batch, feature_cols)
        z = batch.column(label_col).to_numpy(zero_copy_only=False).astype(np.float64)
        sign = (None if sign_col is None else
                batch.column(sign_col).to_numpy(zero_copy_only=False).astype(np.float64))
        for key, rows in _groups(_keys(batch, key_col)):
            for out_key, C, inv_s2, _w, _b0 in table.get(key, []):
                k = len(C)
                slot = acc.setdefault(out_key, [np.zeros((k + 1, k + 1)), 0])
                for lo, hi in _row_blocks(len(rows), k):
                    r = rows[lo:hi]
                    M = np.empty((len(r), k + 1))
                    M[:, :k] = np.exp(-sq_dists(X[r], C) * inv_s2[None, :])
                    M[:, k] = z[r]
                    if sign is None:
                        slot[0] += M.T @ M
                        slot[1] += len(r)
                    else:
                        slot[0] += M.T @ (M * sign[r][:, None])
                        slot[1] += int(sign[r].sum())
    for out_key, (G, n) in acc.items():
        i, j = np.triu_indices(G.shape[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), out_key, dtype=np.int64)),
             pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
             pa.array(G[i, j]), pa.array(np.full(len(i), n, dtype=np.int64))],
            names=["model_key", "i", "j", "value", "n"],
        )


def gram_matrix(pdf: pd.DataFrame):
    """(G, b, zz, n) from the long rows of one model's least-squares sums."""
    k = int(pdf["j"].max())
    S = np.zeros((k + 1, k + 1))
    i = pdf["i"].to_numpy()
    j = pdf["j"].to_numpy()
    S[i, j] = pdf["value"].to_numpy()
    S[j, i] = pdf["value"].to_numpy()
    n = int(pdf["n"].max())
    return S[:k, :k], S[:k, k], float(S[k, k]), n


def min_norm_solve(G: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least-squares weights of least norm from the normal equations ``G w = b``.

    ``w = pinv(G) b`` is the minimum-norm least-squares solution because
    ``G = A^T A`` and ``b = A^T z``; eigen-directions of ``G`` at rounding
    level are treated as its null space.
    """
    k = len(b)
    if k == 0:
        return np.zeros(0)
    lam, V = np.linalg.eigh(G)
    top = max(lam.max(), 0.0)
    if top <= 0:
        return np.zeros(k)
    keep = lam > top * k * np.finfo(float).eps
    return V[:, keep] @ ((V[:, keep].T @ b) / lam[keep])


def _r_factor(M: np.ndarray) -> np.ndarray:
    """Square (cols x cols) R of a QR decomposition of ``M`` (zero-padded)."""
    R = np.linalg.qr(M, mode="r")
    cols = M.shape[1]
    if R.shape[0] < cols:
        R = np.vstack([R, np.zeros((cols - R.shape[0], cols))])
    return R


def qr_batches(batches, models, key_col, feature_cols, label_col):
    """Per-partition R factors of ``M = [a_0 .. a_{k-1} | z]`` for every model.

    The partition's blocks are folded into one upper-triangular R (QR of the
    running R stacked on the next block), emitted as
    ``(model_key, part, i, j, value, n)`` for ``i <= j``.  R factors combine
    like the Gram matrix (``R^T R = M^T M``) but keep the design matrix's
    condition number instead of squaring it.
    """
    from pyspark import TaskContext

    ctx = TaskContext.get()
    part = ctx.partitionId() if ctx is not None else 0
    table = models.value
    acc: dict[int, list] = {}
    for batch in batches:
        if batch.num_rows == 0:
            continue
        X = features_matrix(batch, feature_cols)
        z = batch.column(label_col).to_numpy(zero_copy_only=False).astype(np.float64)
        for key, rows in _groups(_keys(batch, key_col)):
            for out_key, C, inv_s2, _w, _b0 in table.get(key, []):
                k = len(C)
                slot = acc.setdefault(out_key, [None, 0])
                # blocks of several times k rows keep re-factoring the running R cheap
                for lo, hi in _row_blocks(len(rows), k, 8 * (k + 1)):
                    r = rows[lo:hi]
                    M = np.empty((len(r), k + 1))
                    M[:, :k] = np.exp(-sq_dists(X[r], C) * inv_s2[None, :])
                    M[:, k] = z[r]
                    slot[0] = _r_factor(M if slot[0] is None else np.vstack([slot[0], M]))
                    slot[1] += len(r)
    for out_key, (R, n) in acc.items():
        yield _r_rows(out_key, part, R, n)


def _r_rows(out_key: int, part: int, R: np.ndarray, n: int) -> pa.RecordBatch:
    i, j = np.triu_indices(R.shape[0])
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(i), out_key, dtype=np.int64)),
         pa.array(np.full(len(i), part, dtype=np.int64)),
         pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
         pa.array(R[i, j]), pa.array(np.full(len(i), n, dtype=np.int64))],
        names=["model_key", "part", "i", "j", "value", "n"],
    )


def _stacked_r(pdf: pd.DataFrame) -> tuple[np.ndarray, int]:
    """QR of all R factors in ``pdf`` stacked: the R of their union, and its row count."""
    size = int(pdf["j"].max()) + 1
    parts = []
    n = 0
    for _, g in pdf.groupby("part", sort=True):
        R = np.zeros((size, size))
        R[g["i"].to_numpy(), g["j"].to_numpy()] = g["value"].to_numpy()
        parts.append(R)
        n += int(g["n"].iloc[0])
    return _r_factor(np.vstack(parts)), n


def qr_reduce_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas body: merges the R factors of one (model, bucket)."""
    R, n = _stacked_r(pdf)
    i, j = np.triu_indices(R.shape[0])
    return pd.DataFrame({
        "model_key": np.full(len(i), int(pdf["model_key"].iloc[0]), dtype=np.int64),
        "part": np.full(len(i), int(pdf["bucket"].iloc[0]), dtype=np.int64),
        "i": i.astype(np.int32), "j": j.astype(np.int32), "value": R[i, j],
        "n": np.full(len(i), n, dtype=np.int64),
    })


def qr_solve_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas body: minimum-norm least-squares weights from R factors.

    With ``R = [[R_A, q], [0, rho]]``, ``|A w - z|^2 = |R_A w - q|^2 + rho^2``;
    an SVD of ``R_A`` (same singular values as the design matrix) gives the
    minimum-norm solution, cutting singular values below
    ``eps * max(n, k) * s_max`` as a least-squares solve on the design matrix
    would.
    """
    R, n = _stacked_r(pdf)
    k = R.shape[0] - 1
    RA, q, rho = R[:k, :k], R[:k, k], R[k, k]
    w = np.zeros(k)
    rss = float(rho * rho)
    if k:
        U, sv, Vt = np.linalg.svd(RA)
        keep = sv > np.finfo(float).eps * max(n, k) * (sv.max() if len(sv) else 0.0)
        proj = U[:, keep].T @ q
        w = Vt[keep].T @ (proj / sv[keep])
        rss += float(q @ q - proj @ proj)
    return pd.DataFrame({
        "model_key": np.full(k, int(pdf["model_key"].iloc[0]), dtype=np.int64),
        "unit_id": np.arange(k, dtype=np.int32),
        "weight": w,
        "rss": np.full(k, max(rss, 0.0)),
        "n": np.full(k, n, dtype=np.int64),
    })


def solve_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas body: weights and residual sum of squares of one model."""
    G, b, zz, n = gram_matrix(pdf)
    w = min_norm_solve(G, b)
    rss = zz - 2.0 * float(w @ b) + float(w @ G @ w)
    k = len(b)
    return pd.DataFrame({
        "model_key": np.full(k, int(pdf["model_key"].iloc[0]), dtype=np.int64),
        "unit_id": np.arange(k, dtype=np.int32),
        "weight": w,
        "rss": np.full(k, rss),
        "n": np.full(k, n, dtype=np.int64),
    })


def spectrum_groups(pdf: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas body: extreme eigenvalues of one model's Gram matrix."""
    G, _b, _zz, _n = gram_matrix(pdf)
    lam = np.linalg.eigvalsh(G) if len(G) else np.zeros(1)
    return pd.DataFrame({
        "model_key": [int(pdf["model_key"].iloc[0])],
        "k": [np.int32(len(G))],
        "largest_eigenvalue": [float(lam.max())],
        "smallest_eigenvalue": [float(lam.min())],
    })


#: Seeded starts tried on a group's candidates; the cheapest is kept.
LOCAL_STARTS = 8


def _seeded_centres(X: np.ndarray, wts: np.ndarray, k: int, rng) -> np.ndarray:
    """Weighted k-means++ picks."""
    first = int(np.searchsorted(np.cumsum(wts), rng.random() * wts.sum(), side="right"))
    C = [X[min(first, len(X) - 1)]]
    d2 = sq_dists(X, C[0][None, :])[:, 0]
    for _ in range(1, k):
        p = wts * d2
        total = p.sum()
        if total <= 0:
            break
        idx = int(np.searchsorted(np.cumsum(p), rng.random() * total, side="right"))
        c = X[min(idx, len(X) - 1)]
        C.append(c)
        d2 = np.minimum(d2, sq_dists(X, c[None, :])[:, 0])
    return np.array(C)


def _weighted_lloyd(X: np.ndarray, wts: np.ndarray, C: np.ndarray, max_iter: int) -> tuple[np.ndarray, float]:
    """Centres after at most ``max_iter`` weighted Lloyd steps, and their weighted cost."""
    assign = None
    for _ in range(max_iter):
        new_assign = np.argmin(sq_dists(X, C), axis=1)
        if assign is not None and (new_assign == assign).all():
            break
        assign = new_assign
        mass = np.bincount(assign, weights=wts, minlength=len(C))
        for t in range(C.shape[1]):
            sums = np.bincount(assign, weights=wts * X[:, t], minlength=len(C))
            C[:, t] = np.where(mass > 0, sums / np.where(mass > 0, mass, 1), C[:, t])
    return C, float(wts @ sq_dists(X, C).min(axis=1))


def local_kmeans_pp(pdf: pd.DataFrame, params: dict, max_iter: int = 30) -> pd.DataFrame:
    """applyInPandas body: the best of several weighted k-means runs on one key's candidates.

    This is the last step of the scalable k-means|| start: the candidates are
    few (O(k) per key) and carry the number of points closest to each.
    """
    key = int(pdf["key"].iloc[0])
    k, seed = params[key]
    X = np.stack(pdf["features"].to_numpy()).astype(np.float64)
    wts = pdf["weight"].to_numpy().astype(np.float64)
    # rows of a group arrive in no fixed order; sort so the seeded picks are reproducible
    order = np.lexsort(X.T[::-1])
    X, wts = X[order], wts[order]
    if len(X) <= k:
        C = X
    else:
        rng = np.random.default_rng(np.uint64(seed & 0xFFFFFFFFFFFFFFFF))
        runs = [_weighted_lloyd(X, wts, _seeded_centres(X, wts, k, rng), max_iter) for _ in range(LOCAL_STARTS)]
        C = min(runs, key=lambda run: run[1])[0]
    return pd.DataFrame({
        "key": np.full(len(C), key, dtype=np.int64),
        "unit": np.arange(len(C), dtype=np.int32),
        "center": [np.asarray(c, dtype=np.float64) for c in C],
    })
