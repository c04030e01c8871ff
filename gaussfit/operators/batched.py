"""Spark wrappers around the Arrow-batch kernels.

Model parameters (centres, widths, weights) are small: O(k * d) numbers per
model.  Fitted models of one run reach the tasks through broadcast variables, as
do saved models while there are few; when they exceed ``MAX_BROADCAST_BYTES`` they
are split into chunks that each fit, and each chunk scores only the rows of its own
keys.  Larger collections of saved models stay a table (:class:`StoredModels`) and
meet the rows of their keys in a shuffle.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gaussfit.functions import kernels
from gaussfit.workspace import written

# Python workers need not have this package installed: the kernels travel
# with the task.
cloudpickle.register_pickle_by_value(kernels)

MAX_BROADCAST_BYTES = 256 << 20


def make_model(out_key, centers, sigma, weights=None, intercept=0.0):
    """A kernel model tuple from plain sequences."""
    C = np.asarray(centers, dtype=np.float64)
    if C.ndim == 1:
        C = C.reshape(-1, 1) if len(C) else C.reshape(0, 2)
    s = np.asarray(sigma, dtype=np.float64)
    w = None if weights is None else np.asarray(weights, dtype=np.float64)
    return (int(out_key), C, 1.0 / (s * s), w, float(intercept))


def _nbytes(entry) -> int:
    if isinstance(entry, np.ndarray):
        return entry.nbytes
    return sum(m[1].nbytes + m[2].nbytes + (0 if m[3] is None else m[3].nbytes) + 64 for m in entry)


def _chunks(table: dict, limit: int):
    chunk, size = {}, 0
    for key, entry in table.items():
        b = _nbytes(entry)
        if chunk and size + b > limit:
            yield chunk
            chunk, size = {}, 0
        chunk[key] = entry
        size += b
    yield chunk


def release(held: list) -> None:
    """Drops the executors' copies of the broadcasts in ``held`` and empties it.

    Iterative jobs broadcast new model tables every pass; releasing each
    pass's tables once its action has run keeps executor memory flat.  The
    driver keeps its copy, so a plan that reads them again still works.
    """
    while held:
        held.pop().unpersist(blocking=False)


@dataclass
class StoredModels:
    """Models that are not sent to every task: a table ``model_key, model_id, centers, sigma, coefficients, intercept``."""

    rows: DataFrame
    centres_only: bool = False


#: Rows that meet their key's models at a time.
SLICE_ROWS = 20_000


def _meet(df: DataFrame, stored: StoredModels, key_col: str, fn, schema) -> DataFrame:
    """``fn`` over the rows of each key and its models, brought together by a shuffle.

    A key with many rows is cut into slices, each with its own copy of the key's models.
    """
    df = written(df, "rows-to-score")
    slices = df.groupBy(F.col(key_col).alias("_met")).agg(F.ceil(F.count(F.lit(1)) / SLICE_ROWS).cast("int").alias("_slices"))
    rows = df.join(slices, df[key_col].eqNullSafe(slices["_met"])).withColumn(
        "_slice", F.pmod(F.xxhash64(*df.columns), F.col("_slices")).cast("int")).drop("_slices")
    cut = slices.select(F.col("_met").alias("_own"), F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    copies = stored.rows.join(cut, F.col("model_key") == F.col("_own"))
    nothing, centres_only = to_arrow_schema(schema).empty_table(), stored.centres_only

    def work(key, left, right):
        models = kernels.Held(kernels.stored_models(right, centres_only))
        found = list(fn(left.drop_columns(["_met", "_slice"]).to_batches(), models=models))
        if not found:
            return nothing
        table = pa.Table.from_batches(found)
        if "part" in table.column_names:  # partial results of a task are told apart by their slices
            table = table.set_column(table.column_names.index("part"), "part", pa.array([key[1].as_py()] * len(table), pa.int64()))
        return table

    return rows.groupBy("_met", "_slice").cogroup(copies.groupBy("_own", "_slice")).applyInArrow(work, schema)


def _run(df: DataFrame, table: dict | StoredModels, key_col: str, fn, schema, limit: int,
         held: list | None = None) -> DataFrame:
    if isinstance(table, StoredModels):
        return _meet(df, table, key_col, fn, schema)
    spark = df.sparkSession

    def broadcast(value):
        bc = spark.sparkContext.broadcast(value)
        if held is not None:
            held.append(bc)
        return bc

    chunks = list(_chunks(table, limit))
    if len(chunks) == 1:
        bc = broadcast(chunks[0])
        return df.mapInArrow(functools.partial(fn, models=bc), schema)
    parts = []
    for chunk in chunks:
        bc = broadcast(chunk)
        rows = df.where(F.col(key_col).isin(list(chunk.keys())))
        parts.append(rows.mapInArrow(functools.partial(fn, models=bc), schema))
    bc = broadcast({})
    rest = df.where(~F.col(key_col).isin(list(table.keys())) | F.col(key_col).isNull())
    parts.append(rest.mapInArrow(functools.partial(fn, models=bc), schema))
    return functools.reduce(DataFrame.unionByName, parts)


def nearest_centre(df: DataFrame, centres: dict, key_col: str, feature_cols: list[str],
                   limit: int = MAX_BROADCAST_BYTES, held: list | None = None) -> DataFrame:
    """Appends ``unit`` (int, nearest centre of the row's key) and ``d2``."""
    schema = T.StructType(df.schema.fields + [
        T.StructField("unit", T.IntegerType()), T.StructField("d2", T.DoubleType())])
    fn = functools.partial(kernels.nearest_batches, key_col=key_col, feature_cols=feature_cols)
    return _run(df, centres, key_col, fn, schema, limit, held)


def centroid_partials(df: DataFrame, centres: dict, key_col: str, feature_col: str, dim: int,
                      limit: int = MAX_BROADCAST_BYTES, held: list | None = None) -> DataFrame:
    """The per-task rows of :func:`centroid_stats`, before they are merged."""
    fields = [T.StructField("key", T.LongType()), T.StructField("unit", T.IntegerType()),
              T.StructField("n", T.LongType()), T.StructField("d2", T.DoubleType())]
    for prefix in ("s", "lo", "hi"):
        fields += [T.StructField(f"{prefix}{t}", T.DoubleType()) for t in range(dim)]
    fn = functools.partial(kernels.centroid_batches, key_col=key_col, feature_cols=[feature_col])
    return _run(df, centres, key_col, fn, T.StructType(fields), limit, held)


def centroid_stats(df: DataFrame, centres: dict, key_col: str, feature_col: str, dim: int,
                   limit: int = MAX_BROADCAST_BYTES, held: list | None = None) -> DataFrame:
    """Per (key, nearest unit): member count ``n``, summed squared distance
    ``d2``, and per coordinate ``t`` the sum ``s<t>``, minimum ``lo<t>`` and
    maximum ``hi<t>``.

    Tasks pre-aggregate, so only O(k * d) partials per task are shuffled.
    """
    partial = centroid_partials(df, centres, key_col, feature_col, dim, limit, held)
    aggs = [F.sum("n").alias("n"), F.sum("d2").alias("d2")]
    aggs += [F.sum(f"s{t}").alias(f"s{t}") for t in range(dim)]
    aggs += [F.min(f"lo{t}").alias(f"lo{t}") for t in range(dim)]
    aggs += [F.max(f"hi{t}").alias(f"hi{t}") for t in range(dim)]
    return partial.groupBy("key", "unit").agg(*aggs)


def score(df: DataFrame, models: dict, key_col: str, feature_cols: list[str],
          cutoff: float | None = None, coverage: bool = False,
          limit: int = MAX_BROADCAST_BYTES, key_name: str = "model_key",
          pred_name: str = "prediction") -> DataFrame:
    """Appends ``model_key`` and ``prediction`` for each model of the row's key."""
    if pred_name in df.columns or key_name in df.columns:
        raise ValueError(f"input already has a column named {pred_name} or {key_name}")
    extra = [T.StructField(key_name, T.LongType()), T.StructField(pred_name, T.DoubleType())]
    if coverage:
        extra += [T.StructField("max_activation", T.DoubleType()),
                  T.StructField("nearest_unit", T.IntegerType())]
    schema = T.StructType(df.schema.fields + extra)
    fn = functools.partial(kernels.score_batches, key_col=key_col, feature_cols=feature_cols,
                           cutoff=cutoff, coverage=coverage, key_name=key_name, pred_name=pred_name)
    return _run(df, models, key_col, fn, schema, limit)


def activations(df: DataFrame, models: dict, key_col: str, feature_cols: list[str],
                limit: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Appends ``model_key`` and the activation vector for each model of the key."""
    schema = T.StructType(df.schema.fields + [
        T.StructField("model_key", T.LongType()),
        T.StructField("activations", T.ArrayType(T.DoubleType()))])
    fn = functools.partial(kernels.activation_batches, key_col=key_col, feature_cols=feature_cols)
    return _run(df, models, key_col, fn, schema, limit)


GRAM_SCHEMA = T.StructType([
    T.StructField("model_key", T.LongType()), T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()), T.StructField("value", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def gram_sums(df: DataFrame, models: dict, key_col: str, feature_cols: list[str],
              label_col: str, limit: int = MAX_BROADCAST_BYTES,
              sign_col: str | None = None) -> DataFrame:
    """``(model_key, i, j, value, n)``: sums of ``[A | z]^T [A | z]``, i <= j.

    With ``sign_col`` rows of sign -1 are subtracted (retractions).
    """
    fn = functools.partial(kernels.gram_batches, key_col=key_col, feature_cols=feature_cols,
                           label_col=label_col, sign_col=sign_col)
    partial = _run(df, models, key_col, fn, GRAM_SCHEMA, limit)
    return partial.groupBy("model_key", "i", "j").agg(
        F.sum("value").alias("value"), F.sum("n").alias("n"))


SOLVE_SCHEMA = T.StructType([
    T.StructField("model_key", T.LongType()), T.StructField("unit_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()), T.StructField("rss", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

SPECTRUM_SCHEMA = T.StructType([
    T.StructField("model_key", T.LongType()), T.StructField("k", T.IntegerType()),
    T.StructField("largest_eigenvalue", T.DoubleType()),
    T.StructField("smallest_eigenvalue", T.DoubleType()),
])


R_SCHEMA = T.StructType([
    T.StructField("model_key", T.LongType()), T.StructField("part", T.LongType()),
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("value", T.DoubleType()), T.StructField("n", T.LongType()),
])


def triangular_sums(df: DataFrame, models: dict | StoredModels, key_col: str, feature_cols: list[str],
                    label_col: str, limit: int = MAX_BROADCAST_BYTES, held: list | None = None) -> DataFrame:
    """What least squares need to know of all rows, as a few triangular factors ``R`` of each model.

    ``R^T R`` of a model's stacked factors are its :func:`gram_sums`, but the factors
    keep the digits that squaring loses.  Each task folds its rows into one
    (k+1) x (k+1) factor per model, and about sqrt(P) factors of P tasks into one.
    Factors of further rows can be added with the next ``part``.
    """
    import math

    fn = functools.partial(kernels.qr_batches, key_col=key_col, feature_cols=feature_cols,
                           label_col=label_col)
    factors = _run(df, models, key_col, fn, R_SCHEMA, limit, held)
    buckets = max(1, int(math.ceil(math.sqrt(max(df.rdd.getNumPartitions(), 1)))))
    return (factors.withColumn("bucket", F.pmod(F.col("part"), F.lit(buckets)))
            .groupBy("model_key", "bucket").applyInPandas(kernels.qr_reduce_groups, R_SCHEMA))


def solve_triangular(factors: DataFrame) -> DataFrame:
    """Minimum-norm weights (through the origin) from :func:`triangular_sums`: ``model_key, unit_id, weight, rss, n``."""
    return factors.groupBy("model_key").applyInPandas(kernels.qr_solve_groups, SOLVE_SCHEMA)


def least_squares(df: DataFrame, models: dict | StoredModels, key_col: str, feature_cols: list[str],
                  label_col: str, limit: int = MAX_BROADCAST_BYTES,
                  held: list | None = None) -> DataFrame:
    """Minimum-norm weights (through the origin) of every model, by TSQR.

    No group ever holds more than O(sqrt(P) k^2) numbers for P tasks, and no group
    holds points.  Returns ``model_key, unit_id, weight, rss, n``.
    """
    return solve_triangular(triangular_sums(df, models, key_col, feature_cols, label_col, limit, held))


def solve_weights(gram: DataFrame) -> DataFrame:
    """Minimum-norm least-squares weights per model from its summed Gram rows.

    One group holds one model's O(k^2) sums, never its points.
    """
    return gram.groupBy("model_key").applyInPandas(kernels.solve_groups, SOLVE_SCHEMA)


def gram_spectrum(gram: DataFrame) -> DataFrame:
    """Largest and smallest eigenvalue of each model's activation block."""
    return gram.groupBy("model_key").applyInPandas(kernels.spectrum_groups, SPECTRUM_SCHEMA)
