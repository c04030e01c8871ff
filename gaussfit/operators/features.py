"""Feature assembly for the estimator: named numeric columns to one array."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaussfit.functions.columns import is_finite


def assemble_features(df: DataFrame, input_cols=("x", "y"), label: str = "z",
                      key: str = "point_id") -> DataFrame:
    """``key, features array<double> (input order), label double``.

    A null or non-finite feature fails the job when the row is reached; it is
    never skipped silently.
    """
    feats = F.array(*[F.col(c).cast("double") for c in input_cols])
    bad = F.exists(feats, lambda v: ~is_finite(v))
    checked = F.when(bad, F.raise_error(F.concat(
        F.lit("null or non-finite feature in row "), F.col(key).cast("string")))).otherwise(feats)
    return df.select(key, checked.alias("features"), F.col(label).cast("double").alias("label"))
