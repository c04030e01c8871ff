"""Exporting predictions as space-delimited text.

Doubles are printed with Spark's shortest round-trip representation, so the
files read back to exactly the same values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def _norm(p: str) -> str:
    p = p.rstrip("/")
    return p if "://" in p else os.path.abspath(p)


def check_separate(*paths: str) -> None:
    """Raises when any two output paths are equal or nested in one another."""
    norm = [_norm(p) for p in paths]
    for i, a in enumerate(norm):
        for b in norm[i + 1:]:
            if a == b or a.startswith(b + "/") or b.startswith(a + "/"):
                raise ValueError(f"output paths overlap: {a} and {b}")


def write_predictions(df: DataFrame, path: str, partition_by: str | None = None,
                      columns=("x", "y", "prediction")) -> None:
    """Writes ``x y prediction`` lines, no header, overwriting ``path``.

    With ``partition_by`` each value gets its own folder ``<col>=<value>``.
    """
    cols = list(columns) + ([partition_by] if partition_by else [])
    writer = df.select(*cols).write.mode("overwrite").option("sep", " ").option("header", False)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def read_predictions(spark, path: str, schema: str = "x double, y double, prediction double") -> DataFrame:
    """Reads exported predictions back with an explicit schema."""
    return spark.read.schema(schema).option("sep", " ").csv(path)
