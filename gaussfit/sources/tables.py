"""Reading the input tables of a folder.

Each table is ``<folder>/<name>.parquet``, a Parquet file or a folder of them,
possibly followed by parts ``<name>-*.parquet`` delivered later.  Reads are lazy,
so later projections and filters reach the Parquet scan (``ReadSchema`` /
``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_paths(folder: str, name: str) -> str:
    """Path glob of a table in ``folder``: ``<name>.parquet`` and later parts ``<name>-*.parquet``."""
    return f"{folder.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder`` (its main file or folder and any parts)."""
    return spark.read.parquet(table_paths(folder, name))


class Tables:
    """Lazy access to the tables of one folder, by attribute or name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
