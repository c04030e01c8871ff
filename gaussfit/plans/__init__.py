"""Whole jobs over a folder of tables: ``job(spark, folder) -> DataFrame``.

Each job reads the tables it needs from ``folder`` (one Parquet file per
table), composes the operators, and returns its result lazily unless the job
itself must write (curated tables, exports, saved models).
"""
