"""Where jobs put the tables and checkpoints they write.

Jobs write under the shared folder named by ``spark.checkpoint.dir``, which
driver and executors all reach.  A session on one machine (``local[...]``)
that has none gets a fresh temporary folder; on a cluster a missing setting is
an error, since a folder of one machine would lose the other machines' rows.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    context = spark.sparkContext
    path = spark.conf.get(_CONF_KEY, None)
    if not path:
        current = context._jsc.sc().getCheckpointDir()
        path = current.get() if current.isDefined() else None
    if not path:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError(f"set {_CONF_KEY} to a folder that driver and executors share")
        path = tempfile.mkdtemp(prefix="gaussfit-")
        context.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder path for one run of job ``name``; nothing else uses it."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps start from the files, so lost executors cost no earlier work
    and every reader sees the same rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
