"""Earth moved between one model of a surface and the next."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaussfit.functions import volumes
from gaussfit.functions.columns import is_finite
from gaussfit.operators.models import valid_models

cloudpickle.register_pickle_by_value(volumes)

_SCHEMA = "surface_id long, prev_model_id long, next_model_id long, area double, fill double, cut double, net double"


def _volume_batches(batches):
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            old, new, box = r["old"], r["new"], [r[c] for c in ("x_min", "x_max", "y_min", "y_max")]
            fill, cut = volumes.volumes(
                box, np.array(new["centers"] + old["centers"]), np.array(new["sigma"] + old["sigma"]),
                np.array(new["coefficients"] + [-w for w in old["coefficients"]]), new["intercept"] - old["intercept"])
            rows.append((r["surface_id"], old["model_id"], new["model_id"], (box[1] - box[0]) * (box[3] - box[2]), fill, cut, fill - cut))
        kinds = [pa.int64()] * 3 + [pa.float64()] * 4
        columns = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         [c.split()[0] for c in _SCHEMA.split(", ")])


def cut_fill_volumes(saved_models: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Volume added (``fill``) and removed (``cut``) between consecutive valid models of each surface.

    Integrates over the declared extent; surfaces without a usable one are left out.
    ``fill`` and ``cut`` are off by at most 0.05 % of their sum.  The work for a pair
    depends on its units and the tolerance, not on any number of points; pairs are
    spread over the tasks.
    """
    order = Window.partitionBy("surface_id").orderBy("trained_at", "model_id")
    model = F.struct("model_id", "centers", "sigma", "coefficients", "intercept")
    pairs = valid_models(saved_models).select("surface_id", model.alias("new"), F.lag(model).over(order).alias("old")).where(
        "old IS NOT NULL")
    bounds = ["x_min", "x_max", "y_min", "y_max"]
    usable = (F.col("x_min") <= F.col("x_max")) & (F.col("y_min") <= F.col("y_max"))
    for c in bounds:
        usable &= is_finite(F.col(c))
    return pairs.join(surfaces.where(usable).select("surface_id", *bounds), "surface_id").repartition(
        "surface_id", "new.model_id").mapInArrow(_volume_batches, _SCHEMA)
