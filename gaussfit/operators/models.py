"""Saved models: validation, the current model per surface, unit tables.

A saved model predicts ``f(p) = intercept + sum_j coefficients[j] *
exp(-|p - centers[j]|^2 / sigma[j]^2)``.  Note the denominator is
``sigma^2``, not ``2 sigma^2``, and activations are not normalised, so far
from every centre the prediction decays to the intercept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaussfit.functions.columns import is_finite
from gaussfit.operators.batched import StoredModels, make_model

#: Units of all models together that may be sent to every task, 32 bytes each.
COLLECTED_UNITS = 1_000_000

MODEL_COLUMNS = ["model_id", "surface_id", "trained_at", "intercept", "centers", "sigma",
                 "coefficients", "width_factor"]


def _num_units():
    return F.when(F.col("centers").isNull(), F.lit(None)).otherwise(F.size("centers")).cast("int")


def model_problem():
    """The first rule a saved model breaks, or null when it is usable."""
    centers = F.col("centers")
    good_centre = F.forall(
        centers,
        lambda c: c.isNotNull() & (F.size(c) == 2) & F.forall(c, lambda v: is_finite(v)),
    )
    return (
        F.when(centers.isNull(), F.lit("centers missing"))
        .when(F.size(centers) == 0, F.lit("no units"))
        .when(~good_centre, F.lit("centre not two finite coordinates"))
        .when(F.col("sigma").isNull() | (F.size("sigma") != F.size(centers)),
              F.lit("sigma length differs from centers"))
        .when(F.col("coefficients").isNull() | (F.size("coefficients") != F.size(centers)),
              F.lit("coefficients length differ from centers"))
        .when(~F.forall("sigma", lambda s: is_finite(s) & (s > 0)),
              F.lit("sigma not finite and positive"))
        .when(~F.forall("coefficients", lambda v: is_finite(v)), F.lit("coefficient not finite"))
        .when(~is_finite(F.col("intercept")), F.lit("intercept not finite"))
    )


def validate_saved_models(saved_models: DataFrame) -> DataFrame:
    """``model_id, surface_id, num_units, valid, reason`` for every model."""
    return saved_models.select(
        "model_id", "surface_id", _num_units().alias("num_units"),
        model_problem().alias("reason"),
    ).select("model_id", "surface_id", "num_units",
             F.col("reason").isNull().alias("valid"), "reason")


def valid_models(saved_models: DataFrame) -> DataFrame:
    """The usable saved models, all columns plus ``num_units``."""
    return (
        saved_models.select(*MODEL_COLUMNS)
        .where(model_problem().isNull())
        .withColumn("num_units", _num_units())
    )


def select_latest_model(saved_models: DataFrame) -> DataFrame:
    """Each surface's newest valid model (ties to the greatest model id)."""
    newest = F.max(F.struct("trained_at", "model_id", "num_units"))
    return (
        valid_models(saved_models)
        .groupBy("surface_id").agg(newest.alias("m"))
        .select("surface_id", F.col("m.model_id").alias("model_id"),
                F.col("m.trained_at").alias("trained_at"), F.col("m.num_units").alias("num_units"))
    )


def current_models(saved_models: DataFrame) -> DataFrame:
    """Full rows of each surface's current model."""
    latest = select_latest_model(saved_models).select("model_id")
    return valid_models(saved_models).join(latest, "model_id", "left_semi")


def model_units(models: DataFrame) -> DataFrame:
    """One row per unit, in unit order, of each given (valid) model."""
    zipped = F.arrays_zip(F.col("centers").alias("c"), F.col("sigma").alias("s"),
                          F.col("coefficients").alias("w"))
    return (
        models.select("model_id", "surface_id", "intercept",
                      F.posexplode(zipped).alias("unit_id", "u"))
        .select("model_id", "surface_id", F.col("unit_id").cast("int"),
                F.col("u.c")[0].alias("center_x"), F.col("u.c")[1].alias("center_y"),
                F.col("u.s").alias("sigma"), F.col("u.w").alias("weight"), "intercept")
    )


def stored_models(models: DataFrame, key: str = "surface_id") -> StoredModels:
    """The models of each ``key`` as a table that rows are joined with."""
    return StoredModels(models.select(F.col(key).cast("long").alias("model_key"), "model_id", "centers", "sigma",
                                      "coefficients", "intercept"))


def collect_models(models: DataFrame, key: str = "surface_id") -> dict | StoredModels:
    """The models of each ``key`` in the form that the scoring kernels take.

    Up to ``COLLECTED_UNITS`` units in all are read once, as ``key -> [model
    tuple]``, and sent to the tasks; more stay a table that rows are joined with.
    """
    stored = stored_models(models, key)
    if (models.agg(F.sum(F.size("centers"))).first()[0] or 0) > COLLECTED_UNITS:
        return stored
    table: dict = {}
    for r in stored.rows.collect():
        table.setdefault(r["model_key"], []).append(
            make_model(r["model_id"], r["centers"], r["sigma"], r["coefficients"], r["intercept"]))
    return table
