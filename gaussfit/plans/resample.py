"""End-to-end jobs: file to fitted surface to exported predictions.

``resample_surface`` is the whole program a surveyor runs: read a training
point file, fit an RBF network, read a query file, write the predictions as
space-delimited text and save the model, each to its own path.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaussfit.estimator import RBFRegression, RBFRegressionModel
from gaussfit.operators.fitting import check_settings
from gaussfit.sources import point_files
from gaussfit.sources.predictions import check_separate, write_predictions


def surface_pipeline(k: int, alpha: float, seed: int, features=("x", "y"), label: str = "z") -> Pipeline:
    """Assembler plus RBF regressor on raw coordinate columns."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="features"),
        RBFRegression(numUnits=k, widthFactor=alpha, seed=seed, labelCol=label),
    ])


def resample_surface(spark: SparkSession, train_path: str, query_path: str, predictions_path: str,
                     model_path: str, k: int = 200, alpha: float = 3.0, seed: int = 1995) -> DataFrame:
    """Fits the training file, scores the query file, writes both outputs.

    Fails before writing anything when the output paths overlap, the training
    file has no accepted line, ``k < 1`` or ``alpha <= 0``.  After saving, the
    model is loaded back and must predict identically.  Returns
    ``line_no, x, y, prediction`` of the accepted query lines.
    """
    check_settings(k, alpha)
    check_separate(predictions_path, model_path)
    train = point_files.training_points(
        point_files.parse_point_lines(point_files.read_point_files(spark, train_path), "train"))
    query = point_files.query_points(
        point_files.parse_point_lines(point_files.read_point_files(spark, query_path), "query"))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.limit(1).count() == 0:
            raise ValueError(f"{train_path} has no accepted training line")
        fitted = surface_pipeline(k, alpha, seed).fit(train)
    finally:
        train.unpersist()
    pred = fitted.transform(query).select("line_no", "x", "y", "prediction").persist(
        StorageLevel.MEMORY_AND_DISK)
    write_predictions(pred, predictions_path)
    model = fitted.stages[-1]
    model.write().overwrite().save(model_path)
    reloaded = RBFRegressionModel.load(model_path)
    again = reloaded.setPredictionCol("again").transform(
        fitted.stages[0].transform(query)).select("line_no", "again")
    diff = pred.join(again, "line_no").where(~F.col("prediction").eqNullSafe(F.col("again")))
    if diff.limit(1).count():
        raise RuntimeError("the reloaded model predicts differently")
    return pred


def fit_score_chain(spark: SparkSession, train: DataFrame, queries: DataFrame, chain_path: str,
                    k: int = 200, alpha: float = 3.0, seed: int = 1995) -> DataFrame:
    """Fits assembler + regressor on raw columns, saves and reloads the chain.

    Returns ``query_id, prediction, reloaded_prediction``: both chains score
    the same rows in one pass, so no join of predictions is needed.
    """
    fitted = surface_pipeline(k, alpha, seed).fit(train.select("x", "y", "z"))
    fitted.write().overwrite().save(chain_path)
    reloaded = PipelineModel.load(chain_path)
    reloaded.stages[-1].setPredictionCol("reloaded_prediction")
    first = fitted.transform(queries.select("query_id", "x", "y")).drop("features")
    return reloaded.transform(first).select("query_id", "prediction", "reloaded_prediction")
