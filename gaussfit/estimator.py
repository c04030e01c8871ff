"""``pyspark.ml`` estimator and model for Gaussian RBF-network regression.

``RBFRegression`` trains with hybrid learning (k-means centres, RMS widths,
least-squares weights through the origin, see
:mod:`gaussfit.operators.fitting`); ``RBFRegressionModel`` appends
``f(x) = intercept + sum_j w_j exp(-|x - c_j|^2 / sigma_j^2)`` to every row
without a shuffle.  Both work inside ``Pipeline`` and can be saved and
loaded; the model's files are the saved-model layout of
:mod:`gaussfit.sources.model_store`.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
    MLReadable, MLReader,
    MLWritable, MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gaussfit.functions.columns import is_finite
from gaussfit.operators import batched
from gaussfit.operators.fitting import GroupSpec, check_settings, fit_groups
from gaussfit.sources import model_store


class _RBFParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    numUnits = Param(Params._dummy(), "numUnits", "number of Gaussian units k (>= 1)",
                     typeConverter=TypeConverters.toInt)
    widthFactor = Param(Params._dummy(), "widthFactor",
                        "width factor alpha: sigma = alpha * RMS member distance (> 0)",
                        typeConverter=TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "k-means iteration cap",
                    typeConverter=TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "k-means convergence tolerance",
                typeConverter=TypeConverters.toFloat)
    centers = Param(Params._dummy(), "centers",
                    "optional fixed unit centres (list of coordinate lists); skips k-means",
                    typeConverter=TypeConverters.identity)

    def __init__(self):
        super().__init__()
        self._setDefault(numUnits=1, widthFactor=1.0, seed=0, maxIter=20, tol=1e-4,
                         featuresCol="features", labelCol="label", predictionCol="prediction")

    def getNumUnits(self) -> int:
        return self.getOrDefault(self.numUnits)

    def getWidthFactor(self) -> float:
        return self.getOrDefault(self.widthFactor)


def feature_array(df: DataFrame, col: str):
    """The features column as ``array<double>`` (vectors or numeric arrays)."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, VectorUDT):
        return vector_to_array(F.col(col))
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda v: v.cast("double"))
    raise TypeError(f"column {col} must be a vector or a numeric array, not {dtype.simpleString()}")


class RBFRegression(Estimator, _RBFParams, DefaultParamsReadable, DefaultParamsWritable):
    """Gaussian RBF-network regressor trained by hybrid learning."""

    @keyword_only
    def __init__(self, *, numUnits=1, widthFactor=1.0, seed=0, maxIter=20, tol=1e-4,
                 featuresCol="features", labelCol="label", predictionCol="prediction",
                 centers=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def setNumUnits(self, value: int):
        return self._set(numUnits=value)

    def setWidthFactor(self, value: float):
        return self._set(widthFactor=value)

    def setSeed(self, value: int):
        return self._set(seed=value)

    def setCenters(self, value):
        return self._set(centers=value)

    def setFeaturesCol(self, value):
        return self._set(featuresCol=value)

    def setLabelCol(self, value):
        return self._set(labelCol=value)

    def setPredictionCol(self, value):
        return self._set(predictionCol=value)

    def _fit(self, dataset: DataFrame) -> "RBFRegressionModel":
        k, alpha = self.getNumUnits(), self.getWidthFactor()
        check_settings(k, alpha)
        fcol, lcol = self.getFeaturesCol(), self.getLabelCol()
        # A private projection: the caller's other columns never clash with ours.
        rows = dataset.select(F.lit(0).cast("bigint").alias("key"),
                              feature_array(dataset, fcol).alias("features"),
                              F.col(lcol).cast("double").alias("label"))
        check = rows.agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("features").isNull() | F.col("label").isNull()
                           | ~F.forall("features", lambda v: is_finite(v))
                           | ~is_finite(F.col("label")), 1)).alias("bad"),
            F.min(F.size("features")).alias("dmin"), F.max(F.size("features")).alias("dmax"),
        ).first()
        if check["n"] == 0:
            raise ValueError("cannot fit an RBF network to an empty dataset")
        if check["bad"]:
            raise ValueError(f"{check['bad']} rows have null or non-finite features or label")
        if check["dmin"] != check["dmax"]:
            raise ValueError("feature vectors have different lengths")
        centers = None
        if self.isDefined(self.centers) and self.getOrDefault(self.centers) is not None:
            centers = np.asarray(self.getOrDefault(self.centers), dtype=np.float64)
            if centers.ndim != 2 or centers.shape[1] != check["dmin"]:
                raise ValueError("fixed centres do not match the feature dimension")
        spec = GroupSpec(k, int(self.getOrDefault(self.seed)), (alpha,), centers)
        result = fit_groups(rows, {0: spec}, max_iter=self.getOrDefault(self.maxIter),
                            tol=self.getOrDefault(self.tol))
        m = result.models[0]
        model = RBFRegressionModel(centers=m.centers.tolist(), sigma=m.sigma.tolist(),
                                   coefficients=m.weights.tolist(), intercept=m.intercept)
        model.member_count = m.member_count.tolist()
        model.training_rss = m.rss
        return self._copyValues(model)


class RBFRegressionModel(Model, _RBFParams, MLWritable, MLReadable):
    """A fitted RBF network; scoring is a narrow map over Arrow batches."""

    def __init__(self, centers=None, sigma=None, coefficients=None, intercept=0.0):
        super().__init__()
        self.centers_ = [list(map(float, c)) for c in (centers or [])]
        self.sigma_ = [float(s) for s in (sigma or [])]
        self.coefficients_ = [float(w) for w in (coefficients or [])]
        self.intercept_ = float(intercept)
        self.member_count = None
        self.training_rss = None

    @property
    def numUnits_(self) -> int:
        return len(self.sigma_)

    def getCenters(self):
        return self.centers_

    def getSigma(self):
        return self.sigma_

    def getCoefficients(self):
        return self.coefficients_

    def getIntercept(self):
        return self.intercept_

    def setPredictionCol(self, value):
        return self._set(predictionCol=value)

    def setFeaturesCol(self, value):
        return self._set(featuresCol=value)

    def units(self, spark) -> DataFrame:
        """The model as a table: ``unit_id, center, sigma, weight``."""
        rows = [(j, c, s, w) for j, (c, s, w) in
                enumerate(zip(self.centers_, self.sigma_, self.coefficients_))]
        return spark.createDataFrame(rows, "unit_id int, center array<double>, sigma double, "
                                           "weight double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fcol, pcol = self.getFeaturesCol(), self.getPredictionCol()
        d = len(self.centers_[0]) if self.centers_ else 0
        rows = dataset.withColumn("__rbf_key", F.lit(0).cast("bigint")) \
                      .withColumn("__rbf_x", feature_array(dataset, fcol))
        bad = rows.where(F.size("__rbf_x") != F.lit(d)).limit(1).count()
        if bad:
            raise ValueError(f"this model takes {d} features; some rows of {fcol} have another count")
        model = batched.make_model(0, self.centers_, self.sigma_, self.coefficients_,
                                   self.intercept_)
        scored = batched.score(rows, {0: [model]}, "__rbf_key", ["__rbf_x"],
                               key_name="__rbf_model", pred_name=pcol)
        return scored.drop("__rbf_key", "__rbf_x", "__rbf_model")

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, instance: RBFRegressionModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        m = self.instance
        row = [(m.intercept_, m.centers_, m.sigma_, m.coefficients_)]
        (self.sparkSession.createDataFrame(row, "intercept double, centers array<array<double>>, "
                                                "sigma array<double>, coefficients array<double>")
         .repartition(1).write.parquet(f"{path}/data"))


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> RBFRegressionModel:
        model_store.read_metadata(self.sparkSession, path)
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        r = model_store.read_model_data(self.sparkSession, path)
        model = RBFRegressionModel([list(c) for c in r["centers"]], list(r["sigma"]),
                                   list(r["coefficients"]), r["intercept"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
