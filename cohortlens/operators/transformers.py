"""Pipeline stages the prepared matrix needs before MLlib learners.

The matrix stores each sample's features as ``array<double>`` in a stored
feature order. These stages turn it into the vectors MLlib expects and are
saved with the fitted pipeline, so a reloaded model applies exactly the same
scaling and feature map:

* ``ArrayStandardScaler`` -- per-position mean and *population* standard
  deviation fitted on the training rows (MLlib's StandardScaler uses the
  sample deviation); a constant position maps to 0.
* ``RandomFourierFeatures`` -- the random feature map of Rahimi and Recht
  (2007) that approximates an RBF kernel, so a linear SVM on its output
  behaves like a kernel SVM without a quadratic kernel matrix.
* ``ArrayToVector`` and ``MarginFeature`` -- column adapters.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType


def _scaled(values, means: list[float], sds: list[float]):
    """(x - mean) / sd per position, 0 where sd is 0. Rows of another width than
    the fitted one are an error. A fit on no rows knows no features and gives empty arrays."""
    if not means:
        return F.array().cast("array<double>")
    m, s = (F.array(*[F.lit(float(v)) for v in fitted]) for fitted in (means, sds))
    wrong = F.raise_error(F.format_string(f"a row has %d features, the model has {len(means)}", F.size(values)))
    checked = F.when(F.size(values) != len(means), wrong).otherwise(values)
    return F.transform(checked, lambda x, i: F.when(F.element_at(s, i + 1) == 0, F.lit(0.0))
                       .otherwise((x - F.element_at(m, i + 1)) / F.element_at(s, i + 1)))


class ArrayStandardScalerModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable,
                               DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "per-position training means",
                  typeConverter=TypeConverters.toListFloat)
    sds = Param(Params._dummy(), "sds", "per-position population standard deviations",
                typeConverter=TypeConverters.toListFloat)

    def __init__(self, inputCol="values", outputCol="scaled", means=None, sds=None):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, means=list(means or []), sds=list(sds or []))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), _scaled(F.col(self.getInputCol()),
                                                          self.getOrDefault(self.means),
                                                          self.getOrDefault(self.sds)))


class ArrayStandardScaler(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable,
                          DefaultParamsWritable):
    """Fits per-position mean and population sd over ``array<double>`` rows.

    The statistics come from one ``Summarizer`` pass (a tree aggregate of
    per-partition partials, no shuffle of exploded cells); only one mean and
    one deviation per feature reach the driver.
    """

    def __init__(self, inputCol="values", outputCol="scaled"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _fit(self, df: DataFrame) -> ArrayStandardScalerModel:
        vec = array_to_vector(F.col(self.getInputCol()))
        # Grouped by a constant, so that no rows give no statistics instead of an error.
        row = df.groupBy(F.lit(1)).agg(Summarizer.metrics("mean", "variance", "count").summary(vec).alias("s")).first()
        if row is None:
            return ArrayStandardScalerModel(self.getInputCol(), self.getOutputCol())
        s = row["s"]
        n = int(s["count"])
        means = [float(v) for v in s["mean"].toArray()]
        variances = s["variance"].toArray()
        factor = (n - 1) / n
        sds = [math.sqrt(max(float(v) * factor, 0.0)) for v in variances]
        # A deviation that is zero up to rounding marks a constant feature.
        sds = [0.0 if sd <= 1e-12 * max(1.0, abs(m)) else sd for sd, m in zip(sds, means)]
        return ArrayStandardScalerModel(self.getInputCol(), self.getOutputCol(), means, sds)


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                    DefaultParamsWritable):
    """``array<double>`` to an MLlib dense vector."""

    def __init__(self, inputCol="values", outputCol="features"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), array_to_vector(F.col(self.getInputCol())))


class MarginFeature(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                    DefaultParamsWritable):
    """The class-1 margin of a raw prediction vector as a one-element vector
    (the input of a Platt-style probability fit)."""

    def __init__(self, inputCol="svm_raw", outputCol="margin"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        margin = vector_to_array(F.col(self.getInputCol()))[1]
        return df.withColumn(self.getOutputCol(), array_to_vector(F.array(margin)))


def _fourier_batches(in_col: str, out_col: str, w: np.ndarray, b: np.ndarray):
    """A mapInPandas function: cos(x W^T + b) * sqrt(2 / D) per Arrow batch.

    ``w`` and ``b`` travel once with each task (their size depends on the
    feature count, not on the rows); each batch is one NumPy product.
    """
    d_in = w.shape[1]
    factor = math.sqrt(2.0 / w.shape[0])

    def run(batches):
        for pdf in batches:
            if len(pdf):
                x = np.vstack([np.asarray(v, dtype=float) for v in pdf[in_col]])
                if x.shape[1] != d_in:
                    raise ValueError(f"rows have {x.shape[1]} features, the model has {d_in}")
                z = np.cos(x @ w.T + b) * factor
                pdf[out_col] = list(z)
            else:
                pdf[out_col] = pd.Series([], dtype=object)
            yield pdf
    return run


class RandomFourierFeaturesModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable,
                                 DefaultParamsWritable):
    weights = Param(Params._dummy(), "weights", "row-major D x d projection",
                    typeConverter=TypeConverters.toListFloat)
    offsets = Param(Params._dummy(), "offsets", "D phase offsets",
                    typeConverter=TypeConverters.toListFloat)

    def __init__(self, inputCol="scaled", outputCol="fourier", weights=None, offsets=None):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, weights=list(weights or []),
                  offsets=list(offsets or []))

    def _transform(self, df: DataFrame) -> DataFrame:
        b = np.asarray(self.getOrDefault(self.offsets), dtype=float)
        w = np.asarray(self.getOrDefault(self.weights), dtype=float).reshape(b.shape[0], -1)
        out = self.getOutputCol()
        schema = StructType([f for f in df.schema.fields if f.name != out]
                            + [StructField(out, ArrayType(DoubleType()))])
        return df.drop(out).mapInPandas(_fourier_batches(self.getInputCol(), out, w, b), schema)


class RandomFourierFeatures(Estimator, HasInputCol, HasOutputCol, HasSeed, DefaultParamsReadable,
                            DefaultParamsWritable):
    """Random Fourier map for an RBF kernel exp(-gamma * ||x - y||^2).

    gamma defaults to 1 / (d * var(X)) over all training cells (the usual
    "scale" choice); W ~ N(0, 2 gamma), b ~ U(0, 2 pi), drawn from ``seed``.
    """

    numFeatures = Param(Params._dummy(), "numFeatures", "output dimension D",
                        typeConverter=TypeConverters.toInt)
    gamma = Param(Params._dummy(), "gamma", "kernel width; <= 0 means 1 / (d * var)",
                  typeConverter=TypeConverters.toFloat)

    def __init__(self, inputCol="scaled", outputCol="fourier", numFeatures=256, gamma=0.0, seed=42):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, numFeatures=numFeatures, gamma=gamma, seed=seed)

    def _fit(self, df: DataFrame) -> RandomFourierFeaturesModel:
        col = F.col(self.getInputCol())
        width = df.select(F.max(F.size(col)).alias("d")).first()["d"] or 0
        gamma = self.getOrDefault(self.gamma)
        if gamma <= 0:
            var = df.select(F.explode(col).alias("x")).agg(F.var_pop("x").alias("v")).first()["v"] or 0.0
            gamma = 1.0 / (width * var) if width and var > 0 else 1.0
        rng = np.random.default_rng(self.getOrDefault(self.seed))
        d_out = self.getOrDefault(self.numFeatures)
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d_out, max(width, 1)))
        b = rng.uniform(0.0, 2.0 * math.pi, size=d_out)
        return RandomFourierFeaturesModel(self.getInputCol(), self.getOutputCol(),
                                          w.ravel().tolist(), b.tolist())

