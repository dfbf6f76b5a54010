"""The fare model: the fare encoding followed by an L2-penalised least-squares fit, as one pipeline.

The saved ``PipelineModel`` takes raw trip rows and returns ``prediction``,
NULL where a feature is NULL or NaN. Fitting uses only rows whose features
and target are numbers.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import is_number
from tickwise.operators.fare_features import fare_encoding_pipeline, feature_names

L2_PENALTY = 1e-4
TARGET = "fare_amount"
COMPLETE = "features_complete"


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """An ML vector from an array<double> column (missing elements as 0) plus a completeness flag."""

    def __init__(self, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCol=inputCol, outputCol=outputCol).items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        arr = F.col(self.getInputCol())
        safe = F.transform(arr, lambda x: F.when(is_number(x), x).otherwise(F.lit(0.0)))
        ok = F.coalesce(F.forall(arr, lambda x: is_number(x)), F.lit(False))
        return df.withColumn(COMPLETE, ok).withColumn(self.getOutputCol(), array_to_vector(safe))


MASK_SQL = f"SELECT *, CASE WHEN {COMPLETE} THEN raw_prediction END AS prediction FROM __THIS__"


def least_squares(reg_param: float = L2_PENALTY, **params) -> LinearRegression:
    """Squared loss with an L2 penalty on the coefficients (not the intercept), solved exactly.

    ``standardization=False`` applies the penalty to the raw coefficients.
    """
    return LinearRegression(featuresCol="features_vec", labelCol=TARGET, predictionCol="raw_prediction",
                            regParam=reg_param, elasticNetParam=0.0, standardization=False,
                            solver="normal", fitIntercept=True, **params)


def fit_fare_model(train: DataFrame, reg_param: float = L2_PENALTY, **params) -> PipelineModel:
    """Fit the encoding on ``train`` (raw trips), then the linear model on its complete rows.

    The training rows are persisted (memory, spilling to disk) for the
    duration of the fit, which reads them once per fitted stage.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(train, reg_param, **params)
    finally:
        train.unpersist()


def _fit(train: DataFrame, reg_param: float, **params) -> PipelineModel:
    encoding = fare_encoding_pipeline().fit(train)
    to_vector = ArrayToVector(inputCol="features", outputCol="features_vec")
    encoded = to_vector.transform(encoding.transform(train))
    usable = encoded.where(F.col(COMPLETE) & is_number(TARGET))
    # MLlib's normal-equation solver standardises the label, which divides
    # the penalty by the label's population deviation; scaling by it gives
    # exactly the stated objective.
    label_std = usable.agg(F.stddev_pop(TARGET)).first()[0] or 1.0
    linear = least_squares(reg_param * label_std, **params).fit(usable)
    return PipelineModel(stages=[*encoding.stages, to_vector, linear, SQLTransformer(statement=MASK_SQL)])


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature name, coefficient) in feature order, then ('intercept', b)."""
    encoding = PipelineModel(stages=[s for s in model.stages if hasattr(s, "categories")])
    linear = next(s for s in model.stages if hasattr(s, "coefficients"))
    names = feature_names(encoding)
    return [*zip(names, [float(c) for c in linear.coefficients]), ("intercept", float(linear.intercept))]
