"""Feature encoders as ML pipeline stages that are fitted on training rows and saved with the model.

``OneHotIndicators`` keeps one indicator per observed value (none dropped,
ascending numeric order) and fails on values it has not seen, where MLlib's
encoder sizes by the largest index. ``PopulationScaler`` divides by the
population standard deviation (1 for a constant column), where MLlib's
scaler uses the sample deviation. Both fit with one distributed aggregation
and apply as plain column expressions, so scoring stays code-generated.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import is_number



class OneHotIndicatorsModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    categories = Param(Params._dummy(), "categories", "fitted values, ascending", TypeConverters.toListFloat)

    def __init__(self, inputCol: str | None = None, outputCol: str | None = None,
                 categories: list[float] | None = None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCol=inputCol, outputCol=outputCol,
                                           categories=categories).items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        c = F.col(self.getInputCol())
        values = self.getOrDefault(self.categories)
        known = F.coalesce(c.isin(values), F.lit(False)) if values else F.lit(False)
        message = F.concat(F.lit(f"value not seen when fitting {self.getInputCol()}: "),
                           F.coalesce(c.cast("string"), F.lit("NULL")))
        indicators = F.array(*[(c == F.lit(v)).cast("double") for v in values]) if values else F.array()
        encoded = F.when(~known, F.raise_error(message)).otherwise(indicators.cast("array<double>"))
        return df.withColumn(self.getOutputCol(), encoded)


class OneHotIndicators(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCol=inputCol, outputCol=outputCol).items() if v is not None})

    def _fit(self, df: DataFrame) -> OneHotIndicatorsModel:
        c = self.getInputCol()
        values = (df.select(F.col(c).cast("double").alias("v")).where(F.col("v").isNotNull()).distinct().collect())
        return OneHotIndicatorsModel(c, self.getOutputCol(), sorted(r["v"] for r in values))


class PopulationScalerModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population standard deviations", TypeConverters.toListFloat)

    def __init__(self, inputCols: list[str] | None = None, outputCols: list[str] | None = None,
                 means: list[float] | None = None, stds: list[float] | None = None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols, means=means,
                                           stds=stds).items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, o, m, s in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.means),
                              self.getOrDefault(self.stds)):
            divisor = s if s not in (0.0, None) and s == s else 1.0
            out[o] = (F.col(c).cast("double") - F.lit(m)) / F.lit(divisor)
        return df.withColumns(out)


class PopulationScaler(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        self._set(**{k: v for k, v in dict(inputCols=inputCols, outputCols=outputCols).items() if v is not None})

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            v = F.when(is_number(c), F.col(c).cast("double"))
            aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        stds = [float(row[f"s{i}"]) if row[f"s{i}"] is not None else 0.0 for i in range(len(cols))]
        return PopulationScalerModel(cols, self.getOutputCols(), means, stds)
