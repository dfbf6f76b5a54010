"""Error measures of numeric predictions, per run, and user-defined metrics.

Input is a scored table with ``run_id``, ``prediction`` and ``target``. Exact
repeated rows count once; rows whose prediction or target is NULL or NaN are
left out. All measures of a run come from one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import is_number

RUN = "run_id"
PCT_EPS = 2.220446049250313e-16  # float64 machine epsilon, floor of |target| in MAPE



def _p() -> Column:
    return F.col("prediction")


def _t() -> Column:
    return F.col("target")


def _err() -> Column:
    return F.col("prediction") - F.col("target")


def evaluated_rows(scores: DataFrame, prediction: str = "prediction", target: str = "target") -> DataFrame:
    return scores.distinct().where(is_number(prediction) & is_number(target))


def builtin_metrics() -> dict[str, Column]:
    """Aggregate expressions of the built-in measures over (prediction, target)."""
    mse = F.avg(_err() * _err())
    mae = F.avg(F.abs(_err()))
    sst = F.var_pop(_t()) * F.count(F.lit(1))
    sse = F.sum(_err() * _err())
    return {
        "n": F.count(F.lit(1)),
        "mean_squared_error": mse,
        "root_mean_squared_error": F.sqrt(mse),
        "mean_absolute_error": mae,
        "max_error": F.max(F.abs(_err())),
        "r2_score": F.when(sst != 0, 1 - sse / sst),
        "mean_absolute_percentage_error": F.avg(F.abs(_err()) / F.greatest(F.abs(_t()), F.lit(PCT_EPS))),
    }


def weighted_mse_expr() -> Column:
    """sum((p - t)^2 / p) / sum(1 / p), weights from the prediction.

    Negative weights are kept. NULL when any prediction is 0 or the weights
    sum to 0 (the zero guard keeps ANSI division from failing the job).
    """
    nonzero = _p() != 0
    num = F.sum(F.when(nonzero, _err() * _err() / _p()))
    den = F.sum(F.when(nonzero, 1.0 / _p()))
    return F.when((F.count_if(~nonzero) == 0) & (den != 0), num / den)


def regression_metrics(scores: DataFrame) -> DataFrame:
    """n, MSE, RMSE, MAE, max error, R2 and MAPE per run."""
    m = builtin_metrics()
    return evaluated_rows(scores).groupBy(RUN).agg(*[expr.alias(name) for name, expr in m.items()])


def weighted_mse(scores: DataFrame) -> DataFrame:
    return evaluated_rows(scores).groupBy(RUN).agg(weighted_mse_expr().alias("weighted_mean_squared_error"))


@dataclass(frozen=True)
class CustomMetric:
    """A named aggregate over prediction and target with a direction.

    ``fn`` receives the built-in aggregate expressions by name and returns an
    aggregate Column; it may also use ``prediction`` and ``target`` directly.
    """
    name: str
    fn: Callable[[dict[str, Column]], Column]
    greater_is_better: bool


STANDARD_CUSTOM_METRICS = [
    CustomMetric("weighted_mean_squared_error", lambda b: weighted_mse_expr(), False),
    CustomMetric("rmse_to_mae", lambda b: F.when(b["mean_absolute_error"] != 0,
                                                  b["root_mean_squared_error"] / b["mean_absolute_error"]),
                 False),
]


def custom_metrics(scores: DataFrame, metrics: list[CustomMetric] = STANDARD_CUSTOM_METRICS) -> DataFrame:
    """One row per run and metric: value and direction, all in one aggregation."""
    builtin = builtin_metrics()
    values = [m.fn(builtin).cast("double").alias(f"_m{i}") for i, m in enumerate(metrics)]
    agg = evaluated_rows(scores).groupBy(RUN).agg(*values)
    rows = F.array(*[
        F.struct(F.lit(m.name).alias("metric"), F.col(f"_m{i}").alias("value"),
                 F.lit(m.greater_is_better).alias("greater_is_better"))
        for i, m in enumerate(metrics)])
    return agg.select(RUN, F.inline(rows))


def worst_predictions(scores: DataFrame, k: int = 10, key: str = "trip_id") -> DataFrame:
    """Per run, the k rows with the largest |prediction - target|.

    Ties go to the smaller key, then the smaller prediction. The top-k window
    is limited per map partition before the shuffle, so a large run sends at
    most k rows per partition.
    """
    w = Window.partitionBy(RUN).orderBy(F.abs(_err()).desc(), F.col(key).asc(), _p().asc())
    ranked = evaluated_rows(scores).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(RUN, F.col("rank").cast("bigint").alias("rank"), key, "target", "prediction",
                         _err().alias("error"))
