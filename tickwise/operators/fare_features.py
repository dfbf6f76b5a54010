"""The fare model's feature encoding as one savable ML pipeline.

Stages: pickup weekday, hour and trip duration (SQL), hour indicators,
weekday indicators, population-scaled distance and duration, and finally one
``features`` array in that order. Fitting it on the training rows and saving
it with the model means scoring applies exactly the same encoding.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from tickwise.operators.encoders import OneHotIndicators, PopulationScaler

# Microseconds up to what the clock shows, whatever the session's time zone.
_CLOCK = ("((CAST(unix_date(to_date({0})) AS BIGINT) * 86400 + hour({0}) * 3600 + minute({0}) * 60) * 1000000"
          " + CAST(extract(SECOND FROM {0}) * 1000000 AS BIGINT))")

TRIP_TIME_FEATURES_SQL = (
    "SELECT *, CAST(weekday(tpep_pickup_datetime) AS BIGINT) AS pickup_dow, "
    "CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour, "
    f"CAST({_CLOCK.format('tpep_dropoff_datetime')} - {_CLOCK.format('tpep_pickup_datetime')} AS DOUBLE) / 60000000.0 "
    "AS trip_duration FROM __THIS__"
)

ASSEMBLE_SQL = (
    "SELECT *, concat(pickup_hour_ind, pickup_dow_ind, "
    "array(trip_distance_scaled, trip_duration_scaled)) AS features FROM __THIS__"
)

SCALED = ["trip_distance", "trip_duration"]


def fare_encoding_pipeline(with_time_features: bool = True) -> Pipeline:
    stages = [SQLTransformer(statement=TRIP_TIME_FEATURES_SQL)] if with_time_features else []
    stages += [
        OneHotIndicators(inputCol="pickup_hour", outputCol="pickup_hour_ind"),
        OneHotIndicators(inputCol="pickup_dow", outputCol="pickup_dow_ind"),
        PopulationScaler(inputCols=SCALED, outputCols=[f"{c}_scaled" for c in SCALED]),
        SQLTransformer(statement=ASSEMBLE_SQL),
    ]
    return Pipeline(stages=stages)


def feature_names(encoding: PipelineModel) -> list[str]:
    """Names of the positions of ``features``: pickup_hour_7, pickup_dow_0, ..., scaled columns."""
    names = []
    for stage in encoding.stages:
        if hasattr(stage, "categories") and stage.isDefined(stage.categories):
            col = stage.getInputCol()
            names += [f"{col}_{int(v)}" for v in stage.getOrDefault(stage.categories)]
    return names + SCALED
