"""Scoring trips with a registered fare model as they arrive, each trip exactly once.

Each micro-batch keeps one row per trip_id, drops trips already in the
prediction table (anti-join), scores the rest with the model version
resolved from the registry, and appends them. A replayed batch finds its
trips already scored, so the table never holds a trip twice. Predictions are
partitioned by pickup date; a re-sent trip keeps its pickup time, so the
anti-join reads only the dates present in the batch.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.catalog import path_exists
from tickwise.streaming.common import run_to_completion

PREDICTIONS = "trip_id bigint, prediction double, scored_version bigint"
STORED = PREDICTIONS + ", pickup_date date"


def scoring_batch_writer(spark: SparkSession, model: PipelineModel, version: int, predictions_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["trip_id"]).withColumn(
            "pickup_date", F.to_date(F.col("tpep_pickup_datetime")))
        if path_exists(spark, predictions_path):
            days = [r["pickup_date"] for r in fresh.select("pickup_date").distinct().collect()]
            done = (spark.read.schema(STORED).parquet(predictions_path)
                    .where(F.col("pickup_date").isin(days)).select("pickup_date", "trip_id"))
            fresh = fresh.join(done, ["pickup_date", "trip_id"], "left_anti")
        scored = model.transform(fresh).select(
            "trip_id", "prediction", F.lit(int(version)).cast("bigint").alias("scored_version"), "pickup_date")
        scored.write.mode("append").partitionBy("pickup_date").parquet(predictions_path)
    return apply


def stream_fare_scoring(spark: SparkSession, trips: DataFrame, model_path: str, version: int,
                        out_root: str) -> DataFrame:
    """Score a streaming trip DataFrame with the saved fare model; returns the prediction table."""
    model = PipelineModel.load(model_path)
    run_to_completion(trips, scoring_batch_writer(spark, model, version, f"{out_root}/predictions"),
                      f"{out_root}/checkpoint", "fare_scoring")
    if not path_exists(spark, f"{out_root}/predictions"):
        return spark.createDataFrame([], PREDICTIONS)
    return spark.read.schema(STORED).parquet(f"{out_root}/predictions").select("trip_id", "prediction",
                                                                                "scored_version")
