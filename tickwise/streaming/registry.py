"""Current model stages kept up to date from the registry event log read as a stream.

Each micro-batch appends its events to an event store (one row per
event_id) and rebuilds the stage table from the whole store, so events that
arrive out of order, or a transition that arrives before its registration,
end in the same table as a batch rebuild. The registry log is small next to
the data tables, so the rebuild is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.tracking import model_stages
from tickwise.session import job_dir
from tickwise.sources.catalog import VersionedDataset, path_exists
from tickwise.sources.schemas import MODEL_EVENTS
from tickwise.streaming.common import run_to_completion, table_stream


def event_batch_writer(spark: SparkSession, events_path: str, stages: VersionedDataset):
    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["event_id"])
        if path_exists(spark, events_path):
            seen = spark.read.schema(MODEL_EVENTS).parquet(events_path).select("event_id")
            fresh = fresh.join(seen, "event_id", "left_anti")
        fresh.select(*MODEL_EVENTS.fieldNames()).write.mode("append").parquet(events_path)
        stages.append(model_stages(spark.read.schema(MODEL_EVENTS).parquet(events_path)))
    return apply


def stream_model_stages_from(spark: SparkSession, events: DataFrame, out_root: str) -> DataFrame:
    """Consume a streaming event DataFrame into the stage table under ``out_root``; resumable."""
    stages = VersionedDataset(spark, f"{out_root}/stages")
    run_to_completion(events, event_batch_writer(spark, f"{out_root}/events", stages),
                      f"{out_root}/checkpoint", "model_stages")
    current = stages.read()
    if current is None:
        return spark.createDataFrame([], "model_name string, version bigint, stage string, stage_since timestamp")
    return current.drop("snapshot_version")


def stream_model_stages(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stage of every registered model version, from the registry log consumed as a stream."""
    events = table_stream(spark, tables_dir, "model_events", MODEL_EVENTS)
    return stream_model_stages_from(spark, events, out_root or job_dir(spark, "stream_model_stages"))
