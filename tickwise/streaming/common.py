"""Running a file stream to completion with a checkpoint.

Every stream here uses ``foreachBatch`` with an idempotent batch function:
a micro-batch that is replayed after a failure finds its rows already
applied and changes nothing, so the checkpoint plus the sink give
exactly-once results. ``availableNow`` processes what is there and stops, so
a job can be rerun on a schedule and resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise.sources.catalog import is_directory


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, name_glob: str | None = None) -> DataFrame:
    """A stream of the files in folder ``path`` (only names matching ``name_glob``), oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.load(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the tables folder consumed as a stream: its file ``name``.parquet, or a folder of that name."""
    folder = tables_dir.rstrip("/")
    if is_directory(spark, f"{folder}/{name}.parquet"):
        return file_stream(spark, f"{folder}/{name}.parquet", schema, max_files_per_trigger=max_files_per_trigger)
    return file_stream(spark, folder, schema, max_files_per_trigger=max_files_per_trigger,
                       name_glob=f"{name}.parquet")


def run_to_completion(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str | None = None, output_mode: str = "append") -> None:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(batch_fn)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or ''} failed: {query.exception()}")
