"""Landing and storage jobs: the trade feed table, named tables, snapshots and prediction files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import job_dir
from tickwise.sources.catalog import VersionedDataset, table_scan
from tickwise.sources.files import drop_vectors, read_predictions, write_predictions
from tickwise.sources.tables import read_table
from tickwise.sources.ticks import land_ticks


def ingest_price_ticks(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Land the trade feed in a trade_date-partitioned table, one row per tick_id; safe to rerun."""
    return land_ticks(spark, read_table(spark, tables_dir, "price_ticks"),
                      target or f"{job_dir(spark, 'ingest_price_ticks')}/ticks")


def read_named_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored table by its catalog name, as a distributed DataFrame."""
    return table_scan(spark, name)


def latest_snapshot(spark: SparkSession, root: str, schema: str = "") -> DataFrame:
    """The rows of the newest version of a versioned dataset, with snapshot_version.

    Without any version there are no rows; ``schema`` names the columns to return then.
    """
    rows = VersionedDataset(spark, root).read()
    columns = ", ".join(filter(None, ["snapshot_version bigint", schema]))
    return spark.createDataFrame([], columns) if rows is None else rows


def sink_predictions(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write scored rows (vector columns dropped) as Parquet or CSV and read them back."""
    write_predictions(df, path, fmt)
    return read_predictions(df.sparkSession, path, fmt, drop_vectors(df).schema)


INGEST_PRICE_TICKS_SQL = """
SELECT CAST(ts AS DATE) AS trade_date, tick_id, symbol, ts, price, qty, venue, side, conditions, ingest_ts
FROM (SELECT DISTINCT * FROM price_ticks)
"""
