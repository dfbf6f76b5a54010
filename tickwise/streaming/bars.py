"""Hourly and daily bars maintained from the trade feed read as a stream.

A stateful Structured Streaming plan: an event-time watermark of five days on
``ts``, de-duplication of replayed tick_ids within that watermark, and a
streaming aggregation per (symbol, UTC hour) in update mode. The state store
(in the checkpoint) holds one aggregation buffer per open bar and the recent
tick_ids, so a late trade updates its bar and a replayed message counts once
even when its copies arrive in different micro-batches.

Bars are grouped by time windows, which carry the watermark, so a bar leaves the state once no counted
trade can reach it any more.

Each micro-batch writes the bars it changed to a folder of its own, and readers take every bar from its
newest batch. A batch that is replayed after a stop replaces only its own folder, so no other bar is ever
touched, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import is_number, time_id_key, utc_date
from tickwise.session import job_dir
from tickwise.sources.catalog import path_exists
from tickwise.sources.schemas import PRICE_TICKS
from tickwise.streaming.common import run_to_completion, table_stream

VALUES = ["open", "high", "low", "close", "volume", "trade_count"]
_VALUE_TYPES = "open double, high double, low double, close double, volume double, trade_count bigint"
HOURLY_SCHEMA = f"symbol string, bar_ts timestamp, {_VALUE_TYPES}"
DAILY_SCHEMA = f"symbol string, bar_date date, {_VALUE_TYPES}"
LATENESS = "5 days"


def streaming_hourly_bars(ticks: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """The stateful hourly bar aggregation of a streaming tick DataFrame (update mode)."""
    return _streaming_bars(ticks, "1 hour", F.col("window.start").alias("bar_ts"), lateness)


def streaming_daily_bars(ticks: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """The stateful daily (UTC calendar day) bar aggregation of a streaming tick DataFrame."""
    return _streaming_bars(ticks, "1 day", utc_date("window.start").alias("bar_date"), lateness)


def _streaming_bars(ticks: DataFrame, length: str, bar: Column, lateness: str) -> DataFrame:
    trades = (
        ticks.withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["tick_id"])
        .where(is_number("price"))
    )
    order = time_id_key("ts", "tick_id")
    bars = trades.groupBy("symbol", F.window("ts", length)).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.coalesce(F.sum(F.when(is_number("qty"), F.col("qty"))), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return bars.select("symbol", bar, *VALUES)


def read_bar_table(spark: SparkSession, bars_path: str, schema: str, bar_col: str) -> DataFrame:
    """Every bar as the newest batch that changed it left it."""
    if not path_exists(spark, bars_path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(bars_path)
    newest = rows.groupBy("symbol", bar_col).agg(F.max_by(F.struct(*VALUES), "batch_id").alias("v"))
    return newest.select("symbol", bar_col, "v.*")


def batch_writer(bars_path: str):
    """foreachBatch function: write the changed bars to the batch's own folder."""
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{bars_path}/batch_id={batch_id}")
    return write


def stream_hourly_bars_from(spark: SparkSession, ticks: DataFrame, out_root: str) -> DataFrame:
    """Consume a streaming tick DataFrame into the bar table under ``out_root``; resumable."""
    run_to_completion(streaming_hourly_bars(ticks), batch_writer(f"{out_root}/bars"),
                      f"{out_root}/checkpoint", "hourly_bars", output_mode="update")
    return read_bar_table(spark, f"{out_root}/bars", HOURLY_SCHEMA, "bar_ts")


def stream_hourly_bars(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Hourly OHLCV bars from the trade feed consumed as a stream."""
    ticks = table_stream(spark, tables_dir, "price_ticks", PRICE_TICKS)
    return stream_hourly_bars_from(spark, ticks, out_root or job_dir(spark, "stream_hourly_bars"))


def stream_daily_bars_from(spark: SparkSession, ticks: DataFrame, out_root: str) -> DataFrame:
    """Consume a streaming tick DataFrame into the daily bar table under ``out_root``; resumable."""
    run_to_completion(streaming_daily_bars(ticks), batch_writer(f"{out_root}/bars"),
                      f"{out_root}/checkpoint", "daily_bars", output_mode="update")
    return read_bar_table(spark, f"{out_root}/bars", DAILY_SCHEMA, "bar_date")


def stream_daily_bars(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Daily OHLCV bars per symbol and UTC day from the trade feed consumed as a stream."""
    ticks = table_stream(spark, tables_dir, "price_ticks", PRICE_TICKS)
    return stream_daily_bars_from(spark, ticks, out_root or job_dir(spark, "stream_daily_bars"))
