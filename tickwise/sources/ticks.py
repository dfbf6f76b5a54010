"""Landing the raw trade feed in a table partitioned by trade date, exactly once per trade.

A load reads the feed with its declared schema, keeps one row per tick_id,
and appends only trades the table does not hold yet (an anti-join on
(trade_date, tick_id), which prunes to the dates being loaded). Appended
files become visible only when the write job commits, so a stopped load
leaves the table as it was, and loading again, or resuming, appends exactly
the missing trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import utc_date
from tickwise.sources.catalog import path_exists
from tickwise.sources.schemas import PRICE_TICKS

LANDED = T.StructType([T.StructField("trade_date", T.DateType(), True), *PRICE_TICKS.fields])


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed table with trade_date first (the partition column)."""
    return spark.read.schema(LANDED).parquet(target).select(*LANDED.fieldNames())


def land_ticks(spark: SparkSession, ticks: DataFrame, target: str) -> DataFrame:
    """Append the trades of ``ticks`` that ``target`` lacks; returns the whole table as read back.

    Only the trade-date partitions the load touches are read for the
    anti-join (copies of a trade share its date), so the cost of a load
    follows the load, not the size of the table.
    """
    fresh = ticks.dropDuplicates(["tick_id"]).withColumn("trade_date", utc_date("ts"))
    if path_exists(spark, target):
        days = [r["d"] for r in ticks.select(utc_date("ts").alias("d")).distinct().collect()]
        present = (read_landed(spark, target).where(F.col("trade_date").isin(days))
                   .select("trade_date", "tick_id"))
        fresh = fresh.join(present, ["trade_date", "tick_id"], "left_anti")
    # Sorted within each task by (date, symbol, time): files hold few dates and
    # tight per-symbol ranges, so later reads of one symbol skip most row groups.
    # Even shares of whole dates first, so that no task writes a file for every date.
    (fresh.select(*LANDED.fieldNames()).hint("rebalance", "trade_date").sortWithinPartitions("trade_date", "symbol", "ts")
     .write.mode("append").partitionBy("trade_date")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "1").parquet(target))
    return read_landed(spark, target)
