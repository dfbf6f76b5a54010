"""A table of vendor bar deliveries from which the current bars are read.

Merging a batch adds the deliveries that the table lacks, under the month of their bars, and touches no
other file. The current bar and its revisions follow from all deliveries, so the result is the same in
whatever batches and order they arrive. A merge that stops half-way leaves some of its rows; merging the
batch again adds the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.bars import VENDOR_VALUES, current_bars
from tickwise.session import checkpoint
from tickwise.sources.catalog import path_exists

KEYS = ["symbol", "bar_date"]
DELIVERY = [*KEYS, *VENDOR_VALUES, "delivered_at"]
COLUMNS = [*DELIVERY, "revisions"]
MONTH = "bar_month"
_SCHEMA = ("symbol string, bar_date date, open double, high double, low double, close double, adj_close double, "
           f"volume bigint, delivered_at timestamp, {MONTH} string")


class CurrentBarTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def deliveries(self) -> DataFrame:
        """Every distinct delivery merged so far."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(self.root)

    def read(self) -> DataFrame:
        """One row per bar: the latest delivery's values, and how many deliveries there were."""
        return current_bars(self.deliveries()).select(*COLUMNS)

    def merge(self, batch: DataFrame) -> bool:
        """Add the batch's deliveries that the table lacks; returns False when it has them all."""
        batch = batch.select(*DELIVERY, F.date_format("bar_date", "yyyy-MM").alias(MONTH)).distinct()
        months = [r[0] for r in batch.select(MONTH).distinct().collect()]
        n, o = batch.alias("n"), self.deliveries().where(F.col(MONTH).isin(months)).alias("o")
        same = F.lit(True)
        for column in [MONTH, *DELIVERY]:
            same = same & F.col(f"n.{column}").eqNullSafe(F.col(f"o.{column}"))
        fresh = checkpoint(n.join(o, same, "left_anti"))
        if fresh.isEmpty():
            return False
        fresh.hint("rebalance", MONTH).write.mode("append").partitionBy(MONTH).parquet(self.root)
        return True


def delivery_batches(bars: DataFrame, period: str = "year") -> list[tuple[dt.datetime, dt.datetime | None]]:
    """Consecutive [start, end) delivery-time ranges, one per ``period`` that has deliveries."""
    starts = (bars.select(F.date_trunc(period, F.col("delivered_at")).alias("s")).distinct()
              .orderBy("s").collect())
    values = [r["s"] for r in starts]
    return list(zip(values, [*values[1:], None]))


def upsert_batches(table: CurrentBarTable, bars: DataFrame, period: str = "year") -> int:
    """Merge every delivery batch in delivered_at order; returns how many changed the table."""
    changed = 0
    for start, end in delivery_batches(bars, period):
        part = bars.where(F.col("delivered_at") >= F.lit(start))
        changed += table.merge(part if end is None else part.where(F.col("delivered_at") < F.lit(end)))
    return changed
