"""Lagged training examples kept current while bars arrive late or are corrected.

An example holds the deltas of the ``width`` bars before a bar, and whether that bar rose. A new or corrected bar
can change its own example and those of the next ``width`` bars, so a batch of deliveries is merged by reading the
stored bars around it, following its deliveries in time order, and storing what changed. Everything else stays.

A merge is stored as one version, which counts once it is complete. After a stop the table goes on behind the last
delivery that it holds, so no delivery is lost or counted twice, and the result is the same whatever the batches.
A task follows one symbol; as a symbol has one bar a day, a batch's share of it stays small.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.bars import current_bars
from tickwise.operators.series import labelled_bars, window_to_columns
from tickwise.session import checkpoint, ship_package
from tickwise.sources.catalog import VERSION, VersionedDataset

KEYS = ["symbol", "bar_date"]
_STATE = {"delta": "double", "to_predict": "bigint", "delivered_at": "timestamp", "window": "array<double>",
          "created_at": "timestamp", "changed_at": "timestamp", "versions": "bigint"}
_SCHEMA = "symbol string, bar_date date, " + ", ".join(f"{c} {t}" for c, t in _STATE.items())


def _same(a: list | None, b: list) -> bool:
    """Whether two lists of numbers are equal, where NULL equals NULL and NaN equals NaN."""
    return a is not None and all(x == y or (x is not None and y is not None and x != x and y != y) for x, y in zip(a, b))


def follow(stored: list[dict], deliveries: list[dict], width: int) -> list[dict]:
    """The bars that ``deliveries`` bring or whose examples they change, from one symbol's stored bars around them."""
    bars = {row["bar_date"]: row | {"label": row["to_predict"]} for row in stored}  # label: that of the example
    days, changed = sorted(bars), set()
    for at, together in groupby(sorted(deliveries, key=itemgetter("delivered_at")), itemgetter("delivered_at")):
        arrived = {row["bar_date"]: {c: row[c] for c in ("delta", "to_predict", "delivered_at")} for row in together}
        for day, values in arrived.items():
            if day not in bars:
                insort(days, day)
                bars[day] = {"bar_date": day, "window": None, "label": None, "created_at": None, "versions": 0}
            bars[day].update(values)
        changed.update(arrived)
        places = {place for first in (bisect_left(days, day) for day in arrived) for place in range(first, first + width + 1)}
        for place in places:
            if not width <= place < len(days):
                continue
            bar, window = bars[days[place]], [bars[day]["delta"] for day in days[place - width:place]]
            if not _same(bar["window"], window) or bar["label"] != bar["to_predict"]:
                bar.update(window=window, label=bar["to_predict"], created_at=bar["created_at"] or at, changed_at=at, versions=bar["versions"] + 1)
                changed.add(days[place])
    return [bars[day] for day in sorted(changed)]


class ExampleTable:
    """Examples under ``root``, one stored version per merged batch."""

    def __init__(self, spark: SparkSession, root: str, width: int):
        self.spark, self.width = spark, width
        self.store = VersionedDataset(spark, root)

    def _bars(self) -> DataFrame:
        """Every bar delivered so far, as last stored."""
        rows = self.store.history()
        if rows is None:
            return self.spark.createDataFrame([], _SCHEMA)
        return rows.groupBy(*KEYS).agg(F.max_by(F.struct(*_STATE), VERSION).alias("s")).select(*KEYS, "s.*")

    def merged_until(self) -> dt.datetime | None:
        """The latest delivery that the table holds."""
        return self._bars().agg(F.max("delivered_at")).first()[0]

    def merge(self, deliveries: DataFrame) -> None:
        """Add vendor bars delivered after those that the table holds."""
        ship_package(self.spark)
        # One row per bar and delivery time, each of which can change examples.
        each = current_bars(deliveries.withColumn("at", F.col("delivered_at")), (*KEYS, "at"), with_revisions=False)
        fresh = checkpoint(labelled_bars(each).select(
            *KEYS, "delta", F.col("to_predict").cast("bigint").alias("to_predict"), "delivered_at", F.lit(True).alias("fresh")))
        spans = fresh.groupBy("symbol").agg(F.min("bar_date").alias("low"), F.max("bar_date").alias("high"))
        side = F.when(F.col("bar_date") < F.col("low"), -1).when(F.col("bar_date") > F.col("high"), 1).otherwise(0)
        nearest = Window.partitionBy("symbol", "side").orderBy(F.abs(F.datediff("bar_date", "low")))
        around = (self._bars().join(spans, "symbol").withColumn("side", side).withColumn("nth", F.row_number().over(nearest))
                  .where((F.col("side") == 0) | (F.col("nth") <= self.width)).select(*KEYS, *_STATE, F.lit(False).alias("fresh")))
        width = self.width

        def merge_symbol(table: pa.Table) -> pa.Table:
            rows = table.to_pylist()
            found = follow([r for r in rows if not r["fresh"]], [r for r in rows if r["fresh"]], width)
            schema = table.drop_columns(["fresh"]).schema
            return pa.Table.from_pylist([{"symbol": rows[0]["symbol"], **row} for row in found], schema)

        self.store.append(around.unionByName(fresh, allowMissingColumns=True).groupBy("symbol").applyInArrow(merge_symbol, _SCHEMA))

    def read(self) -> DataFrame:
        """The current examples, when each came to be and last changed, and how many versions it has had."""
        rows = self._bars().where("window is not null")
        return window_to_columns(rows, self.width).select(
            *KEYS, *(f"day_{i}" for i in range(self.width)), "to_predict", "created_at", "changed_at", "versions")
