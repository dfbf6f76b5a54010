"""Bar laws on the trade feed, and bar building on rows built here (replays, NULL/NaN prices, ties)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickwise.functions.columns import utc_date
from tickwise.operators.bars import combine_bars, current_bars, daily_bars_from_ticks, hourly_bars
from tickwise.sources.schemas import DAILY_BARS, PRICE_TICKS
from tickwise.sources.tables import read_table

NAN = float("nan")


def test_bar_laws(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "price_ticks")
    bars = hourly_bars(ticks)
    assert bars.where((F.col("low") > F.col("open")) | (F.col("close") > F.col("high"))).count() == 0
    counted = ticks.where(F.col("price").isNotNull() & ~F.isnan("price")).select("tick_id").distinct().count()
    assert bars.agg(F.sum("trade_count")).first()[0] == counted


def test_daily_bars_equal_combined_hourly_bars(spark, odd_dir):
    ticks = read_table(spark, odd_dir, "price_ticks")
    combined = combine_bars(hourly_bars(ticks).withColumn("bar_date", utc_date("bar_ts")),
                            ["symbol", "bar_date"], "bar_ts")
    daily = daily_bars_from_ticks(ticks)
    cols = ["symbol", "bar_date", "open", "high", "low", "close", "trade_count"]
    assert combined.select(*cols).exceptAll(daily.select(*cols)).count() == 0
    assert daily.select(*cols).exceptAll(combined.select(*cols)).count() == 0


def test_bar_rules_on_built_rows(spark):
    t = dt.datetime(2025, 3, 3, 10, 15, tzinfo=dt.timezone.utc)
    rows = [
        (1, "S", t, 10.0, 1.0, None, None, None, t),
        (1, "S", t, 10.0, 1.0, None, None, None, t),          # replayed copy
        (2, "S", t, 12.0, None, None, None, None, t),         # same time: tick id breaks the tie
        (3, "S", t + dt.timedelta(minutes=5), None, 5.0, None, None, None, t),   # no price: ignored
        (4, "S", t + dt.timedelta(minutes=6), NAN, 5.0, None, None, None, t),    # NaN price: ignored
        (5, "S", t + dt.timedelta(minutes=7), 0.0, NAN, None, None, None, t),    # price 0 counts
    ]
    bar = hourly_bars(spark.createDataFrame(rows, PRICE_TICKS)).first()
    assert (bar["open"], bar["high"], bar["low"], bar["close"]) == (10.0, 12.0, 0.0, 0.0)
    assert (bar["volume"], bar["trade_count"]) == (1.0, 3)


def test_current_bar_tie_break(spark):
    d, t1, t2 = dt.date(2025, 1, 2), dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 4)
    rows = [
        ("S", d, 1.0, 2.0, 0.5, 1.5, 1.5, 10, t1),
        ("S", d, 1.0, 2.0, 0.5, NAN, 1.5, 10, t2),      # latest delivery, NaN close ranks lowest
        ("S", d, 1.0, 2.0, 0.5, 1.2, 1.2, 10, t2),      # latest delivery, wins the tie
        ("S", d, 1.0, 2.0, 0.5, 1.2, 1.2, 10, t2),      # exact repeat
    ]
    bar = current_bars(spark.createDataFrame(rows, DAILY_BARS)).first()
    assert (bar["close"], bar["delivered_at"], bar["revisions"]) == (1.2, t2, 2)


def test_current_bar_without_values_or_delivery_time(spark):
    d, t = dt.date(2025, 1, 2), dt.datetime(2025, 1, 3)
    rows = [
        ("S", d, 1.0, 2.0, 0.5, None, 1.5, 10, t),
        ("S", d, 1.0, 2.0, 0.5, -3.0, 1.5, None, t),      # any number ranks above a missing one
        ("S", d, 9.0, 9.0, 9.0, 9.0, 9.0, 9, None),       # never wins, but counts as a revision
        ("T", d, 9.0, 9.0, 9.0, 9.0, 9.0, 9, None),
        ("U", d, NAN, 2.0, 0.5, NAN, 1.5, 10, t),         # NaN stays NaN
        (None, None, 1.0, 2.0, 0.5, 1.5, 1.5, 10, t),
        (None, None, 1.0, 2.0, 0.5, 1.5, 1.5, 10, t),
    ]
    bars = {r["symbol"]: r for r in current_bars(spark.createDataFrame(rows, DAILY_BARS)).collect()}
    assert bars["S"][2:] == (1.0, 2.0, 0.5, -3.0, 1.5, None, t, 2)
    assert bars["T"][2:] == (None,) * 7 + (1,)
    assert str(bars["U"]["open"]) == str(bars["U"]["close"]) == "nan" and bars["U"]["low"] == 0.5
    assert bars[None][1:] == (None, 1.0, 2.0, 0.5, 1.5, 1.5, 10, t, 1)


def test_current_bars_are_shuffled_once_unless_revisions_are_read(spark, small_dir):
    bars = current_bars(read_table(spark, small_dir, "daily_bars"))
    plan = bars.select("symbol", "bar_date", "close")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
