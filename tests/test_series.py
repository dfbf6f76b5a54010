"""Series windows: small worked cases, the blocked window against a plain window, and its laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators import series
from tickwise.plans import market
from tickwise.sources.tables import read_table
from tickwise.operators.bars import hourly_bars


def _series(spark, values, symbol="S"):
    start = dt.date(2024, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, d date, v double")


def test_rolling_window_worked_example(spark):
    out = series.rolling_windows(_series(spark, [1.0, 2, 3, 4, 5, 6]), ["symbol"], "d", "v", 4)
    got = sorted(tuple(r["window"]) for r in out.collect())
    assert got == [(1, 2, 3, 4), (2, 3, 4, 5), (3, 4, 5, 6)]


def test_rolling_window_keeps_null_in_place(spark):
    out = series.rolling_windows(_series(spark, [1.0, 2, None, 4, 5, 6]), ["symbol"], "d", "v", 4)
    got = sorted((r["end_date"], tuple(r["window"])) for r in out.collect())
    assert [w for _, w in got] == [(1, 2, None, 4), (2, None, 4, 5), (None, 4, 5, 6)]


def test_lag_features_sixteen_bars(spark):
    df = _series(spark, [float(i) for i in range(1, 17)]).withColumn("label", F.lit(1).cast("bigint"))
    out = series.lag_feature_table(df, ["symbol"], "d", "v", "label", 14).orderBy("d").collect()
    assert len(out) == 2
    assert out[0]["day_0"] == 1 and out[0]["day_13"] == 14 and out[0]["d"] == dt.date(2024, 1, 15)


@pytest.mark.parametrize("n", [0, 1, 14])
def test_short_series_gives_no_rows(spark, n):
    df = _series(spark, [float(i) for i in range(n)] or [1.0]).withColumn("label", F.lit(0).cast("bigint"))
    if n == 0:
        df = df.limit(0)
    assert series.lag_feature_table(df, ["symbol"], "d", "v", "label", 14).count() == 0


@pytest.mark.parametrize("block_rows", [14, 15, 23, 100])
def test_blocked_window_equals_plain_window(spark, sf_dir, block_rows):
    bars = series.labelled_bars(hourly_bars(read_table(spark, sf_dir, "price_ticks"))).cache()
    blocked = series.with_lags(bars.select("symbol", "bar_ts", "delta"), ["symbol"], "bar_ts", ["delta"], 14,
                               block_rows=block_rows)
    w = Window.partitionBy("symbol").orderBy("bar_ts")
    plain = bars.select("symbol", "bar_ts", "delta", F.row_number().over(w).alias("_rn"),
                        *[F.lag("delta", j).over(w).alias(f"delta_lag{j}") for j in range(1, 15)])
    cols = ["symbol", "bar_ts", "_rn", *[f"delta_lag{j}" for j in range(1, 15)]]
    assert blocked.select(*cols).exceptAll(plain.select(*cols)).count() == 0
    assert plain.select(*cols).exceptAll(blocked.select(*cols)).count() == 0


def test_examples_shift_law(spark, sf_dir):
    ex = market.direction_examples_from_ticks(spark, sf_dir)
    w = Window.partitionBy("symbol").orderBy("bar_ts")
    pairs = ex.select("symbol", "bar_ts", "day_1", "day_13", F.lead("day_0").over(w).alias("next_day_0"),
                      F.lead("day_12").over(w).alias("next_day_12"), F.lead("bar_ts").over(w).alias("next_ts"))
    bad = pairs.where(F.col("next_ts").isNotNull() & ~F.col("day_1").eqNullSafe(F.col("next_day_0")))
    assert bad.count() == 0
    bad = pairs.where(F.col("next_ts").isNotNull() & ~F.col("day_13").eqNullSafe(F.col("next_day_12")))
    assert bad.count() == 0


def test_examples_count_per_symbol(spark, sf_dir):
    bars = market.hourly_bars_from_ticks(spark, sf_dir).groupBy("symbol").count()
    expected = sum(max(r["count"] - 14, 0) for r in bars.collect())
    assert market.direction_examples_from_ticks(spark, sf_dir).count() == expected


def test_blocked_window_on_generated_series(spark):
    import random
    rng = random.Random(11)
    rows = []
    for s in range(4):
        n = rng.randint(0, 60)
        day = dt.date(2024, 1, 1)
        for _ in range(n):
            day += dt.timedelta(days=rng.randint(1, 40))  # gaps of up to 40 days are not filled
            v = rng.choice([None, float("nan"), float(rng.randint(-9, 9))])
            rows.append((f"S{s}", day, v))
    df = spark.createDataFrame(rows, "symbol string, d date, v double").cache()
    w = Window.partitionBy("symbol").orderBy("d")
    plain = df.select("symbol", "d", F.row_number().over(w).alias("_rn"),
                      *[F.lag("v", j).over(w).alias(f"v_lag{j}") for j in range(1, 6)])
    for block_rows in (5, 7, 16):
        blocked = series.with_lags(df, ["symbol"], "d", ["v"], 5, bucket_days=3, block_rows=block_rows)
        cols = ["symbol", "d", "_rn", *[f"v_lag{j}" for j in range(1, 6)]]
        assert blocked.select(*cols).exceptAll(plain.select(*cols)).count() == 0
        assert plain.select(*cols).exceptAll(blocked.select(*cols)).count() == 0
