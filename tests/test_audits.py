"""Audits: equal to their SQL, and laws that tie their counts to the tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql
from tickwise.plans import audits, daily
from tickwise.sources.tables import read_table

JOBS = {"bar_gaps": (audits.bar_gaps, audits.BAR_GAPS_SQL),
        "forecast_accuracy_by_month": (audits.forecast_accuracy_by_month, audits.FORECAST_ACCURACY_BY_MONTH_SQL)}


@pytest.mark.parametrize("name", JOBS)
def test_audits_match_sql(name, spark, sf_dir, duck, odd_dir, duck_odd):
    job, sql = JOBS[name]
    assert_matches_sql(job(spark, sf_dir), duck, sql, name)
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql, name)


def test_bars_and_gaps_fill_the_calendar(spark, sf_dir):
    holidays = [dt.date(2024, 12, 25), dt.date(2024, 7, 4)]
    gaps = {r.symbol: r.missing for r in audits.bar_gaps(spark, sf_dir, holidays).groupBy("symbol").agg(F.sum("missing_days").alias("missing")).collect()}
    bars: dict = {}
    for symbol, day in read_table(spark, sf_dir, "daily_bars").select("symbol", "bar_date").distinct().collect():
        bars.setdefault(symbol, set()).add(day)
    for symbol, days in bars.items():
        every = [min(days) + dt.timedelta(days=i) for i in range((max(days) - min(days)).days + 1)]
        expected = {d for d in every if (symbol.endswith("-USD") or d.weekday() < 5) and d not in holidays}
        assert gaps.get(symbol, 0) == len(expected - days)


def test_stretched_examples_hold_both_bars_around_the_gap(spark, scratch_dir):
    """Made-up daily bars with one gap of two days."""
    for before, after in ((3, 30), (20, 4), (20, 30), (5, 5)):
        days = [dt.date(2024, 1, 1) + dt.timedelta(days=i if i < before else i + 2) for i in range(before + after)]
        folder = f"{scratch_dir}/{before}-{after}"
        spark.createDataFrame([("X-USD", d) for d in days], "symbol string, bar_date date").write.parquet(f"{folder}/daily_bars.parquet")
        row, = audits.bar_gaps(spark, folder).collect()
        examples = [range(i - daily.WIDTH, i + 1) for i in range(daily.WIDTH, len(days))]
        assert row.missing_days == 2 and row.stretched_examples == sum(before - 1 in e and before in e for e in examples)
