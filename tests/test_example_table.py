"""Examples kept current equal those computed anew after every delivery. Deliveries are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tickwise.operators.example_table import follow
from tickwise.plans import daily

WIDTH = 14
START = dt.datetime(2024, 1, 1)


def made_up(seed: int, symbols=("AA", "BB"), days: int = 40):
    """(symbol, bar date, open, close, delivery time): in order, late, corrected and repeated ones."""
    draw, rows = random.Random(seed), []
    value = lambda: draw.choice([1.0, 2.0, 2.0, 3.0, None, math.nan])
    for symbol in symbols:
        for i in range(days):
            for _ in range(draw.choice([1, 1, 1, 2, 3])):
                late = draw.choice([0, 0, 0, 0, 3, 400])
                row = symbol, (START + dt.timedelta(days=i)).date(), 2.0, value(), START + dt.timedelta(days=i + late, hours=draw.choice([1, 20]))
                rows += [row] * draw.choice([1, 1, 2])
    return [r for i, r in enumerate(rows) if r not in rows[:i]] + rows[:5]


def number(v):
    return "nan" if v is not None and v != v else v


def plain(rows):
    """{(symbol, date): [values, created, changed, versions]} by building all examples anew after each delivery time."""
    found = {}
    rank = lambda v: (0, 0) if v is None or v != v else (1, v)
    for at in sorted({r[4] for r in rows}):
        bars = {}
        for symbol, day, o, c, when in sorted((r for r in rows if r[4] <= at), key=lambda r: (r[4], rank(r[3]))):
            bars[symbol, day] = None if c is None else c - o
        for symbol in {s for s, _ in bars}:
            days = sorted(d for s, d in bars if s == symbol)
            for i in range(WIDTH, len(days)):
                delta = bars[symbol, days[i]]
                values = [number(bars[symbol, d]) for d in days[i - WIDTH:i]] + [int(delta is not None and delta > 0)]
                old = found.get((symbol, days[i]))
                if old is None or old[0] != values:
                    found[symbol, days[i]] = [values, old[1] if old else at, at, old[3] + 1 if old else 1]
    return found


def untied(rows):
    """Leaves one of NULL and NaN where both are delivered for a bar at once, as neither is the greater."""
    kept = {}
    for r in rows:
        kept.setdefault((*r[:2], r[4], number(r[3]) if r[3] is not None and r[3] == r[3] else "none"), r)
    return list(kept.values())


def feed(spark, folder, rows):
    table = [(s, d, o, o, o, c, c, 1, at) for s, d, o, c, at in rows]
    spark.createDataFrame(table, "symbol string, bar_date date, open double, high double, low double, close double, adj_close double, "
                                 "volume long, delivered_at timestamp").write.parquet(f"{folder}/daily_bars.parquet")
    return folder


def result(df):
    return {(r.symbol, r.bar_date): [[number(r[f"day_{i}"]) for i in range(WIDTH)] + [r.to_predict], r.created_at, r.changed_at, r.versions]
            for r in df.collect()}


@pytest.mark.parametrize("seed", range(3))
def test_table_equals_examples_built_anew_after_each_delivery(spark, scratch_dir, seed):
    rows = untied(made_up(seed))
    folder = feed(spark, scratch_dir, rows)
    want = plain(rows)
    got = result(daily.update_direction_examples(spark, folder, f"{scratch_dir}/t", period=("year", "month", "week")[seed], batches=1))
    assert got != want and set(got) <= set(want)
    for _ in range(2):  # stopped after one batch: goes on behind it; once more changes nothing
        got = result(daily.update_direction_examples(spark, folder, f"{scratch_dir}/t", period="quarter"))
        assert got == want
    assert any(v[3] > 1 for v in want.values())


def test_current_examples_are_those_of_the_full_build(spark, odd_dir):
    values = [*daily.DAY_COLUMNS, "to_predict"]
    kept, built = (df.select("symbol", "bar_date", *values) for df in (
        daily.update_direction_examples(spark, odd_dir), daily.delta_examples(spark, odd_dir)))
    assert kept.exceptAll(built).isEmpty() and built.exceptAll(kept).isEmpty() and not built.isEmpty()


def test_a_correction_without_effect_is_no_new_version():
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=i)
    bar = lambda i, delta, at: {"bar_date": day(i), "delta": delta, "to_predict": int(delta > 0), "delivered_at": at}
    first = follow([], [bar(i, 1.0, 0) for i in range(4)], 2)
    assert [(r["window"], r["versions"]) for r in first] == [(None, 0), (None, 0), ([1.0, 1.0], 1), ([1.0, 1.0], 1)]
    again = follow(first, [bar(1, 1.0, 1), bar(2, 2.0, 2)], 2)
    assert [(r["bar_date"], r["versions"]) for r in again] == [(day(1), 0), (day(2), 1), (day(3), 2)]
