"""Forests grown together: each equals a plain one, and depends on its own rows alone. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.operators import forests
from tickwise.plans import backtests

FEATURES = ["a", "b", "c"]
SCHEMA = "part string, id long, a double, b double, c double, y long"


def made_up(parts: dict[str, int], seed: int = 0):
    draw = random.Random(seed)
    rows = []
    for part, size in parts.items():
        for i in range(size):
            a, b, c = (float(draw.randint(-9, 9)) for _ in range(3))
            rows.append((part, i, a, b, c, int(a + b / 2 + draw.gauss(0, 2) > 0)))
    return rows


def members(spark, pairs):
    return spark.createDataFrame(pairs, "forest string, part string")


def packed(rows, **more):
    return forests.blocks(rows, "part", ["part", "id"], FEATURES, "y", tag="id", **more)


def plain_trees(rows, hashes, settings):
    """{(tree, node): (feature, threshold, share of 1)} by plain recursion, from rows (features and label)."""
    x, y = np.array([r[:3] for r in rows]), np.array([r[3] for r in rows])
    cuts = [np.quantile(x[:, f], np.arange(1, forests.BINS) / forests.BINS) for f in range(3)]
    found = {}

    def grow(tree, node, times, whole):
        size, ones = times.sum(), (times * y).sum()
        share = ones / size
        tried = forests._tried(np.array([tree << forests.NODE_BITS | node]), settings)[0]
        best = None
        if 0 < ones < size and (node == 1 or size >= 2 * settings.min_leaf_share * whole):
            for f in tried:
                for cut in cuts[f]:
                    left = x[:, f] <= cut
                    parts = [(times[m].sum(), (times * y)[m].sum()) for m in (left, ~left)]
                    if min(n for n, _ in parts) < max(settings.min_leaf_share * whole, 1):
                        continue
                    purity = sum((k * k + (n - k) ** 2) / n for n, k in parts)
                    if purity > (ones ** 2 + (size - ones) ** 2) / size * (1 + 1e-12) and (best is None or purity > best[0]):
                        best = purity, f, cut, left
        found[tree, node] = (best[1], best[2], share) if best else (-1, 0.0, share)
        if best:
            grow(tree, 2 * node, times * best[3], whole)
            grow(tree, 2 * node + 1, times * ~best[3], whole)

    samples = forests._samples(np.array(hashes), np.arange(settings.trees))
    for tree in range(settings.trees):
        grow(tree, 1, samples[:, tree], samples[:, tree].sum())
    return found


def test_blocks_of_a_long_part_are_dealt_out_evenly(spark):
    blocks = packed(spark.createDataFrame(made_up({"s": 4000}), SCHEMA), block_rows=100)
    held = [r["count"] for r in blocks.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 40 and max(held) <= 10


def test_trees_equal_plain_recursion(spark):
    rows = made_up({"s": 257})  # quantiles of 257 rows fall on rows
    blocks = packed(spark.createDataFrame(rows, SCHEMA), block_rows=50)
    settings = forests.Settings(3, trees=4)
    nodes = forests.grow_forests(blocks, members(spark, [("f", "s")]), settings).collect()
    hashes = {int(tag): h for r in blocks.collect() for tag, h in zip(r.tag, r.h)}
    plain = plain_trees([r[2:] for r in rows], [hashes[r[1]] for r in rows], settings)
    cuts = {k: v for k, v in plain.items() if v[0] >= 0}
    assert len(cuts) > 8
    assert {(n.tree, n.node): (n.feature, n.threshold) for n in nodes if n.feature >= 0} == {k: v[:2] for k, v in cuts.items()}
    for n in nodes:
        if n.feature >= 0:
            assert (n.left_share, n.right_share) == pytest.approx((plain[n.tree, 2 * n.node][2], plain[n.tree, 2 * n.node + 1][2]))


def scores(spark, rows, pairs, **more):
    blocks, settings = packed(spark.createDataFrame(rows, SCHEMA), **more), forests.Settings(3, trees=20)
    nodes = forests.grow_forests(blocks, members(spark, pairs), settings)
    return {(r.forest, r.part, r.tag): r.probability for r in forests.score_forests(blocks, members(spark, pairs), nodes, settings).collect()}


def test_a_forest_depends_on_its_own_rows_alone(spark):
    rows = made_up({"hot": 900, "small": 60, "tiny": 1})
    pairs = [("hot", "hot"), ("small", "small"), ("tiny", "tiny"), ("both", "hot"), ("both", "small")]
    every = scores(spark, rows, pairs, block_rows=100)  # the hot part lies in nine blocks
    alone = scores(spark, [r for r in rows if r[0] != "hot"], pairs[1:3])
    assert alone == {k: v for k, v in every.items() if k[0] in ("small", "tiny")}
    assert every == scores(spark, random.Random(3).sample(rows, len(rows)), pairs, block_rows=5000)
    hits = [(p > 0.5) == rows[int(tag)][5] for (forest, _, tag), p in every.items() if forest == "hot"]
    assert sum(hits) / len(hits) > 0.75


def test_one_label_is_always_predicted(spark):
    rows = [("up", i, float(i), 0.0, 0.0, 1) for i in range(9)] + [("down", i, float(i), 0.0, 0.0, 0) for i in range(9)]
    got = scores(spark, rows, [("up", "up"), ("down", "down")])
    assert {(forest, p) for (forest, *_), p in got.items()} == {("up", 1.0), ("down", 0.0)}


def bars_dir(spark, folder, rows):
    schema = ("symbol string, bar_date date, open double, high double, low double, close double, adj_close double, volume long, "
              "delivered_at timestamp")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/daily_bars.parquet")
    return folder


@pytest.fixture(scope="module")
def feed():
    """Two symbols' weekly bars over four years, and a third with too few for an example."""
    draw, rows = random.Random(5), []
    for symbol, count in (("AA", 200), ("BB-USD", 180), ("CC", 10)):
        for i in range(count):
            day = dt.date(2022, 1, 3) + dt.timedelta(days=7 * i)
            o = draw.uniform(5, 9)
            c = o + draw.choice([-0.5, -0.25, 0.0, 0.25, 0.5])
            rows.append((symbol, day, o, o + 1, o - 1, c, c, 100, dt.datetime(2026, 1, 1)))
    return rows


def by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_forests_per_symbol_count_and_judge_each_symbol_on_its_own(spark, scratch_dir, feed):
    both = by_key(backtests.train_forest_per_symbol(spark, bars_dir(spark, f"{scratch_dir}/a", feed), 10), "symbol")
    one = by_key(backtests.train_forest_per_symbol(spark, bars_dir(spark, f"{scratch_dir}/b", [r for r in feed if r[0] == "AA"]), 10), "symbol")
    assert both.keys() == {("AA",), ("BB-USD",)}
    for symbol, examples in (("AA", 186), ("BB-USD", 166)):
        row = both[symbol,]
        assert row["test_rows"] == -(-examples // 4) and row["train_rows"] + row["test_rows"] == examples
        assert spark.read.parquet(row["model_path"]).select("tree").distinct().count() == 10
    drop = lambda row: {k: v for k, v in row.items() if k != "model_path"}
    assert drop(one["AA",]) == drop(both["AA",])


def test_later_bars_change_no_earlier_year(spark, scratch_dir, feed):
    changed = [(*r[:2], r[2], r[3], r[4], r[2] + 0.1, *r[6:]) if r[1].year == 2024 else r for r in feed]
    before, after = (bars_dir(spark, f"{scratch_dir}/{n}", rows) for n, rows in (("a", feed), ("b", changed)))
    first, second = (by_key(backtests.walk_forward_backtest(spark, d, 10), "year") for d in (before, after))
    assert sorted(first) == [(2022,), (2023,), (2024,), (2025,)]
    assert first[2022,] == second[2022,] and first[2023,] == second[2023,] and first[2024,] != second[2024,]
    assert first[2022,]["accuracy"] is None and first[2022,]["majority_accuracy"] is None
    for (year,), row in first.items():
        assert row["train_rows"] == sum(r["test_rows"] for (y,), r in first.items() if y < year)

    report = by_key(backtests.walk_forward_report(spark, before, 10), "symbol", "year", "history_years")
    assert {k[1:] for k in report} == {(y, h) for y in (2023, 2024, 2025) for h in range(1, y - 2021)}
    for (symbol, year, history), row in report.items():
        if history == year - 2022:
            assert row["train_rows"] == first[year,]["train_rows"]
        assert row["accuracy_gain"] == pytest.approx(row["accuracy"] - report[symbol, year, 1]["accuracy"])
    longest = [r for (_, y, h), r in report.items() if (y, h) == (2024, 2)]
    hits = sum(r["accuracy"] * r["test_rows"] for r in longest)
    assert hits / sum(r["test_rows"] for r in longest) == pytest.approx(first[2024,]["accuracy"])


def test_trading_follows_the_forecasts(spark, scratch_dir, feed):
    folder = bars_dir(spark, scratch_dir, feed)
    got = by_key(backtests.trading_backtest(spark, folder, 10), "symbol", "year")
    examples = backtests.usable_examples(spark, folder).withColumn("id", F.concat_ws(" ", "bar_date", "symbol"))
    calls = {r.tag: r.prediction for r in backtests.walk_forward_scores(examples, "id", 10).collect()}
    gains = {f"{r[1]} {r[0]}": r[5] / r[2] for r in feed}
    assert got.keys() == {(tag[11:], int(tag[:4])) for tag in calls}
    for (symbol, year), row in got.items():
        days = sorted(tag for tag in calls if tag[11:] == symbol and tag[:4] == str(year))
        value = peak = always = 1.0
        fall = 0.0
        for tag in days:
            value *= gains[tag] if calls[tag] else 1.0
            always *= gains[tag]
            peak = max(peak, value)
            fall = max(fall, 1 - value / peak)
        assert (row["days"], row["traded_days"]) == (len(days), sum(calls[t] for t in days))
        assert (row["strategy_return"], row["always_return"], row["max_drawdown"]) == pytest.approx((value - 1, always - 1, fall))


def test_few_forests_do_not_move_the_rows(spark, capsys):
    blocks, pairs = packed(spark.createDataFrame(made_up({"s": 50, "t": 50}), SCHEMA)), members(spark, [("f", "s"), ("f", "t"), ("g", "s")])
    settings = forests.Settings(3, trees=2)
    nodes = forests.grow_forests(blocks, pairs, settings)
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of unknown size
    try:
        forests.score_forests(blocks, pairs, nodes, settings).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
