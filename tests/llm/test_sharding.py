"""Shards on a ring: balance, whole results and limited movement, and rows passed on one at a time."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tickwise.llm import sharding


def one_by_one(counts, shards, slack, nodes):
    """Rows in each shard when every row walks by itself, in the same order as whole runs do."""
    places, room = sharding.ring(shards, nodes), sharding.capacities(sum(counts.values()), shards, slack)
    rows = [next((i for i, (at, _) in enumerate(places) if at >= cell), 0) for cell in sorted(counts) for _ in range(counts[cell])]
    held = Counter()
    while rows:
        left = []
        for node in sorted(rows):
            shard = places[node][1]
            if held[shard] < room[shard]:
                held[shard] += 1
            else:
                left.append((node + 1) % len(places))
        rows = left
    return held


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_runs_equal_single_steps(slack):
    draw = random.Random(2)
    counts = {draw.randrange(1 << 16): draw.randint(1, 30) for _ in range(200)}
    counts[7] = 4000  # one key with most rows
    found = sharding.runs(counts, 7, slack, 5)
    sizes = {}
    for cell in counts:
        mine = sorted(r for r in found if r[0] == cell)
        assert mine[0][1] == 0
        for (_, first, shard, _), after in zip(mine, [r[1] for r in mine[1:]] + [counts[cell]]):
            sizes[shard] = sizes.get(shard, 0) + after - first
    assert sizes == one_by_one(counts, 7, slack, 5)


def test_shards_are_whole_and_balanced(spark):
    rows = [(i if i % 9 else None, "x" * (i % 50) if i % 4 else None, i) for i in range(3000)] + [(5, "same", 0)] * 700
    df = spark.createDataFrame(rows, "doc_id long, text string, cell long")
    got = sharding.sharded(df, 24)
    assert got.drop("shard", "slot").exceptAll(df).isEmpty() and got.count() == len(rows)
    held = {}
    for r in got.collect():
        held.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(held) == list(range(24)) and max(map(len, held.values())) - min(map(len, held.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in held.values())
    again = sharding.sharded(df.repartition(5), 24).drop("cell")
    assert sorted(map(str, again.collect())) == sorted(map(str, got.drop("cell").collect()))


def test_few_rows_move_to_a_new_shard(spark):
    df = spark.range(20_000).selectExpr("id AS doc_id", "'' AS text")
    place = lambda n: dict(sharding.sharded(df, n, slack=0.25).select("doc_id", "shard").collect())
    before, after = place(24), place(25)
    assert sum(before[i] != after[i] for i in before) < 0.2 * len(before)  # taking ids modulo n moves 96%
    assert max(Counter(after.values()).values()) <= 1.25 * 20_000 / 25 + 2


def test_small_tables(spark, scratch_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.sharded(empty, 24).collect() == []
    sharding.write_shards(spark.createDataFrame([(1, "a"), (2, None)], empty.schema), f"{scratch_dir}/shards", 2)
    back = spark.read.parquet(f"{scratch_dir}/shards").collect()
    assert sorted((r["doc_id"], r["text"], r["slot"]) for r in back) == [(1, "a", 0), (2, None, 0)] and {r["shard"] for r in back} == {0, 1}


def test_old_shards_are_replaced(spark):
    df = spark.createDataFrame([(1, "a", 9, "kept")], "doc_id long, text string, shard int, nth string")
    assert [r.asDict() for r in sharding.sharded(df, 1).collect()] == [{"doc_id": 1, "text": "a", "nth": "kept", "shard": 0, "slot": 0}]
