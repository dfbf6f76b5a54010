"""The source mix: targets, exact fits against all subsets, and repeatable whole results."""

from __future__ import annotations

import itertools
import random

import pytest

from tickwise.llm import mixing


def test_targets_share_excess_by_weight():
    got = mixing.share_targets({"b": 100, "a": 10, None: 400})
    assert got == {"a": 20.0, "b": pytest.approx(200.0), None: pytest.approx(545.0)}
    assert mixing.share_targets({}) == {} and mixing.share_targets({"a": 0}) == {"a": 0.0}


def test_fill_equals_best_subset():
    draw = random.Random(5)
    for _ in range(200):
        items = [draw.randint(1, 12) for _ in range(draw.randint(0, 7))]
        budget = draw.randint(0, 40)
        best = max(s for n in range(len(items) + 1) for c in itertools.combinations(items, n) if (s := sum(c)) <= budget)
        taken = mixing.fill(budget, [(x, items.count(x)) for x in set(items)])
        assert sum(x * n for x, n in taken.items()) == best
        assert all(n <= items.count(x) for x, n in taken.items())


def test_mix_meets_targets_and_repeats(spark):
    draw = random.Random(1)
    rows = [(i, "w " * draw.randint(0, 30), draw.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(900)]
    rows += [(2000 + i, "same copy of a text", "a", 2) for i in range(600)] + [(None, None, "b", 3)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and got and sorted(got, key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    by_source: dict = {}
    for r in got:
        assert r.taken in (0, r["size"], 2 * r["size"])
        total = by_source.setdefault((r.source_size, r.target), [0, 0])
        total[0] += r.taken
        total[1] += r["size"]
    for (size, target), (taken, own) in by_source.items():
        assert own == size and abs(taken - target) <= 1
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.where("size(split(trim(text), ' ')) > 0 and text != ''").count() == sum(r.copies for r in got if r["size"])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs).collect() == [] and mixing.mixed_rows(docs).collect() == []


def test_columns_of_any_name_pass_through(spark):
    names = ["copies", "last_hash", "_size", "_source", "_hash", "c0", "copy"]
    docs = spark.createDataFrame([(i, "some words here", "ab"[i % 2], *[f"{n}{i}" for n in names]) for i in range(20)],
                                 ["doc_id", "text", "source", *names])
    got = mixing.mixed_rows(docs).collect()
    assert got and all([r[n] for n in names[:-1]] == [f"{n}{r.doc_id}" for n in names[:-1]] for r in got)
