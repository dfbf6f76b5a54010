"""Quality rules and the quality model: base counts, held-out accuracy and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tickwise.llm import quality_model, quality_rules
from tickwise.llm.text import fold


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up prose, texts full of capitals and symbols as bad ones, and odd rows without labels."""
    draw = random.Random(2)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8)))
    rows, labels = [], []
    for i in range(1200):
        bad = draw.random() < 0.06
        words = [word() for _ in range(draw.randint(25, 90))]
        shout, marks = draw.random(), "*" * draw.randint(1, 30)
        rows.append((i, " ".join((w.upper() if draw.random() < shout else w) + marks if bad else w for w in words), "x"))
        labels.append((i, int(not bad), 0))
    rows += [(None, None, "x"), (5000, "", "x"), (5001, "too short", None), (5002, "again and " * 400, "x"), (5003, "x" * 300_000, "x")]
    rows += rows[:2]
    labels += [(None, 1, 0), (7, None, None), (999_999, 0, 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), dict((r[0], r[1]) for r in labels[:1200]))


def test_rules_reject_the_unusual_and_keep_the_rest(tables):
    docs, labels, truth = tables
    got = quality_rules.judge_documents(docs, labels).collect()
    assert len(got) == docs.count()
    kept = {r.doc_id: r.kept for r in got}
    assert not any(kept[i] for i in (None, 5000, 5001, 5002))
    assert sum(kept[i] == bool(q) for i, q in truth.items()) >= 0.98 * len(truth)
    left = quality_rules.keep_good(docs, labels)
    assert left.schema == docs.schema
    assert sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in got if r.kept)


def test_model_ranks_held_out_rows(tables):
    docs, labels, truth = tables
    split = docs.withColumn("out", fold("doc_id", 5) == 0)
    got = quality_model.score_quality(split, labels, "out").collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 100 and sum(r.predicted == truth[r.doc_id] for r in held) >= 0.98 * len(held)


def test_empty_tables(tables):
    docs, labels, _ = tables
    none, unknown = docs.limit(0), labels.limit(0)
    assert quality_rules.judge_documents(none, labels).collect() == []
    assert quality_rules.judge_documents(docs, unknown).count() == docs.count()
    split = docs.withColumn("out", fold("doc_id", 5) == 0)
    assert {r.score for r in quality_model.score_quality(split, unknown, "out").collect()} == {0.5}


def test_isolated_rows_have_the_paths_of_plain_trees():
    """Every row of a small made-up table is led down each tree by hand."""
    rows = np.random.default_rng(4).normal(size=(90, 3)).round(1)
    forest = quality_rules.IsolationForest(rows, 7)
    usual = lambda n: 0.0 if n < 2 else 1.0 if n == 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
    total = np.zeros(len(rows))
    for tree in range(quality_rules.TREES):
        def isolate(node, depth, left):
            feature, cut = forest.feature[tree, node] if depth < quality_rules.DEPTH else 0, math.inf
            if depth < quality_rules.DEPTH:
                cut = forest.threshold[tree, node]
            if cut == math.inf:  # no further cut: the rows that are still together share a path
                total[left] += depth + usual(len(left))
                return
            above = [i for i in left if rows[i, feature] > cut]
            assert above and len(above) < len(left)
            isolate(2 * node + 1, depth + 1, [i for i in left if rows[i, feature] <= cut])
            isolate(2 * node + 2, depth + 1, above)
        isolate(0, 0, list(range(len(rows))))
    assert np.allclose(forest.score(rows), 2 ** (-total / quality_rules.TREES / usual(len(rows))))


def test_threshold_has_the_least_cost():
    draw = np.random.default_rng(9)
    for _ in range(50):
        n = draw.integers(1, 12)
        scores, good, bad = np.sort(draw.random(n)), draw.integers(0, 2, n), draw.integers(0, 9, n)
        cost = lambda at: quality_rules.GOOD_COST * good[scores > at].sum() + bad[scores <= at].sum()
        found = quality_rules.calibrate(scores, scores, good, bad)
        if good.sum():
            assert cost(found) == min(cost(at) for at in [-1, *scores])
        else:
            assert found == quality_rules.DEFAULT_THRESHOLD
