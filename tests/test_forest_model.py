"""Fully grown forests: pieces equal cuts by counts, repeated rows count each time. Rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tickwise.operators import forest_model, models

FEATURES = ["a", "b", "c", "d"]


def made_up(spark, rows: int, values: int = 1000):
    draw = random.Random(3)
    drawn = [(i, *(float(draw.randrange(values)) for _ in FEATURES), draw.randrange(2)) for i in range(rows)]
    return spark.createDataFrame(drawn, "id long, a double, b double, c double, d double, y long")


def fitted(rows, **more):
    return models.fit_classifier(rows, FEATURES, "y", ["id"], models.forest(6, label="y", **more))


def shares(model, rows):
    return {r.id: r.probability for r in models.score_classifier(model, rows, FEATURES, ["id"]).collect()}


@pytest.mark.parametrize("impurity, share", [("gini", 0.0), ("entropy", 0.0), ("gini", 0.01)])
def test_small_nodes_grow_as_they_would_by_counts(spark, monkeypatch, impurity, share):
    rows = made_up(spark, 600)
    at_once = fitted(rows, impurity=impurity, min_leaf_share=share)
    monkeypatch.setattr(forest_model, "PIECE_ROWS", 150)
    cut_first = fitted(rows, impurity=impurity, min_leaf_share=share)
    assert all(len(t.parts) == 2 for t in at_once.stages[-1].trees) and all(len(t.parts) > 4 for t in cut_first.stages[-1].trees)
    assert shares(at_once, rows) == shares(cut_first, rows)


def test_trees_grow_until_leaves_are_pure(spark):
    rows = made_up(spark, 600)
    leaves = [vote for tree in fitted(rows).stages[-1].trees for part in tree.parts.values()
              for feature, vote in zip(part["feature"], part["vote"]) if feature == forest_model.LEAF]
    assert np.isin(leaves, [0, forest_model.FULL_VOTE]).mean() > 0.95  # labels are random, so only depth gets there


def test_repeated_rows_weigh_as_often_as_they_come(spark, scratch_dir):
    rows = spark.createDataFrame([(i, 1.0, 0.0, 0.0, 0.0, int(i % 10 < 7)) for i in range(4000)], made_up(spark, 1).schema)
    model = fitted(rows)
    model.write().overwrite().save(f"{scratch_dir}/m")
    missing = rows.limit(1).withColumn("a", F.lit(None).cast("double")).withColumn("id", F.lit(-1).cast("long"))
    got = shares(PipelineModel.load(f"{scratch_dir}/m"), rows.limit(5).unionByName(missing))
    assert got.pop(-1) is None and len(got) == 5
    assert all(p == pytest.approx(0.7, abs=0.03) for p in got.values())


def test_forests_of_one_kind_share_their_first_trees(spark):
    rows = made_up(spark, 300)
    small, large = forest_model.fit_forests(rows, FEATURES, ["id"], [models.forest(n, "gini", 0.1, label="y") for n in (2, 5)])
    assert [t.toDebugString for t in small.trees] == [t.toDebugString for t in large.trees[:2]]
    both = forest_model.with_shares([small, large], rows).collect()
    alone = shares(PipelineModel([small]), rows)
    assert len(both) == 300 and {r.id: r["_shares"][0] for r in both} == alone


def test_rows_that_look_alike_are_scored_and_kept_once(spark):
    rows = spark.createDataFrame([(i, float(i % 3), 0.0, 0.0, 0.0, i % 2) for i in range(600)], made_up(spark, 1).schema)
    forests = forest_model.fit_forests(rows, FEATURES, ["id"], [models.forest(n, "gini", 0.1, label="y") for n in (2, 5)])
    got = forest_model.counted_shares(forests, rows, ["y"]).collect()
    assert sorted(r["rows"] for r in got) == [100] * 6
    each = forest_model.with_shares(forests, rows).collect()
    assert {(r.y, *r["_shares"]) for r in got} == {(r.y, *r["_shares"]) for r in each}


@pytest.mark.parametrize("share", [0.0, 0.1])
def test_trees_that_forests_share_are_gone_down_once(spark, monkeypatch, share):
    rows = made_up(spark, 300)
    forests = forest_model.fit_forests(rows, FEATURES, ["id"], [models.forest(n, kind, share, label="y") for n in (5, 2) for kind in ("gini", "entropy")])
    alone = [shares(PipelineModel([forest]), rows) for forest in forests]
    loaded, load = [], forest_model._LoadedTop
    monkeypatch.setattr(forest_model, "_LoadedTop", lambda row: loaded.append(row) or load(row))
    together = {r.id: r["_shares"] for r in forest_model.with_shares(forests, rows).collect()}
    assert together == {i: [one[i] for one in alone] for i in alone[0]}
    assert len(loaded) == 10
