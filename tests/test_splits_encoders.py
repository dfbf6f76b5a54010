"""Exact split sizes, repeatability under repartitioning, and the two encoders."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tickwise.operators import models
from tickwise.operators.encoders import OneHotIndicators, PopulationScaler
from tickwise.operators.splits import random_split, ratio_split, stratified_quotas, stratified_split
from tickwise.plans import samples, trips


def test_random_split_350(spark):
    df = spark.range(350).withColumnRenamed("id", "k")
    counts = {r["split"]: r["count"] for r in random_split(df, "k").groupBy("split").count().collect()}
    assert counts == {"train": 262, "test": 88}


def test_random_split_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = random_split(df.repartition(7), "k").where("split = 'test'").select("k")
    b = random_split(df.repartition(3).orderBy(F.rand(1)), "k").where("split = 'test'").select("k")
    assert a.exceptAll(b).count() == 0 and a.count() == math.ceil(0.25 * 5000)


def test_seed_changes_membership(spark):
    df = spark.range(2000).withColumnRenamed("id", "k")
    a = random_split(df, "k", seed=1).where("split = 'test'")
    b = random_split(df, "k", seed=2).where("split = 'test'")
    assert a.exceptAll(b).count() > 0


def test_stratified_quotas_case():
    assert stratified_quotas({0: 12, 1: 8}, 0.25) == {0: 3, 1: 2}


def test_stratified_split_counts(spark):
    rows = [(i, 0) for i in range(12)] + [(100 + i, 1) for i in range(8)]
    df = spark.createDataFrame(rows, "k bigint, y bigint")
    got = stratified_split(df, "k", "y").where("split = 'test'").groupBy("y").count().collect()
    assert {r["y"]: r["count"] for r in got} == {0: 3, 1: 2}


def test_stratified_job_is_exact(spark, sf_dir):
    out = samples.stratified_split(spark, sf_dir)
    per = {(r["to_predict"], r["split"]): r["count"] for r in out.groupBy("to_predict", "split").count().collect()}
    n = {c: per.get((c, "test"), 0) + per.get((c, "train"), 0) for c in (0, 1)}
    assert {c: per.get((c, "test"), 0) for c in (0, 1)} == stratified_quotas(n, 0.25)
    assert out.select("sample_id").distinct().count() == out.count()


def test_ratio_split_shares(spark, sf_dir):
    out = trips.ratio_split(spark, sf_dir).dropDuplicates(["trip_id"])
    n = out.count()
    shares = {r["split"]: r["count"] / n for r in out.groupBy("split").count().collect()}
    for name, r in [("train", 0.75), ("validation", 0.125), ("test", 0.125)]:
        assert abs(shares[name] - r) <= 4 * math.sqrt(r * (1 - r) / n)


def test_ratio_split_copies_land_together(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    doubled = ratio_split(df.unionByName(df), "k")
    assert doubled.groupBy("k").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0


def test_one_hot_order_and_unseen_value(spark):
    fit = spark.createDataFrame([(2,), (10,), (2,)], "h bigint")
    model = OneHotIndicators(inputCol="h", outputCol="e").fit(fit)
    assert model.getOrDefault(model.categories) == [2.0, 10.0]
    assert [r["e"] for r in model.transform(fit).collect()] == [[1.0, 0.0], [0.0, 1.0], [1.0, 0.0]]
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([(3,)], "h bigint")).collect()
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([(None,)], "h bigint")).collect()


def test_population_scaler_case_and_save(spark, scratch_dir):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,), (float("nan"),)], "x double")
    model = PopulationScaler(inputCols=["x"], outputCols=["z"]).fit(df)
    path = f"{scratch_dir}/scaler"
    PipelineModel(stages=[model]).write().overwrite().save(path)
    got = [r["z"] for r in PipelineModel.load(path).transform(df).collect()]
    assert got[:3] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert got[3] is None and math.isnan(got[4])


def test_constant_column_divides_by_one(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    model = PopulationScaler(inputCols=["x"], outputCols=["z"]).fit(df)
    assert [r["z"] for r in model.transform(df).collect()] == [0.0, 0.0]


def test_quota_ties_go_to_the_smaller_label():
    assert stratified_quotas({0: 28, 1: 193, 2: 400}, 0.25) == {0: 7, 1: 49, 2: 100}


def test_family_search_splits_complete_rows(spark, small_dir, scratch_dir):
    got = samples.model_family_search(spark, small_dir, ["logistic_regression", "random_forest"], scratch_dir).collect()
    complete = samples.unique_samples(spark, small_dir, labelled=True).where(models.complete(samples.SIGNAL_FEATURES)).count()
    held_out = math.ceil(0.25 * complete)
    assert [r["rank"] for r in got] == [1, 2]
    assert all(abs(r.accuracy * held_out - round(r.accuracy * held_out)) < 1e-6 for r in got)
    params = {r.run_name: r.params for r in spark.read.parquet(f"{scratch_dir}/runs").collect()}
    assert params["random_forest"]["numTrees"] == "20" and "regParam" in params["logistic_regression"]
