"""Model jobs: Python-model scoring against a direct computation, forest repeatability and a planted
signal, the exact least-squares optimum, NULL handling in scoring, and saved stages."""

from __future__ import annotations

import math
import threading

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tickwise.operators import models
from tickwise.operators.fare_model import coefficients, fit_fare_model
from tickwise.operators.stages import add_abs_ret_5d
from tickwise.operators.trips import post_split_filter
from tickwise.plans import daily, direction, monitoring, samples
from tickwise.plans import trips as trip_jobs
from tickwise.sources.tables import read_table


def test_python_model_scoring_matches_direct_formula(spark, odd_dir):
    got = {r["sample_id"]: r for r in samples.python_model_scoring(spark, odd_dir).collect()}
    rows = read_table(spark, odd_dir, "signal_samples").collect()
    assert len(got) == len({r["sample_id"] for r in rows})
    assert samples.python_model_scoring(spark, odd_dir).count() == len(rows)
    for r in rows:
        a, b = r["ret_5d"], r["gap_open"]
        out = got[r["sample_id"]]
        if a is None or b is None or math.isnan(a) or math.isnan(b):
            assert out["score"] is None and out["prediction"] is None
        else:
            expected = 1.0 / (1.0 + math.exp(-(20 * a - 100 * b)))
            assert out["score"] == pytest.approx(expected, rel=1e-12)
            assert out["prediction"] == (1 if expected > 0.5 else 0)


def test_forest_learns_planted_signal(spark):
    rows = []
    for i in range(400):
        size = 1 + i % 5
        delta = float(size if i % 2 else -size)
        rows.append((i, delta, abs(delta), 1 if delta > 0 else 0))
    df = spark.createDataFrame(rows, "k bigint, d double, a double, y bigint")
    train, test = df.where("k < 300"), df.where("k >= 300")
    model = models.fit_classifier(train, ["d", "a"], "y", ["k"], models.forest(50, "gini", 0.1, label="y"))
    scored = models.score_classifier(model, test, ["d", "a"], ["k", "y"])
    assert scored.where(F.col("prediction") != F.col("y")).count() == 0


def test_forest_same_whatever_the_input_layout(spark, small_dir):
    parts = samples.split_labelled(spark, small_dir)
    train = parts.where("split = 'train'")
    est = models.forest(20, "gini", 0.0)
    a = models.fit_classifier(train.repartition(5), samples.SIGNAL_FEATURES, "to_predict", ["sample_id"], est)
    b = models.fit_classifier(train.orderBy(F.rand(7)).repartition(2), samples.SIGNAL_FEATURES, "to_predict",
                              ["sample_id"], est)
    test = parts.where("split = 'test'")
    pa = models.score_classifier(a, test, samples.SIGNAL_FEATURES, ["sample_id"])
    pb = models.score_classifier(b, test, samples.SIGNAL_FEATURES, ["sample_id"])
    assert pa.exceptAll(pb).count() == 0


def test_random_forest_nulls_and_probability_rule(spark, small_dir):
    out = samples.random_forest(spark, small_dir, num_trees=20).collect()
    for r in out:
        if r["prediction"] is None:
            assert r["probability"] is None
        else:
            assert 0.0 <= r["probability"] <= 1.0
            assert r["prediction"] == (1 if r["probability"] > 0.5 else 0)


def test_least_squares_is_the_exact_optimum(spark, sf_dir):
    rows = post_split_filter(read_table(spark, sf_dir, "taxi_trips"), "or")
    model = fit_fare_model(rows)
    got = dict(coefficients(model))
    enc = trip_jobs.fare_feature_encoding(spark, sf_dir).collect()
    data = [(r["features"], r["fare_amount"]) for r in enc
            if r["fare_amount"] is not None and not math.isnan(r["fare_amount"])
            and all(x is not None and not math.isnan(x) for x in r["features"])]
    x = np.array([d[0] for d in data], dtype=float)
    y = np.array([d[1] for d in data], dtype=float)
    n, k = x.shape
    xc = np.hstack([x, np.ones((n, 1))])
    a = xc.T @ xc / n
    a[:k, :k] += 1e-4 * np.eye(k)
    solution = np.linalg.solve(a, xc.T @ y / n)
    names = [name for name, _ in coefficients(model)]
    assert names[-1] == "intercept" and names[-3:-1] == ["trip_distance", "trip_duration"]
    for name, exact in zip(names, solution):
        assert got[name] == pytest.approx(exact, rel=1e-3, abs=1e-6)


def test_fare_scoring_gives_null_for_null_features(spark, small_dir, scratch_dir):
    trips = read_table(spark, small_dir, "taxi_trips")
    model = fit_fare_model(post_split_filter(trips, "or"))
    model.write().overwrite().save(f"{scratch_dir}/fare")
    scored = PipelineModel.load(f"{scratch_dir}/fare").transform(
        trips.where(F.col("tpep_dropoff_datetime").isNull()))
    assert scored.count() > 0 and scored.where(F.col("prediction").isNotNull()).count() == 0


def test_custom_stage_saved_and_reapplied(spark, small_dir, scratch_dir):
    out = samples.custom_transform(spark, small_dir, add_abs_ret_5d, model_dir=f"{scratch_dir}/stage")
    rows = out.select("ret_5d", "abs_ret_5d").collect()
    for r in rows:
        if r["ret_5d"] is None:
            assert r["abs_ret_5d"] is None
        elif math.isnan(r["ret_5d"]):
            assert math.isnan(r["abs_ret_5d"])
        else:
            assert r["abs_ret_5d"] == abs(r["ret_5d"])
    same = samples.custom_transform(spark, small_dir)
    assert same.exceptAll(read_table(spark, small_dir, "signal_samples")).count() == 0


def test_best_model_report_counts_every_test_row(spark, scratch_dir):
    import datetime as dt
    from tickwise.plans.daily import DAY_COLUMNS
    from tickwise.plans.direction import evaluate_run
    from tickwise.sources.schemas import RUNS

    def row(i, y, missing=False):
        feats = [float((i + j) % 3 - 1) for j in range(14)]
        if missing:
            feats[3] = None
        return ("S", dt.date(2024, 1, 1) + dt.timedelta(days=i), *feats, y)

    schema = "symbol string, bar_date date, " + ", ".join(f"{c} double" for c in DAY_COLUMNS) + ", to_predict bigint"
    train = spark.createDataFrame([row(i, i % 2) for i in range(40)], schema)
    test = spark.createDataFrame([row(100 + i, i % 2, missing=(i == 0)) for i in range(9)], schema)
    model = models.fit_classifier(train, DAY_COLUMNS, "to_predict", ["symbol", "bar_date"],
                                  models.forest(5, label="to_predict"))
    model.write().overwrite().save(f"{scratch_dir}/m")
    runs = spark.createDataFrame([("r1", "exp", "n", "FINISHED", dt.datetime(2024, 1, 1), None, f"{scratch_dir}/m",
                                   {}, {"training_f1_score": 0.5})], RUNS)
    report = {r["label"]: r for r in evaluate_run(spark, runs, test, "exp").collect()}
    assert report["accuracy"]["support"] == 9
    assert sum(report[c]["support"] for c in ("0", "1") if c in report) == 9


def test_forecast_uses_the_best_run_and_the_latest_deltas(spark, small_dir, scratch_dir):
    got = direction.predict_next_direction(spark, small_dir, (3, 5), scratch_dir).collect()
    runs = {r.run_id: r.metrics["training_f1_score"] for r in spark.read.parquet(f"{scratch_dir}/runs").collect()}
    assert len(runs) == 2 and {runs[r.run_id] for r in got} == {max(runs.values())}
    bars = daily.current_daily_bars(spark, small_dir).groupBy("symbol").agg(F.count("*").alias("n"), F.max_by(
        F.col("close") - F.col("open"), "bar_date").alias("last"), F.max("bar_date").alias("day")).where("n >= 14").collect()
    assert {(r.symbol, r.last_bar_date, str(r.day_13)) for r in got} == {(b.symbol, b.day, str(b["last"])) for b in bars}
    assert all(r.probability is None or r.prediction == int(r.probability > 0.5) for r in got)


def test_forest_reaches_its_accuracy_on_many_rows(spark, data_root):
    rows = samples.random_forest(spark, f"{data_root}/sf0.1", num_trees=30).where("prediction is not null")
    assert rows.agg(F.avg((F.col("prediction") == F.col("to_predict")).cast("double"))).first()[0] >= 0.6


def test_switch_keeps_invalid_models_out_of_the_registry(spark, sf_dir):
    every = monitoring.register_validated_runs(spark, sf_dir).collect()
    valid = monitoring.register_validated_runs(spark, sf_dir, allow_non_validated_model=False).collect()
    assert [r.run_id for r in every if r.run_valid] == [r.run_id for r in valid]
    assert [r.version for r in every] == list(range(every[0].version, every[0].version + len(every))) if every else True


def test_the_first_trees_are_a_smaller_forest(spark, small_dir, scratch_dir):
    rows = samples.unique_samples(spark, small_dir, labelled=True)
    model = models.fit_classifier(rows, samples.SIGNAL_FEATURES, "to_predict", ["sample_id"], models.forest(12, "gini", 0.1))
    for n in (1, 5, 12):
        models.first_trees(model, n).write().overwrite().save(f"{scratch_dir}/{n}")
        smaller = PipelineModel.load(f"{scratch_dir}/{n}")
        assert [t.toDebugString.split("\n", 1)[1] for t in smaller.stages[-1].trees] == [
            t.toDebugString.split("\n", 1)[1] for t in model.stages[-1].trees[:n]]
        assert smaller.stages[-1].getOrDefault("numTrees") == n


def test_small_grid_is_ranked_registered_and_promoted(spark, small_dir, scratch_dir):
    grid = [(3, "gini", 0.0), (4, "entropy", 0.1)]
    found = direction.grid_search(spark, small_dir, f"{scratch_dir}/a", grid).collect()
    assert [(r.run_name, r.n_estimators) for r in found] == [("stock_estimator_3_gini_0.0", 3), ("stock_estimator_4_entropy_0.1", 4)]
    one = direction.scored_runs([("x", PipelineModel.load(f"{scratch_dir}/a/models/{found[0].run_name}"))],
                                direction.grid_split(spark, small_dir).where("split = 'test'"), direction.LAG_COLUMNS).collect()
    assert len(one) == found[0].test_rows
    assert sum(r.prediction == r.label for r in one) / len(one) == pytest.approx(found[0].accuracy)
    versions = {r.version: r for r in direction.search_and_promote_model(spark, small_dir, "made_up", f"{scratch_dir}/b", grid).collect()}
    assert {v: (r.selected_by, r.stage) for v, r in versions.items()} == {
        1: ("training_f1_score", "Production"), 2: ("training_roc_auc", "None")}


def test_the_grid_is_saved_while_it_is_scored(spark, small_dir, scratch_dir, monkeypatch):
    scoring, waited, save, score = threading.Event(), [], direction.save_all, direction.scored_runs
    monkeypatch.setattr(direction, "save_all", lambda *given: waited.append(scoring.wait(60)) or save(*given))
    monkeypatch.setattr(direction, "scored_runs", lambda *given, **more: scoring.set() or score(*given, **more))
    assert direction.grid_search(spark, small_dir, scratch_dir, [(2, "gini", 0.1)]).count() == 1
    assert waited == [True] and PipelineModel.load(f"{scratch_dir}/models/stock_estimator_2_gini_0.1")


def test_the_workflows_model_is_saved_while_it_is_checked(spark, small_dir, scratch_dir, monkeypatch):
    checking, waited, write, check = threading.Event(), [], PipelineModel.write, samples.tracking.criteria_checks
    monkeypatch.setattr(PipelineModel, "write", lambda model: waited.append(checking.wait(60)) or write(model))
    monkeypatch.setattr(samples.tracking, "criteria_checks", lambda *given: checking.set() or check(*given))
    assert samples.classification_workflow(spark, small_dir, num_trees=3, out_dir=scratch_dir).count() > 0
    assert waited == [True] and PipelineModel.load(f"{scratch_dir}/model")


def test_a_forest_is_saved_while_it_scores(spark, small_dir, scratch_dir, monkeypatch):
    scoring, waited, write, score = threading.Event(), [], PipelineModel.write, models.score_classifier
    monkeypatch.setattr(PipelineModel, "write", lambda model: waited.append(scoring.wait(60)) or write(model))
    monkeypatch.setattr(models, "score_classifier", lambda *given, **more: scoring.set() or score(*given, **more))
    assert samples.random_forest(spark, small_dir, num_trees=3, model_dir=scratch_dir).count() > 0
    assert waited == [True] and PipelineModel.load(scratch_dir)


def test_ensemble_is_no_worse_than_its_members_and_scores_after_loading(spark, small_dir, scratch_dir):
    got = {r.model_type: r for r in samples.weighted_ensemble(spark, small_dir, rounds=6, out_dir=scratch_dir).collect()}
    assert got.keys() == {*models.MODEL_FAMILIES, "ensemble"}
    assert got["ensemble"].rank == 1 and got["ensemble"].weight is None
    assert got["ensemble"].accuracy == max(r.accuracy for r in got.values())
    assert sum(r.weight for r in got.values() if r.weight is not None) == pytest.approx(1)
    assert all(r.hyperparameters for r in got.values()) and got["random_forest"].hyperparameters["seed"] == str(samples.SEED)
    runs = spark.read.parquet(f"{scratch_dir}/runs").collect()
    assert {r.params["model_type"]: r.metrics["acc"] for r in runs} == {k: r.accuracy for k, r in got.items()}
    rows = samples.unique_samples(spark, small_dir, labelled=True).where(models.complete(samples.SIGNAL_FEATURES))
    valid = samples._random_split(rows, "sample_id", seed=samples.SEED).where("split = 'test'")
    scored = models.score_classifier(PipelineModel.load(f"{scratch_dir}/models/ensemble"), valid, samples.SIGNAL_FEATURES, ["to_predict"])
    assert scored.agg(F.avg((F.col("prediction") == F.col("to_predict")).cast("double"))).first()[0] == pytest.approx(got["ensemble"].accuracy)


def test_weights_beat_every_single_member(spark):
    from tickwise.operators.ensembles import choose_weights
    rows = [([0.9, 0.4, 0.4], 1), ([0.4, 0.9, 0.4], 1), ([0.4, 0.4, 0.9], 1), ([0.1, 0.2, 0.3], 0)]
    weights, together, single = choose_weights(spark.createDataFrame(rows, "probabilities array<double>, y long"), 3, "y")
    assert single == [0.5] * 3 and together == 1 and sum(weights) == pytest.approx(1) and min(weights) > 0
    assert choose_weights(spark.createDataFrame([], "probabilities array<double>, y long"), 3, "y")[1:] == (None, [None] * 3)
