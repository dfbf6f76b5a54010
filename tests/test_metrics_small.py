"""Worked metric cases on rows built here, and the binned AUC against the exact one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tickwise.operators import classification as cls
from tickwise.operators import regression as reg
from tickwise.plans import evaluation

LABELS = [1, 1, 1, 0, 0]
PREDS = [1, 1, 0, 1, 0]
SCORES = [0.9, 0.6, 0.4, 0.6, 0.2]


def _class_rows(spark, run="r", labels=LABELS, preds=PREDS, scores=SCORES):
    rows = [(run, i, lab, p, s) for i, (lab, p, s) in enumerate(zip(labels, preds, scores))]
    return spark.createDataFrame(rows, "run_id string, row_key bigint, label bigint, prediction bigint, score double")


def test_classification_report_case(spark):
    rep = {r["label"]: r for r in cls.classification_report(_class_rows(spark)).collect()}
    assert rep["1"]["f1"] == pytest.approx(0.666667, abs=1e-6)
    assert rep["0"]["f1"] == pytest.approx(0.5)
    assert rep["macro avg"]["f1"] == pytest.approx(0.583333, abs=1e-6)
    assert rep["weighted avg"]["f1"] == pytest.approx(0.6)
    assert rep["accuracy"]["f1"] == pytest.approx(0.6) and rep["accuracy"]["precision"] is None
    assert rep["accuracy"]["support"] == 5 and rep["1"]["support"] == 3


def test_binary_metrics_case(spark):
    r = cls.binary_metrics(_class_rows(spark)).first()
    assert (r["tp"], r["fp"], r["fn"]) == (2, 1, 1)
    assert r["f1"] == pytest.approx(2 / 3)


def test_zero_denominators_count_zero(spark):
    rows = _class_rows(spark, labels=[0, 0], preds=[0, 0], scores=[0.1, 0.2])
    r = cls.binary_metrics(rows).first()
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def test_log_loss_and_auc_case(spark):
    assert cls.training_metrics(_class_rows(spark)).first()["log_loss"] == pytest.approx(0.534382, abs=1e-6)
    r = cls.roc_auc(_class_rows(spark)).first()
    assert r["auc"] == pytest.approx(0.75) and (r["positives"], r["negatives"]) == (3, 2)


def test_auc_null_without_negatives(spark):
    assert cls.roc_auc(_class_rows(spark, labels=[1, 1], preds=[1, 1], scores=[0.2, 0.3])).first()["auc"] is None


def test_exact_repeats_count_once(spark):
    rows = _class_rows(spark)
    assert cls.confusion_matrix(rows.unionByName(rows)).agg(F.sum("rows")).first()[0] == 5


def test_roc_curve_end_points(spark):
    curve = cls.roc_pr_curves(_class_rows(spark)).orderBy("threshold").collect()
    assert [r["threshold"] for r in curve] == [0.2, 0.4, 0.6, 0.9]
    assert (curve[0]["tp"], curve[0]["fp"]) == (3, 2)
    assert curve[-1]["tpr"] == pytest.approx(1 / 3) and curve[-1]["fpr"] == 0.0


def test_binned_auc_within_tolerance(spark, sf_dir):
    exact = {r["run_id"]: r["auc"] for r in evaluation.roc_auc(spark, sf_dir).collect()}
    binned = {r["run_id"]: r["auc"] for r in evaluation.roc_auc_binned(spark, sf_dir).collect()}
    assert exact.keys() == binned.keys()
    for run, value in exact.items():
        assert (value is None and binned[run] is None) or abs(value - binned[run]) <= 0.01


def test_binned_auc_falls_back_to_exact_when_bins_tie(spark):
    # every score in one bin: the bin bound is loose, so the exact path must answer
    scores = [0.5001, 0.5002, 0.5003, 0.5004, 0.5005, 0.5006]
    rows = _class_rows(spark, labels=[0, 0, 0, 1, 1, 1], preds=[1] * 6, scores=scores)
    assert cls.roc_auc_binned(rows).first()["auc"] == pytest.approx(1.0)


def _fare_rows(spark, pairs, run="r"):
    rows = [(run, i, t, p) for i, (p, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, "run_id string, trip_id bigint, target double, prediction double")


def test_regression_case(spark):
    r = reg.regression_metrics(_fare_rows(spark, [(2.0, 1.0), (4.0, 6.0)])).first()
    assert r["root_mean_squared_error"] == pytest.approx(1.581139, abs=1e-6)
    assert r["mean_absolute_error"] == pytest.approx(1.5)
    assert reg.weighted_mse(_fare_rows(spark, [(2.0, 1.0), (4.0, 6.0)])).first()[1] == pytest.approx(2.0)


def test_weighted_mse_keeps_negative_weights_and_nulls_on_zero(spark):
    assert reg.weighted_mse(_fare_rows(spark, [(2.0, 1.0), (-4.0, 6.0)])).first()[1] == pytest.approx(-98.0)
    assert reg.weighted_mse(_fare_rows(spark, [(0.0, 1.0), (4.0, 6.0)])).first()[1] is None


def test_custom_metric_failure_fails_the_job(spark):
    bad = reg.CustomMetric("broken", lambda b: F.raise_error(F.lit("metric failed")), False)
    with pytest.raises(Exception):
        reg.custom_metrics(_fare_rows(spark, [(2.0, 1.0)]), [bad]).collect()


def test_worst_predictions_order(spark):
    rows = _fare_rows(spark, [(5.0, 1.0), (1.0, 5.0), (2.0, 1.0)])
    got = [(r["rank"], r["trip_id"], r["error"]) for r in reg.worst_predictions(rows, 2).orderBy("rank").collect()]
    assert got == [(1, 0, 4.0), (2, 1, -4.0)]


def test_counted_lines_weigh_as_many_rows(spark):
    lines = [("a", 1, 1, 0.9, 3), ("a", 0, 1, 0.6, 2), ("a", 1, 0, 0.4, 1), ("a", 0, 0, 0.4, 4), ("a", None, 0, 0.1, 5)]
    kind = "run_id string, label long, prediction long, score double"
    counted = spark.createDataFrame(lines, f"{kind}, rows long")
    each = spark.createDataFrame([(*line[:4], i, n) for i, line in enumerate(lines) for n in range(line[4])], f"{kind}, i long, n long")
    for metric in (cls.classification_report, cls.training_metrics, cls.roc_auc):
        got, wanted = ({(r[0], r[1] if "support" in r else ""): list(r)[1:] for r in df.collect()}
                       for df in (metric(counted, rows="rows"), metric(each)))
        assert got.keys() == wanted.keys()
        for key in wanted:
            assert got[key] == [v if v is None or isinstance(v, str) else pytest.approx(v) for v in wanted[key]]


@pytest.mark.parametrize("rows_per_part", [5, 50_000])
def test_auc_counts_every_pair_of_rows(spark, monkeypatch, rows_per_part):
    monkeypatch.setattr(cls, "ROWS_PER_PART", rows_per_part)  # with 5, scores are cut into more parts
    rng = random.Random(7)
    runs = {"long": 300, "short": 4, "one": 1}
    rows = [(run, i, rng.choice([0, 1, None]), rng.choice([0, 1]), rng.choice([None, float("nan"), 0.5, 0.5, 0.5, *(j / 40 for j in range(41))]))
            for run, n in runs.items() for i in range(n)]
    rows.append(("one", 1, 1, 1, 0.5))
    scores = spark.createDataFrame(rows + rows[:50], "run_id string, row_key bigint, label bigint, prediction bigint, score double")
    wanted = {}
    for run in runs:
        good, bad = ([r[4] for r in rows if r[0] == run and r[2] == label and r[4] is not None and r[4] == r[4]] for label in (1, 0))
        pairs = [(g > b) + (g == b) / 2 for g in good for b in bad]
        wanted[run] = sum(pairs) / len(pairs) if pairs else None
    lines = cls.scored_lines(scores).persist()
    for got in (cls.roc_auc(scores), cls.roc_auc(lines, rows="rows"), cls.roc_auc(lines, rows="rows", merge=False)):
        found = {r["run_id"]: r["auc"] for r in got.collect()}
        assert {run: found.get(run) for run in runs} == pytest.approx(wanted)
