"""Trip filters and features on rows built here, summaries, and run/registry rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tickwise.operators import summaries, tracking, trips
from tickwise.operators.fare_features import fare_encoding_pipeline
from tickwise.plans.tracking import build_run_records, promote, register_best, register_run
from tickwise.sources.logs import AppendOnlyLog
from tickwise.sources.schemas import MODEL_EVENTS, RUNS, TAXI_TRIPS
from tickwise.sources.tables import read_table

NAN = float("nan")


def _trip(spark, fare, dist, zone, pickup=dt.datetime(2024, 1, 1, 8), dropoff=dt.datetime(2024, 1, 1, 8, 30)):
    return (1, 1, pickup, dropoff, 1.0, dist, 1, "N", zone, 2, 1, fare, 0.0, fare)


def _trips(spark, rows):
    return spark.createDataFrame(rows, TAXI_TRIPS)


def test_post_split_filter_or_and(spark):
    cases = [(10.0, 2.0, 1), (-5.0, 2.0, 1), (10.0, 2.0, None), (-5.0, 2.0, None), (NAN, 2.0, 1)]
    df = _trips(spark, [_trip(spark, *c) for c in cases])
    kept_or = [(r["fare_amount"], r["pu_location_id"]) for r in trips.post_split_filter(df, "or").collect()]
    assert kept_or == [(10.0, 1), (-5.0, 1), (10.0, None)]
    kept_and = [(r["fare_amount"], r["pu_location_id"]) for r in trips.post_split_filter(df, "and").collect()]
    assert kept_and == [(10.0, 1)]


def test_range_bounds_are_strict(spark):
    cases = [(0.0, 2.0, 1), (1000.0, 2.0, 1), (10.0, 0.0, 1), (10.0, 400.0, 1), (999.99, 399.9, 1)]
    df = _trips(spark, [_trip(spark, *c) for c in cases])
    assert trips.range_filter(df).count() == 1


def test_weekday_hour_and_duration(spark):
    rows = [_trip(spark, 10.0, 1.0, 1, dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 1, 30, 500000)),
            _trip(spark, 10.0, 1.0, 1, dt.datetime(2024, 1, 7, 23, 0, 0), dt.datetime(2024, 1, 7, 22, 58, 29, 500000))]
    got = trips.with_trip_features(_trips(spark, rows)).collect()
    assert (got[0]["pickup_dow"], got[0]["pickup_hour"]) == (0, 0)
    assert (got[1]["pickup_dow"], got[1]["pickup_hour"]) == (6, 23)
    assert got[0]["trip_duration"] == pytest.approx(1.508333, abs=1e-6)
    assert got[1]["trip_duration"] == pytest.approx(-1.508333, abs=1e-6)


def test_timestamps_to_text_keep_midnight_time(spark):
    rows = [_trip(spark, 10.0, 1.0, 1, dt.datetime(2024, 1, 1), None)]
    got = trips.timestamps_to_string(_trips(spark, rows)).first()
    assert got["tpep_pickup_datetime"] == "2024-01-01 00:00:00" and got["tpep_dropoff_datetime"] is None


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (NAN,)], "x double")
    r = summaries.describe(df).first()
    assert (r["count"], r["p25"], r["p50"], r["p75"]) == (4, 1.75, 2.5, 3.25)
    assert r["std"] == pytest.approx(1.290994, abs=1e-6)


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (NAN, "a"), (None, "A")], "x double, s string")
    got = {r["column_name"]: r for r in summaries.profile(df).collect()}
    assert (got["x"]["missing"], got["x"]["distinct"]) == (2, 1)
    assert (got["s"]["missing"], got["s"]["distinct"], got["s"]["data_type"]) == (0, 2, "string")


def test_approx_summaries_within_tolerance(spark, sf_dir):
    from tickwise.plans import trips as trip_jobs
    exact = {r["column_name"]: r for r in trip_jobs.profile(spark, sf_dir).collect()}
    approx = {r["column_name"]: r for r in trip_jobs.profile_approx(spark, sf_dir).collect()}
    for name, r in exact.items():
        a = approx[name]["distinct"]
        assert (a == r["distinct"]) if r["distinct"] <= 100 else abs(a - r["distinct"]) <= 0.15 * r["distinct"]


def _runs(spark, specs):
    base = dt.datetime(2024, 1, 1)
    rows = [(f"run{i}", "exp", "n", "FINISHED", base + dt.timedelta(hours=i), None, f"uri{i}", {},
             ({} if score is None else {"training_f1_score": score})) for i, score in enumerate(specs)]
    return spark.createDataFrame(rows, RUNS)


def test_best_run_tie_goes_to_oldest(spark):
    assert tracking.best_run(_runs(spark, [0.7, 0.9, 0.9])).first()["run_id"] == "run1"


def test_best_run_nan_ranks_last(spark):
    assert tracking.best_run(_runs(spark, [NAN, 0.1])).first()["run_id"] == "run1"


def test_best_run_missing_metric_fails_or_skips(spark):
    runs = _runs(spark, [0.7, None])
    with pytest.raises(Exception):
        tracking.best_run(runs).collect()
    assert tracking.best_run(runs, on_missing="skip").first()["run_id"] == "run0"


def test_validation_gate_is_inclusive(spark):
    runs = spark.createDataFrame([("r", "e", "n", "FINISHED", dt.datetime(2024, 1, 1), None, "u", {},
                                   {"root_mean_squared_error": 10.0})], RUNS)
    got = tracking.criteria_checks(runs, [("root_mean_squared_error", 10.0, False),
                                          ("mean_absolute_error", 50.0, False)]).collect()
    by = {r["metric"]: r for r in got}
    assert by["root_mean_squared_error"]["passed"] and not by["mean_absolute_error"]["passed"]
    assert not by["root_mean_squared_error"]["run_valid"]


def test_registry_numbering_and_promotion(spark, scratch_dir):
    log = AppendOnlyLog(spark, f"{scratch_dir}/events", MODEL_EVENTS)
    register_run(log, "m", "a", "loc/a")
    register_run(log, "m", "b", "loc/b")
    promote(log, "m", 1, ["Production"])
    stages = {r["version"]: r["stage"] for r in promote(log, "m", 2, ["staging ", "PRODUCTION"]).collect()}
    assert stages == {1: "Production", 2: "Production"}
    with pytest.raises(ValueError):
        promote(log, "m", 3, ["Staging"])
    with pytest.raises(ValueError):
        promote(log, "m", 1, ["Retired"])


def test_register_best_fails_without_metric_and_registers_nothing(spark, scratch_dir):
    log = AppendOnlyLog(spark, f"{scratch_dir}/events", MODEL_EVENTS)
    with pytest.raises(Exception):
        register_best(spark, _runs(spark, [0.5, None]), log, "exp", "m")
    assert log.read().count() == 0
    row = register_best(spark, _runs(spark, [0.5, 0.6]), log, "exp", "m").first()
    assert (row["version"], row["run_id"], row["source"], row["stage"]) == (1, "run1", "uri1/m", "None")


def test_register_best_skips_runs_without_the_metric_when_told(spark, scratch_dir):
    log = AppendOnlyLog(spark, f"{scratch_dir}/events", MODEL_EVENTS)
    row = register_best(spark, _runs(spark, [0.5, None]), log, "exp", "m", on_missing="skip").first()
    assert (row["version"], row["run_id"]) == (1, "run0")
    assert register_best(spark, _runs(spark, [None]), log, "exp", "m", on_missing="skip").collect() == []
    assert log.read().count() == 1


def test_transition_before_registration_applies(spark):
    t0 = dt.datetime(2024, 1, 1)
    events = spark.createDataFrame([
        (2, "m", "TRANSITION", t0, None, None, 1, " production"),
        (1, "m", "REGISTER", t0 + dt.timedelta(hours=1), "r", "s", None, None),
        (3, "m", "TRANSITION", t0, None, None, 5, "Staging"),
    ], MODEL_EVENTS)
    got = tracking.model_stages(events).collect()
    assert [(r["version"], r["stage"]) for r in got] == [(1, "Production")]
    assert got[0]["stage_since"].replace(tzinfo=None) == t0


@pytest.mark.parametrize("seed", [1, 2])
def test_order_statistics_refinement_is_exact(spark, seed):
    import random
    rng = random.Random(seed)
    # ties, negatives, a heavy repeated value, NULL and NaN
    xs = [rng.choice([rng.gauss(0, 10), 3.0, float(rng.randint(-5, 5))]) for _ in range(3000)]
    rows = [(x,) for x in xs] + [(None,), (NAN,)]
    df = spark.createDataFrame(rows, "x double")
    ranks = [0, 1, 749, 1500, 2248, 2999]
    got = summaries.order_statistics(df, [("x", r) for r in ranks], {"x": 3000}, accuracy=20, limit=25)
    ordered = sorted(xs)
    assert [got[("x", r)] for r in ranks] == [ordered[r] for r in ranks]


def test_leaderboard_ties_by_name_then_id(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("r2", "e", "b", "FINISHED", base, None, "u", {}, {"acc": 0.5}),
            ("r1", "e", "b", "FINISHED", base, None, "u", {}, {"acc": 0.5}),
            ("r3", "e", "B", "FINISHED", base, None, "u", {}, {"acc": 0.5}),
            ("r4", "e", "a", "FINISHED", base, None, "u", {}, {"acc": NAN}),
            ("r5", "e", "a", "FINISHED", base, None, "u", {}, {"acc": 0.9}),
            ("r6", "e", "a", "FINISHED", base, None, "u", {}, {})]
    got = [(r["rank"], r["run_id"]) for r in tracking.leaderboard(spark.createDataFrame(rows, RUNS)).orderBy("rank")
           .collect()]
    assert got == [(1, "r5"), (2, "r3"), (3, "r1"), (4, "r2"), (5, "r4")]


def test_ratio_split_profile_ratios(spark):
    from tickwise.operators.splits import ratio_split
    import math as m
    df = spark.range(20000).withColumnRenamed("id", "k")
    shares = {r["split"]: r["count"] / 20000 for r in ratio_split(df, "k", (0.8, 0.1, 0.1)).groupBy("split")
              .count().collect()}
    for name, r in [("train", 0.8), ("validation", 0.1), ("test", 0.1)]:
        assert abs(shares[name] - r) <= 4 * m.sqrt(r * (1 - r) / 20000)


def test_times_are_the_same_in_every_session_zone(spark):
    """Clock readings in an hour that New York skips."""
    at = lambda h, m, s=0: dt.datetime(2025, 3, 9, h, m, s)
    rows = _trips(spark, [_trip(spark, 10.0, 2.0, 1, at(2, 30), at(3, 30)), _trip(spark, 9.0, 2.0, 1, at(1, 59, 30), at(2, 0)),
                          _trip(spark, 9.0, 2.0, 1, at(23, 50), dt.datetime(2025, 3, 10, 0, 5)), _trip(spark, 1.0, 1.0, 1, at(4, 0), None)])
    seen = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            text = trips.timestamps_to_string(rows).select(trips.PICKUP, trips.DROPOFF).collect()
            features = trips.with_trip_features(rows).select("pickup_dow", "pickup_hour", "trip_duration").collect()
            encoded = fare_encoding_pipeline().getStages()[0].transform(rows).select("pickup_hour", "trip_duration").collect()
            odd = trips.timestamps_to_string(rows, "EEE dd.MM.yyyy'T'H:mm:ss.SSS").first()[trips.PICKUP]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        seen.append((text, features, encoded, odd))
    assert seen[0] == seen[1]
    assert [r.trip_duration for r in seen[0][1]] == [60.0, 0.5, 15.0, None] == [r.trip_duration for r in seen[0][2]]
    assert tuple(seen[1][0][0]) == ("2025-03-09 02:30:00", "2025-03-09 03:30:00")
    assert seen[1][3] == "Sun 09.03.2025T2:30:00.000"


def test_quartiles_count_infinite_values(spark):
    inf = float("inf")
    rows = [(-inf,)] * 700 + [(float(i),) for i in range(1000)] + [(inf,)] * 300
    got = summaries.describe(spark.createDataFrame(rows, "x double")).first()
    # ranks 499.75, 999.5 and 1499.25 of 2,000 values: infinite, between 299 and 300, between 799 and 800
    assert math.isnan(got.p25) or got.p25 == -inf
    assert (got.p50, got.p75) == (299.5, 799.25)


def test_infinite_scores_have_a_rank(spark):
    run = lambda name, score: (name, "e", name, "FINISHED", None, None, "", {}, {"acc": score})
    runs = spark.createDataFrame([run("a", -float("inf")), run("b", 0.5), run("c", float("inf")), run("d", NAN)], RUNS)
    assert [r.run_id for r in tracking.leaderboard(runs).orderBy("rank").collect()] == ["c", "b", "a", "d"]


def test_run_with_missing_labels_is_still_a_run(spark):
    scores = spark.createDataFrame([("r1", 1, None, 1, 0.5), ("r2", 1, 1, 1, 0.5), ("r2", 2, 0, 0, 0.1)],
                                   "run_id string, row_key bigint, label bigint, prediction bigint, score double")
    runs = spark.createDataFrame([("r1", "e", "n", "FINISHED", None, None, "u", {"n_estimators": "5"}, {})], RUNS)
    got = {r.run_id: r for r in build_run_records(scores, runs).collect()}
    assert got["r1"].metrics == {} and got["r1"].run_name == "stock_estimator_5" and got["r2"].metrics["accuracy"] == 1.0


def test_run_records_count_the_scored_rows_once(spark, small_dir):
    records = build_run_records(read_table(spark, small_dir, "class_scores"), read_table(spark, small_dir, "runs"))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "row_key" not in plan  # single rows were counted before, for all metrics together
