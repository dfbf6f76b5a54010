"""Jobs that watch data and models: bar screening, feature drift, fare errors by segment, production lineage."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.columns import hour_of_day, is_missing, is_number, weekday_monday0
from tickwise.operators import regression as reg
from tickwise.operators import tracking as trk
from tickwise.operators.summaries import order_statistics
from tickwise.operators.trips import PICKUP
from tickwise.plans.tracking import FARE_MODEL_NAME, register_runs, registry_log
from tickwise.session import checkpoint, job_dir
from tickwise.sources.schemas import SIGNAL_FEATURES
from tickwise.sources.tables import read_table

PRICES = ("open", "high", "low", "close")
PSI_FLOOR = 1e-4


def broken_rules() -> Column:
    """The price rules that a bar breaks, in order; prices that are missing are left out of comparisons."""
    price = {c: F.when(is_number(c), F.col(c)) for c in PRICES}
    rules = {
        "missing_price": [is_missing(c) for c in PRICES],
        "non_positive_price": [price[c] <= 0 for c in PRICES],
        "outside_range": [price["high"] < price["low"], *[x for c in ("open", "close") for x in
                                                          (price[c] > price["high"], price[c] < price["low"])]],
    }
    names = []
    for name, tests in rules.items():
        broken = F.lit(False)
        for test in tests:
            broken = broken | F.coalesce(test, F.lit(False))
        names.append(F.when(broken, F.lit(name)))
    return F.array_compact(F.array(*names))


def screen_daily_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered bars with the price rules they break; accepted and quarantined bars are written apart."""
    root = out_dir or job_dir(spark, "screen_daily_bars")
    judged = read_table(spark, tables_dir, "daily_bars").distinct().withColumn("reasons", broken_rules())
    judged.withColumn("quarantined", F.size("reasons") > 0).write.partitionBy("quarantined").parquet(root)
    return spark.read.schema(judged.schema).parquet(root).select(*judged.columns)


def feature_drift(spark: SparkSession, tables_dir: str, cut: dt.date = dt.date(2025, 1, 1),
                  features: list[str] = SIGNAL_FEATURES) -> DataFrame:
    """Population stability index of each signal feature: samples from ``cut`` on against those before.

    Bins are the baseline's tenths, found by exact order statistics; both periods are counted in one pass.
    """
    rows = checkpoint(read_table(spark, tables_dir, "signal_samples").distinct().select(
        (F.col("asof_date") < F.lit(cut)).alias("old"), *features))
    periods = {"old": F.col("old"), "new": ~F.col("old")}
    held = rows.agg(*[F.count_if(p).alias(k) for k, p in periods.items()],
                    *[F.count_if(p & is_number(c)).alias(f"{k}_{c}") for k, p in periods.items() for c in features]).first()
    baseline, counts = rows.where("old"), {c: held[f"old_{c}"] for c in features}
    ranks = {c: [(j * counts[c] + 9) // 10 - 1 for j in range(1, 10)] for c in features if counts[c]}
    edges = order_statistics(baseline, sorted({(c, r) for c, at in ranks.items() for r in at}), counts)
    upto = [F.count_if(p & is_number(c) & (F.col(c) <= F.lit(edges[c, r]))).alias(f"{k}_{c}_{j}")
            for k, p in periods.items() for c, at in ranks.items() for j, r in enumerate(at)]
    below = rows.agg(*upto).first() if upto else {}
    out = []
    for c in features:
        n = {k: held[f"{k}_{c}"] for k in periods}
        psi = None
        if all(n.values()):
            shares = []
            for k in periods:
                ends = [0, *(below[f"{k}_{c}_{j}"] for j in range(9)), n[k]]
                shares.append([max((b - a) / n[k], PSI_FLOOR) for a, b in zip(ends, ends[1:])])
            psi = sum((new - old) * math.log(new / old) for old, new in zip(*shares))
        missing = [1 - n[k] / held[k] if held[k] else None for k in periods]
        out.append((c, n["old"], n["new"], *missing, psi))
    return spark.createDataFrame(out, "feature string, baseline_rows bigint, current_rows bigint, "
                                      "baseline_missing double, current_missing double, psi double")


def fare_errors_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fare model's errors by pickup hour, weekday and zone; scores of unknown trips are segment NULL."""
    trips = read_table(spark, tables_dir, "taxi_trips").select(
        "trip_id", hour_of_day(PICKUP).alias("pickup_hour"), weekday_monday0(PICKUP).alias("pickup_dow"),
        F.col("pu_location_id").alias("pickup_zone")).distinct()
    scored = reg.evaluated_rows(read_table(spark, tables_dir, "fare_scores")).join(trips, "trip_id", "left")
    segments = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("segment"))
                         for c in ("pickup_hour", "pickup_dow", "pickup_zone")])
    metrics = reg.builtin_metrics()
    return scored.select("run_id", "prediction", "target", F.inline(segments)).groupBy("run_id", "dimension", "segment").agg(
        metrics["n"].alias("rows"), metrics["mean_absolute_error"].alias("mean_absolute_error"),
        metrics["root_mean_squared_error"].alias("root_mean_squared_error"),
        F.avg((F.col("prediction") < F.col("target")).cast("double")).alias("under_share"))


def production_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model version in production with the run, experiment, training table and score behind it."""
    events = read_table(spark, tables_dir, "model_events")
    versions = checkpoint(trk.model_versions(events))
    live = trk.model_stages(events, versions).where(F.col("stage") == "Production")
    param = lambda name: F.try_element_at("params", F.lit(name)).alias(name)
    runs = read_table(spark, tables_dir, "runs").select(
        "run_id", "experiment_id", param("train_table"), param("train_table_version"),
        trk.metric_value("training_f1_score").alias("training_f1_score"))
    names = read_table(spark, tables_dir, "experiments").select("experiment_id", F.col("name").alias("experiment_name"))
    return live.join(versions.select("model_name", "version", "run_id"), ["model_name", "version"]).join(
        runs, "run_id", "left").join(names, "experiment_id", "left").select(
        "model_name", "version", F.col("stage_since").alias("production_since"), "run_id", "experiment_name",
        "train_table", "train_table_version", "training_f1_score")


def register_validated_runs(spark: SparkSession, tables_dir: str, allow_non_validated_model: bool = True,
                            model_name: str = FARE_MODEL_NAME, log_path: str | None = None) -> DataFrame:
    """Check each experiment's best fare run against the thresholds and register it as a new model version.

    With ``allow_non_validated_model=False`` a best run that fails a threshold is left out.
    """
    metric = "root_mean_squared_error"
    runs = read_table(spark, tables_dir, "runs").where(F.coalesce(is_number(trk.metric_value(metric)), F.lit(False)))
    best = trk.best_run(runs, metric, on_missing="skip", maximize=False)
    gate = trk.validation_gate(runs, read_table(spark, tables_dir, "validation_criteria")).select("run_id", "run_valid").distinct()
    chosen = best.join(gate, "run_id")
    if not allow_non_validated_model:
        chosen = chosen.where("run_valid")
    rows = chosen.orderBy("experiment_id").collect()  # one row per experiment
    log = registry_log(spark, tables_dir, log_path)
    known = trk.model_versions(log.read()).where(F.col("model_name") == model_name).count()
    register_runs(log, model_name, [(r["run_id"], r["artifact_uri"]) for r in rows])
    return spark.createDataFrame(
        [(model_name, known + i, r["experiment_id"], r["run_id"], r["score"], r["run_valid"]) for i, r in enumerate(rows, 1)],
        "model_name string, version bigint, experiment_id string, run_id string, root_mean_squared_error double, "
        "run_valid boolean")


_OK = "{0} IS NOT NULL AND NOT isnan({0})"
_LESS = "coalesce({0} < {1} AND NOT isnan({0}) AND NOT isnan({1}), false)"
SCREEN_DAILY_BARS_SQL = f"""
SELECT *, list_filter([
  CASE WHEN {' OR '.join(f'NOT ({_OK.format(c)})' for c in PRICES)} THEN 'missing_price' END,
  CASE WHEN {' OR '.join(f'coalesce({c} <= 0 AND NOT isnan({c}), false)' for c in PRICES)} THEN 'non_positive_price' END,
  CASE WHEN {' OR '.join(_LESS.format(*p) for p in (('high', 'low'), ('high', 'open'), ('high', 'close'), ('open', 'low'), ('close', 'low')))}
       THEN 'outside_range' END], lambda r: r IS NOT NULL) AS reasons
FROM (SELECT DISTINCT * FROM daily_bars)
"""

_DRIFT = """
SELECT '{c}' AS feature, b.n AS baseline_rows, c.n AS current_rows, b.missing AS baseline_missing, c.missing AS current_missing,
  CASE WHEN b.n > 0 AND c.n > 0 THEN (SELECT sum((cs - bs) * ln(cs / bs)) FROM (
    SELECT greatest(count(*) FILTER (old) / b.n, 0.0001) AS bs, greatest(count(*) FILTER (NOT old) / c.n, 0.0001) AS cs
    FROM (SELECT old, v, len(list_filter(e.edges, lambda x: x < v)) AS bin FROM v_{c}, e_{c} e WHERE ok)
    RIGHT JOIN range(10) r(k) ON bin = k GROUP BY k)) END AS psi
FROM (SELECT count(*) FILTER (ok) AS n, 1 - count(*) FILTER (ok) / nullif(count(*), 0) AS missing FROM v_{c} WHERE old) b,
     (SELECT count(*) FILTER (ok) AS n, 1 - count(*) FILTER (ok) / nullif(count(*), 0) AS missing FROM v_{c} WHERE NOT old) c
"""
FEATURE_DRIFT_SQL = "WITH s AS (SELECT DISTINCT * FROM signal_samples), " + ", ".join(
    f"v_{c} AS (SELECT asof_date < DATE '2025-01-01' AS old, {c} AS v, {_OK.format(c)} AS ok FROM s), "
    f"e_{c} AS (SELECT quantile_disc(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM v_{c} WHERE old AND ok)"
    for c in SIGNAL_FEATURES) + " UNION ALL ".join(_DRIFT.format(c=c) for c in SIGNAL_FEATURES)

FARE_ERRORS_BY_SEGMENT_SQL = f"""
WITH t AS (SELECT DISTINCT trip_id, hour({PICKUP}) AS pickup_hour, isodow({PICKUP}) - 1 AS pickup_dow, pu_location_id AS pickup_zone
           FROM taxi_trips),
s AS (SELECT * FROM (SELECT DISTINCT * FROM fare_scores) LEFT JOIN t USING (trip_id)
      WHERE {_OK.format('target')} AND {_OK.format('prediction')})
""" + " UNION ALL ".join(f"""
SELECT run_id, '{c}' AS dimension, CAST({c} AS BIGINT) AS segment, count(*) AS rows,
  avg(abs(prediction - target)) AS mean_absolute_error, sqrt(avg((prediction - target) ^ 2)) AS root_mean_squared_error,
  avg(CAST(prediction < target AS INT)) AS under_share FROM s GROUP BY ALL""" for c in ("pickup_hour", "pickup_dow", "pickup_zone"))

PRODUCTION_LINEAGE_SQL = """
WITH e AS (SELECT DISTINCT * FROM model_events),
v AS (SELECT model_name, run_id, event_ts, row_number() OVER (PARTITION BY model_name ORDER BY event_ts, event_id) AS version
      FROM e WHERE event_type = 'REGISTER'),
t AS (SELECT model_name, version, event_ts, lower(trim(stage)) AS stage FROM e WHERE event_type = 'TRANSITION'
      QUALIFY row_number() OVER (PARTITION BY model_name, version ORDER BY event_ts DESC, event_id DESC) = 1)
SELECT v.model_name, v.version, t.event_ts AS production_since, v.run_id, x.name AS experiment_name,
  r.params['train_table'] AS train_table, r.params['train_table_version'] AS train_table_version,
  r.metrics['training_f1_score'] AS training_f1_score
FROM v JOIN t ON v.model_name = t.model_name AND v.version = t.version AND t.stage = 'production'
LEFT JOIN runs r ON v.run_id = r.run_id LEFT JOIN experiments x USING (experiment_id)
"""
