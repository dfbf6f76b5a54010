"""Run-tracking and model-registry jobs over the runs, experiments and model_events tables.

New registry events and run records are appended to logs under the shared
folder; the delivered tables are never modified.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import classification as cls
from tickwise.operators import tracking as trk
from tickwise.plans.evaluation import ROC_AUC_SQL, TRAINING_METRICS_SQL
from tickwise.session import checkpoint, job_dir
from tickwise.sources.logs import AppendOnlyLog
from tickwise.sources.schemas import MODEL_EVENTS
from tickwise.sources.tables import read_table


def experiment_runs(spark: SparkSession, tables_dir: str, ids: list[str] | None = None,
                    names: list[str] | None = None) -> DataFrame:
    """All runs of the chosen experiments (default all) with the experiment name."""
    return trk.experiment_runs(read_table(spark, tables_dir, "runs"),
                               read_table(spark, tables_dir, "experiments"), ids, names)


def best_run(spark: SparkSession, tables_dir: str, metric: str = "training_f1_score",
             on_missing: str = "skip") -> DataFrame:
    """Per experiment, the run with the highest ``metric`` and its artifact location.

    Runs without the metric are skipped here, since several experiments log
    other metrics; ``on_missing='error'`` fails instead.
    """
    return trk.best_run(read_table(spark, tables_dir, "runs"), metric, on_missing=on_missing)


def leaderboard(spark: SparkSession, tables_dir: str, metric: str = "acc") -> DataFrame:
    """Runs of each experiment ranked by validation accuracy."""
    return trk.leaderboard(read_table(spark, tables_dir, "runs"), metric)


def validation_gate(spark: SparkSession, tables_dir: str, recipe: str = "regression") -> DataFrame:
    """Each run's metrics against the recipe's thresholds, and whether all pass."""
    return trk.validation_gate(read_table(spark, tables_dir, "runs"),
                               read_table(spark, tables_dir, "validation_criteria"), recipe)


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration numbers 1, 2, ... of every model, from the event log."""
    return trk.model_versions(read_table(spark, tables_dir, "model_events"))


def model_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current stage of every registered model version."""
    return trk.model_stages(read_table(spark, tables_dir, "model_events"))


RUN_METRIC_KEYS = ["accuracy", "f1", "log_loss", "roc_auc"]


def build_run_records(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """One run record per scored run: name from its params, params, computed metrics, artifacts."""
    # Saved once, as both kinds of metrics read them.
    lines = checkpoint(cls.scored_lines(scores))
    # A run whose labels are all missing has no metrics, but is still a run.
    quality = (scores.select("run_id").distinct().join(cls.training_metrics(lines, rows="rows"), "run_id", "left")
               .join(cls.roc_auc(lines, rows="rows", merge=False).select("run_id", "auc"), "run_id", "left"))
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.col(c).alias("v"))
                      for k, c in zip(RUN_METRIC_KEYS, ["accuracy", "f1", "log_loss", "auc"])])
    metrics = F.map_from_entries(F.filter(pairs, lambda e: e["v"].isNotNull()))
    meta = runs.select("run_id", "params", "artifact_uri")
    return quality.join(meta, "run_id", "left").select(
        "run_id", trk.estimator_run_name(F.col("params")).alias("run_name"), "params",
        metrics.alias("metrics"), "artifact_uri")


def run_table(spark: SparkSession, tables_dir: str, run_log: str | None = None) -> DataFrame:
    """Build run records from scored classifier rows and append them to the run table."""
    records = build_run_records(read_table(spark, tables_dir, "class_scores"),
                                read_table(spark, tables_dir, "runs"))
    path = run_log or f"{job_dir(spark, 'run_table')}/runs"
    records.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def run_record(run_id: str, experiment_id: str, name: str, params: dict, metrics: dict, uri: str):
    now = dt.datetime.now()
    return (run_id, experiment_id, name, "FINISHED", now, now, uri,
            {k: str(v) for k, v in params.items()}, {k: float(v) for k, v in metrics.items() if v is not None})


def new_run_id() -> str:
    return uuid.uuid4().hex


def registry_log(spark: SparkSession, tables_dir: str, log_path: str | None) -> AppendOnlyLog:
    path = log_path or f"{job_dir(spark, 'registry')}/events"
    return AppendOnlyLog(spark, path, MODEL_EVENTS, base=read_table(spark, tables_dir, "model_events"))


def _next_event(events: DataFrame) -> tuple[int, dt.datetime]:
    """A fresh event id and a time later than every logged event."""
    row = events.agg(F.max("event_id").alias("i"), F.max("event_ts").alias("t")).first()
    now = dt.datetime.now()  # naive local time, like collected timestamps
    last = row["t"]
    ts = now if last is None or now > last else last + dt.timedelta(microseconds=1)
    return (row["i"] or 0) + 1, ts


FARE_MODEL_NAME = "fare_regressor"


def register_runs(log: AppendOnlyLog, model_name: str, runs: list[tuple[str, str]]) -> None:
    """Register (run_id, source) pairs, in order, as the model's next versions."""
    if runs:
        event_id, ts = _next_event(log.read())
        log.append_rows([(event_id + i, model_name, "REGISTER", ts + dt.timedelta(microseconds=i), run_id, source, None, None)
                         for i, (run_id, source) in enumerate(runs)])


def register_run(log: AppendOnlyLog, model_name: str, run_id: str, source: str) -> None:
    register_runs(log, model_name, [(run_id, source)])


def transition(log: AppendOnlyLog, model_name: str, version: int, stage: str) -> None:
    """Append a TRANSITION event after checking the stage name and the version."""
    wanted = stage.strip().lower()
    names = {s.lower(): s for s in trk.STAGES}
    if wanted not in names:
        raise ValueError(f"unknown stage {stage!r}; use one of {trk.STAGES}")
    versions = trk.model_versions(log.read())
    found = versions.where((F.col("model_name") == model_name) & (F.col("version") == version)).limit(1).count()
    if not found:
        raise ValueError(f"model {model_name!r} has no version {version}")
    event_id, ts = _next_event(log.read())
    log.append_rows([(event_id, model_name, "TRANSITION", ts, None, None, int(version), names[wanted])])


def experiment_by_kind(experiments: DataFrame, kind: str, runs: DataFrame | None = None,
                       metric: str | None = None) -> str | None:
    """The id of the newest experiment whose name's last segment starts with ``kind``.

    With ``runs`` and ``metric``, only experiments with a run that holds the metric count.
    """
    chosen = experiments.where(F.element_at(F.split(F.col("name"), "/"), -1).startswith(kind))
    if metric is not None:
        chosen = chosen.join(runs.where(trk.metric_value(metric).isNotNull()), "experiment_id", "left_semi")
    row = chosen.orderBy(F.col("creation_time").desc(), F.col("experiment_id").desc()).select("experiment_id").first()
    return None if row is None else row["experiment_id"]


def register_best(spark: SparkSession, runs: DataFrame, log: AppendOnlyLog, experiment_id: str | None,
                  model_name: str, metric: str = "training_f1_score", on_missing: str = "error") -> DataFrame:
    """Register the experiment's best run as the model's next version.

    Where a run of the experiment lacks the metric, 'error' fails and registers nothing, and 'skip' leaves
    that run out. Without a run that has the metric nothing is registered and no row returned.
    """
    best = trk.best_run(runs, metric, experiments=[experiment_id], on_missing=on_missing).first()
    schema = "model_name string, version bigint, run_id string, source string, stage string"
    if best is None:
        return spark.createDataFrame([], schema)
    source = f"{best['artifact_uri']}/{model_name}"
    register_run(log, model_name, best["run_id"], source)
    versions = trk.model_versions(log.read())
    return (versions.where((F.col("model_name") == model_name) & (F.col("run_id") == best["run_id"])
                           & (F.col("source") == source))
            .orderBy(F.col("version").desc()).limit(1)
            .select("model_name", "version", "run_id", "source", F.lit("None").alias("stage")))


def register_best_run(spark: SparkSession, tables_dir: str, experiment_kind: str = "direction_grid",
                      model_name: str = "stock_direction", metric: str = "training_f1_score",
                      log_path: str | None = None, on_missing: str = "skip") -> DataFrame:
    """Register the best run of the newest grid-search experiment that has the metric as the next model version.

    Unfinished runs often lack metrics, so this job leaves runs without the metric out.
    """
    runs = read_table(spark, tables_dir, "runs")
    experiment_id = experiment_by_kind(read_table(spark, tables_dir, "experiments"), experiment_kind, runs, metric)
    log = registry_log(spark, tables_dir, log_path)
    return register_best(spark, runs, log, experiment_id, model_name, metric, on_missing)


def promote(log: AppendOnlyLog, model_name: str, version: int, stages: list[str]) -> DataFrame:
    """Move a version through ``stages`` in order; report every version's stage afterwards."""
    for stage in stages:
        transition(log, model_name, version, stage)
    return trk.model_stages(log.read()).where(F.col("model_name") == model_name).select(
        "model_name", "version", "stage")


def promote_model_version(spark: SparkSession, tables_dir: str, model_name: str | None = None,
                          version: int | None = None, stages: tuple[str, ...] = ("STAGING", "PRODUCTION"),
                          log_path: str | None = None) -> DataFrame:
    """Promote a model version to staging, then production (defaults: the first model's newest version)."""
    log = registry_log(spark, tables_dir, log_path)
    versions = trk.model_versions(log.read())
    if model_name is None:
        model_name = versions.agg(F.min("model_name")).first()[0]
    if version is None:
        version = versions.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
    return promote(log, model_name, int(version), list(stages))


def _run_table_sql() -> str:
    return f"""
WITH tm AS ({TRAINING_METRICS_SQL}),
auc AS ({ROC_AUC_SQL}),
q AS (SELECT * FROM (SELECT DISTINCT run_id FROM class_scores) LEFT JOIN tm USING (run_id) LEFT JOIN auc USING (run_id))
SELECT q.run_id,
  concat_ws('_', 'stock_estimator', r.params['n_estimators'], r.params['criterion'],
            r.params['min_weight_fraction_leaf']) AS run_name,
  r.params,
  map_from_entries(list_filter([{{'k': 'accuracy', 'v': q.accuracy}}, {{'k': 'f1', 'v': q.f1}},
                                {{'k': 'log_loss', 'v': q.log_loss}}, {{'k': 'roc_auc', 'v': q.auc}}],
                               lambda e: e.v IS NOT NULL)) AS metrics,
  r.artifact_uri
FROM q LEFT JOIN runs r USING (run_id)
"""


EXPERIMENT_RUNS_SQL = """
SELECT r.run_id, r.experiment_id, e.name AS experiment_name, r.run_name, r.status, r.start_time, r.end_time,
       r.artifact_uri, r.params, r.metrics
FROM runs r JOIN experiments e USING (experiment_id)
"""

BEST_RUN_SQL = """
SELECT experiment_id, run_id, artifact_uri, score FROM (
  SELECT experiment_id, run_id, artifact_uri, metrics['training_f1_score'] AS score,
    row_number() OVER (PARTITION BY experiment_id ORDER BY
      CASE WHEN isnan(metrics['training_f1_score']) THEN 0 ELSE 1 END DESC,
      CASE WHEN isnan(metrics['training_f1_score']) THEN NULL ELSE metrics['training_f1_score'] END DESC,
      start_time ASC, run_id DESC) AS rk
  FROM runs WHERE metrics['training_f1_score'] IS NOT NULL)
WHERE rk = 1
"""

LEADERBOARD_SQL = """
SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY
    CASE WHEN isnan(metrics['acc']) THEN 0 ELSE 1 END DESC,
    CASE WHEN isnan(metrics['acc']) THEN NULL ELSE metrics['acc'] END DESC,
    run_name ASC, run_id ASC) AS rank,
  run_id, run_name AS model_type, metrics['acc'] AS score, params
FROM runs WHERE metrics['acc'] IS NOT NULL
"""

VALIDATION_GATE_SQL = """
WITH c AS (SELECT DISTINCT metric, threshold, greater_is_better FROM validation_criteria
           WHERE recipe = 'regression'),
x AS (
  SELECT r.run_id, c.metric, r.metrics[c.metric] AS value, c.threshold, c.greater_is_better,
    coalesce(r.metrics[c.metric] IS NOT NULL AND NOT isnan(r.metrics[c.metric]) AND
      CASE WHEN c.greater_is_better THEN r.metrics[c.metric] >= c.threshold
           ELSE r.metrics[c.metric] <= c.threshold END, false) AS passed
  FROM runs r CROSS JOIN c)
SELECT *, bool_and(passed) OVER (PARTITION BY run_id) AS run_valid FROM x
"""

MODEL_VERSIONS_SQL = """
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY event_ts, event_id) AS version,
       run_id, source, event_ts AS registered_at, event_id
FROM (SELECT DISTINCT * FROM model_events WHERE event_type = 'REGISTER')
"""

MODEL_STAGES_SQL = f"""
WITH v AS ({MODEL_VERSIONS_SQL}),
t AS (
  SELECT model_name, version, event_ts,
    CASE lower(trim(stage)) WHEN 'none' THEN 'None' WHEN 'staging' THEN 'Staging'
      WHEN 'production' THEN 'Production' WHEN 'archived' THEN 'Archived' END AS stage,
    row_number() OVER (PARTITION BY model_name, version ORDER BY event_ts DESC, event_id DESC) AS rk
  FROM (SELECT DISTINCT * FROM model_events WHERE event_type = 'TRANSITION'))
SELECT v.model_name, v.version, CASE WHEN t.event_ts IS NULL THEN 'None' ELSE t.stage END AS stage,
       coalesce(t.event_ts, v.registered_at) AS stage_since
FROM v LEFT JOIN t ON t.model_name = v.model_name AND t.version = v.version AND t.rk = 1
"""

RUN_TABLE_SQL = _run_table_sql()

REGISTER_BEST_RUN_SQL = """
WITH e AS (SELECT experiment_id FROM experiments
           WHERE starts_with(string_split(name, '/')[-1], 'direction_grid') AND experiment_id IN (
             SELECT experiment_id FROM runs WHERE metrics['training_f1_score'] IS NOT NULL)
           ORDER BY creation_time DESC, experiment_id DESC LIMIT 1),
b AS (SELECT run_id, artifact_uri FROM runs WHERE experiment_id = (SELECT experiment_id FROM e)
        AND metrics['training_f1_score'] IS NOT NULL
      ORDER BY CASE WHEN isnan(metrics['training_f1_score']) THEN 0 ELSE 1 END DESC,
               CASE WHEN isnan(metrics['training_f1_score']) THEN NULL ELSE metrics['training_f1_score'] END DESC,
               start_time ASC, run_id DESC LIMIT 1),
n AS (SELECT count(*) AS k FROM (SELECT DISTINCT * FROM model_events
                                 WHERE event_type = 'REGISTER' AND model_name = 'stock_direction'))
SELECT 'stock_direction' AS model_name, CAST(n.k + 1 AS BIGINT) AS version, b.run_id,
       b.artifact_uri || '/stock_direction' AS source, 'None' AS stage
FROM b, n
"""

PROMOTE_MODEL_VERSION_SQL = f"""
WITH s AS ({MODEL_STAGES_SQL}),
m AS (SELECT min(model_name) AS name FROM s),
v AS (SELECT max(version) AS top FROM s WHERE model_name = (SELECT name FROM m))
SELECT model_name, version, CASE WHEN version = (SELECT top FROM v) THEN 'Production' ELSE stage END AS stage
FROM s WHERE model_name = (SELECT name FROM m)
"""
