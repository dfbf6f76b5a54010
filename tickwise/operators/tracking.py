"""Experiment runs and the model registry as queries over ordinary tables.

Runs are rows with a parameter map and a metric map; the registry is an
append-only log of REGISTER and TRANSITION events. Version numbers and
current stages are derived from the log with windows and aggregations, so
the log stays the only state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import is_number, time_id_key, utc_date
from tickwise.operators.ranking import number_within

STAGES = ["None", "Staging", "Production", "Archived"]  # registry stage names, as reported


def experiment_runs(runs: DataFrame, experiments: DataFrame, ids: list[str] | None = None,
                    names: list[str] | None = None) -> DataFrame:
    """Runs of the chosen experiments (by id and/or exact name; default all) with the name."""
    chosen = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    if ids is not None or names is not None:
        cond = F.lit(False)
        if ids:
            cond = cond | F.col("experiment_id").isin(list(ids))
        if names:
            cond = cond | F.col("experiment_name").isin(list(names))
        chosen = chosen.where(cond)
    return runs.join(chosen, "experiment_id", "inner").select(
        "run_id", "experiment_id", "experiment_name", "run_name", "status", "start_time", "end_time",
        "artifact_uri", "params", "metrics")


def metric_value(name: str) -> Column:
    """The run's metric ``name`` (exact key), NULL when missing."""
    return F.try_element_at(F.col("metrics"), F.lit(name))


def _score_order(value: Column, maximize: bool) -> list[Column]:
    """Best first; NaN (and NULL) rank below every number in either direction."""
    valid = F.when(is_number(value), 1).otherwise(0)
    directed = value if maximize else -value
    return [valid.desc(), F.when(is_number(value), directed).desc()]


def best_run(runs: DataFrame, metric: str = "training_f1_score", experiments: list[str] | None = None,
             on_missing: str = "error", maximize: bool = True) -> DataFrame:
    """Per experiment, the run with the best value of ``metric``.

    Ties go to the earliest start_time, then the greater run_id. With
    ``on_missing='error'`` the job fails if any considered run lacks the
    metric; with ``'skip'`` such runs are left out.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError("on_missing must be 'error' or 'skip'")
    considered = runs if experiments is None else runs.where(F.col("experiment_id").isin(list(experiments)))
    scored = considered.withColumn("score", metric_value(metric))
    missing = F.col("score").isNull()
    if on_missing == "error":
        scored = scored.withColumn("score", F.when(
            missing, F.raise_error(F.concat(F.lit(f"run lacks metric {metric}: "), F.col("run_id")))
        ).otherwise(F.col("score")))
    else:
        scored = scored.where(~missing)
    w = Window.partitionBy("experiment_id").orderBy(
        *_score_order(F.col("score"), maximize), F.col("start_time").asc(), F.col("run_id").desc())
    return (
        scored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
        .select("experiment_id", "run_id", "artifact_uri", F.col("score").cast("double").alias("score"))
    )


def leaderboard(runs: DataFrame, metric: str = "acc") -> DataFrame:
    """Runs of each experiment ranked by ``metric`` (NaN last), then run_name, then run_id.

    Ranks are exact row numbers computed in score buckets, so one large
    experiment is spread over many tasks.
    """
    scored = runs.withColumn("score", metric_value(metric)).where(F.col("score").isNotNull())
    valid = is_number("score")
    clipped = F.least(F.greatest(F.col("score"), F.lit(-1e14)), F.lit(1e14))
    bucket = F.struct(F.when(valid, 0).otherwise(1).alias("nan_last"),
                      F.when(valid, -F.floor(clipped * 1e4)).otherwise(0).cast("bigint").alias("b"))
    order = [*_score_order(F.col("score"), True), F.col("run_name").asc(), F.col("run_id").asc()]
    ranked = number_within(scored, ["experiment_id"], bucket, order, out="rank")
    return ranked.select("experiment_id", "rank", "run_id", F.col("run_name").alias("model_type"),
                         F.col("score").cast("double").alias("score"), "params")


def estimator_run_name(params: Column, keys: tuple[str, ...] = ("n_estimators", "criterion",
                                                                "min_weight_fraction_leaf"),
                       prefix: str = "stock_estimator") -> Column:
    """'stock_estimator_' + the present parameter values joined by '_'."""
    values = [F.try_element_at(params, F.lit(k)) for k in keys]
    return F.concat_ws("_", F.lit(prefix), *values)


def criteria_checks(runs: DataFrame, criteria: list[tuple[str, float, bool]]) -> DataFrame:
    """One row per run and criterion: value, threshold, direction, passed and run_valid.

    ``criteria`` is a recipe's (metric, threshold, greater_is_better) list; it
    is configuration, so it is applied as a projection rather than a join.
    NULL or NaN values fail; bounds are inclusive.
    """
    checks = []
    for i, (metric, threshold, greater) in enumerate(criteria):
        value = metric_value(metric)
        ok = (value >= F.lit(threshold)) if greater else (value <= F.lit(threshold))
        passed = F.coalesce(is_number(value) & ok, F.lit(False))
        checks.append((metric, threshold, greater, value, passed))
    if not checks:
        return runs.select("run_id").where(F.lit(False)).select(
            "run_id", F.lit(None).cast("string").alias("metric"), F.lit(None).cast("double").alias("value"),
            F.lit(None).cast("double").alias("threshold"), F.lit(None).cast("boolean").alias("greater_is_better"),
            F.lit(None).cast("boolean").alias("passed"), F.lit(None).cast("boolean").alias("run_valid"))
    run_valid = checks[0][4]
    for c in checks[1:]:
        run_valid = run_valid & c[4]
    rows = F.array(*[
        F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value"), F.lit(float(t)).alias("threshold"),
                 F.lit(bool(g)).alias("greater_is_better"), p.alias("passed"))
        for m, t, g, v, p in checks])
    return runs.select("run_id", run_valid.alias("run_valid"), F.inline(rows)).select(
        "run_id", "metric", "value", "threshold", "greater_is_better", "passed", "run_valid")


def recipe_criteria(criteria: DataFrame, recipe: str) -> list[tuple[str, float, bool]]:
    """The distinct (metric, threshold, greater_is_better) rows of one recipe.

    The criteria table is configuration: its rows become columns of the check.
    """
    rows = (criteria.where(F.col("recipe") == recipe)
            .select("metric", "threshold", "greater_is_better").distinct().collect())
    return sorted((r["metric"], r["threshold"], r["greater_is_better"]) for r in rows)


def validation_gate(runs: DataFrame, criteria: DataFrame, recipe: str = "regression") -> DataFrame:
    return criteria_checks(runs, recipe_criteria(criteria, recipe))


def canonical_stage(stage: Column) -> Column:
    """Stage text trimmed and matched without case to the registry's stage names."""
    t = F.lower(F.trim(stage))
    out = F.lit(None).cast("string")
    for name in reversed(STAGES):
        out = F.when(t == name.lower(), F.lit(name)).otherwise(out)
    return out


def model_versions(events: DataFrame) -> DataFrame:
    """Number each model's REGISTER events 1, 2, ... by (event_ts, event_id)."""
    regs = events.where(F.col("event_type") == "REGISTER").distinct()
    numbered = number_within(regs, ["model_name"], utc_date("event_ts"),
                             [F.col("event_ts").asc(), F.col("event_id").asc()], out="version")
    return numbered.select("model_name", "version", "run_id", "source",
                           F.col("event_ts").alias("registered_at"), "event_id")


def model_stages(events: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Current stage of every registered version and since when.

    The latest TRANSITION per (model, version) by (event_ts, event_id) wins;
    a version without transitions is 'None' since it was registered.
    Transitions naming no registered version are ignored.
    """
    versions = versions if versions is not None else model_versions(events)
    transitions = events.where(F.col("event_type") == "TRANSITION").distinct()
    latest = transitions.groupBy("model_name", "version").agg(
        F.max_by(canonical_stage(F.col("stage")), time_id_key("event_ts", "event_id")).alias("t_stage"),
        F.max_by(F.col("event_ts"), time_id_key("event_ts", "event_id")).alias("t_ts"))
    joined = versions.join(latest, ["model_name", "version"], "left")
    has_t = F.col("t_ts").isNotNull()
    return joined.select(
        "model_name", "version",
        F.when(has_t, F.col("t_stage")).otherwise(F.lit("None")).alias("stage"),
        F.when(has_t, F.col("t_ts")).otherwise(F.col("registered_at")).alias("stage_since"))
