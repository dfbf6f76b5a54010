"""Direction-classifier jobs: the tree-count sweep, best-run evaluation, the grid search and promotion.

These follow the live training job and the archived search job: examples
come from current daily bars (14 lagged deltas, or 14 lagged labels for the
grid), forests are fitted on the train part with a fixed seed, every fit is
recorded as a run with its parameters, metrics and saved model, and the best
run is chosen, registered, promoted and used for scoring through the
registry log.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import classification as cls
from tickwise.operators import models
from tickwise.operators import tracking as trk
from tickwise.operators.forest_model import counted_shares, fit_forests
from tickwise.operators.series import window_to_columns
from tickwise.plans.daily import (DAY_COLUMNS, ExampleStore, direction_lag_features, rolling_window,
                                  store_examples)
from tickwise.plans.samples import resolve_model_source
from tickwise.plans.tracking import new_run_id, promote, register_run, run_record
from tickwise.session import checkpoint, job_dir, meanwhile
from tickwise.sources.logs import AppendOnlyLog
from tickwise.sources.schemas import MODEL_EVENTS, RUNS
from tickwise.sources.tables import read_table
from tickwise.operators.splits import stratified_split

SWEEP_SIZES = (50, 100, 200, 500, 1000)
#: Tree count, impurity and leaf weight share of each forest in the grid.
GRID = tuple(product((50, 100, 200), ("gini", "entropy"), (0.0, 0.1)))
KEY = ["symbol", "bar_date"]
LABEL = "to_predict"
LAG_COLUMNS = [f"lag_{i}" for i in range(14)]


def save_all(fitted: list[PipelineModel], paths: list[str]) -> None:
    """Saves the models several at a time; each is a few short jobs."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda model, path: model.write().overwrite().save(path), fitted, paths))


def scored_runs(fitted: list[tuple[str, PipelineModel]], rows: DataFrame, features: list[str], by: tuple[str, ...] = tuple(KEY)) -> DataFrame:
    """Every row scored by every model, in one pass: class scores keyed by run and the columns ``by``.

    Rows that agree in these and in what they score share a line, and ``rows`` is their number. Without the key, that keeps
    the table small where many rows look alike.
    """
    complete = rows.where(models.complete(features)).withColumn("label", F.col(LABEL))
    scored = counted_shares([model.stages[-1] for _, model in fitted], complete, [*by, "label"])
    runs = F.array(*(F.lit(run_id) for run_id, _ in fitted))
    return scored.select(*by, "label", "rows", F.posexplode("_shares").alias("nth", "score")).select(
        F.get(runs, F.col("nth")).alias("run_id"), *by, "label", (F.col("score") > 0.5).cast("bigint").alias("prediction"), "score", "rows")


def quality_by_run(scores: DataFrame) -> DataFrame:
    """Training-style metrics per run: accuracy, weighted P/R/F1, log loss and ROC AUC."""
    return cls.training_metrics(scores, rows="rows").join(cls.roc_auc(scores, rows="rows").select("run_id", "auc"), "run_id", "left")


def train_forest_sweep(spark: SparkSession, tables_dir: str, sizes=SWEEP_SIZES, out_dir: str | None = None,
                       store_root: str | None = None) -> DataFrame:
    """One forest per tree count on the newest train table, each saved and recorded as a run.

    Only the largest forest is fitted; the others are its first trees.
    """
    root = out_dir or job_dir(spark, "forest_sweep")
    store_root = store_root or f"{root}/tables"
    store = ExampleStore(spark, store_root)
    if store.train.latest_version() is None:
        store_examples(spark, tables_dir, store)
    version = store.train.latest_version()
    train = store.train.read(version)
    train_table = f"{store_root}/train"
    largest = models.fit_classifier(train, DAY_COLUMNS, LABEL, KEY, models.forest(max(sizes), "gini", 0.1, label=LABEL))
    fitted_models = [models.first_trees(largest, n) for n in sizes]
    names = [f"stock_estimator_{n}" for n in sizes]
    run_ids = [new_run_id() for _ in sizes]
    paths = [f"{root}/models/{name}" for name in names]
    usable = train.where(models.complete(DAY_COLUMNS))
    with meanwhile(lambda: save_all(fitted_models, paths)):
        scored = checkpoint(scored_runs(list(zip(run_ids, fitted_models)), usable, DAY_COLUMNS, by=()))
        by_run = {r["run_id"]: r for r in quality_by_run(scored).collect()}
    rows, records = [], []
    for run_id, name, n, path in zip(run_ids, names, sizes, paths):
        q = by_run.get(run_id)
        m = {"training_accuracy_score": q and q["accuracy"], "training_precision_score": q and q["precision"],
             "training_recall_score": q and q["recall"], "training_f1_score": q and q["f1"],
             "training_log_loss": q and q["log_loss"], "training_roc_auc": q and q["auc"]}
        rows.append((run_id, name, n, train_table, version, *m.values(), path))
        params = {"n_estimators": n, "criterion": "gini", "min_weight_fraction_leaf": 0.1, "bootstrap": True,
                  "random_state": models.SEED, "train_table": train_table, "train_table_version": version}
        records.append(run_record(run_id, "forest_sweep", name, params, m, path))
    AppendOnlyLog(spark, f"{root}/runs", RUNS).append_rows(records)
    return spark.createDataFrame(rows, "run_id string, run_name string, n_estimators bigint, train_table string, "
                                       "train_table_version bigint, training_accuracy_score double, "
                                       "training_precision_score double, training_recall_score double, "
                                       "training_f1_score double, training_log_loss double, "
                                       "training_roc_auc double, model_path string")


def evaluate_run(spark: SparkSession, runs: DataFrame, test: DataFrame, experiment_id: str,
                 metric: str = "training_f1_score") -> DataFrame:
    """Score ``test`` with the best run's saved model and report per-class quality."""
    best = trk.best_run(runs, metric, experiments=[experiment_id], on_missing="error").first()
    if best is None:
        return spark.createDataFrame([], "run_id string, label string, precision double, recall double, "
                                         "f1 double, support bigint")
    model = PipelineModel.load(best["artifact_uri"])
    # Every test row is scored, so the report's support counts all of them.
    scored = models.score_classifier(model, test, DAY_COLUMNS, [*KEY, LABEL], mask_incomplete=False)
    rows = scored.select(F.lit(best["run_id"]).alias("run_id"), *KEY, F.col(LABEL).alias("label"), "prediction")
    return cls.classification_report(rows)


def evaluate_best_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sweep, then score the newest test table with the run of best training F1 and report."""
    root = out_dir or job_dir(spark, "evaluate_best_model")
    train_forest_sweep(spark, tables_dir, out_dir=root)
    runs = spark.read.schema(RUNS).parquet(f"{root}/runs")
    test = ExampleStore(spark, f"{root}/tables").test.read()
    return evaluate_run(spark, runs, test, "forest_sweep")


def predict_next_direction(spark: SparkSession, tables_dir: str, sizes=SWEEP_SIZES, out_dir: str | None = None) -> DataFrame:
    """For every symbol, whether the bar after its last one will rise, from its last 14 deltas.

    The forest is that of the sweep's run with the best training F1, loaded by its run id.
    """
    root = out_dir or job_dir(spark, "predict_next_direction")
    train_forest_sweep(spark, tables_dir, sizes, root)
    runs = spark.read.schema(RUNS).parquet(f"{root}/runs")
    best = trk.best_run(runs, "training_f1_score", experiments=["forest_sweep"]).first()["run_id"]
    model = PipelineModel.load(runs.where(F.col("run_id") == best).first()["artifact_uri"])
    latest = rolling_window(spark, tables_dir).groupBy("symbol").agg(
        F.max("end_date").alias("last_bar_date"), F.max_by("window", "end_date").alias("window"))
    rows = window_to_columns(latest, len(DAY_COLUMNS)).withColumn("run_id", F.lit(best))
    return models.score_classifier(model, rows, DAY_COLUMNS, ["symbol", "last_bar_date", *DAY_COLUMNS, "run_id"])


def grid_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lagged-label examples with a seeded stratified 75/25 split."""
    rows = direction_lag_features(spark, tables_dir).withColumn(
        "_key", F.concat_ws("|", "symbol", F.col("bar_date").cast("string")))
    return checkpoint(stratified_split(checkpoint(rows), "_key", LABEL, 0.25, models.SEED).drop("_key"))


def fit_grid(spark: SparkSession, tables_dir: str, root: str, grid=GRID):
    """Fit, save and record the grid's forests; returns the split rows and per-run facts."""
    parts = grid_split(spark, tables_dir)
    train = parts.where(F.col("split") == "train")
    test = parts.where(F.col("split") == "test")
    fitted = [PipelineModel([model]) for model in fit_forests(
        train, LAG_COLUMNS, KEY, [models.forest(n, imp, share, label=LABEL) for n, imp, share in grid])]
    runs = []
    for (n, imp, share), model in zip(grid, fitted):
        name = f"stock_estimator_{n}_{imp}_{share}"
        path = f"{root}/models/{name}"
        runs.append(dict(run_id=new_run_id(), name=name, n=n, imp=imp, share=share, path=path, model=model))
    pairs = [(r["run_id"], r["model"]) for r in runs]
    facts = {r["run_id"]: {} for r in runs}
    with meanwhile(lambda: save_all(fitted, [r["path"] for r in runs])):
        scored = checkpoint(scored_runs(pairs, parts, LAG_COLUMNS, by=("split",)))
        on_test, on_train = (scored.where(F.col("split") == part).drop("split") for part in ("test", "train"))

        def report() -> None:
            for row in cls.classification_report(on_test, rows="rows").collect():
                facts[row["run_id"]][row["label"]] = row

        with meanwhile(report):
            train_facts = {r["run_id"]: r for r in quality_by_run(on_train).collect()}
            test_rows = test.count()
    records = []
    for r in runs:
        f = facts[r["run_id"]]
        t = train_facts.get(r["run_id"])
        r.update(test_rows=test_rows, accuracy=f.get("accuracy") and f["accuracy"]["f1"],
                 macro_f1=f.get("macro avg") and f["macro avg"]["f1"],
                 weighted_f1=f.get("weighted avg") and f["weighted avg"]["f1"])
        metrics = {"accuracy": r["accuracy"], "macro_f1": r["macro_f1"], "weighted_f1": r["weighted_f1"],
                   "training_f1_score": t and t["f1"], "training_roc_auc": t and t["auc"],
                   "training_accuracy_score": t and t["accuracy"]}
        params = {"n_estimators": r["n"], "criterion": r["imp"], "min_weight_fraction_leaf": r["share"],
                  "bootstrap": True, "random_state": models.SEED, "min_samples_split": 2}
        records.append(run_record(r["run_id"], "direction_grid", r["name"], params, metrics, r["path"]))
    AppendOnlyLog(spark, f"{root}/runs", RUNS).append_rows(records)
    return parts, runs


def grid_search(spark: SparkSession, tables_dir: str, out_dir: str | None = None, grid=GRID) -> DataFrame:
    """Forests over tree count, impurity and leaf share, with hold-out quality for each."""
    root = out_dir or job_dir(spark, "grid_search")
    _, runs = fit_grid(spark, tables_dir, root, grid)
    return spark.createDataFrame(
        [(r["name"], r["n"], r["imp"], float(r["share"]), r["test_rows"], r["accuracy"], r["macro_f1"],
          r["weighted_f1"]) for r in runs],
        "run_name string, n_estimators bigint, criterion string, min_weight_fraction_leaf double, "
        "test_rows bigint, accuracy double, macro_f1 double, weighted_f1 double")


def search_and_promote_model(spark: SparkSession, tables_dir: str, model_name: str = "stock_direction",
                             out_dir: str | None = None, grid=GRID) -> DataFrame:
    """Grid search, register the best run by training F1, promote it to staging and production,
    score the test part with it, then register the best run by training ROC AUC as well.

    Returns the model's versions with their stage, the metric each was chosen by, and how many
    test rows the promoted version scored.
    """
    root = out_dir or job_dir(spark, "search_and_promote")
    parts, _ = fit_grid(spark, tables_dir, root, grid)
    runs = spark.read.schema(RUNS).parquet(f"{root}/runs")
    log = AppendOnlyLog(spark, f"{root}/registry", MODEL_EVENTS, base=read_table(spark, tables_dir, "model_events"))
    chosen = []
    for metric in ("training_f1_score", "training_roc_auc"):
        best = trk.best_run(runs, metric, experiments=["direction_grid"], on_missing="error").first()
        register_run(log, model_name, best["run_id"], best["artifact_uri"])
        version = trk.model_versions(log.read()).where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
        chosen.append((version, best["run_id"], metric))
        if metric == "training_f1_score":
            promote(log, model_name, version, ["STAGING", "PRODUCTION"])
            model = PipelineModel.load(resolve_model_source(log.read(), model_name, version))
            test = parts.where(F.col("split") == "test")
            scored = models.score_classifier(model, test, LAG_COLUMNS, [*KEY, LABEL])
            scored.write.mode("overwrite").parquet(f"{root}/predictions")
    scored_rows = spark.read.parquet(f"{root}/predictions").count()
    picks = spark.createDataFrame([(v, r, m) for v, r, m in chosen], "version bigint, run_id string, selected_by string")
    stages = trk.model_stages(log.read()).where(F.col("model_name") == model_name)
    return stages.join(picks, "version", "inner").select(
        "model_name", "version", "run_id", "stage", "selected_by", F.lit(scored_rows).cast("bigint").alias("scored_rows"))
