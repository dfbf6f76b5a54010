"""Jobs over the labelled signal samples: splits, feature vectors, stages, scoring and classifiers.

``signal_samples`` holds one row per (symbol, day) with eight numeric
features and an up/down label; exact repeats share a sample_id and are read
once where a job says so.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import classification as cls
from tickwise.operators import ensembles, models, tracking
from tickwise.operators.scoring import FixedLogisticModel, score_with_python_model
from tickwise.operators.series import align_features_labels as _align
from tickwise.operators.splits import random_split as _random_split
from tickwise.operators.splits import ratio_split, stratified_split as _stratified_split
from tickwise.operators.stages import TableFunction, identity
from tickwise.plans.tracking import new_run_id, register_run, run_record
from tickwise.session import checkpoint, job_dir, meanwhile
from tickwise.sources.logs import AppendOnlyLog
from tickwise.sources.schemas import MODEL_EVENTS, RUNS, SIGNAL_FEATURES
from tickwise.sources.tables import read_table

KEY = ["sample_id"]
LABEL = "to_predict"
SEED = 4284


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "signal_samples")


def unique_samples(spark: SparkSession, tables_dir: str, labelled: bool = False) -> DataFrame:
    """One row per sample_id (copies are identical), optionally only labelled rows."""
    rows = samples(spark, tables_dir)
    if labelled:
        rows = rows.where(F.col(LABEL).isNotNull())
    return rows.dropDuplicates(KEY)


def random_split(spark: SparkSession, tables_dir: str, test_share: float = 0.25, seed: int = SEED) -> DataFrame:
    """Exactly ceil(share * n) samples in 'test', chosen by a seeded hash of sample_id."""
    rows = checkpoint(unique_samples(spark, tables_dir).select("sample_id"))
    return _random_split(rows, "sample_id", test_share, seed).select("sample_id", "split")


def stratified_split(spark: SparkSession, tables_dir: str, test_share: float = 0.25, seed: int = SEED) -> DataFrame:
    """A seeded test split with exact per-label counts that keep each label's share."""
    rows = checkpoint(unique_samples(spark, tables_dir, labelled=True).select("sample_id", LABEL))
    return _stratified_split(rows, "sample_id", LABEL, test_share, seed).select("sample_id", LABEL, "split")


def feature_label_split(spark: SparkSession, tables_dir: str, label: str = LABEL,
                        keys: tuple[str, ...] = ("sample_id", "symbol", "asof_date")) -> DataFrame:
    """Keys, one ordered feature array of every other column, and the label."""
    rows = samples(spark, tables_dir)
    features = [c for c in rows.columns if c != label and c not in keys]
    return rows.select(*keys, F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
                       F.col(label).alias("label"))


def align_features_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signal features with the labels stored apart from them, and the rows of either without a partner."""
    features = samples(spark, tables_dir).drop(LABEL)
    labels = read_table(spark, tables_dir, "sample_labels").select("sample_id", LABEL)
    return _align(features, labels, KEY)


ALIGN_FEATURES_LABELS_SQL = f"""
SELECT sample_id, f.symbol, f.asof_date, {', '.join(f'f.{c}' for c in SIGNAL_FEATURES)}, l.to_predict,
  CASE WHEN NOT coalesce(l.here, false) THEN 'no_label' WHEN NOT coalesce(f.here, false) THEN 'no_features'
       ELSE 'paired' END AS status
FROM (SELECT DISTINCT * EXCLUDE (to_predict), true AS here FROM signal_samples) f
FULL JOIN (SELECT DISTINCT sample_id, to_predict, true AS here FROM sample_labels) l USING (sample_id)
"""


def custom_transform(spark: SparkSession, tables_dir: str, function=identity,
                     model_dir: str | None = None) -> DataFrame:
    """Apply a user's table function as a pipeline stage, saved and loaded back before use."""
    stage = Pipeline(stages=[TableFunction(function)]).fit(samples(spark, tables_dir))
    path = model_dir or f"{job_dir(spark, 'custom_transform')}/stage"
    stage.write().overwrite().save(path)
    return PipelineModel.load(path).transform(samples(spark, tables_dir))


SIGNAL_LOGIT = FixedLogisticModel(weights=(("ret_5d", 20.0), ("gap_open", -100.0)))


def _signal_logit():
    return SIGNAL_LOGIT


def python_model_scoring(spark: SparkSession, tables_dir: str, loader=_signal_logit,
                         cache_key: str = "signal_logit",
                         features: tuple[str, ...] = tuple(name for name, _ in SIGNAL_LOGIT.weights)) -> DataFrame:
    """Score every sample with a Python model object loaded once per worker; it gets the ``features`` it reads."""
    return score_with_python_model(samples(spark, tables_dir), loader, cache_key, ["sample_id", *features],
                                   "sample_id bigint, score double, prediction bigint")


def split_labelled(spark: SparkSession, tables_dir: str, test_share: float = 0.25, seed: int = SEED) -> DataFrame:
    rows = checkpoint(unique_samples(spark, tables_dir, labelled=True))
    return _random_split(rows, "sample_id", test_share, seed)


def random_forest(spark: SparkSession, tables_dir: str, num_trees: int = 100, impurity: str = "gini",
                  min_leaf_share: float = 0.0, model_dir: str | None = None) -> DataFrame:
    """Fit a forest on the train part, save it, and score the held-out part."""
    parts = split_labelled(spark, tables_dir)
    est = models.forest(num_trees, impurity, min_leaf_share)
    model = models.fit_classifier(parts.where(F.col("split") == "train"), SIGNAL_FEATURES, LABEL, KEY, est)
    path = model_dir or f"{job_dir(spark, 'random_forest')}/model"
    with meanwhile(lambda: model.write().overwrite().save(path)):
        return models.score_classifier(model, parts.where(F.col("split") == "test"), SIGNAL_FEATURES,
                                       ["sample_id", LABEL])


def resolve_model_source(events: DataFrame, model_name: str, version: int) -> str:
    """The location registered as ``version`` of ``model_name`` (numbered by registration order)."""
    row = (tracking.model_versions(events)
           .where((F.col("model_name") == model_name) & (F.col("version") == int(version)))
           .select("source").first())
    if row is None:
        raise ValueError(f"model {model_name!r} has no version {version}")
    return row["source"]


def score_with_model(model_path: str, rows: DataFrame, features: list[str] = SIGNAL_FEATURES) -> DataFrame:
    """Every row scored by a saved classifier: sample_id, prediction and class-1 probability."""
    return models.score_classifier(PipelineModel.load(model_path), rows, features, ["sample_id"])


def score_with_run(runs: DataFrame, run_id: str, rows: DataFrame) -> DataFrame:
    """Score every row with the model that a training run saved."""
    run = runs.where(F.col("run_id") == run_id).select("artifact_uri").first()
    if run is None:
        raise ValueError(f"no run {run_id!r}")
    return score_with_model(run["artifact_uri"], rows)


def score_with_registered_model(events: DataFrame, model_name: str, version: int, rows: DataFrame) -> DataFrame:
    """Resolve a registered version through the registry log and score every row with it."""
    return score_with_model(resolve_model_source(events, model_name, version), rows)


def fit_families(spark: SparkSession, tables_dir: str, families: list[str]) -> tuple[list[PipelineModel], DataFrame]:
    """A model per family, fitted on three quarters of the complete labelled samples, and the rest for validation."""
    rows = checkpoint(unique_samples(spark, tables_dir, labelled=True).where(models.complete(SIGNAL_FEATURES)))
    parts = _random_split(rows, "sample_id", seed=SEED)
    fitted = models.fit_many(parts.where(F.col("split") == "train"), SIGNAL_FEATURES, LABEL, KEY,
                             [models.model_family(f, len(SIGNAL_FEATURES)) for f in families])
    return fitted, parts.where(F.col("split") == "test")


def ranked(accuracies: dict[str, float | None]) -> list[tuple[int, str, float | None]]:
    """(rank, model type, accuracy), best first; equal ones by name."""
    order = sorted(accuracies, key=lambda name: (-(-1.0 if accuracies[name] is None else accuracies[name]), name))
    return [(i + 1, name, accuracies[name]) for i, name in enumerate(order)]


def record_models(spark: SparkSession, root: str, experiment: str, accuracies: dict[str, float | None], settings: dict[str, dict]) -> None:
    """One run per model with its type, settings and accuracy."""
    AppendOnlyLog(spark, f"{root}/runs", RUNS).append_rows([
        run_record(new_run_id(), experiment, name, {"model_type": name, **settings[name]}, {"acc": accuracy}, f"{root}/models/{name}")
        for _, name, accuracy in ranked(accuracies)])


def model_family_search(spark: SparkSession, tables_dir: str, families: list[str] = models.MODEL_FAMILIES,
                        out_dir: str | None = None) -> DataFrame:
    """Fit each model family on one split, rank by validation accuracy, save the winner."""
    root = out_dir or job_dir(spark, "model_family_search")
    fitted, valid = fit_families(spark, tables_dir, families)
    scored = models.score_together(fitted, valid, SIGNAL_FEATURES, [LABEL])
    hit = lambda i: ((F.get("probabilities", i) > 0.5) == (F.col(LABEL) == 1)).cast("double")
    accuracies = dict(zip(families, scored.agg(*(F.avg(hit(i)).alias(f) for i, f in enumerate(families))).first()))
    settings = {f: models.hyperparameters(models.model_family(f, len(SIGNAL_FEATURES))) for f in families}
    record_models(spark, root, "model_family_search", accuracies, settings)
    order = ranked(accuracies)
    fitted[families.index(order[0][1])].write().overwrite().save(f"{root}/models/{order[0][1]}")
    return spark.createDataFrame(order, "rank bigint, model_type string, accuracy double")


def weighted_ensemble(spark: SparkSession, tables_dir: str, families: list[str] = models.MODEL_FAMILIES,
                      rounds: int = ensembles.ROUNDS, out_dir: str | None = None) -> DataFrame:
    """Blend the fitted families into one classifier, record every model as a run and save the best.

    Weights are chosen on the validation rows, where the ensemble is at least as accurate as each family.
    """
    root = out_dir or job_dir(spark, "weighted_ensemble")
    fitted, valid = fit_families(spark, tables_dir, families)
    scored = checkpoint(models.score_together(fitted, valid, SIGNAL_FEATURES, [LABEL]))
    weights, together, single = ensembles.choose_weights(scored, len(families), LABEL, rounds)
    accuracies = {**dict(zip(families, single)), "ensemble": together}
    settings = {f: models.hyperparameters(models.model_family(f, len(SIGNAL_FEATURES))) for f in families}
    settings["ensemble"] = {"rounds": rounds, **{f"weight_{f}": w for f, w in zip(families, weights)}}
    record_models(spark, root, "weighted_ensemble", accuracies, settings)
    order, known = ranked(accuracies), dict(zip(families, weights))
    best = order[0][1]
    model = ensembles.ensemble(fitted, weights) if best == "ensemble" else fitted[families.index(best)]
    model.write().overwrite().save(f"{root}/models/{best}")
    return spark.createDataFrame(
        [(rank, name, known.get(name), {k: str(v) for k, v in settings[name].items()}, accuracy) for rank, name, accuracy in order],
        "rank bigint, model_type string, weight double, hyperparameters map<string,string>, accuracy double")


def test_is_valid(checks: DataFrame) -> bool:
    """Whether the test part passed every threshold."""
    return checks.where((F.col("split") == "test") & ~F.col("model_valid")).isEmpty()


def binary_quality(scored: DataFrame, part_col: str = "split") -> DataFrame:
    """Class-1 precision, recall and F1 per part, keyed like runs for the validation gate."""
    rows = scored.select(F.col(part_col).alias("run_id"), F.col(LABEL).alias("label"), "prediction",
                         F.lit(None).cast("double").alias("score"), "sample_id")
    m = cls.binary_metrics(rows.where(F.col("prediction").isNotNull()))
    return m.select("run_id", F.create_map(F.lit("precision_score"), F.col("precision"),
                                           F.lit("recall_score"), F.col("recall"),
                                           F.lit("f1_score"), F.col("f1")).alias("metrics"))


def classification_workflow(spark: SparkSession, tables_dir: str, recipe: str = "classification",
                            ratios=(0.8, 0.1, 0.1), num_trees: int = 50, out_dir: str | None = None,
                            allow_invalid: bool = True) -> DataFrame:
    """Three-way split, 50-tree forest, class-1 metrics gated by thresholds, run record, registration.

    With ``allow_invalid=False`` a model that fails a threshold on the test part isn't registered.
    """
    root = out_dir or job_dir(spark, "classification_workflow")
    rows = checkpoint(ratio_split(unique_samples(spark, tables_dir, labelled=True), "sample_id",
                                  tuple(ratios), seed=SEED))
    model = models.fit_classifier(rows.where(F.col("split") == "train"), SIGNAL_FEATURES, LABEL, KEY,
                                  models.forest(num_trees, "gini", 0.0))
    model_path = f"{root}/model"
    held_out = rows.where(F.col("split").isin("validation", "test"))
    # Every row of a part is scored, so each metric covers the whole part.
    scored = models.score_classifier(model, held_out, SIGNAL_FEATURES, ["sample_id", LABEL, "split"],
                                     mask_incomplete=False)
    quality = binary_quality(scored)
    criteria = tracking.recipe_criteria(read_table(spark, tables_dir, "validation_criteria"), recipe)
    with meanwhile(lambda: model.write().overwrite().save(model_path)):
        checks = checkpoint(tracking.criteria_checks(quality, criteria).select(
            F.col("run_id").alias("split"), "metric", "value", "threshold", "greater_is_better", "passed",
            F.col("run_valid").alias("model_valid")))
    run_id = new_run_id()
    test_metrics = {r["metric"]: r["value"] for r in checks.where(F.col("split") == "test").collect()}
    AppendOnlyLog(spark, f"{root}/runs", RUNS).append_rows([run_record(
        run_id, "classification_workflow", f"forest_{num_trees}", {"n_estimators": num_trees, "criterion": "gini",
                                                                    "random_state": SEED}, test_metrics, model_path)])
    registry = AppendOnlyLog(spark, f"{root}/registry", MODEL_EVENTS, base=read_table(spark, tables_dir, "model_events"))
    if allow_invalid or test_is_valid(checks):
        register_run(registry, "signal_classifier", run_id, model_path)
    return checks
