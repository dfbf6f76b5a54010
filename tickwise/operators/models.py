"""Training and scoring helpers around MLlib estimators.

Models are ``PipelineModel``s (feature assembly + estimator) so a saved model
scores raw rows. Rows with a NULL or NaN feature are never fitted on and get
NULL outputs. Training input for MLlib's estimators is hash-partitioned by its
key into a fixed number of partitions and sorted within them, because MLlib's
tree learners draw their bootstrap samples per partition: with a fixed layout
the same seed gives the same model whatever the input files looked like.

Forests whose trees grow until their leaves are pure come from
``tickwise.operators.forest_model``. MLlib adds up a table of counts for each
node and partition, which takes far too long for many small nodes.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import is_number
from tickwise.operators.forest_model import Forest, fit_forests

SEED = 4284
#: Training rows are cut into a partition per 1,500 rows up to 64 partitions; beyond those, one per 200,000 rows more.
SMALL_PARTITION, SMALL_PARTITIONS, ROWS_PER_TRAINING_PARTITION = 1_500, 64, 200_000


def complete(features: list[str]) -> Column:
    out = F.lit(True)
    for c in features:
        out = out & is_number(c)
    return out


def stable_layout(df: DataFrame, key: list[str], partitions: int | None = None) -> DataFrame:
    """A layout that depends only on the rows: hash-partitioned by key, sorted within partitions.

    The partition count follows the row count, so it too depends only on the
    data: small training sets use all cores, large ones get large partitions.
    """
    if partitions is None:
        n = df.count()
        partitions = max(1, min(-(-n // SMALL_PARTITION), SMALL_PARTITIONS + n // ROWS_PER_TRAINING_PARTITION))
    return df.repartition(partitions, *key).sortWithinPartitions(*key)


def forest(num_trees: int = 100, impurity: str = "gini", min_leaf_share: float = 0.0, seed: int = SEED,
           label: str = "label") -> Forest:
    """A bootstrap forest that tries floor(sqrt(d)) features per split."""
    return Forest(num_trees, impurity, min_leaf_share, seed, label)


def classifier_pipeline(features: list[str], estimator) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
                            estimator])


def training_rows(df: DataFrame, features: list[str], label: str, key: list[str],
                  partitions: int | None = None) -> DataFrame:
    rows = df.where(complete(features) & F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double"))
    return stable_layout(rows, key, partitions)


def fit_classifier(df: DataFrame, features: list[str], label: str, key: list[str], estimator) -> PipelineModel:
    if isinstance(estimator, Forest):
        return PipelineModel(fit_forests(df, features, key, [replace(estimator, label=label)]))
    rows = training_rows(df, features, label, key)
    return classifier_pipeline(features, estimator.copy({estimator.labelCol: label})).fit(rows)


def fit_many(df: DataFrame, features: list[str], label: str, key: list[str], estimators: Iterable,
             parallelism: int = 8) -> list[PipelineModel]:
    """Fit several estimators on one cached training set, up to ``parallelism`` at a time.

    Each fit runs its own Spark jobs; running several at once keeps the
    cluster busy while one fit's driver-side tree building is in progress.
    """
    rows = training_rows(df, features, label, key).cache()
    try:
        ests = list(estimators)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            futures = [pool.submit(lambda e: classifier_pipeline(features, e.copy({e.labelCol: label})).fit(rows), e)
                       for e in ests]
            return [f.result() for f in futures]
    finally:
        rows.unpersist()


def score_classifier(model: PipelineModel, df: DataFrame, features: list[str], keep: list[str],
                     mask_incomplete: bool = True) -> DataFrame:
    """``keep`` columns plus prediction (bigint) and probability of class 1.

    Rows with a NULL or NaN feature get NULL outputs, unless
    ``mask_incomplete`` is False: then the model scores them as it can (a
    missing value is read as NaN, which the trees route right).
    """
    ok = complete(features) if mask_incomplete else F.lit(True)
    scored = model.transform(df.withColumn("_complete", ok))
    prob = vector_to_array(F.col("probability"))
    return scored.select(
        *keep,
        F.when(F.col("_complete"), F.col("prediction").cast("bigint")).alias("prediction"),
        F.when(F.col("_complete"), F.get(prob, 1)).alias("probability"),
    )


def side_by_side(fitted: list[PipelineModel]) -> tuple[list, list[str]]:
    """The stages of classifiers on the same features, to run in one pass, and the column of each one's probabilities.

    Features are assembled once; no other column is added.
    """
    assembler = fitted[0].stages[0]
    columns = [f"_probability_{i}" for i in range(len(fitted))]
    return [assembler, *(stage.copy({stage.rawPredictionCol: "", stage.predictionCol: "", stage.probabilityCol: column})
                         for stage, column in zip((model.stages[-1] for model in fitted), columns))], columns


def score_together(fitted: list[PipelineModel], df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``probabilities``: that of class 1 from every model, all in one pass over the rows.

    Rows with a NULL or NaN feature get NULL.
    """
    stages, columns = side_by_side(fitted)
    scored = PipelineModel(stages).transform(df.withColumn("_complete", complete(features)))
    probabilities = F.array(*(F.get(vector_to_array(F.col(c)), 1) for c in columns))
    return scored.select(*keep, F.when(F.col("_complete"), probabilities).alias("probabilities"))


def first_trees(model: PipelineModel, trees: int) -> PipelineModel:
    """A forest of the first ``trees`` trees. Each tree has a sample of its own, so this is a smaller forest in its own right."""
    return PipelineModel([model.stages[-1].first_trees(trees)])


def model_family(name: str, num_features: int, seed: int = SEED, label: str = "label"):
    """Each family with its MLlib defaults and a fixed seed."""
    if name == "logistic_regression":
        return LogisticRegression(featuresCol="features", labelCol=label)
    if name == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol=label, seed=seed)
    if name == "gradient_boosted_trees":
        return GBTClassifier(featuresCol="features", labelCol=label, seed=seed)
    if name == "neural_network":
        return MultilayerPerceptronClassifier(featuresCol="features", labelCol=label, seed=seed,
                                              layers=[num_features, 2 * num_features, 2])
    raise ValueError(f"unknown model family {name!r}")


def hyperparameters(estimator) -> dict:
    """Every parameter of an estimator with its value, as run records keep them."""
    return {p.name: v for p, v in estimator.extractParamMap().items() if not p.name.endswith("Col")}


MODEL_FAMILIES = ["logistic_regression", "random_forest", "gradient_boosted_trees", "neural_network"]
