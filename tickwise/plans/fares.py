"""Fare-model jobs: the linear fit, the regression recipe, and batch scoring of trips.

The recipe follows the fare workflow: split trips by a seeded hash of their
id, keep rows that pass the range test or are complete (per part), fit the
encoding and the linear model on train, measure RMSE, MAE and the
prediction-weighted MSE on validation and test, gate them on the recipe's
thresholds, record a run, register a version (even when invalid), and write
predictions for the scoring input.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import regression as reg
from tickwise.operators import tracking
from tickwise.operators.fare_model import coefficients, fit_fare_model
from tickwise.operators.splits import ratio_split
from tickwise.operators.trips import post_split_filter
from tickwise.plans.samples import resolve_model_source, test_is_valid
from tickwise.plans.tracking import FARE_MODEL_NAME, new_run_id, register_run, run_record
from tickwise.session import checkpoint, job_dir
from tickwise.sources.logs import AppendOnlyLog
from tickwise.sources.schemas import MODEL_EVENTS, RUNS
from tickwise.sources.tables import read_table

SEED = 4284
RECIPE_RATIOS = (0.8, 0.1, 0.1)


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_trips")


def linear_regression(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Least-squares fare fit on the encoded filtered trips: one row per coefficient and the intercept."""
    rows = post_split_filter(trips(spark, tables_dir), "or")
    model = fit_fare_model(rows)
    model.write().overwrite().save(model_dir or f"{job_dir(spark, 'linear_regression')}/model")
    return spark.createDataFrame(coefficients(model), "feature string, coefficient double")


def score_trips(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("trip_id", "prediction")


def recipe_parts(spark: SparkSession, tables_dir: str, ratios=RECIPE_RATIOS, seed: int = SEED) -> DataFrame:
    """Distinct trips with their part, filtered per part (the filter is row-wise, so per part = overall)."""
    unique = trips(spark, tables_dir).dropDuplicates(["trip_id"])
    return post_split_filter(ratio_split(unique, "trip_id", tuple(ratios), seed=seed), "or")


def regression_workflow(spark: SparkSession, tables_dir: str, recipe: str = "regression",
                        out_dir: str | None = None, model_name: str = FARE_MODEL_NAME,
                        allow_invalid: bool = True) -> DataFrame:
    """Split, filter, encode, fit, measure, gate, record, register, score and write predictions.

    With ``allow_invalid=False`` a model that fails a threshold on the test part isn't registered.
    """
    root = out_dir or job_dir(spark, "regression_workflow")
    parts = checkpoint(recipe_parts(spark, tables_dir))
    model = fit_fare_model(parts.where(F.col("split") == "train"))
    model_path = f"{root}/model"
    model.write().overwrite().save(model_path)
    held_out = parts.where(F.col("split").isin("validation", "test"))
    scored = model.transform(held_out).select(
        F.col("split").alias("run_id"), "trip_id", F.col("fare_amount").alias("target"), "prediction")
    quality = reg.evaluated_rows(scored).groupBy("run_id").agg(
        reg.builtin_metrics()["root_mean_squared_error"].alias("root_mean_squared_error"),
        reg.builtin_metrics()["mean_absolute_error"].alias("mean_absolute_error"),
        reg.weighted_mse_expr().alias("weighted_mean_squared_error"))
    metrics = quality.select("run_id", F.create_map(*[x for m in ["root_mean_squared_error", "mean_absolute_error",
                                                                  "weighted_mean_squared_error"]
                                                      for x in (F.lit(m), F.col(m))]).alias("metrics"))
    criteria = tracking.recipe_criteria(read_table(spark, tables_dir, "validation_criteria"), recipe)
    checks = checkpoint(tracking.criteria_checks(metrics, criteria).select(
        F.col("run_id").alias("split"), "metric", "value", "threshold", "passed",
        F.col("run_valid").alias("model_valid")))
    run_id = new_run_id()
    test_metrics = {r["metric"]: r["value"] for r in checks.where(F.col("split") == "test").collect()}
    AppendOnlyLog(spark, f"{root}/runs", RUNS).append_rows([run_record(
        run_id, "regression_workflow", "fare_linear", {"regParam": 1e-4, "random_state": SEED}, test_metrics,
        model_path)])
    registry = AppendOnlyLog(spark, f"{root}/registry", MODEL_EVENTS, base=read_table(spark, tables_dir, "model_events"))
    if allow_invalid or test_is_valid(checks):
        register_run(registry, model_name, run_id, model_path)
    score_trips(model, trips(spark, tables_dir)).write.mode("overwrite").parquet(f"{root}/predictions")
    return checks


def score_trips_with_fare_model(spark: SparkSession, events: DataFrame, model_name: str, version: int,
                                trips_df: DataFrame, output: str) -> DataFrame:
    """Score every trip with a registered fare model version and write the predictions as Parquet.

    The encoding saved with the model is applied (never refitted); an hour
    or weekday it has not seen fails the job.
    """
    model = PipelineModel.load(resolve_model_source(events, model_name, version))
    score_trips(model, trips_df).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
