"""Each job against its DuckDB statement of the same result, on sf0.01 and on odd rows."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from tickwise.plans import daily
from tickwise.plans import evaluation as ev
from tickwise.plans import market, monitoring, samples
from tickwise.plans import tracking as trk
from tickwise.plans import trips as tp

CASES = {
    "hourly_bars_from_ticks": (market.hourly_bars_from_ticks, market.HOURLY_BARS_SQL),
    "daily_bars_from_ticks": (market.daily_bars_from_ticks, market.DAILY_BARS_SQL),
    "direction_examples_from_ticks": (market.direction_examples_from_ticks, market.DIRECTION_EXAMPLES_SQL),
    "confusion_matrix": (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    "classification_report": (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    "binary_metrics": (ev.binary_metrics, ev.BINARY_METRICS_SQL),
    "training_metrics": (ev.training_metrics, ev.TRAINING_METRICS_SQL),
    "roc_pr_curves": (ev.roc_pr_curves, ev.ROC_PR_CURVES_SQL),
    "roc_auc": (ev.roc_auc, ev.ROC_AUC_SQL),
    "regression_metrics": (ev.regression_metrics, ev.REGRESSION_METRICS_SQL),
    "weighted_mse": (ev.weighted_mse, ev.WEIGHTED_MSE_SQL),
    "custom_metric": (ev.custom_metric, ev.CUSTOM_METRIC_SQL),
    "worst_predictions": (ev.worst_predictions, ev.WORST_PREDICTIONS_SQL),
}

TRACKING = {
    "experiment_runs": (trk.experiment_runs, trk.EXPERIMENT_RUNS_SQL),
    "best_run": (trk.best_run, trk.BEST_RUN_SQL),
    "leaderboard": (trk.leaderboard, trk.LEADERBOARD_SQL),
    "validation_gate": (trk.validation_gate, trk.VALIDATION_GATE_SQL),
    "model_versions": (trk.model_versions, trk.MODEL_VERSIONS_SQL),
    "model_stages": (trk.model_stages, trk.MODEL_STAGES_SQL),
    "run_table": (trk.run_table, trk.RUN_TABLE_SQL),
    "register_best_run": (trk.register_best_run, trk.REGISTER_BEST_RUN_SQL),
    "promote_model_version": (trk.promote_model_version, trk.PROMOTE_MODEL_VERSION_SQL),
}
CASES.update(TRACKING)

TRIPS = {
    "parquet_scan": (tp.parquet_scan, tp.PARQUET_SCAN_SQL),
    "range_filter": (tp.range_filter, tp.RANGE_FILTER_SQL),
    "complete_rows": (tp.complete_rows, tp.COMPLETE_ROWS_SQL),
    "post_split_filter": (tp.post_split_filter, tp.POST_SPLIT_FILTER_SQL),
    "trip_features": (tp.trip_features, tp.TRIP_FEATURES_SQL),
    "timestamps_to_string": (tp.timestamps_to_string, tp.TIMESTAMPS_TO_STRING_SQL),
    "describe": (tp.describe, tp.DESCRIBE_SQL),
    "profile": (tp.profile, tp.PROFILE_SQL),
    "one_hot": (tp.one_hot, tp.ONE_HOT_SQL),
    "standard_scale": (tp.standard_scale, tp.STANDARD_SCALE_SQL),
    "fare_feature_encoding": (tp.fare_feature_encoding, tp.FARE_FEATURE_ENCODING_SQL),
}
CASES.update(TRIPS)

DAILY = {
    "bars_range_scan": (daily.bars_range_scan, daily.BARS_RANGE_SCAN_SQL),
    "ingest_daily_bars": (daily.ingest_daily_bars, daily.INGEST_DAILY_BARS_SQL),
    "csv_sink": (daily.csv_sink, daily.CSV_SINK_SQL),
    "upsert_daily_bars": (daily.upsert_daily_bars, daily.UPSERT_DAILY_BARS_SQL),
    "rolling_window": (daily.rolling_window, daily.ROLLING_WINDOW_SQL),
    "window_to_columns": (daily.window_to_columns, daily.WINDOW_TO_COLUMNS_SQL),
    "next_step_label": (daily.next_step_label, daily.NEXT_STEP_LABEL_SQL),
    "direction_lag_features": (daily.direction_lag_features, daily.DIRECTION_LAG_FEATURES_SQL),
}
CASES.update(DAILY)
CASES.update({
    "screen_daily_bars": (monitoring.screen_daily_bars, monitoring.SCREEN_DAILY_BARS_SQL),
    "feature_drift": (monitoring.feature_drift, monitoring.FEATURE_DRIFT_SQL),
    "fare_errors_by_segment": (monitoring.fare_errors_by_segment, monitoring.FARE_ERRORS_BY_SEGMENT_SQL),
    "production_lineage": (monitoring.production_lineage, monitoring.PRODUCTION_LINEAGE_SQL),
})
CASES["align_features_labels"] = (samples.align_features_labels, samples.ALIGN_FEATURES_LABELS_SQL)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, sf_dir, duck):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, sf_dir), duck, sql, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(name, spark, odd_dir, duck_odd):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd_dir), duck_odd, sql, name)
