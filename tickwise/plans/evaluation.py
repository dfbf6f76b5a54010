"""Evaluation jobs over stored scored rows (classifier and fare-model runs).

Each job reads ``class_scores`` or ``fare_scores`` from the tables folder and
returns per-run quality figures. The SQL constants state the same results for
DuckDB over the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import classification as cls
from tickwise.operators import regression as reg
from tickwise.sources.tables import read_table


def _class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "class_scores")


def _fare_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fare_scores")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows per run, true label and predicted label."""
    return cls.confusion_matrix(_class_scores(spark, tables_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support per run, with summary rows."""
    return cls.classification_report(_class_scores(spark, tables_dir))


def binary_metrics(spark: SparkSession, tables_dir: str, positive: int = 1) -> DataFrame:
    """Precision, recall and F1 of the positive class per run, with the counts."""
    return cls.binary_metrics(_class_scores(spark, tables_dir), positive)


def training_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, weighted precision/recall/F1 and log loss per run."""
    return cls.training_metrics(_class_scores(spark, tables_dir))


def roc_pr_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC and precision points at every distinct score, per run."""
    return cls.roc_pr_curves(_class_scores(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact tie-aware ROC AUC per run."""
    return cls.roc_auc(_class_scores(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC per run from at most 1,000 score bins, within 0.01 of exact."""
    return cls.roc_auc_binned(_class_scores(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE, MSE, R2, max error and MAPE of fare predictions per run."""
    return reg.regression_metrics(_fare_scores(spark, tables_dir))


def weighted_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction-weighted mean squared error per run."""
    return reg.weighted_mse(_fare_scores(spark, tables_dir))


def custom_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-named aggregate metrics per run, each with its direction."""
    return reg.custom_metrics(_fare_scores(spark, tables_dir))


def worst_predictions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k fare predictions with the largest absolute error per run."""
    return reg.worst_predictions(_fare_scores(spark, tables_dir), k)


_CLASS_ROWS = "(SELECT DISTINCT * FROM class_scores WHERE label IS NOT NULL)"
_FARE_ROWS = """(SELECT DISTINCT * FROM fare_scores WHERE target IS NOT NULL AND NOT isnan(target)
  AND prediction IS NOT NULL AND NOT isnan(prediction))"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, label, prediction, count(*) AS rows FROM {_CLASS_ROWS} GROUP BY ALL
"""

_PER_CLASS_SQL = f"""
WITH r AS {_CLASS_ROWS},
cls AS (SELECT run_id, label AS c FROM r UNION SELECT run_id, prediction FROM r),
counts AS (
  SELECT cls.run_id, cls.c,
    (SELECT count(*) FROM r WHERE r.run_id = cls.run_id AND r.label = cls.c AND r.prediction = cls.c) AS tp,
    (SELECT count(*) FROM r WHERE r.run_id = cls.run_id AND r.prediction = cls.c) AS predicted,
    (SELECT count(*) FROM r WHERE r.run_id = cls.run_id AND r.label = cls.c) AS support
  FROM cls),
m AS (
  SELECT run_id, c, tp, support,
    CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM counts),
pc AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                      ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
"""

CLASSIFICATION_REPORT_SQL = _PER_CLASS_SQL + """
SELECT run_id, CAST(c AS VARCHAR) AS label, precision, recall, f1, support FROM pc
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM pc GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM pc GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM pc GROUP BY run_id
"""

BINARY_METRICS_SQL = f"""
WITH c AS (
  SELECT run_id, count_if(label = 1 AND prediction = 1) AS tp, count_if(prediction = 1 AND label <> 1) AS fp,
         count_if(label = 1 AND prediction <> 1) AS fn FROM {_CLASS_ROWS} GROUP BY run_id)
SELECT run_id, tp, fp, fn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

TRAINING_METRICS_SQL = _PER_CLASS_SQL + f""",
w AS (SELECT run_id, sum(tp) / sum(support) AS accuracy, sum(precision * support) / sum(support) AS precision,
             sum(recall * support) / sum(support) AS recall, sum(f1 * support) / sum(support) AS f1
      FROM pc GROUP BY run_id),
ll AS (SELECT run_id, avg(CASE WHEN score IS NOT NULL AND NOT isnan(score) THEN
          -ln(CASE WHEN label = 1 THEN least(greatest(score, 1e-15), 1 - 1e-15)
                   ELSE 1 - least(greatest(score, 1e-15), 1 - 1e-15) END) END) AS log_loss
       FROM {_CLASS_ROWS} GROUP BY run_id)
SELECT w.*, ll.log_loss FROM w JOIN ll USING (run_id)
"""

_HIST_SQL = f"""
WITH h AS (
  SELECT run_id, score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg
  FROM {_CLASS_ROWS} WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY ALL),
tot AS (SELECT run_id, sum(pos) AS P, sum(neg) AS N FROM h GROUP BY run_id)
"""

ROC_PR_CURVES_SQL = _HIST_SQL + """,
c AS (SELECT run_id, score,
        sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC) AS tp,
        sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC) AS fp FROM h)
SELECT c.run_id, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
  CASE WHEN P = 0 THEN NULL ELSE tp / P END AS tpr, CASE WHEN N = 0 THEN NULL ELSE fp / N END AS fpr,
  tp / (tp + fp) AS precision
FROM c JOIN tot USING (run_id)
"""

ROC_AUC_SQL = _HIST_SQL + """,
c AS (SELECT run_id, pos, neg, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM h)
SELECT run_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
  CASE WHEN sum(pos) * sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY run_id
"""

REGRESSION_METRICS_SQL = f"""
SELECT run_id, count(*) AS n, avg((prediction - target) ^ 2) AS mean_squared_error,
  sqrt(avg((prediction - target) ^ 2)) AS root_mean_squared_error,
  avg(abs(prediction - target)) AS mean_absolute_error, max(abs(prediction - target)) AS max_error,
  CASE WHEN var_pop(target) * count(*) <> 0
       THEN 1 - sum((prediction - target) ^ 2) / (var_pop(target) * count(*)) END AS r2_score,
  avg(abs(prediction - target) / greatest(abs(target), 2.220446049250313e-16)) AS mean_absolute_percentage_error
FROM {_FARE_ROWS} GROUP BY run_id
"""

WEIGHTED_MSE_SQL = f"""
SELECT run_id,
  CASE WHEN count_if(prediction = 0) = 0 AND sum(1.0 / prediction) <> 0
       THEN sum((prediction - target) ^ 2 / prediction) / sum(1.0 / prediction) END
  AS weighted_mean_squared_error
FROM {_FARE_ROWS} GROUP BY run_id
"""

CUSTOM_METRIC_SQL = f"""
WITH m AS (
  SELECT run_id,
    CASE WHEN count_if(prediction = 0) = 0 AND sum(1.0 / prediction) <> 0
         THEN sum((prediction - target) ^ 2 / prediction) / sum(1.0 / prediction) END AS wmse,
    CASE WHEN avg(abs(prediction - target)) <> 0
         THEN sqrt(avg((prediction - target) ^ 2)) / avg(abs(prediction - target)) END AS ratio
  FROM {_FARE_ROWS} GROUP BY run_id)
SELECT run_id, 'weighted_mean_squared_error' AS metric, wmse AS value, false AS greater_is_better FROM m
UNION ALL
SELECT run_id, 'rmse_to_mae', ratio, false FROM m
"""

WORST_PREDICTIONS_SQL = f"""
SELECT * FROM (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY abs(prediction - target) DESC,
           trip_id, prediction) AS rank,
         trip_id, target, prediction, prediction - target AS error
  FROM {_FARE_ROWS})
WHERE rank <= 10
"""
