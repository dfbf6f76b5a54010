"""Quality of classifier scores, per run, as DataFrames.

Input is a scored table with ``run_id``, ``label``, ``prediction`` and ``score``
(probability of class 1). Everything is grouped by run, so one pass evaluates
any number of runs. Exact repeated rows count once and rows without a label
are left out. Per-class figures come from the confusion counts, which are a
small table (runs x classes x classes), so the report adds almost no work on
top of one aggregation of the scored rows.

Large score tables can be counted beforehand: with ``rows``, the name of a
column, each line stands for that many rows and no lines are merged.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import is_number, safe_ratio
from tickwise.operators.ranking import running_sums
from tickwise.session import checkpoint

RUN = "run_id"
LOG_LOSS_EPS = 1e-15


def counted_rows(scores: DataFrame, label: str = "label", rows: str | None = None) -> DataFrame:
    """Distinct scored rows that have a label, or all such lines of a table that is counted already."""
    return (scores if rows else scores.distinct()).where(F.col(label).isNotNull())


def scored_lines(scores: DataFrame, label: str = "label", prediction: str = "prediction", score: str = "score") -> DataFrame:
    """The distinct labelled rows, counted in ``rows`` per (run, label, prediction, score)."""
    return counted_rows(scores, label).groupBy(RUN, label, prediction, score).agg(number_of(None).alias("rows"))


def number_of(rows: str | None, condition: Column | None = None) -> Column:
    """How many rows of a group meet the condition."""
    each = F.col(rows) if rows else F.lit(1)
    return F.coalesce(F.sum(each if condition is None else F.when(condition, each)), F.lit(0))


def confusion_matrix(scores: DataFrame, label: str = "label", prediction: str = "prediction",
                     dedupe: bool = True, rows: str | None = None) -> DataFrame:
    """Rows per (run, label, prediction); combinations that never occur give no row."""
    scored = counted_rows(scores, label, rows) if dedupe else scores.where(F.col(label).isNotNull())
    return scored.groupBy(RUN, label, prediction).agg(number_of(rows).alias("rows"))


def per_class_counts(confusion: DataFrame, label: str = "label", prediction: str = "prediction",
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """tp, predicted and actual counts per (run, class seen in labels or predictions).

    ``extra`` columns of the confusion cells are summed per true class.
    """
    roles = F.array(
        F.struct(F.col(label).alias("cls"), F.col("rows").alias("actual"), F.lit(0).cast("bigint").alias("predicted"),
                 F.when(F.col(label) == F.col(prediction), F.col("rows")).otherwise(0).cast("bigint").alias("tp"),
                 *[F.col(c).cast("double").alias(c) for c in extra]),
        F.struct(F.col(prediction).alias("cls"), F.lit(0).cast("bigint").alias("actual"), F.col("rows").alias("predicted"),
                 F.lit(0).cast("bigint").alias("tp"), *[F.lit(None).cast("double").alias(c) for c in extra]),
    )
    return (
        confusion.select(RUN, F.inline(roles))
        .groupBy(RUN, "cls")
        .agg(F.sum("tp").alias("tp"), F.sum("predicted").alias("predicted"), F.sum("actual").alias("support"),
             *[F.sum(c).alias(c) for c in extra])
    )


def _f1(p: Column, r: Column) -> Column:
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def per_class_metrics(confusion: DataFrame, extra: tuple[str, ...] = (), **cols) -> DataFrame:
    """precision, recall, f1 and support per run and class; 0/0 counts 0."""
    c = per_class_counts(confusion, extra=extra, **cols)
    precision = safe_ratio(F.col("tp"), F.col("predicted"))
    recall = safe_ratio(F.col("tp"), F.col("support"))
    return c.select(RUN, "cls", "tp", "support", precision.alias("precision"), recall.alias("recall"), *extra) \
        .withColumn("f1", _f1(F.col("precision"), F.col("recall")))


def classification_report(scores: DataFrame, label: str = "label",
                          prediction: str = "prediction", rows: str | None = None) -> DataFrame:
    """Per run: a row per class, then 'accuracy', 'macro avg' and 'weighted avg'.

    The per-class table (runs x classes rows) is saved once, so the scored
    rows are read a single time for both the class rows and the summaries.
    """
    classes = checkpoint(per_class_metrics(confusion_matrix(scores, label, prediction, rows=rows)))
    class_rows = classes.select(
        RUN, F.col("cls").cast("string").alias("label"), "precision", "recall", "f1",
        F.col("support").cast("bigint").alias("support"))
    per_run = classes.groupBy(RUN).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("macro_p"), F.avg("recall").alias("macro_r"), F.avg("f1").alias("macro_f1"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    n = F.col("n")
    summary = per_run.select(RUN, F.inline(F.array(
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), safe_ratio(F.col("correct"), n).alias("f1"),
                 n.cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("macro_p").alias("precision"),
                 F.col("macro_r").alias("recall"), F.col("macro_f1").alias("f1"), n.cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), safe_ratio(F.col("wp"), n).alias("precision"),
                 safe_ratio(F.col("wr"), n).alias("recall"), safe_ratio(F.col("wf"), n).alias("f1"),
                 n.cast("bigint").alias("support")),
    )))
    return class_rows.unionByName(summary)


def binary_metrics(scores: DataFrame, positive: int = 1, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """tp, fp, fn and precision, recall, F1 of one positive class, per run."""
    rows = counted_rows(scores, label)
    pos_l = F.col(label) == F.lit(positive)
    pos_p = F.col(prediction) == F.lit(positive)
    counts = rows.groupBy(RUN).agg(
        F.count_if(pos_l & pos_p).alias("tp"), F.count_if(pos_p & ~pos_l).alias("fp"),
        F.count_if(pos_l & ~pos_p).alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        RUN, tp, fp, fn, safe_ratio(tp, tp + fp).alias("precision"), safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def log_loss_terms(label: Column, score: Column, eps: float = LOG_LOSS_EPS) -> Column:
    """-ln(p) of the true class, with the class-1 probability clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(score, F.lit(eps)), F.lit(1.0 - eps))
    p_true = F.when(label == 1, p).otherwise(1.0 - p)
    return F.when(is_number(score), -F.log(p_true))


def training_metrics(scores: DataFrame, label: str = "label", prediction: str = "prediction",
                     score: str = "score", rows: str | None = None) -> DataFrame:
    """Per run: accuracy, support-weighted precision/recall/F1 and log loss.

    One aggregation of the distinct scored rows per (run, label, prediction)
    carries both the confusion counts and the log-loss sums, so the scored
    table is read and de-duplicated once.
    """
    terms = log_loss_terms(F.col(label), F.col(score))
    cells = counted_rows(scores, label, rows).groupBy(RUN, label, prediction).agg(
        number_of(rows).alias("rows"), F.sum(terms * F.col(rows) if rows else terms).alias("ll_sum"),
        number_of(rows, terms.isNotNull()).alias("ll_n"))
    classes = per_class_metrics(cells, extra=("ll_sum", "ll_n"), label=label, prediction=prediction)
    weighted = classes.groupBy(RUN).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
        (F.sum("ll_sum") / F.sum("ll_n")).alias("log_loss"))
    n = F.col("n")
    return weighted.select(
        RUN, safe_ratio(F.col("correct"), n).alias("accuracy"), safe_ratio(F.col("wp"), n).alias("precision"),
        safe_ratio(F.col("wr"), n).alias("recall"), safe_ratio(F.col("wf"), n).alias("f1"), "log_loss")


def score_histogram(scores: DataFrame, label: str = "label", score: str = "score", rows: str | None = None,
                    merge: bool = True) -> DataFrame:
    """Positive and negative row counts per (run, distinct numeric score).

    Without ``merge``, every line of a table that is counted already stays a line of its own.
    """
    scored = counted_rows(scores, label, rows).where(is_number(score))
    if not merge:
        return scored.select(RUN, score, F.when(F.col(label) == 1, F.col(rows)).otherwise(0).alias("pos"),
                             F.when(F.col(label) != 1, F.col(rows)).otherwise(0).alias("neg"))
    return scored.groupBy(RUN, score).agg(
        number_of(rows, F.col(label) == 1).alias("pos"), number_of(rows, F.col(label) != 1).alias("neg"))


PART = "_part"
ROWS_PER_PART = 50_000
PARTS_PER_BLOCK = 64


def with_score_parts(hist: DataFrame, score: str = "score") -> DataFrame:
    """Add the number of each row's part: ranges of the score that hold about equally many rows.

    Cutting at quantiles keeps parts even where nearly all scores lie close together.
    """
    parts = 16 + hist.count() // ROWS_PER_PART
    cuts = hist.approxQuantile(score, [i / parts for i in range(1, parts)], 0.25 / parts)
    inner = sorted({c for c in cuts if not math.isinf(c)}) or [0.0]
    splits = [float("-inf"), *inner, float("inf")]
    return Bucketizer(splits=splits, inputCol=score, outputCol=PART).transform(hist)


def roc_pr_curves(scores: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """TP, FP, TPR, FPR and precision at every distinct score used as threshold."""
    hist = with_score_parts(checkpoint(score_histogram(scores, label, score)), score)
    cum = running_sums(hist, [RUN], -F.col(PART), [F.col(score).desc()],
                       ["pos", "neg"], inclusive=True)
    totals = hist.groupBy(RUN).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    tp, fp = F.col("pos_cum"), F.col("neg_cum")
    return cum.join(totals, RUN, "inner").select(
        RUN, F.col(score).alias("threshold"), tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        safe_ratio(tp, F.col("P"), None).alias("tpr"), safe_ratio(fp, F.col("N"), None).alias("fpr"),
        safe_ratio(tp, tp + fp, None).alias("precision"))


def _auc_from_histogram(hist: DataFrame, part: Column, score: str) -> DataFrame:
    """Tie-aware AUC per run from pos/neg counts by score (or bin); a score may have several lines.

    Pairs within a part of the scores are counted there, pairs across parts from the parts' totals, so that
    only one row per run and part is summed up over a run.
    """
    by_part = Window.partitionBy(RUN, PART)
    up_to = F.sum("neg").over(by_part.orderBy(score))  # includes all lines of the same score
    tied = F.sum("neg").over(Window.partitionBy(RUN, PART, score))
    parts = (
        hist.withColumn(PART, part.cast("int")).withColumn("up_to", up_to).withColumn("tied", tied).groupBy(RUN, PART).agg(
            F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
            F.sum(F.col("pos") * (F.col("up_to") - 0.5 * F.col("tied"))).alias("wins"),
            F.sum(F.col("pos").cast("double") * F.col("tied").cast("double")).alias("tied_pairs")))
    cum = running_sums(checkpoint(parts), [RUN], F.floor(F.col(PART) / PARTS_PER_BLOCK), [F.col(PART)], ["neg"], inclusive=False, suffix="_below")
    agg = cum.groupBy(RUN).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("wins") + F.col("pos").cast("double") * F.col("neg_below").cast("double")).alias("wins"),
        F.sum("tied_pairs").alias("tied_pairs"))
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(
        RUN, F.col("positives").cast("bigint").alias("positives"),
        F.col("negatives").cast("bigint").alias("negatives"),
        F.when(pairs > 0, F.col("wins") / pairs).alias("auc"),
        F.when(pairs > 0, 0.5 * F.col("tied_pairs") / pairs).alias("tie_share"))


def roc_auc(scores: DataFrame, label: str = "label", score: str = "score", rows: str | None = None,
            merge: bool = True) -> DataFrame:
    """Exact area under the ROC curve per run; tied scores count one half.

    ``merge=False`` is for saved lines of ``scored_lines``, of which few share a score.
    """
    hist = score_histogram(scores, label, score, rows, merge)
    return _auc_from_histogram(with_score_parts(checkpoint(hist) if merge else hist, score), F.col(PART), score) \
        .drop("tie_share")


def roc_auc_binned(scores: DataFrame, bins: int = 1000, tolerance: float = 0.01,
                   label: str = "label", score: str = "score") -> DataFrame:
    """AUC per run from at most ``bins`` equal-width score bins on [0, 1].

    Pairs that share a bin count one half, so the error of a run is at most
    half its share of same-bin pairs. Runs where that bound exceeds
    ``tolerance`` are recomputed exactly, so every result is within tolerance.
    """
    rows = counted_rows(scores, label).where(is_number(score))
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("bigint")
    hist = rows.groupBy(RUN, b.alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    binned = checkpoint(_auc_from_histogram(hist, F.lit(0), "bin"))
    coarse = binned.where(F.col("tie_share").isNull() | (F.col("tie_share") <= tolerance)).drop("tie_share")
    redo = binned.where(F.col("tie_share") > tolerance).select(RUN)
    if redo.limit(1).count() == 0:
        return coarse
    exact = roc_auc(scores.join(redo, RUN, "left_semi"), label, score)
    return coarse.unionByName(exact)
