"""Quality rules: documents whose rule statistics an isolation forest finds anomalous are rejected.

Documents of fewer than 20 words, or with over 30 % of their words in repeated windows, fail the base
rules. The forest judges the others: each tree parts a few sampled documents at random thresholds of random
statistics, and a document that is soon alone is unusual. The score above which to reject is the one that
best parts good from bad labelled documents, where losing a good one costs ``GOOD_COST`` times as much as
keeping a bad one.

A null text has no words and fails. Rows with equal ids are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.statistics import COUNTS, FEATURES, count_all, features, with_counts
from tickwise.llm.store import hashed_sample, saved
from tickwise.llm.text import slices
from tickwise.session import ship_package
from tickwise.sources.tables import read_table

TREES, SAMPLE, DEPTH = 200, 256, 8
#: What the forest looks at; repetition across windows and lines is for the base rules.
LOOKS_AT = [FEATURES.index(f) for f in ("chars_per_word", "symbols_per_word", "distinct_words", "top_word",
                                        "same_as_last", "upper_case", "marks_per_word")]
GOOD_COST = 5
#: Score ranges in which labelled rows are counted to calibrate the threshold.
SCORE_BINS = 1 << 14
DEFAULT_THRESHOLD = 0.7  # without labels


def _mean_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree over n rows isolates one."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


class IsolationForest:
    """Complete binary trees in arrays: node k has the children 2k + 1 and 2k + 2."""

    def __init__(self, rows: np.ndarray, seed: int = 0):
        draw = np.random.default_rng(seed)
        inner = 2 ** DEPTH - 1
        self.feature = np.zeros((TREES, inner), np.int64)
        self.threshold = np.full((TREES, inner), np.inf)
        self.path = np.zeros((TREES, inner + 2 ** DEPTH))
        self.usual = float(_mean_path(min(SAMPLE, max(len(rows), 2))))
        for tree in range(TREES if len(rows) else 0):
            self._grow(tree, 0, 0, rows[draw.permutation(len(rows))[:SAMPLE]], draw)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, draw: np.random.Generator) -> None:
        low, high = rows.min(0), rows.max(0)
        varied = np.flatnonzero(high > low)
        if depth == DEPTH or not len(varied):
            while node < self.feature.shape[1]:  # an infinite threshold sends every row to the left
                node = 2 * node + 1
            self.path[tree, node] = depth + _mean_path(len(rows))
            return
        by = draw.choice(varied)
        self.feature[tree, node] = by
        cut = self.threshold[tree, node] = draw.uniform(low[by], high[by])
        above = rows[:, by] > cut
        for child, part in ((2 * node + 1, rows[~above]), (2 * node + 2, rows[above])):
            self._grow(tree, child, depth + 1, part, draw)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the sooner a row is isolated, the higher."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, threshold, path in zip(self.feature, self.threshold, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += path[node]
        return 2 ** (-total / TREES / self.usual)


def calibrate(low: np.ndarray, high: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The threshold above which to reject: least cost over the labelled rows.

    These are given by score range, lowest first: the least and greatest score in it, and its good and bad rows.
    """
    if not good.sum():
        return DEFAULT_THRESHOLD
    gain = np.cumsum((bad - GOOD_COST * good)[::-1])[::-1]  # of rejecting a range and all above it
    best = len(gain) - 1 - int(np.argmax(gain[::-1]))
    if gain[best] <= 0:
        return float(high[-1])
    return float((high[best - 1] + low[best]) / 2 if best else low[0] - 1e-9)


def base_failed(counts: dict) -> np.ndarray:
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def _scores(labelled: DataFrame, forest: IsolationForest) -> DataFrame:
    """Labelled rows (_good) by score range: low, high, good, bad."""
    shared = labelled.sparkSession.sparkContext.broadcast(forest)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(features({c: batch.column(c).to_numpy() for c in COUNTS})[:, LOOKS_AT])
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column("_good")], ["score", "good"])

    scored = labelled.select(*COUNTS, "_good").mapInArrow(score, "score double, good boolean")
    return scored.groupBy(F.floor(F.col("score") * SCORE_BINS).alias("range")).agg(
        F.min("score").alias("low"), F.max("score").alias("high"), F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))


def fit_rules(counted: DataFrame, labels: DataFrame, key: str = "doc_id", good: str = "quality",
              seed: int = 0) -> tuple[IsolationForest, float]:
    """A forest of samples of all counted documents, and a threshold from all labelled ones that pass the base rules."""
    passing = counted.where("n_words >= 20 and 100 * n_repeat_words <= 30 * n_words")
    table = hashed_sample(passing, TREES * SAMPLE, "_key", *COUNTS, seed=seed).select(*COUNTS).toPandas()
    forest = IsolationForest(features({c: table[c].to_numpy() for c in COUNTS})[:, LOOKS_AT], seed)
    known = labels.where(F.col(good).isNotNull()).groupBy(F.col(key).alias("_id")).agg((F.max(good) == 1).alias("_good"))
    ranges = _scores(passing.join(known, F.col("_key") == F.col("_id")), forest).orderBy("range").toPandas()
    return forest, calibrate(*(ranges[c].to_numpy() for c in ("low", "high", "good", "bad")))


def _judge(counts: dict, forest: IsolationForest, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    score = forest.score(features(counts)[:, LOOKS_AT])
    return score, ~base_failed(counts) & (score <= threshold)


def _counted(docs: DataFrame, key: str, text: str) -> DataFrame:
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    return saved(with_counts(rows, ["_key"], "_text"), "rule-counts")


def judge_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, the rule counts, anomaly (0 to 1), base_failed, kept."""
    counted = _counted(docs, key, text)
    rules = docs.sparkSession.sparkContext.broadcast(fit_rules(counted, labels, key))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = {c: batch.column(c).to_numpy() for c in COUNTS}
            score, kept = _judge(counts, *rules.value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array(base_failed(counts)), pa.array(kept)],
                [*batch.schema.names, "anomaly", "base_failed", "kept"])

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in counted.schema)}, " \
             "anomaly double, base_failed boolean, kept boolean"
    return counted.mapInArrow(judge, schema).withColumnRenamed("_key", key)


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows, in all their columns, that pass the rules."""
    ship_package(docs.sparkSession)
    rules = docs.sparkSession.sparkContext.broadcast(fit_rules(_counted(docs, key, text), labels, key))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                yield rows.filter(pa.array(_judge(count_all(rows.column(text)), *rules.value)[1]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether the rules keep it."""
    judged = judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "anomaly")
