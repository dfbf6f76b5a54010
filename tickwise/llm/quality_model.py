"""Text quality by a generalised additive model with pairwise interactions.

Every statistic of a text is cut into bins, and the model is one lookup table per statistic and one per
chosen pair. Boosting visits the statistics in turn, adding a small tree over the bins to each table; then
the pairs that explain most of what is left get tables the same way. A score is the sum of the looked-up
values, so it can be read table by table.

It is fitted to at most ``FIT_ROWS`` labelled rows, those of the smallest hashes. Null and empty texts are
scored by their statistics, which are all 0. Rows with equal ids are scored one by one; of several labels
for an id the largest counts. Without labels of both kinds every score is the share of label 1, or 0.5.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.statistics import COUNTS, features, with_counts
from tickwise.llm.store import hashed_sample, saved
from tickwise.llm.text import fold
from tickwise.sources.tables import read_table

FIT_ROWS = 100_000
BINS, PAIR_BINS, PAIRS = 64, 12, 8
ROUNDS, RATE, LEAVES, RIDGE = 150, 0.15, 3, 5.0


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope ** 2 / (weight + RIDGE)


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values for ordered bins that take at most LEAVES levels: always the cut that gains most."""
    s, w = np.append(0, np.cumsum(slope)), np.append(0, np.cumsum(weight))
    edges = [0, len(slope)]
    while len(edges) <= LEAVES:
        best = (1e-9, 0)
        for a, b in itertools.pairwise(edges):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gain = (_gain(s[at] - s[a], w[at] - w[a]) + _gain(s[b] - s[at], w[b] - w[at])
                        - _gain(s[b] - s[a], w[b] - w[a]))
                best = max(best, (float(gain.max()), int(at[gain.argmax()])))
        if not best[1]:
            break
        edges = sorted([*edges, best[1]])
    part = np.diff(edges)
    return np.repeat(np.diff(s[edges]) / (np.diff(w[edges]) + RIDGE), part)


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree over a grid: one cut across the first axis, then one across the second on either side."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    values, most = np.zeros_like(slope), 0.0
    for cut in range(len(slope) - 1):
        parts, total = [], 0.0
        for side_s, side_w in ((s[cut], w[cut]), (s[-1] - s[cut], w[-1] - w[cut])):
            gain = _gain(side_s[:-1], side_w[:-1]) + _gain(side_s[-1] - side_s[:-1], side_w[-1] - side_w[:-1])
            at = int(gain.argmax())
            low, high = side_s[at] / (side_w[at] + RIDGE), (side_s[-1] - side_s[at]) / (side_w[-1] - side_w[at] + RIDGE)
            parts.append(np.where(np.arange(slope.shape[1]) <= at, low, high))
            total += float(gain[at])
        if total > most:
            most = total
            values = np.where((np.arange(len(slope)) <= cut)[:, None], *parts)
    return values, most


class AdditiveModel:
    def __init__(self, rows: np.ndarray, label: np.ndarray):
        share = float(label.mean()) if len(label) else 0.5
        self.constant = float(np.log(np.clip(share, 1e-3, 1 - 1e-3) / np.clip(1 - share, 1e-3, 1 - 1e-3)))
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.zeros(0)
                     for column in rows.T]
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if 0 < share < 1:
            self._fit(rows, label)

    def _fit(self, rows: np.ndarray, label: np.ndarray) -> None:
        bins, value = self._bins(rows), np.full(len(rows), self.constant)

        def rest() -> tuple[np.ndarray, np.ndarray]:
            chance = 1 / (1 + np.exp(-value))
            return label - chance, chance * (1 - chance)

        for _ in range(ROUNDS):
            for at, table in zip(bins, self.tables):
                slope, weight = rest()
                step = RATE * _tree(np.bincount(at, slope, len(table)), np.bincount(at, weight, len(table)))
                table += step
                value += step[at]

        def grid(pair: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            cell = self._cell(bins, pair)
            shape = PAIR_BINS, PAIR_BINS
            return cell, *(np.bincount(cell, x, PAIR_BINS ** 2).reshape(shape) for x in rest())

        gains = {pair: _pair_tree(*grid(pair)[1:])[1] for pair in itertools.combinations(range(len(bins)), 2)}
        self.pairs = {pair: np.zeros(PAIR_BINS ** 2) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
        for _ in range(ROUNDS // 3):
            for pair, table in self.pairs.items():
                cell, slope, weight = grid(pair)
                step = RATE * _pair_tree(slope, weight)[0].ravel()
                table += step
                value += step[cell]

    def _bins(self, rows: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(cuts, column, "left") for cuts, column in zip(self.cuts, rows.T)]

    def _cell(self, bins: list[np.ndarray], pair: tuple[int, int]) -> np.ndarray:
        a, b = (bins[i] * PAIR_BINS // len(self.tables[i]) for i in pair)
        return a * PAIR_BINS + b

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1."""
        bins = self._bins(rows)
        value = self.constant + sum(table[at] for table, at in zip(self.tables, bins))
        value = value + sum(table[self._cell(bins, pair)] for pair, table in self.pairs.items())
        return 1 / (1 + np.exp(-value))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: str, key: str = "doc_id", text: str = "text",
                  label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """Per row: key, held_out, score (0 to 1), predicted; nothing is learnt where column ``held_out`` is true."""
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(held_out).alias("_held"))
    counted = saved(with_counts(rows, ["_key", "_held"], "_text"), "quality-counts")
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_id")).agg(F.max(label).alias("_label"))
    labelled = counted.where("not _held").join(known, F.col("_key") == F.col("_id"))
    table = hashed_sample(labelled, FIT_ROWS, "_key", *COUNTS).select("_label", *COUNTS).toPandas()
    fitted = AdditiveModel(features({c: table[c].to_numpy() for c in COUNTS}), (table["_label"] == 1).to_numpy(float))
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = model.value.score(features({c: batch.column(c).to_numpy() for c in COUNTS}))
            yield pa.RecordBatch.from_arrays([batch.column("_key"), batch.column("_held"), pa.array(chance)],
                                             ["_key", "held_out", "score"])

    kind = counted.schema["_key"].dataType.simpleString()
    return counted.mapInArrow(score, f"_key {kind}, held_out boolean, score double").select(
        F.col("_key").alias(key), "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    return score_quality(docs, read_table(spark, tables_dir, "labels"), "held_out")
