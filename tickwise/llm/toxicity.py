"""Toxicity by a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text's features are the n-grams inside its words, marked at word ends and hashed to ``2 ** HASH_BITS``
columns. A column's value grows with the log of how many different words hold it, and is scaled by the log
of how much more often toxic texts hold it than others; logistic regression then weighs the ``KEPT``
columns that stand out most.

It is fitted to at most ``FIT_ROWS`` labelled rows, those of the smallest hashes. Null and empty texts have
no features and score the share of toxic labels. Of several labels for an id the largest counts; rows with
equal ids are scored one by one. Without labels of both kinds every score is that share, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.store import hashed_sample, saved
from tickwise.llm.text import ALNUM_WORDS, fold, slices, split_words, text_bytes
from tickwise.session import ship_package
from tickwise.sources.tables import read_table

SIZES = (4, 6, 8)  # characters
HASH_BITS = 18
KEPT = 4096
FIT_ROWS = 20_000
STEPS, RATE, PENALTY = 300, 0.05, 1e-4


def _word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The columns of all n-grams of all words, and how many each word has."""
    data, offsets = text_bytes(words)
    offsets = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[offsets]  # every character has one byte that isn't a continuation
    data = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    marked = np.full(len(data) + 2 * len(words), ord(" "), np.uint32)  # a space before and after each word
    inside = np.ones(len(marked), bool)
    begins = offsets[:-1] + 2 * np.arange(len(words))
    ends = offsets[1:] + 2 * np.arange(len(words)) + 1
    inside[begins] = inside[ends] = False
    marked[inside] = data
    word = np.repeat(np.arange(len(words)), np.diff(offsets) + 2)
    columns, owners = [], []
    for size in SIZES:
        n = len(marked) - size + 1
        if n <= 0:
            continue
        key = np.full(n, size, np.uint64)
        for i in range(size):
            key = key * np.uint64(0x100000001B3) + marked[i:i + n]
        whole = np.flatnonzero(word[:n] == word[size - 1:])
        key = (key[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)
        columns.append(key.astype(np.int64))
        owners.append(word[whole])
    if not columns:
        return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
    owner = np.concatenate(owners)
    return np.concatenate(columns)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


def text_features(texts: pa.Array, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, column and value of every feature, ordered by text; with ``kept`` only the columns flagged there."""
    words = split_words(texts, ALNUM_WORDS)
    coded = words.array().dictionary_encode()
    distinct = len(coded.dictionary) + 1
    doc, word = np.divmod(np.unique(words.doc * np.int64(distinct) + coded.indices.to_numpy(zero_copy_only=False)), distinct)
    columns, size = _word_grams(coded.dictionary)
    if kept is not None:
        use = kept[columns]
        size = np.bincount(np.repeat(np.arange(len(size)), size)[use], minlength=len(size))
        columns = columns[use]
    first, n = np.cumsum(size) - size, size[word]
    at = np.arange(n.sum()) + np.repeat(first[word] - (np.cumsum(n) - n), n)
    held, times = np.unique(np.repeat(doc, n) << HASH_BITS | columns[at], return_counts=True)
    return held >> HASH_BITS, held & ((1 << HASH_BITS) - 1), np.log2(times + 1)


class GramClassifier:
    """Weights by column; a text scores its constant plus the weights of the columns it holds."""

    def __init__(self, ratio: np.ndarray, kept: np.ndarray, share: float):
        self.kept, self.weights = kept, np.zeros(1 << HASH_BITS)
        self.ratio = np.where(kept, ratio, 0)
        share = min(max(share, 1e-3), 1 - 1e-3)
        self.constant = float(np.log(share / (1 - share)))

    def fit(self, doc: np.ndarray, column: np.ndarray, times: np.ndarray, label: np.ndarray) -> None:
        """Logistic regression on the log-count ratios by Adam over all rows."""
        columns, at = np.unique(column, return_inverse=True)
        value = self.ratio[columns][at] * times
        weight, moment, square = (np.zeros(len(columns) + 1) for _ in range(3))  # the last is the constant
        weight[-1] = self.constant
        for step in range(1, STEPS + 1):
            margin = weight[-1] + np.bincount(doc, value * weight[at], len(label))
            miss = 1 / (1 + np.exp(-margin)) - label
            slope = np.append(np.bincount(at, value * miss[doc], len(columns)), miss.sum()) / len(label)
            slope[:-1] += PENALTY * weight[:-1]
            moment = 0.9 * moment + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            weight -= RATE * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        self.weights[columns] = self.ratio[columns] * weight[:-1]
        self.constant = float(weight[-1])

    def score(self, texts: pa.Array) -> np.ndarray:
        doc, column, times = text_features(texts, self.kept)
        return 1 / (1 + np.exp(-self.constant - np.bincount(doc, self.weights[column] * times, len(texts))))


def log_count_ratio(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> tuple[np.ndarray, np.ndarray]:
    """Per column the log of its share of toxic texts over its share of others, and the columns to keep."""
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((other + 1) / (n_other + 2))
    expected = (toxic + other) * n_toxic / max(n_toxic + n_other, 1)
    stands_out = (toxic - expected) ** 2 / (expected + 1)
    kept = np.zeros(len(ratio), bool)
    kept[np.argsort(-stands_out, kind="stable")[:KEPT]] = True
    return ratio, kept & (toxic + other > 0)


def fit_classifier(labelled: DataFrame) -> GramClassifier:
    """From rows of _text and _label (1: toxic)."""
    sizes = {r["_label"]: r["n"] for r in labelled.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    share = n_toxic / (n_toxic + n_other) if sizes else 0.5
    width = 1 << HASH_BITS
    if not n_toxic or not n_other:
        return GramClassifier(np.zeros(width), np.zeros(width, bool), share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, width), np.int64)
        for batch in batches:
            for rows in slices(batch, "_text", 2 << 20):
                doc, column, _ = text_features(rows.column("_text"))
                label = rows.column("_label").to_numpy()
                held += np.bincount(label[doc] * width + column, minlength=2 * width).reshape(2, width)
        some = np.flatnonzero(held.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(h[some]) for h in held)], ["g", "other", "toxic"])

    counts = (labelled.mapInArrow(count, "g long, other long, toxic long").groupBy("g")
              .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toPandas())
    held = np.zeros((2, width))
    held[:, counts["g"]] = counts["other"], counts["toxic"]
    model = GramClassifier(*log_count_ratio(held[1], held[0], n_toxic, n_other), share)
    kept = labelled.sparkSession.sparkContext.broadcast(model.kept)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "_text"):
                doc, column, times = text_features(rows.column("_text"), kept.value)
                ends = pa.array(np.searchsorted(doc, np.arange(rows.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("_label"), pa.ListArray.from_arrays(ends, pa.array(column.astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.float32)))], ["label", "columns", "times"])

    table = labelled.mapInArrow(pick, "label int, columns array<int>, times array<float>").toPandas()
    size = table["columns"].str.len().to_numpy(np.int64)
    model.fit(np.repeat(np.arange(len(table)), size), np.concatenate(table["columns"].to_list()).astype(np.int64),
              np.concatenate(table["times"].to_list()).astype(float), table["label"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: str, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", threshold: float = 0.3) -> DataFrame:
    """Per row: key, held_out, score (0 to 1), predicted; nothing is learnt where column ``held_out`` is true."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(held_out).alias("_held"))
    known = (labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_key"))
             .agg((F.max(label) == 1).cast("int").alias("_label")))
    ids = rows.where("not _held").select("_key").distinct().join(known, "_key")
    fit_on = saved(hashed_sample(ids, FIT_ROWS, "_key"), "toxicity-labels")
    labelled = saved(rows.where("not _held").join(fit_on, "_key").select("_text", "_label"), "toxicity-texts")
    model = docs.sparkSession.sparkContext.broadcast(fit_classifier(labelled))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("_key"), part.column("_held"), pa.array(model.value.score(part.column("_text")))],
                    ["_key", "held_out", "score"])

    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(score, f"_key {kind}, held_out boolean, score double").select(
        F.col("_key").alias(key), "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    return score_toxicity(docs, read_table(spark, tables_dir, "labels"), "held_out")
