"""Log-likelihood of whole texts under a recurrent language model and under plain word frequencies.

Words are counted over all training texts. The ``FREQUENT`` most frequent ones go to every task; the counts
of the others are joined to the texts that hold them, so no part depends on how many words there are. The
model is warmed up on about ``WARM_TEXTS`` texts. Then every task trains a copy on all its training texts,
and the copies' weights are averaged, weighted by the words they have seen.

The model spreads a tail class's chance over its words by frequency, with half a count more for each word
and for one unseen word. A text ends with one end token, so a null or empty text has one token. Without
training texts every count is 0. Rows with equal ids are scored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.recurrent import HEAD, SHAPES, TAIL_CLASSES, RecurrentModel
from tickwise.llm.store import saved
from tickwise.llm.text import LOWER_WORDS, fold, slices, split_words, text_bytes
from tickwise.session import ship_package
from tickwise.sources.tables import read_table

FREQUENT = 1 << 17
WARM_TEXTS = 3_000
#: Training texts are cut into shards of two million tokens up to 64 shards; beyond those, of sixteen million more each.
SHARD_TOKENS, SHARDS, LARGE_SHARD_TOKENS = 2_000_000, 64, 16_000_000
MERGED = 16  # copies of the weights that one task averages
END = b""


def tail_class(words: pa.Array) -> np.ndarray:
    """A class for each word by its last two bytes, which tell languages and punctuation apart."""
    data, offsets = text_bytes(words)
    padded = np.append(np.zeros(2, np.int64), data)
    last = np.where(np.diff(offsets) > 0, padded[offsets[1:] + 1], 0)
    before = np.where(np.diff(offsets) > 1, padded[offsets[1:]], 0)
    return (last * 31 + before * 7) % TAIL_CLASSES


class Vocabulary:
    """Ids and counts of the frequent words, and the weight of each tail class."""

    def __init__(self, words: list[bytes], counts: list[int], ends: int, tail: np.ndarray):
        self.index = {word: i for i, word in enumerate([END, *words])}
        self.counts = np.array([ends, *counts], np.float64)
        self.tail = tail
        for i, word in enumerate(words[:HEAD - 1], 1):  # words with an id of their own don't weigh on the tail
            self.tail[tail_class(pa.array([word], pa.large_binary()))[0]] -= counts[i - 1] + 0.5
        self.head = np.append(self.counts[:HEAD], np.zeros(max(0, HEAD - len(self.counts))))

    def encode(self, texts: pa.Array) -> Encoded:
        return Encoded(self, texts)


class Encoded:
    """A batch of texts as ids, each text followed by an end."""

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array):
        self.ids, self.begins, self.counted, self.known, rare, self.rare_from = [], [], [], [], [], [0]
        n_ids = 0
        for rows in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            words = split_words(rows.column(0), LOWER_WORDS)
            coded = words.array().dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False)
            place = np.array([vocabulary.index.get(w, -1) for w in coded.dictionary.to_pylist()], np.int64)
            classes = tail_class(coded.dictionary)
            in_tail = (place < 0) | (place >= HEAD)
            number = np.where(in_tail, HEAD + classes, place)
            # What a word adds to the base score, and to the model's beside the recurrent part.
            count = np.where(place >= 0, np.log10(vocabulary.counts[place] + 0.5), 0)
            share = np.where(in_tail, count - np.log10(vocabulary.tail[classes]), 0)
            size = words.counts + 1
            begins = np.cumsum(size) - size
            ids, inside = np.zeros(size.sum(), np.int32), np.ones(size.sum(), bool)
            inside[begins + size - 1] = False
            ids[inside] = number[codes]
            sums = np.column_stack([np.append(0, np.cumsum(x[codes])) for x in (count, share, place >= 0)])
            self.ids.append(ids)
            self.begins.append(begins + n_ids)
            self.counted.append(sums[words.first[1:]] - sums[words.first[:-1]])
            others = np.flatnonzero(place[codes] < 0)
            rare.append(coded.dictionary.take(pa.array(codes[others])))
            self.rare_from += (np.searchsorted(others, words.first[1:]) + self.rare_from[-1]).tolist()
            n_ids += len(ids)
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.ids, self.begins = join(self.ids, np.int32), join(self.begins, np.int64)
        self.counted = np.concatenate(self.counted) if self.counted else np.zeros((0, 3))
        self.rare = pa.ListArray.from_arrays(
            pa.array(self.rare_from, pa.int32()), pa.concat_arrays(rare or [pa.array([], pa.large_binary())]).cast(pa.binary()))


def count_words(texts: DataFrame) -> DataFrame:
    """word and n for every distinct word of the column ``text``, ends left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                each = split_words(rows.column("text"), LOWER_WORDS).array().value_counts()
                yield pa.RecordBatch.from_arrays([each.field(0).cast(pa.binary()), each.field(1)], ["word", "n"])

    return saved(texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "lm-counts")


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words, at most FREQUENT: all whose count lies above a limit found from a histogram."""
    level, room, least = F.floor(F.log2("n") * 64), FREQUENT, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    return counts.where(F.lit(False) if least is None else level >= least)


def _vocabulary(counts: DataFrame, ends: int) -> Vocabulary:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(TAIL_CLASSES)
        for batch in batches:
            weight += np.bincount(tail_class(batch.column("word")), batch.column("n").to_numpy() + 0.5, TAIL_CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TAIL_CLASSES)), pa.array(weight)], ["class", "weight"])

    tail = np.full(TAIL_CLASSES, 0.5)
    for row in counts.mapInArrow(weigh, "class long, weight double").groupBy("class").agg(F.sum("weight").alias("w")).collect():
        tail[row["class"]] += row["w"]
    top = [(-r["n"], bytes(r["word"])) for r in _frequent(counts).collect()]
    return Vocabulary([word for _, word in sorted(top)], [-n for n, _ in sorted(top)], ends, tail)


def _flat(model: RecurrentModel) -> np.ndarray:
    return np.concatenate([model.weights[k].ravel() for k in SHAPES])


def _model(flat: np.ndarray) -> RecurrentModel:
    model, at = RecurrentModel(), 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        model.weights[name] = np.array(flat[at:at + size], np.float32).reshape(shape)
        at += size
    return model


def _trained(texts: DataFrame, vocabulary, start: np.ndarray) -> DataFrame:
    """One row per task: the words seen and the weights after training on all the task's texts."""
    begin = texts.sparkSession.sparkContext.broadcast(start)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(begin.value)
        coded = (vocabulary.value.encode(batch.column("text")) for batch in batches)
        seen = model.train((c.ids, c.begins) for c in coded if len(c.begins))
        yield pa.RecordBatch.from_pydict({"seen": [float(seen)], "weights": [_flat(model)]}, schema=pa.schema(
            [("seen", pa.float64()), ("weights", pa.list_(pa.float32()))]))

    return saved(texts.mapInArrow(train, "seen double, weights array<float>"), "lm-weights")


def _mean(copies: DataFrame) -> np.ndarray | None:
    """The mean weights, MERGED copies at a time, so that no task or driver holds more."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0.0, 0.0
        for batch in batches:
            for n, weights in zip(batch.column("seen").to_pylist(), batch.column("weights")):
                total, seen = total + n * weights.values.to_numpy().astype(float), seen + n
        if seen:
            yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [total / seen]}, schema=pa.schema(
                [("seen", pa.float64()), ("weights", pa.list_(pa.float64()))]))

    copies = copies.where("seen > 0").select("seen", F.col("weights").cast("array<double>").alias("weights"))
    n = copies.count()
    while n > 1:
        n = -(-n // MERGED)
        copies = saved(copies.repartition(n).mapInArrow(merge, "seen double, weights array<double>"), "lm-weights")
        n = 1 if n == 1 else copies.count()
    rows = copies.collect()
    return np.array(rows[0]["weights"]) if rows else None


def fit_model(texts: DataFrame, vocabulary, n_texts: int, n_tokens: int) -> np.ndarray:
    """The weights after the warm-up and one pass over all texts (columns key and text).

    Texts are dealt by hash into shards whose number follows from the tokens alone, so the weights don't depend
    on how the table is stored or how many tasks read it.
    """
    place = F.xxhash64("key", "text")
    shards = max(1, min(-(-n_tokens // SHARD_TOKENS), SHARDS + n_tokens // LARGE_SHARD_TOKENS))
    start = _flat(RecurrentModel(np.append(vocabulary.value.head, vocabulary.value.tail)))
    few = texts.where(F.pmod(place, F.lit(1_000_000)) < 1e6 * WARM_TEXTS / max(n_texts, 1)).repartition(1).sortWithinPartitions(place)
    warm = _mean(_trained(few, vocabulary, start))
    mean = _mean(_trained(texts.repartition(shards, place).sortWithinPartitions(place), vocabulary, start if warm is None else warm))
    return start if mean is None else mean


def score_texts(docs: DataFrame, held_out: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, held_out, n_tokens, n_known, train_tokens, base_score, score (log10 of the chance of the text).

    Nothing is learnt from rows where the column ``held_out`` is true.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"),
                       F.col(held_out).alias("held_out"))
    training = rows.where("not held_out").select("key", "text")
    counts, ends = count_words(training), training.count()
    words, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = words + ends, n_words + (ends > 0)
    vocabulary = context.broadcast(_vocabulary(counts, ends))
    weights = context.broadcast(fit_model(training, vocabulary, ends, total))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(weights.value)
        for batch in batches:
            coded = vocabulary.value.encode(batch.column("text"))
            chance = model.score(coded.ids, coded.begins) / np.log(10)
            base, share, known = coded.counted.T
            size = np.diff(np.append(coded.begins, len(coded.ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("key"), batch.column("held_out"), pa.array(size),
                 pa.array(known.astype(np.int64)), pa.array(base), pa.array(chance + share), coded.rare],
                ["row", "key", "held_out", "n_tokens", "known", "base", "chance", "rare"])

    kind = docs.schema[key].dataType.simpleString()
    scored = saved(rows.mapInArrow(score, f"row long, key {kind}, held_out boolean, n_tokens long, known long, base double, "
                                          "chance double, rare array<binary>"), "lm-scores")
    found = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
             .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("others"), F.count("n").alias("others_known")))
    others, end = F.coalesce("others", F.lit(0.0)), float(np.log10(ends + 0.5))
    return scored.drop("rare").join(found, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens",
        (F.col("known") + F.coalesce("others_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + others + end - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("chance") + others).alias("score"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document, learnt from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 1)
    return score_texts(docs, "held_out")
