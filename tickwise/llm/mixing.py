"""Mix sources to target weights by fitting each source's word budget with documents of known length.

Documents are counted by exact length per source. A source's budget first takes every document whole as
often as it fits; the rest takes an equal share of every length, and what remains, less than twice the
longest document, is filled by bounded-knapsack dynamic programming over the lengths still in stock. Within a
length, the documents with the smallest seeded hashes are taken, so reruns agree.

A null text has length 0 and is never counted for more than that; a null source is a source of its own,
last in order. Equal rows share one hash and are taken or left together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.store import saved
from tickwise.operators.ranking import number_within
from tickwise.session import ship_package
from tickwise.sources.tables import read_table

WEIGHTS = (3, 1, 2)
_HASH_BUCKETS = 10  # bits


def text_size(text: str = "text") -> Column:
    """Words of a text, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, total: float = 1.5,
                  most: float = 2.0) -> dict[str | None, float]:
    """Each source's target: ``total`` times all sizes shared by weight, none above ``most`` times its size.

    Weights repeat over the sources in code point order, null last. What a source can't take is shared
    again among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets, open_ = total * sum(sizes.values()), {}, set(order)
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and each * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: each * weight[s] for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            open_.remove(s)
    return targets


def fill(budget: int, stock: list[tuple[int, int]]) -> dict[int, int]:
    """How many of each length to take so that their sum comes as near below ``budget`` as any choice can.

    ``stock`` holds (length, count). Bit b of ``reached[i]`` tells that the first i bundles can sum to b.
    """
    whole = (1 << (budget + 1)) - 1
    bundles, reached = [], [1]
    for length, count in sorted(stock, reverse=True):
        count = min(count, budget // length)
        part = 1
        while count > 0 and not reached[-1] >> budget & 1:
            take = min(part, count)
            bundles.append((length, take))
            reached.append((reached[-1] | reached[-1] << length * take) & whole)
            count, part = count - take, part * 2
    at, taken = reached[-1].bit_length() - 1, {}
    for (length, take), before in zip(reversed(bundles), reversed(reached[:-1])):
        if not before >> at & 1:
            at -= length * take
            taken[length] = taken.get(length, 0) + take
    return taken


def fit_lengths(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length fill the budget, close to an equal share of every length."""
    stock = {length: n for length, n in counts.items() if length > 0}
    size = sum(length * n for length, n in stock.items())
    if budget <= 0 or not size:
        return {}
    taken = {length: n * budget // size for length, n in stock.items()}
    left, longest = budget - sum(length * n for length, n in taken.items()), max(stock)
    for length in sorted(stock, key=lambda x: (-(stock[x] * budget % size), x)):
        if length <= left - longest and taken[length] < stock[length]:
            taken[length] += 1
            left -= length
    for length, n in fill(left, [(x, stock[x] - taken[x]) for x in stock if x <= left]).items():
        taken[length] += n
    return taken


def _keyed(docs: DataFrame, source: str, size: Column, row: list[Column], seed: int) -> DataFrame:
    """Adds _source (never null), _size and _hash."""
    return docs.withColumns({"_source": F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
                             "_size": size, "_hash": F.xxhash64(F.lit(seed), *row)})


def choose(keyed: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """Per _source and _size: the source's size and target, whole copies of each document, and the
    largest _hash that gets one copy more (null: none does).

    The driver sees one row per source, as each has a weight of its own.
    """
    stock = saved(keyed.groupBy("_source", "_size").agg(F.count(F.lit(1)).alias("n")), "mix-lengths")
    sizes = {r["_source"][1:] if r["_source"] else None: int(r["s"])
             for r in stock.groupBy("_source").agg(F.sum(F.col("_size") * F.col("n")).alias("s")).collect()}
    targets = share_targets(sizes, weights, total, most)
    plan = {"" if s is None else f"={s}": (size, targets[s], math.floor(targets[s] / size) if size else 0)
            for s, size in sizes.items()}

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        size, target, copies = plan[lengths["_source"].iloc[0]]
        more = fit_lengths(dict(zip(lengths["_size"].tolist(), lengths["n"].tolist())), round(target - copies * size))
        return lengths[["_source", "_size"]].assign(
            source_size=size, target=float(target), copies=copies, more=[more.get(x, 0) for x in lengths["_size"]])

    fitted = saved(stock.groupBy("_source").applyInPandas(
        fit, "_source string, _size long, source_size long, target double, copies int, more long"), "mix-fit")
    spread = F.shiftright("_hash", 64 - _HASH_BUCKETS)
    ranked = number_within(keyed.select("_source", "_size", "_hash"), ["_source", "_size"], spread,
                           [F.col("_hash")], "_rank")
    last = (ranked.join(fitted.where("more > 0").select("_source", "_size", F.col("more").alias("_rank")),
                        ["_source", "_size", "_rank"]).select("_source", "_size", F.col("_hash").alias("last_hash")))
    return saved(fitted.drop("more").join(last, ["_source", "_size"], "left"), "mix-choice")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = WEIGHTS, total: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """Per row: key, size, source_size, target (of its source), copies, taken (size times copies)."""
    ship_package(docs.sparkSession)
    row = [F.col(key), F.col(text)]
    keyed = saved(_keyed(docs, source, text_size(text), row, seed)
                  .select(F.col(key).alias("_key"), "_source", "_size", "_hash"), "mix-sizes")
    return _copies(keyed, choose(keyed, weights, total, most)).select(
        F.col("_key").alias(key), F.col("_size").alias("size"), "source_size", "target", "copies",
        (F.col("_size") * F.col("copies")).alias("taken"))


def _copies(keyed: DataFrame, choice: DataFrame) -> DataFrame:
    one_more = F.coalesce(F.col("_hash") <= F.col("last_hash"), F.lit(False)).cast("int")
    return keyed.join(choice, ["_source", "_size"]).withColumn("copies", F.col("copies") + one_more)


def mixed_rows(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
               weights: Sequence[float] = WEIGHTS, total: float = 1.5, most: float = 2.0,
               seed: int = 7) -> DataFrame:
    """The mix itself: every taken document as often as it is taken, numbered by an added ``copy`` column."""
    ship_package(docs.sparkSession)
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}  # columns of any name pass through
    keyed = _keyed(docs.toDF(*names.values()), names[source], text_size(names[text]), [F.col(names[key]), F.col(names[text])], seed)
    choice = choose(saved(keyed.select("_source", "_size", "_hash"), "mix-sizes"), weights, total, most)
    taken = _copies(keyed, choice.select("_source", "_size", "copies", "last_hash")).where("copies > 0")
    return taken.select(*[F.col(n).alias(c) for c, n in names.items() if c != "copy"],
                        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document, with its source's size and target in words."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
