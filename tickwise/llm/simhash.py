"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Every run of ``shingle`` words is hashed, and a fingerprint bit is set where over half the hashes have it
set. Fingerprints within ``distance`` bits are linked, and linked documents form a component.

Links are found by the generalised pigeonhole principle. Bits that go together are grouped into
partitions, and each partition gets a threshold of its own: if these add up to ``distance`` less the number
of partitions plus one, two near fingerprints meet the threshold of at least one partition. Dynamic
programming on candidate counts estimated from a sample finds the cheapest thresholds. Fingerprints that
share a partition's value are then compared in full. Where more than ``CROWD`` share one, each is listed
under every value half the distance away instead; at most 65 distinct fingerprints can meet there, and all
that do are near.

Equal fingerprints are worked on once. A null text counts as empty; a text without words has fingerprint 0,
linked like any other. Null ids never name a component unless it has no other id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.store import saved
from tickwise.llm.text import LOWER_WORDS, slices, split_words
from tickwise.session import ship_package
from tickwise.sources.tables import read_table

SHINGLE, DISTANCE, SEED = 3, 2, 42
CROWD = 50
SAMPLE = 3_000

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """One 64-bit fingerprint per text."""
    words = split_words(texts, LOWER_WORDS)
    size, n_words = np.diff(words.offsets), words.counts
    spaced = words.offsets[:-1] + np.arange(len(size))  # where each word begins once one space follows each
    joined = np.full(len(words.data) + len(size), 32, np.uint8)
    keep = np.ones(len(joined), bool)
    keep[spaced + size] = False
    joined[keep] = words.data
    per_text = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    doc = np.repeat(np.arange(len(n_words)), per_text)
    begin = np.arange(len(doc)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + words.first[doc]
    last = np.minimum(begin + shingle, words.first[doc + 1]) - 1
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in
                          zip(spaced[begin].tolist(), (spaced[last] + size[last]).tolist())), np.uint64, len(doc))
    out = np.zeros(len(n_words), np.uint64)
    for i, octet in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        seen = np.bincount(doc * 256 + octet, minlength=256 * len(n_words)).reshape(-1, 256) @ _BYTE_BITS
        bits = np.packbits(2 * seen > per_text[:, None], axis=1, bitorder="little")[:, 0]
        out |= bits.astype(np.uint64) << np.uint64(8 * i)
    return out


def group_bits(sample: np.ndarray, parts: int) -> list[int]:
    """Masks of about equal width; each grows by the bit that goes most with those it has."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.sum(0) / max(len(bits), 1)
    together = np.abs(bits.T @ bits / np.sqrt(np.outer((bits ** 2).sum(0), (bits ** 2).sum(0)) + 1e-9))
    free, masks = list(range(64)), []
    for part in range(parts):
        group = [free.pop(0)]
        while len(group) < 64 * (part + 1) // parts - 64 * part // parts:
            group.append(free.pop(int(together[np.ix_(group, free)].sum(0).argmax())))
        masks.append(sum(1 << b for b in group))
    return masks


def plan_partitions(sample: np.ndarray, total: int, distance: int = DISTANCE) -> list[tuple[int, int]]:
    """(mask, threshold) of the partitions to look at; thresholds plus one add up to ``distance`` plus one."""
    best: tuple[float, list] = (np.inf, [])
    apart = sample[:, None] ^ sample[None, :]
    scale = (total / max(len(sample), 1)) ** 2 / 2
    for parts in range(1, distance + 3):
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}  # by what the thresholds plus one add up to
        for mask in group_bits(sample, parts):
            differ = np.bincount(np.bitwise_count(apart & np.uint64(mask)).ravel(), minlength=65)
            differ[0] -= len(sample)
            following: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in plans.items():
                for more in range(distance + 2 - spent):
                    radius = more // 2  # both sides list their values, so each goes half the way
                    pairs = differ[:2 * radius + 1].sum() * scale if more else 0
                    listed = total * (mask.bit_count() + 1 if radius else 1) if more else 0
                    option = cost + pairs + 5 * listed, [*chosen, (mask, more - 1)] if more else chosen
                    following[spent + more] = min(following.get(spent + more, (np.inf, [])), option)
            plans = following
        best = min(best, plans[distance + 1])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _nearby(fingerprint: Column, mask: int) -> Column:
    """The fingerprint and every value that differs from it in one bit of the mask."""
    return F.array(fingerprint, *[fingerprint.bitwiseXOR(F.lit(_signed(1 << b)).cast("long"))
                                  for b in range(64) if mask >> b & 1])


def _listed(part: int, mask: int, threshold: int) -> Column:
    """The partition's values under which a fingerprint is listed: its own, and for a threshold those next to it."""
    near = _nearby(F.col("fp"), mask) if threshold else F.array("fp")
    return F.transform(near, lambda value: F.struct(
        F.lit(part).alias("part"), value.bitwiseAND(F.lit(_signed(mask)).cast("long")).alias("value")))


def near_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) among distinct fingerprints (column ``fp``) within DISTANCE bits, enough to join all that are near."""
    total = distinct.count()
    rows = distinct.orderBy(F.xxhash64("fp")).limit(SAMPLE).toPandas()["fp"].to_numpy(np.int64)
    plan = plan_partitions(rows.view(np.uint64), total)
    listed = [_listed(part, mask, threshold) for part, (mask, threshold) in enumerate(plan)]
    keyed = distinct.select("fp", F.explode(F.concat(*listed)).alias("k")).select("fp", "k.part", "k.value")
    shared = saved(keyed.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "simhash-values")
    met = saved(keyed.join(shared, ["part", "value"]), "simhash-candidates")
    few = (met.where(F.col("n") <= CROWD).groupBy("part", "value").agg(F.collect_list("fp").alias("fps"))
           .select(F.explode("fps").alias("a"), "fps")
           .select("a", F.explode(F.filter("fps", lambda b: (b < F.col("a")) & (
               F.bit_count(b.bitwiseXOR(F.col("a"))) <= DISTANCE))).alias("b")))
    crowded = met.where(F.col("n") > CROWD).select("fp").distinct()
    stars = (crowded.select("fp", F.explode(_nearby(F.col("fp"), (1 << 64) - 1)).alias("value"))
             .groupBy("value").agg(F.min("fp").alias("b"), F.collect_list("fp").alias("fps")).where("size(fps) > 1")
             .select(F.explode("fps").alias("a"), "b"))
    return few.union(stars)


def _hashed(docs: DataFrame, carry: list[Column], text: str, shingle: int) -> DataFrame:
    """The columns ``carry`` and ``fp`` of every row."""
    ship_package(docs.sparkSession)
    rows = docs.select(*carry, F.col(text).alias("_text"))
    names = rows.columns[:-1]

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                prints = fingerprints(part.column("_text"), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(prints)], [*names, "fp"])

    schema = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in names)
    return saved(rows.mapInArrow(hash_texts, f"{schema}, fp long"), "simhash-prints")


def _rooted(hashed: DataFrame) -> DataFrame:
    """Every distinct fingerprint (fp) and the least one of its component (root)."""
    distinct = saved(hashed.select("fp").distinct(), "simhash-distinct")
    roots = components(near_links(distinct)).select(F.col("a").alias("fp"), F.col("b").alias("root"))
    return saved(distinct.join(roots, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root")), "simhash-roots")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """Per row: key, fingerprint (16 hex digits), component_id (the smallest key of its component)."""
    hashed = _hashed(docs, [F.col(key).alias("_key")], text, shingle)
    roots = _rooted(hashed)
    first = hashed.groupBy("fp").agg(F.min("_key").alias("first")).join(roots, "fp")
    named = saved(first.groupBy("root").agg(F.min("first").alias("component_id")), "simhash-names")
    classes = saved(roots.join(named, "root").select("fp", "component_id"), "simhash-classes")
    return hashed.join(classes, "fp").select(
        F.col("_key").alias(key), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """The rows without near duplicates: of each component the row with the smallest key stays, whole."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}  # columns of any name pass through
    rows, key, text = docs.toDF(*names.values()), names[key], names[text]
    named = {"_id": F.coalesce(F.col(key).cast("string"), F.lit("")), "_print": F.xxhash64(F.col(key), F.col(text))}
    hashed = _hashed(rows, [F.col(key).alias("_key"), *(c.alias(n) for n, c in named.items())], text, shingle)
    order = F.struct(F.col("_key").isNull().alias("none"), F.col("_key").alias("k"), "_id", "_print")
    best = hashed.groupBy("fp").agg(F.min(order).alias("best")).join(_rooted(hashed), "fp")
    stay = saved(best.groupBy("root").agg(F.min("best").alias("best")).select("best._id", "best._print"), "simhash-stay")
    # Rows that occur more than once need a shuffle to keep one of them; the others don't.
    again = saved(hashed.groupBy("_id", "_print").count().where("count > 1").join(stay, ["_id", "_print"], "left_semi")
                  .select("_id", "_print"), "simhash-repeats")
    rows = rows.withColumns(named)
    if again.isEmpty():
        left = rows.join(stay, ["_id", "_print"], "left_semi")
    else:
        once = rows.join(saved(stay.join(again, ["_id", "_print"], "left_anti"), "simhash-stay"), ["_id", "_print"], "left_semi")
        left = once.union(rows.join(again, ["_id", "_print"], "left_semi").dropDuplicates(["_id", "_print"]))
    return left.select(*names.values()).toDF(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
