"""Seeded, repeatable train/test splits that do not depend on partitioning.

Every row gets a 64-bit hash of (seed, key). Exact-count splits take the rows
with the smallest hashes: a histogram of the hash's top bits (a fixed-size
table of counts) finds the bucket where the quota ends, and only that one
bucket's boundary is searched. No global sort or single-task window is
needed, and assignment is a narrow projection of the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import seeded_hash, unit_interval

BUCKET_BITS = 16
TEST, TRAIN = "test", "train"


def _with_hash(df: DataFrame, seed: int, key: str) -> DataFrame:
    h = seeded_hash(seed, key)
    # The top bits, shifted to be non-negative, order buckets like the signed hash.
    bucket = F.shiftright(h, 64 - BUCKET_BITS) + F.lit(1 << (BUCKET_BITS - 1))
    return df.withColumn("_h", h).withColumn("_hb", bucket)


def _first_n_condition(hashed: DataFrame, share: float, key: str, group: str | None = None,
                       quotas: dict | None = None) -> Column:
    """A condition true for the ceil(share * n) rows (per group: ``quotas[g]``) with smallest (hash, key)."""
    keys = [group] if group else []
    counts = hashed.groupBy(*keys, "_hb").agg(F.count(F.lit(1)).alias("c")).collect()
    by_group: dict = {}
    for r in counts:
        by_group.setdefault(r[group] if group else None, []).append((r["_hb"], r["c"]))
    # Per group: the bucket where its quota ends and how many rows of it are needed.
    cuts = {}
    whole = []
    for g, hist in by_group.items():
        need = quotas.get(g, 0) if quotas is not None else math.ceil(share * sum(c for _, c in hist) - 1e-9)
        if need <= 0:
            continue
        hist.sort()
        taken = 0
        for b, c in hist:
            if taken + c >= need:
                cuts[g] = (b, need - taken)
                break
            taken += c
        else:
            whole.append(g)
    group_col = F.col(group) if group else F.lit(None)
    conditions = [(group_col == F.lit(g)) if group else F.lit(True) for g in whole]
    if cuts:
        # One pass over the boundary buckets only (about n / 65536 rows per group)
        # finds the last (hash, key) each group takes.
        in_boundary = F.lit(False)
        needed = F.lit(None).cast("bigint")
        for g, (b, k) in cuts.items():
            hit = ((group_col == F.lit(g)) if group else F.lit(True)) & (F.col("_hb") == b)
            in_boundary = in_boundary | hit
            needed = F.when(hit, F.lit(k)).otherwise(needed)
        w = Window.partitionBy(F.col("_g")).orderBy("_h", key)
        lasts = (hashed.where(in_boundary).select(group_col.alias("_g"), "_h", key, needed.alias("_need"))
                 .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == F.col("_need")).collect())
        for r in lasts:
            b, _ = cuts[r["_g"]]
            in_group = (group_col == F.lit(r["_g"])) if group else F.lit(True)
            below = (F.col("_hb") < b) | (
                (F.col("_hb") == b) & ((F.col("_h") < r["_h"]) | ((F.col("_h") == r["_h"]) & (F.col(key) <= r[key]))))
            conditions.append(in_group & below)
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def random_split(df: DataFrame, key: str, test_share: float = 0.25, seed: int = 4284) -> DataFrame:
    """Add ``split``: exactly ceil(test_share * n) rows are 'test', chosen by seeded hash of ``key``.

    ``key`` must be unique. Membership depends only on the seed and key.
    """
    hashed = _with_hash(df, seed, key)
    cond = _first_n_condition(hashed, test_share, key)
    return hashed.withColumn("split", F.when(cond, TEST).otherwise(TRAIN)).drop("_h", "_hb")


def stratified_quotas(class_counts: dict, test_share: float) -> dict:
    """Per-class test counts: floor shares, then the remainder by largest fraction (ties to smaller label)."""
    n = sum(class_counts.values())
    total = math.ceil(test_share * n - 1e-9)
    quotas = {c: total * k // n for c, k in class_counts.items()}
    left = total - sum(quotas.values())
    for c in sorted(class_counts, key=lambda c: (-(total * class_counts[c] % n), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.25,
                     seed: int = 4284) -> DataFrame:
    """Add ``split`` keeping each label's share, with exact per-class test counts."""
    hashed = _with_hash(df, seed, key)
    counts = {r[label]: r["c"] for r in hashed.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    if not counts:
        return hashed.withColumn("split", F.lit(TRAIN)).drop("_h", "_hb")
    quotas = stratified_quotas(counts, test_share)
    cond = _first_n_condition(hashed, 0, key, group=label, quotas=quotas)
    return hashed.withColumn("split", F.when(cond, TEST).otherwise(TRAIN)).drop("_h", "_hb")


def ratio_split(df: DataFrame, key: str, ratios: tuple[float, ...] = (0.75, 0.125, 0.125),
                names: tuple[str, ...] = ("train", "validation", "test"), seed: int = 4284) -> DataFrame:
    """Add ``split`` by comparing a seeded hash of ``key`` in [0, 1) with cumulative ratios.

    No shuffle and no count: every copy of a key lands in the same part.
    """
    if len(ratios) != len(names):
        raise ValueError("one name per ratio")
    total = float(sum(ratios))
    u = unit_interval(seeded_hash(seed, key))
    out = F.lit(names[-1])
    edge = 0.0
    bounds = []
    for r in ratios[:-1]:
        edge += r / total
        bounds.append(edge)
    for name, bound in reversed(list(zip(names[:-1], bounds))):
        out = F.when(u < F.lit(bound), F.lit(name)).otherwise(out)
    return df.withColumn("split", out)
