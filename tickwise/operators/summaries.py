"""Column summaries of a table: describe (statistics) and profile (types, gaps, distinct).

Both compute every column in one aggregation pass and then turn the single
wide result row into one row per column with ``inline``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import is_number

NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
QUARTILES = [0.25, 0.5, 0.75]


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def describe(df: DataFrame, approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of every numeric column.

    Only values that are neither NULL nor NaN count. Exact quartiles
    interpolate linearly between the order statistics at q * (count - 1),
    found by ``order_statistics`` with a few distributed passes and bounded
    memory; ``approx=True`` takes them from a mergeable quantile sketch in
    the same single pass as the other statistics.
    """
    cols = _numeric_columns(df)
    schema = ("column_name string, count bigint, mean double, std double, min double, p25 double, "
              "p50 double, p75 double, max double")
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(cols):
        v = _value(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_samp(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
        if approx:
            aggs.append(F.percentile_approx(v, QUARTILES, accuracy).alias(f"q{i}"))
    stats = df.agg(*aggs).first()  # one row: a handful of numbers per column
    counts = {c: stats[f"n{i}"] for i, c in enumerate(cols)}
    if not approx:
        wanted = {(c, r) for c in cols for q in QUARTILES for r in _interpolation_ranks(q, counts[c])}
        values = order_statistics(df, sorted(wanted), counts, accuracy)
    rows = []
    for i, c in enumerate(cols):
        n = counts[c]
        if approx:
            qs = [None if stats[f"q{i}"] is None else float(x) for x in (stats[f"q{i}"] or [None] * 3)]
        else:
            qs = [_interpolate(c, q, n, values) if n else None for q in QUARTILES]
        rows.append((c, n, stats[f"mean{i}"], stats[f"std{i}"], stats[f"min{i}"], *qs, stats[f"max{i}"]))
    return df.sparkSession.createDataFrame(rows, schema)


def _value(c: str):
    return F.when(is_number(c), F.col(c).cast("double"))


def _interpolation_ranks(q: float, n: int) -> list[int]:
    if not n:
        return []
    pos = q * (n - 1)
    lo = math.floor(pos)
    return [lo] if lo == pos or lo + 1 >= n else [lo, lo + 1]


def _interpolate(c: str, q: float, n: int, values: dict) -> float:
    pos = q * (n - 1)
    lo = math.floor(pos)
    a = values[(c, lo)]
    if lo == pos or lo + 1 >= n:
        return a
    b = values[(c, lo + 1)]
    return a + (b - a) * (pos - lo)


COLLECT_LIMIT = 100_000  # values sorted in one group, under 1 MB


def order_statistics(df: DataFrame, wanted: list[tuple[str, int]], counts: dict[str, int],
                     accuracy: int = 10_000, limit: int = COLLECT_LIMIT) -> dict[tuple[str, int], float]:
    """Exact order statistics (0-based ranks among non-missing values) of numeric columns.

    Each target keeps an open value interval known to hold it and the number
    of values at or below its lower end. While an interval holds more than
    ``limit`` values, a quantile sketch over just that interval proposes two
    split points near the target and one counting pass locates the target
    among the five resulting pieces (below, equal to, between, equal to,
    above the split points), which shrinks the interval by about
    ``accuracy / 4`` per round. Once an interval is small, its values are
    sorted per target in one grouped pass and the target is read off. No
    pass gathers more than ``limit`` values in one group.
    """
    state = {t: {"lo": None, "hi": None, "base": 0, "size": counts[t[0]]} for t in wanted}
    found: dict = {}
    delta = 2.0 / accuracy

    def inside(t, lo, hi):
        v = _value(t[0])
        cond = v.isNotNull()
        if lo is not None:
            cond = cond & (v > F.lit(lo))
        if hi is not None:
            cond = cond & (v < F.lit(hi))
        return cond, v

    while len(found) < len(wanted):
        pending = [t for t in wanted if t not in found]
        small = [t for t in pending if state[t]["size"] <= limit]
        if small:
            # Targets of one column with the same interval share one sorted group.
            groups: dict = {}
            for t in small:
                groups.setdefault((t[0], state[t]["lo"], state[t]["hi"]), []).append(t)
            keys = list(groups)
            picks = []
            for k, (col, lo, hi) in enumerate(keys):
                cond, v = inside((col, None), lo, hi)
                picks.append(F.when(cond, F.struct(F.lit(k).alias("k"), v.alias("v"))))
            grouped = (df.select(F.explode(F.array(*picks)).alias("p")).where(F.col("p").isNotNull())
                       .groupBy(F.col("p.k").alias("k")).agg(F.sort_array(F.collect_list("p.v")).alias("vs")))
            wanted_at = [(k, t, t[1] - state[t]["base"]) for k, key in enumerate(keys) for t in groups[key]]
            picked = grouped.select("k", F.array(*[
                F.when(F.col("k") == k, F.element_at("vs", off + 1)) for k, _, off in wanted_at]).alias("vals"))
            by_group = {r["k"]: r["vals"] for r in picked.collect()}
            for i, (k, t, _) in enumerate(wanted_at):
                found[t] = by_group[k][i]
            continue
        splits = []
        for t in pending:
            st = state[t]
            cond, v = inside(t, st["lo"], st["hi"])
            p = (t[1] - st["base"] + 0.5) / st["size"]
            splits.append(F.percentile_approx(F.when(cond, v), [max(p - delta, 0.0), min(p + delta, 1.0)],
                                              accuracy))
        points = df.agg(*[s.alias(f"s{k}") for k, s in enumerate(splits)]).first()
        counters = []
        for k, t in enumerate(pending):
            s1, s2 = points[f"s{k}"]
            st = state[t]
            st["s1"], st["s2"] = s1, s2
            cond, v = inside(t, st["lo"], st["hi"])
            counters += [F.count_if(cond & (v < F.lit(s1))).alias(f"a{k}"),
                         F.count_if(cond & (v == F.lit(s1))).alias(f"b{k}"),
                         F.count_if(cond & (v > F.lit(s1)) & (v < F.lit(s2))).alias(f"c{k}"),
                         F.count_if(cond & (v == F.lit(s2)) & F.lit(s2 != s1)).alias(f"d{k}")]
        row = df.agg(*counters).first()
        for k, t in enumerate(pending):
            st = state[t]
            a, b, c, d = row[f"a{k}"], row[f"b{k}"], row[f"c{k}"], row[f"d{k}"]
            r = t[1] - st["base"]
            if r < a:
                st.update(hi=st["s1"], size=a)
            elif r < a + b:
                found[t] = st["s1"]
            elif r < a + b + c:
                st.update(lo=st["s1"], hi=st["s2"], base=st["base"] + a + b, size=c)
            elif r < a + b + c + d:
                found[t] = st["s2"]
            else:
                st.update(lo=st["s2"], base=st["base"] + a + b + c + d, size=st["size"] - a - b - c - d)
    return found


EXACT_BELOW = 1_000


def profile(df: DataFrame, approx: bool = False, rsd: float = 0.05) -> DataFrame:
    """Per column: type name, row count, missing values (NULL, and NaN for floats), distinct values.

    ``approx=True`` counts distinct values with HyperLogLog++ (relative
    standard deviation ``rsd``, a few hundred bytes of state per column);
    columns whose estimate is below ``EXACT_BELOW`` are then counted exactly,
    so small cardinalities are never approximated.
    """
    if approx:
        return _profile_approx(df, rsd)
    return _profile(df, approx=False, rsd=rsd)


def _missing(f: T.StructField):
    floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
    return (~is_number(f.name)) if floating else F.col(f.name).isNull()


def _profile_approx(df: DataFrame, rsd: float) -> DataFrame:
    rough = _profile(df, approx=True, rsd=rsd).collect()  # one row per column
    small = [r["column_name"] for r in rough if r["distinct"] < EXACT_BELOW]
    exact = {}
    if small:
        fields = {f.name: f for f in df.schema.fields}
        row = df.agg(*[F.count_distinct(F.when(~_missing(fields[c]), F.col(c))).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    rows = [(r["column_name"], r["data_type"], r["rows"], r["missing"], exact.get(r["column_name"], r["distinct"]))
            for r in rough]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, data_type string, rows bigint, missing bigint, distinct bigint")


def _profile(df: DataFrame, approx: bool, rsd: float) -> DataFrame:
    aggs, specs = [F.count(F.lit(1)).alias("rows")], []
    for i, f in enumerate(df.schema.fields):
        missing = _missing(f)
        present = F.when(~missing, F.col(f.name))
        distinct = F.approx_count_distinct(present, rsd) if approx else F.count_distinct(present)
        aggs += [F.count_if(missing).alias(f"m{i}"), distinct.alias(f"d{i}")]
        specs.append((i, f.name, f.dataType.simpleString()))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"),
                 F.col("rows").alias("rows"), F.col(f"m{i}").cast("bigint").alias("missing"),
                 F.col(f"d{i}").cast("bigint").alias("distinct"))
        for i, name, dtype in specs])
    return wide.select(F.inline(rows))
