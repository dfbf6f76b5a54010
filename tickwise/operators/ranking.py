"""Exact row numbering and running totals that never gather a whole key in one task.

A window partitioned only by a key sends all of that key's rows to one task.
Here rows are first counted per (key, bucket), where ``bucket`` is a coarse
column that is monotone in the ordering; the running count over that small
table gives each bucket an offset, and rows are then numbered (or summed)
within (key, bucket). The result equals the plain per-key window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import checkpoint


def number_within(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                  out: str = "rn") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key.

    ``order`` sorts rows within a key and must be total; ``bucket`` must not
    decrease along that order (rows of a smaller bucket come first). The
    input is saved once, as it is read twice (bucket counts and rows).
    """
    b = checkpoint(df.withColumn("_bucket", bucket))
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        b.join(offsets, [*keys, "_bucket"], "inner")
        .withColumn(out, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def running_sums(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                 values: list[str], inclusive: bool = True, suffix: str = "_cum") -> DataFrame:
    """Add ``{v}{suffix}``: the sum of v over rows up to this one within the key.

    With ``inclusive=False`` the row itself is left out. Same bucketing rule
    as ``number_within``.
    """
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_bucket", *[
        F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values])
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    joined = b.join(offsets, [*keys, "_bucket"], "inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"{v}{suffix}")
          for v in values],
    )
