"""Per-series windows: lag features, rolling windows and next-step labels.

A series is all rows of one key (e.g. a symbol) in time order. A plain
``Window.partitionBy(symbol)`` sends a whole series to one task, so a single
long or hot series would become one straggler. ``with_lags`` avoids that:

1. rows are counted per (key, time bucket) - a small table - and the running
   count gives each bucket its row offset, so every row gets its exact row
   number within the series without a per-series sort;
2. row numbers are cut into blocks of ``block_rows`` rows, and the last ``k``
   rows of each block are copied into the next block;
3. lags are taken with a window over (key, block) and the copies are dropped.

Each block holds at most ``block_rows + k`` rows whatever the series length,
and the result equals a window over the whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import direction_label, price_delta
from tickwise.session import checkpoint

DEFAULT_BLOCK_ROWS = 50_000
RN = "_rn"


def _bucket_of(df: DataFrame, order_col: str, bucket_days: int) -> Column:
    dtype = df.schema[order_col].dataType
    if isinstance(dtype, T.DateType):
        days = F.unix_date(F.col(order_col))
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        micros = F.unix_micros(F.col(order_col).cast("timestamp")) if isinstance(
            dtype, T.TimestampNTZType) else F.unix_micros(F.col(order_col))
        days = F.floor(micros / F.lit(86_400_000_000))
    else:
        return F.floor(F.col(order_col).cast("double") / F.lit(float(bucket_days))).cast("bigint")
    return F.floor(days / F.lit(bucket_days)).cast("bigint")


def number_rows(df: DataFrame, keys: list[str], order_col: str, bucket_days: int = 1) -> DataFrame:
    """Add ``_rn``: the 1-based position of each row in its series by ``order_col``.

    ``order_col`` must be unique within a key. Only the per-bucket counts are
    windowed per key; the rows themselves are numbered per (key, bucket).
    """
    bucket = "_bucket"
    b = df.withColumn(bucket, _bucket_of(df, order_col, bucket_days))
    counts = b.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, bucket,
                            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, bucket).orderBy(order_col)
    return (
        b.join(offsets, [*keys, bucket])
        .withColumn(RN, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop(bucket, "_offset")
    )


def with_lags(df: DataFrame, keys: list[str], order_col: str, columns: list[str], k: int,
              bucket_days: int = 1, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``{c}_lag{j}`` for every column c and j in 1..k, plus ``_rn``.

    ``{c}_lag{j}`` is the value of c on the row j places earlier in the same
    series (NULL before the series starts). Lags count rows, not time.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if block_rows < k:
        raise ValueError("block_rows must be at least k")
    # The series is read more than once below; materialising it once keeps
    # its upstream plan from running again for each read.
    series = checkpoint(df)
    numbered = number_rows(series, keys, order_col, bucket_days)
    block = F.floor((F.col(RN) - 1) / F.lit(block_rows)).cast("bigint")
    originals = numbered.withColumn("_block", block).withColumn("_copy", F.lit(False))
    tails = (
        numbered.where(F.pmod(F.col(RN) - 1, F.lit(block_rows)) >= block_rows - k)
        .withColumn("_block", block + 1).withColumn("_copy", F.lit(True))
    )
    w = Window.partitionBy(*keys, "_block").orderBy(RN)
    lagged = originals.unionByName(tails).select(
        "*", *[F.lag(c, j).over(w).alias(f"{c}_lag{j}") for c in columns for j in range(1, k + 1)]
    )
    return lagged.where(~F.col("_copy")).drop("_block", "_copy")


def lag_feature_table(series: DataFrame, keys: list[str], order_col: str, signal: str,
                      label: str, width: int = 14, prefix: str = "day_", bucket_days: int = 1,
                      block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per row numbered above ``width``: the previous ``width`` signal values.

    ``{prefix}0`` is the oldest (lag ``width``) and ``{prefix}{width-1}`` the
    previous row (lag 1). The row's own label is the target and never a feature.
    """
    lagged = with_lags(series.select(*keys, order_col, signal, label), keys, order_col, [signal],
                       width, bucket_days, block_rows)
    return lagged.where(F.col(RN) > width).select(
        *keys, order_col,
        *[F.col(f"{signal}_lag{width - i}").cast("double").alias(f"{prefix}{i}") for i in range(width)],
        F.col(label).cast("bigint").alias("to_predict"),
    )


def labelled_bars(bars: DataFrame) -> DataFrame:
    """Add ``delta`` = close - open and ``to_predict`` = 1 if delta is a number above 0."""
    return bars.withColumn("delta", price_delta()).withColumn("to_predict", direction_label("delta"))


def rolling_windows(series: DataFrame, keys: list[str], order_col: str, signal: str, k: int,
                    end_col: str = "end_date", bucket_days: int = 1,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every full run of k consecutive signal values, oldest first, keyed by its last row.

    NULL and NaN keep their place. A series of n rows gives max(n - k + 1, 0) rows.
    """
    base = series.select(*keys, order_col, signal)
    if k == 1:
        numbered = number_rows(base, keys, order_col, bucket_days)
        return numbered.select(*keys, F.col(order_col).alias(end_col),
                               F.array(F.col(signal).cast("double")).alias("window"))
    lagged = with_lags(base, keys, order_col, [signal], k - 1, bucket_days, block_rows)
    values = [F.col(f"{signal}_lag{j}") for j in range(k - 1, 0, -1)] + [F.col(signal)]
    return lagged.where(F.col(RN) >= k).select(
        *keys, F.col(order_col).alias(end_col),
        F.array(*[v.cast("double") for v in values]).alias("window"))


def next_step_labels(series: DataFrame, keys: list[str], order_col: str, signal: str,
                     label: str, k: int = 14, bucket_days: int = 1,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Each k-window paired with the label of the row that follows it.

    Keyed by the labelled row (``label_date``); ``end_date`` is the window's
    last row. The last window of a series has no successor and gives no row.
    """
    base = series.select(*keys, order_col, signal, label)
    lagged = with_lags(base, keys, order_col, [signal, order_col], k, bucket_days, block_rows)
    return lagged.where(F.col(RN) > k).select(
        *keys,
        F.col(f"{order_col}_lag1").alias("end_date"),
        F.col(order_col).alias("label_date"),
        F.array(*[F.col(f"{signal}_lag{j}").cast("double") for j in range(k, 0, -1)]).alias("window"),
        F.col(label).cast("bigint").alias("to_predict"),
    )


def window_to_columns(windows: DataFrame, width: int = 14, array_col: str = "window",
                      prefix: str = "day_") -> DataFrame:
    """Spread an array column into ``{prefix}0``..``{prefix}{width-1}``, oldest first."""
    others = [c for c in windows.columns if c != array_col]
    return windows.select(*others, *[F.get(F.col(array_col), i).alias(f"{prefix}{i}")
                                     for i in range(width)])


def align_features_labels(features: DataFrame, labels: DataFrame, keys: list[str]) -> DataFrame:
    """Pair each feature row with the label row of the same key; ``status`` tells rows without a partner.

    Rows are matched by key, never by position, so the pairing does not
    depend on how either table is ordered or partitioned. Exact repeats count once.
    """
    left = features.distinct().withColumn("_features", F.lit(True))
    right = labels.distinct().withColumn("_labels", F.lit(True))
    status = F.when(F.col("_labels").isNull(), "no_label").when(F.col("_features").isNull(), "no_features").otherwise("paired")
    return left.join(right, keys, "full_outer").withColumn("status", status).drop("_features", "_labels")
