"""Price bars: OHLCV bars from a trade feed, and current versions of vendor bars.

Bars from trades are a two-level aggregation: the first level removes replayed
trades and the second builds one row per bar. Current vendor bars take one
level, as repeated deliveries don't change a maximum. Every aggregate used
(min_by, max_by, min, max, sum, count) is partial-aggregated map-side, so a
replayed message or a hot symbol is collapsed before it is shuffled and no
single group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import (is_number, number_rank_key, time_id_key, utc_date,
                                        utc_hour_start)

BAR_COLUMNS = ["open", "high", "low", "close", "volume", "trade_count"]


def period_start(ts: str | Column, period: str) -> Column:
    """The start of the UTC period holding ``ts``: 'hour' gives a timestamp, 'day' a date."""
    if period == "hour":
        return utc_hour_start(ts)
    if period == "day":
        return utc_date(ts)
    raise ValueError(f"unknown bar period {period!r}; use 'hour' or 'day'")


def counted_trades(ticks: DataFrame) -> DataFrame:
    """Trades that count towards bars: price is a number (0.0 included)."""
    return ticks.where(F.col("price").isNotNull() & ~F.isnan("price"))


def ohlcv_bars(ticks: DataFrame, period: str = "hour", bar_col: str = "bar_ts",
               symbol: str = "symbol", ts: str = "ts", id_col: str = "tick_id",
               price: str = "price", qty: str = "qty") -> DataFrame:
    """Open, high, low, close, volume and trade count per symbol and UTC period.

    A trade counts once per ``id_col`` (replays are identical rows), trades
    without a numeric price are ignored, and open/close are the prices of the
    first/last trade by ``(ts, id)``. Volume adds only numeric quantities and is
    0.0 when none is a number.
    """
    trades = (
        counted_trades(ticks.select(symbol, ts, id_col, price, qty))
        .withColumn(bar_col, period_start(ts, period))
    )
    # Level 1: one row per trade. Copies share symbol, ts and period, so the
    # group key (symbol, period, id) equals dedup by id; partial aggregation
    # collapses replays before the shuffle.
    unique_trades = trades.groupBy(symbol, bar_col, id_col).agg(
        F.min(ts).alias(ts), F.min(price).alias(price),
        F.min(F.when(is_number(qty), F.col(qty))).alias(qty),
    )
    # Level 2: one row per bar; map-side partial aggregation again. The
    # (ts, id) order is packed into one fixed-width key for hash aggregation.
    order = time_id_key(ts, id_col)
    return unique_trades.groupBy(symbol, bar_col).agg(
        F.min_by(price, order).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        F.max_by(price, order).alias("close"),
        F.coalesce(F.sum(qty), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def hourly_bars(ticks: DataFrame) -> DataFrame:
    return ohlcv_bars(ticks, period="hour", bar_col="bar_ts")


def daily_bars_from_ticks(ticks: DataFrame) -> DataFrame:
    return ohlcv_bars(ticks, period="day", bar_col="bar_date")


def combine_bars(bars: DataFrame, keys: list[str], ts_col: str) -> DataFrame:
    """Roll finer bars up to coarser ones (e.g. hourly to daily): the bar law."""
    return bars.groupBy(*keys).agg(
        F.min_by("open", ts_col).alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", ts_col).alias("close"),
        F.sum("volume").alias("volume"), F.sum("trade_count").alias("trade_count"),
    )


VENDOR_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]
# Tie-break among different rows delivered at the same latest time: the row
# greatest by these values, NULL and NaN lowest.
TIE_BREAK_ORDER = ["close", "open", "high", "low", "adj_close", "volume"]


def _tie_break_key() -> Column:
    return F.struct(*[
        number_rank_key(c, integral=(c == "volume")).alias(c) for c in TIE_BREAK_ORDER
    ])


def current_bars(bars: DataFrame, keys: tuple[str, ...] = ("symbol", "bar_date"),
                 delivered: str = "delivered_at", with_revisions: bool = True) -> DataFrame:
    """The current version of every vendor bar: its latest delivery wins.

    Exact repeats count once; rows tying at the latest delivery resolve to the
    greatest by (close, open, high, low, adj_close, volume). ``revisions`` is the
    number of distinct delivery times seen for the bar. Rows are shuffled a second
    time only where ``revisions`` is read, as Spark drops the count otherwise.
    """
    keys = list(keys)
    # A delivery without a time has no rank, so it never wins. The values stand in the
    # order of the tie-break, so that the two compress well side by side.
    rank = F.when(F.col(delivered).isNotNull(), F.struct(F.col(delivered), _tie_break_key()))
    aggs = [F.max_by(F.struct(*TIE_BREAK_ORDER), rank).alias("v"), F.max(delivered).alias(delivered)]
    if with_revisions:
        without_time = F.max(F.col(delivered).isNull().cast("int"))  # counts as one more time
        aggs.append((F.count_distinct(delivered) + without_time).alias("revisions"))
    current = bars.groupBy(*keys).agg(*aggs)
    out = [*keys, *[F.col(f"v.{c}").alias(c) for c in VENDOR_VALUES], delivered]
    if with_revisions:
        out.append("revisions")
    return current.select(*out)
