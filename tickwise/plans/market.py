"""Market-data jobs: bars from the trade feed and lagged direction examples.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame. The SQL constants state the same results for DuckDB over
the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.bars import daily_bars_from_ticks as _daily_bars, hourly_bars
from tickwise.operators.series import labelled_bars, lag_feature_table
from tickwise.sources.tables import read_table

LAG_WIDTH = 14


def hourly_bars_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OHLCV bars per symbol and UTC hour from the raw trade feed."""
    return hourly_bars(read_table(spark, tables_dir, "price_ticks"))


def daily_bars_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OHLCV bars per symbol and UTC calendar day from the raw trade feed."""
    return _daily_bars(read_table(spark, tables_dir, "price_ticks"))


def direction_examples(bars: DataFrame, width: int = LAG_WIDTH, **window_options) -> DataFrame:
    """The previous ``width`` bar deltas of every bar and whether the bar rose."""
    return lag_feature_table(labelled_bars(bars), ["symbol"], "bar_ts", "delta", "to_predict",
                             width=width, **window_options)


def direction_examples_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each symbol and hourly bar: the 14 previous bar deltas and this bar's direction."""
    return direction_examples(hourly_bars_from_ticks(spark, tables_dir))


_BARS_SQL = """
WITH trades AS (
  SELECT DISTINCT tick_id, symbol, ts, price, qty FROM price_ticks
  WHERE price IS NOT NULL AND NOT isnan(price)
)
SELECT symbol, {period} AS {bar_col},
       arg_min(price, (ts, tick_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, tick_id)) AS close,
       coalesce(sum(CASE WHEN qty IS NOT NULL AND NOT isnan(qty) THEN qty END), 0.0) AS volume,
       count(*) AS trade_count
FROM trades GROUP BY ALL
"""

HOURLY_BARS_SQL = _BARS_SQL.format(period="date_trunc('hour', ts)", bar_col="bar_ts")
DAILY_BARS_SQL = _BARS_SQL.format(period="CAST(ts AS DATE)", bar_col="bar_date")

DIRECTION_EXAMPLES_SQL = f"""
WITH bars AS ({HOURLY_BARS_SQL}),
lagged AS (
  SELECT symbol, bar_ts,
         row_number() OVER w AS rn,
         {', '.join(f"lag(close - open, {LAG_WIDTH - i}) OVER w AS day_{i}" for i in range(LAG_WIDTH))},
         CASE WHEN close - open > 0 AND NOT isnan(close - open) THEN 1 ELSE 0 END AS to_predict
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts)
)
SELECT symbol, bar_ts, {', '.join(f'day_{i}' for i in range(LAG_WIDTH))}, CAST(to_predict AS BIGINT) AS to_predict
FROM lagged WHERE rn > {LAG_WIDTH}
"""
