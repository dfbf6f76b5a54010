"""Daily-bar jobs: range scans, current bars, CSV landing, upserts, series windows and example sets.

The vendor feed delivers corrections and repeats; "current bars" keeps the
latest delivery of every (symbol, bar_date). Series windows count bars, not
days, and run through the blocked window of ``tickwise.operators.series`` so
no symbol's history is gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import series
from tickwise.operators.bar_table import CurrentBarTable, delivery_batches, upsert_batches
from tickwise.operators.bars import current_bars
from tickwise.operators.example_table import ExampleTable
from tickwise.operators.splits import random_split
from tickwise.session import checkpoint, job_dir
from tickwise.sources.catalog import VersionedDataset, name_location, overwrite_table, table_scan
from tickwise.sources.files import read_csv, write_csv
from tickwise.sources.tables import read_table

DEFAULT_START, DEFAULT_END = dt.date(2025, 1, 1), dt.date(2025, 12, 31)
WIDTH = 14
SPLIT_SEED = 4284
TEST_SHARE = 0.25
BAR_COLUMNS = ["symbol", "bar_date", "open", "high", "low", "close", "adj_close", "volume"]
DAY_COLUMNS = [f"day_{i}" for i in range(WIDTH)]
CSV_SCHEMA = "symbol string, bar_date date, open double, high double, low double, close double, " \
             "adj_close double, volume bigint"


def _date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def range_condition(symbols: list[str] | None, start, end):
    cond = (F.col("bar_date") >= F.lit(_date(start))) & (F.col("bar_date") < F.lit(_date(end)))
    if symbols is None:
        return cond
    return cond & F.col("symbol").isin(list(symbols)) if symbols else F.lit(False)


def bars_range_scan(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None,
                    start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Raw vendor rows of the symbols (default all) with start <= bar_date < end, filtered at the scan."""
    return read_table(spark, tables_dir, "daily_bars").where(range_condition(symbols, start, end))


def current_daily_bars(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None,
                       start=None, end=None) -> DataFrame:
    """Current version of every bar; the range filter applies before deduplication (same bar key)."""
    raw = read_table(spark, tables_dir, "daily_bars")
    if start is not None or symbols is not None:
        raw = raw.where(range_condition(symbols, start or dt.date.min, end or dt.date.max))
    return current_bars(raw)


def write_bars_csv(bars: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Write bars as CSV with a header and the date key; read them back with the declared schema."""
    if mode not in ("overwrite", "errorifexists"):
        raise ValueError("mode must be 'overwrite' or 'errorifexists'")
    write_csv(bars.select(*BAR_COLUMNS), target, mode)
    return read_csv(bars.sparkSession, target, CSV_SCHEMA)


def ingest_daily_bars(spark: SparkSession, tables_dir: str, symbols: list[str] | None = None,
                      start=DEFAULT_START, end=DEFAULT_END, target: str | None = None,
                      mode: str = "overwrite") -> DataFrame:
    """Current bars of the symbols in [start, end), landed as CSV and read back."""
    bars = current_daily_bars(spark, tables_dir, symbols, start, end)
    return write_bars_csv(bars, target or f"{job_dir(spark, 'ingest_daily_bars')}/bars_csv", mode)


def csv_sink(spark: SparkSession, tables_dir: str, target: str | None = None, mode: str = "overwrite") -> DataFrame:
    """The current bars of the default range written to CSV (replace or fail if present), read back."""
    return ingest_daily_bars(spark, tables_dir, target=target, mode=mode)


def upsert_daily_bars(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                      period: str = "year") -> DataFrame:
    """Merge all deliveries, batch by batch in delivery order, into the current-bar table."""
    table = CurrentBarTable(spark, table_root or f"{job_dir(spark, 'upsert_daily_bars')}/bars")
    upsert_batches(table, read_table(spark, tables_dir, "daily_bars"), period)
    return table.read()


def _labelled_current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.labelled_bars(current_daily_bars(spark, tables_dir))


WINDOW_OPTIONS = dict(bucket_days=32)


def rolling_window(spark: SparkSession, tables_dir: str, k: int = WIDTH, signal: str = "delta") -> DataFrame:
    """Every full run of k consecutive bar deltas per symbol, keyed by its last bar."""
    return series.rolling_windows(_labelled_current_bars(spark, tables_dir), ["symbol"], "bar_date", signal, k,
                                  **WINDOW_OPTIONS)


def window_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14-bar windows spread into day_0 (oldest) to day_13."""
    return series.window_to_columns(rolling_window(spark, tables_dir), WIDTH)


def next_step_label(spark: SparkSession, tables_dir: str, k: int = WIDTH) -> DataFrame:
    """Each k-window of deltas with the direction of the bar that follows it."""
    return series.next_step_labels(_labelled_current_bars(spark, tables_dir), ["symbol"], "bar_date", "delta",
                                   "to_predict", k, **WINDOW_OPTIONS)


def direction_lag_features(spark: SparkSession, tables_dir: str, width: int = WIDTH) -> DataFrame:
    """The up/down labels of the previous 14 bars as features, with this bar's label."""
    labelled = _labelled_current_bars(spark, tables_dir).withColumn("label_value", F.col("to_predict").cast("double"))
    return series.lag_feature_table(labelled, ["symbol"], "bar_date", "label_value", "to_predict", width,
                                    prefix="lag_", **WINDOW_OPTIONS)


def delta_examples(spark: SparkSession, tables_dir: str, width: int = WIDTH) -> DataFrame:
    """14-lag delta examples of current daily bars, keyed by (symbol, bar_date)."""
    return series.lag_feature_table(_labelled_current_bars(spark, tables_dir), ["symbol"], "bar_date", "delta",
                                    "to_predict", width, **WINDOW_OPTIONS)


def update_direction_examples(spark: SparkSession, tables_dir: str, table_root: str | None = None, period: str = "year",
                              batches: int | None = None) -> DataFrame:
    """Follow all bar deliveries, batch by batch, and tell when each training example came to be and last changed.

    With a ``table_root`` that holds examples already, only later deliveries are merged, at most ``batches`` periods of them.
    """
    table = ExampleTable(spark, table_root or f"{job_dir(spark, 'direction_examples')}/examples", WIDTH)
    bars, done = read_table(spark, tables_dir, "daily_bars"), table.merged_until()
    if done is not None:
        bars = bars.where(F.col("delivered_at") > F.lit(done))
    for start, end in delivery_batches(bars, period)[:batches]:
        part = bars.where(F.col("delivered_at") >= F.lit(start))
        table.merge(part if end is None else part.where(F.col("delivered_at") < F.lit(end)))
    return table.read()


def split_examples(examples: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Seeded exact 75/25 split of examples by their (symbol, bar_date) key."""
    # Saved first, as the split reads its rows several times.
    keyed = checkpoint(examples.withColumn("_key", F.concat_ws("|", "symbol", F.col("bar_date").cast("string"))))
    return random_split(keyed, "_key", test_share, seed).drop("_key")


class ExampleStore:
    """Versioned train and test tables of lagged examples under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.train = VersionedDataset(spark, f"{root}/train")
        self.test = VersionedDataset(spark, f"{root}/test")

    def write(self, examples: DataFrame) -> tuple[int, int]:
        cols = [c for c in examples.columns if c != "split"]
        return (self.train.append(examples.where(F.col("split") == "train").select(*cols)),
                self.test.append(examples.where(F.col("split") == "test").select(*cols)))


LINEAGE_SCHEMA = "table_name string, version bigint, location string, written_at timestamp"


def store_examples(spark: SparkSession, tables_dir: str, store: ExampleStore) -> tuple[DataFrame, tuple[int, int]]:
    """Lagged delta examples with a seeded 75/25 split, stored as the next train and test versions."""
    examples = checkpoint(split_examples(delta_examples(spark, tables_dir)))
    return examples, store.write(examples)


def prepare_direction_datasets(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                               train_name: str = "direction_train", test_name: str = "direction_test") -> DataFrame:
    """Lagged delta examples with a seeded 75/25 split, stored as new versions that the named tables then hold.

    ``lineage`` beside the versions records which version each named table holds.
    """
    root = store_root or f"{job_dir(spark, 'direction_datasets')}/tables"
    store = ExampleStore(spark, root)
    examples, versions = store_examples(spark, tables_dir, store)
    named = list(zip((train_name, test_name), (store.train, store.test), versions))
    for name, dataset, version in named:
        name_location(spark, name, dataset.location(version))
    now = dt.datetime.now()
    (spark.createDataFrame([(name, version, dataset.root, now) for name, dataset, version in named], LINEAGE_SCHEMA)
     .write.mode("append").parquet(f"{root}/lineage"))
    return examples


def table_overwrite(spark: SparkSession, tables_dir: str, train_name: str = "direction_train",
                    test_name: str = "direction_test", location: str | None = None) -> DataFrame:
    """Replace the named train and test tables with the split examples and read both back by name."""
    examples = checkpoint(split_examples(delta_examples(spark, tables_dir)))
    root = location or job_dir(spark, "tables")
    cols = ["symbol", "bar_date", *DAY_COLUMNS, "to_predict"]
    overwrite_table(examples.where(F.col("split") == "train").select(*cols), train_name, f"{root}/{train_name}")
    overwrite_table(examples.where(F.col("split") == "test").select(*cols), test_name, f"{root}/{test_name}")
    return (table_scan(spark, train_name).select(F.lit("train").alias("table"), *cols)
            .unionByName(table_scan(spark, test_name).select(F.lit("test").alias("table"), *cols)))


_CURRENT_SQL = """
(SELECT symbol, bar_date, arg_max(struct_pack(open, high, low, close, adj_close, volume), k) AS v,
        max(delivered_at) AS delivered_at, count(DISTINCT delivered_at) AS revisions
 FROM (SELECT *, (delivered_at,
         CASE WHEN close IS NULL OR isnan(close) THEN 0 ELSE 1 END, CASE WHEN close IS NULL OR isnan(close) THEN 0 ELSE close END,
         CASE WHEN open IS NULL OR isnan(open) THEN 0 ELSE 1 END, CASE WHEN open IS NULL OR isnan(open) THEN 0 ELSE open END,
         CASE WHEN high IS NULL OR isnan(high) THEN 0 ELSE 1 END, CASE WHEN high IS NULL OR isnan(high) THEN 0 ELSE high END,
         CASE WHEN low IS NULL OR isnan(low) THEN 0 ELSE 1 END, CASE WHEN low IS NULL OR isnan(low) THEN 0 ELSE low END,
         CASE WHEN adj_close IS NULL OR isnan(adj_close) THEN 0 ELSE 1 END,
         CASE WHEN adj_close IS NULL OR isnan(adj_close) THEN 0 ELSE adj_close END,
         CASE WHEN volume IS NULL THEN 0 ELSE 1 END, coalesce(volume, 0)) AS k
       FROM daily_bars {where})
 GROUP BY symbol, bar_date)
"""

CURRENT_BARS_SQL = _CURRENT_SQL.format(where="")


def _flat(src: str) -> str:
    return (f"SELECT symbol, bar_date, v.open AS open, v.high AS high, v.low AS low, v.close AS close, "
            f"v.adj_close AS adj_close, v.volume AS volume, delivered_at, revisions FROM {src}")


UPSERT_DAILY_BARS_SQL = _flat(CURRENT_BARS_SQL)
INGEST_DAILY_BARS_SQL = ("SELECT symbol, bar_date, open, high, low, close, adj_close, volume FROM ("
                         + _flat(_CURRENT_SQL.format(
                             where="WHERE bar_date >= DATE '2025-01-01' AND bar_date < DATE '2025-12-31'")) + ")")
CSV_SINK_SQL = INGEST_DAILY_BARS_SQL
BARS_RANGE_SCAN_SQL = ("SELECT * FROM daily_bars WHERE bar_date >= DATE '2025-01-01' "
                       "AND bar_date < DATE '2025-12-31'")

_SERIES = f"""
WITH cur AS ({_flat(CURRENT_BARS_SQL)}),
s AS (SELECT symbol, bar_date, close - open AS delta,
        CASE WHEN close - open > 0 AND NOT isnan(close - open) THEN 1 ELSE 0 END AS to_predict,
        row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS rn FROM cur)
"""

ROLLING_WINDOW_SQL = _SERIES + f"""
SELECT symbol, bar_date AS end_date,
  [{', '.join(f'lag(delta, {WIDTH - 1 - i}) OVER w' if WIDTH - 1 - i else 'delta' for i in range(WIDTH))}] AS window
FROM s WINDOW w AS (PARTITION BY symbol ORDER BY bar_date) QUALIFY rn >= {WIDTH}
"""

WINDOW_TO_COLUMNS_SQL = _SERIES + f"""
SELECT symbol, bar_date AS end_date,
  {', '.join((f'lag(delta, {WIDTH - 1 - i}) OVER w' if WIDTH - 1 - i else 'delta') + f' AS day_{i}' for i in range(WIDTH))}
FROM s WINDOW w AS (PARTITION BY symbol ORDER BY bar_date) QUALIFY rn >= {WIDTH}
"""

NEXT_STEP_LABEL_SQL = _SERIES + f"""
SELECT symbol, lag(bar_date, 1) OVER w AS end_date, bar_date AS label_date,
  [{', '.join(f'lag(delta, {WIDTH - i}) OVER w' for i in range(WIDTH))}] AS window, CAST(to_predict AS BIGINT) AS to_predict
FROM s WINDOW w AS (PARTITION BY symbol ORDER BY bar_date) QUALIFY rn > {WIDTH}
"""

DIRECTION_LAG_FEATURES_SQL = _SERIES + f"""
SELECT symbol, bar_date,
  {', '.join(f'CAST(lag(to_predict, {WIDTH - i}) OVER w AS DOUBLE) AS lag_{i}' for i in range(WIDTH))},
  CAST(to_predict AS BIGINT) AS to_predict
FROM s WINDOW w AS (PARTITION BY symbol ORDER BY bar_date) QUALIFY rn > {WIDTH}
"""
