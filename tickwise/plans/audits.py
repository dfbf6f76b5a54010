"""Audits of what models are fed and of what they foretold: missing bars, and forecasts against later outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.plans.daily import WIDTH
from tickwise.sources.tables import read_table


def bar_gaps(spark: SparkSession, tables_dir: str, holidays: list[dt.date] = (), width: int = WIDTH) -> DataFrame:
    """Trading days without a bar between two bars of a symbol, and the training examples that stretch over them.

    Symbols ending in ``-USD`` trade every day, others from Monday to Friday, none on ``holidays``. An example
    counts if both bars around the gap are among its ``width`` earlier bars and its own.
    """
    days = read_table(spark, tables_dir, "daily_bars").select("symbol", "bar_date").distinct()
    series = Window.partitionBy("symbol").orderBy("bar_date")  # at most one row a day
    pairs = days.select("symbol", "bar_date", F.lead("bar_date").over(series).alias("following"), F.row_number().over(series).alias("nth"),
                        F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("n"))
    between = F.when(F.datediff("following", "bar_date") > 1, F.sequence(F.date_add("bar_date", 1), F.date_sub("following", 1)))
    closed = F.array(*map(F.lit, holidays)).cast("array<date>")
    open_ = lambda day: (F.col("symbol").endswith("-USD") | (F.weekday(day) < 5)) & ~F.array_contains(closed, day)
    # Examples are those of the bars from the one after the gap, or the first with enough before it, to the last that reaches back.
    stretched = F.least(F.col("nth") + width, F.col("n")) - F.greatest(F.col("nth") + 1, F.lit(width + 1)) + 1
    return pairs.withColumn("missing", F.filter(between, open_)).where("size(missing) > 0").select(
        "symbol", F.element_at("missing", 1).alias("gap_start"), F.element_at("missing", -1).alias("gap_end"),
        F.size("missing").cast("bigint").alias("missing_days"), F.greatest(stretched, F.lit(0)).cast("bigint").alias("stretched_examples"))


BAR_GAPS_SQL = f"""
WITH days AS (SELECT DISTINCT symbol, bar_date FROM daily_bars),
numbered AS (SELECT symbol, bar_date, lead(bar_date) OVER w AS following, row_number() OVER w AS nth FROM days
             WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
missing AS (SELECT symbol, nth, CAST(day AS DATE) AS day
            FROM (SELECT symbol, nth, unnest(generate_series(bar_date + 1, following - 1, INTERVAL 1 DAY)) AS day FROM numbered)
            WHERE suffix(symbol, '-USD') OR isodow(day) < 6)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days,
  (SELECT count(*) FROM numbered e WHERE e.symbol = m.symbol AND e.nth > {WIDTH} AND e.nth - {WIDTH} <= m.nth AND e.nth > m.nth) AS stretched_examples
FROM missing m GROUP BY symbol, nth
"""


def forecast_accuracy_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model run and month of the forecast day, how many forecasts the later outcomes proved right.

    Forecasts whose outcome isn't known yet are open. ``accuracy_to_date`` covers the run's months up to this one;
    forecasts for samples without a known day have no month and no part in it.
    """
    forecasts = read_table(spark, tables_dir, "class_scores").distinct()
    outcomes = read_table(spark, tables_dir, "sample_labels").groupBy("sample_id").agg(F.max("to_predict").alias("outcome"))
    months = read_table(spark, tables_dir, "signal_samples").groupBy("sample_id").agg(
        F.trunc(F.max("asof_date"), "month").alias("month"))
    facts = outcomes.join(months, "sample_id", "full")  # so the forecasts, by far the most rows, are joined once
    found = forecasts.join(facts, forecasts["row_key"] == facts["sample_id"], "left").groupBy("run_id", "month").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("outcome").alias("settled"),
        F.count_if(F.col("prediction") == F.col("outcome")).alias("correct"))
    so_far = Window.partitionBy("run_id", F.col("month").isNull()).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    ratio = lambda right, all_: F.when(all_ > 0, right / all_)
    return found.select("run_id", "month", "forecasts", "settled", "correct", ratio(F.col("correct"), F.col("settled")).alias("accuracy"),
                        F.when(F.col("month").isNotNull(), ratio(F.sum("correct").over(so_far), F.sum("settled").over(so_far)))
                        .alias("accuracy_to_date"))


FORECAST_ACCURACY_BY_MONTH_SQL = """
WITH found AS (
  SELECT run_id, (SELECT max(date_trunc('month', asof_date)) FROM signal_samples s WHERE s.sample_id = row_key)::DATE AS month,
    prediction, (SELECT max(to_predict) FROM sample_labels l WHERE l.sample_id = row_key) AS outcome
  FROM (SELECT DISTINCT * FROM class_scores)),
months AS (SELECT run_id, month, count(*) AS forecasts, count(outcome) AS settled, count(*) FILTER (WHERE prediction = outcome) AS correct
           FROM found GROUP BY ALL)
SELECT run_id, month, forecasts, settled, correct, correct / nullif(settled, 0) AS accuracy,
  (SELECT sum(correct) / nullif(sum(settled), 0) FROM months e WHERE e.run_id = m.run_id AND e.month <= m.month) AS accuracy_to_date
FROM months m
"""
