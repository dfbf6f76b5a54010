"""Trip-table jobs: scan, filters, time features, summaries, encodings and the hash split.

The SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import summaries, trips
from tickwise.operators.encoders import OneHotIndicators, PopulationScaler
from tickwise.operators.fare_features import fare_encoding_pipeline
from tickwise.operators.splits import ratio_split as _ratio_split
from tickwise.session import job_dir
from tickwise.sources.tables import read_table


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_trips")


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table as stored: every row and column, zone-less times kept as wall clock."""
    return _trips(spark, tables_dir)


def range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with 0 < fare < 1000 and 0 < distance < 400."""
    return trips.range_filter(_trips(spark, tables_dir))


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips without any NULL value or NaN."""
    return trips.complete_rows(_trips(spark, tables_dir))


def post_split_filter(spark: SparkSession, tables_dir: str, combine: str = "or") -> DataFrame:
    """Trips passing the range test or complete ('or'), or both ('and')."""
    return trips.post_split_filter(_trips(spark, tables_dir), combine)


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with pickup weekday, hour and duration instead of the two timestamps."""
    return trips.with_trip_features(_trips(spark, tables_dir))


def timestamps_to_string(spark: SparkSession, tables_dir: str,
                         pattern: str = trips.TIMESTAMP_TEXT) -> DataFrame:
    """Trips with every timestamp column as text in ``pattern``."""
    return trips.timestamps_to_string(_trips(spark, tables_dir), pattern)


def describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each numeric trip column."""
    return summaries.describe(_trips(spark, tables_dir))


def describe_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As describe, with quartiles from a quantile sketch for large inputs."""
    return summaries.describe(_trips(spark, tables_dir), approx=True)


def profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, missing and exact distinct counts of each trip column."""
    return summaries.profile(_trips(spark, tables_dir))


def profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As profile, with HyperLogLog distinct counts for large inputs."""
    return summaries.profile(_trips(spark, tables_dir), approx=True)


def ratio_split(spark: SparkSession, tables_dir: str, ratios=(0.75, 0.125, 0.125), seed: int = 4284) -> DataFrame:
    """Train, validation or test for every trip row, by seeded hash of trip_id."""
    return _ratio_split(_trips(spark, tables_dir), "trip_id", tuple(ratios), seed=seed).select("trip_id", "split")


def one_hot(spark: SparkSession, tables_dir: str, column: str = "pickup_hour") -> DataFrame:
    """Pickup-hour indicators fitted on all trips and applied to all trips."""
    rows = trips.with_trip_features(_trips(spark, tables_dir))
    model = OneHotIndicators(inputCol=column, outputCol="encoded").fit(rows)
    return model.transform(rows).select("trip_id", column, "encoded")


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and duration scaled by mean and population standard deviation."""
    rows = trips.with_trip_features(_trips(spark, tables_dir))
    cols = ["trip_distance", "trip_duration"]
    model = PopulationScaler(inputCols=cols, outputCols=[f"{c}_scaled" for c in cols]).fit(rows)
    return model.transform(rows).select("trip_id", *[f"{c}_scaled" for c in cols])


def fare_feature_encoding(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the fare encoding on the filtered trips, save it, and encode the same rows."""
    rows = trips.post_split_filter(_trips(spark, tables_dir), "or")
    encoding = fare_encoding_pipeline().fit(rows)
    encoding.write().overwrite().save(model_dir or f"{job_dir(spark, 'fare_encoding')}/encoding")
    return encoding.transform(rows).select("trip_id", "features", "fare_amount")


_TRIP_COLUMNS = ("trip_id, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, "
                 "trip_distance, ratecode_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, "
                 "fare_amount, tip_amount, total_amount")
_RANGE = ("(fare_amount > 0 AND fare_amount < 1000 AND NOT isnan(fare_amount) AND trip_distance > 0 "
          "AND trip_distance < 400 AND NOT isnan(trip_distance))")
_COMPLETE = ("(" + " AND ".join(f"{c} IS NOT NULL" for c in _TRIP_COLUMNS.split(", ")) + " AND " +
             " AND ".join(f"NOT isnan({c})" for c in ["passenger_count", "trip_distance", "fare_amount",
                                                      "tip_amount", "total_amount"]) + ")")

PARQUET_SCAN_SQL = "SELECT * FROM taxi_trips"
RANGE_FILTER_SQL = f"SELECT * FROM taxi_trips WHERE coalesce({_RANGE}, false)"
COMPLETE_ROWS_SQL = f"SELECT * FROM taxi_trips WHERE coalesce({_COMPLETE}, false)"
POST_SPLIT_FILTER_SQL = f"SELECT * FROM taxi_trips WHERE coalesce({_RANGE}, false) OR coalesce({_COMPLETE}, false)"
TRIP_FEATURES_SQL = """
SELECT * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime),
  CAST(isodow(tpep_pickup_datetime) - 1 AS BIGINT) AS pickup_dow,
  CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
  date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS trip_duration
FROM taxi_trips
"""
TIMESTAMPS_TO_STRING_SQL = """
SELECT * REPLACE (strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
                  strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime)
FROM taxi_trips
"""

_NUMERIC = ["trip_id", "vendor_id", "passenger_count", "trip_distance", "ratecode_id", "pu_location_id",
            "do_location_id", "payment_type", "fare_amount", "tip_amount", "total_amount"]


def _describe_part(c: str) -> str:
    v = f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) THEN CAST({c} AS DOUBLE) END"
    return (f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
            f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM taxi_trips")


DESCRIBE_SQL = "\nUNION ALL\n".join(_describe_part(c) for c in _NUMERIC)

_TYPES = [("trip_id", "bigint"), ("vendor_id", "bigint"), ("tpep_pickup_datetime", "timestamp_ntz"),
          ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "double"), ("trip_distance", "double"),
          ("ratecode_id", "bigint"), ("store_and_fwd_flag", "string"), ("pu_location_id", "bigint"),
          ("do_location_id", "bigint"), ("payment_type", "bigint"), ("fare_amount", "double"),
          ("tip_amount", "double"), ("total_amount", "double")]


def _profile_part(c: str, t: str) -> str:
    missing = f"({c} IS NULL OR isnan({c}))" if t == "double" else f"({c} IS NULL)"
    return (f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) AS rows, count_if({missing}) AS missing, "
            f"count(DISTINCT CASE WHEN NOT {missing} THEN {c} END) AS distinct FROM taxi_trips")


PROFILE_SQL = "\nUNION ALL\n".join(_profile_part(c, t) for c, t in _TYPES)

ONE_HOT_SQL = """
WITH hours AS (SELECT DISTINCT CAST(hour(tpep_pickup_datetime) AS BIGINT) AS h FROM taxi_trips),
cats AS (SELECT list(h ORDER BY h) AS hs FROM hours)
SELECT trip_id, CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
  list_transform(hs, lambda x: CASE WHEN x = hour(tpep_pickup_datetime) THEN 1.0 ELSE 0.0 END) AS encoded
FROM taxi_trips, cats
"""

STANDARD_SCALE_SQL = """
WITH f AS (SELECT trip_id, trip_distance AS d,
             date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS u FROM taxi_trips),
s AS (SELECT avg(CASE WHEN NOT isnan(d) THEN d END) AS md, stddev_pop(CASE WHEN NOT isnan(d) THEN d END) AS sd,
             avg(CASE WHEN NOT isnan(u) THEN u END) AS mu, stddev_pop(CASE WHEN NOT isnan(u) THEN u END) AS su FROM f)
SELECT trip_id, (d - md) / CASE WHEN sd = 0 THEN 1 ELSE sd END AS trip_distance_scaled,
       (u - mu) / CASE WHEN su = 0 THEN 1 ELSE su END AS trip_duration_scaled
FROM f, s
"""

FARE_FEATURE_ENCODING_SQL = f"""
WITH f AS (
  SELECT trip_id, fare_amount, trip_distance AS d, CAST(hour(tpep_pickup_datetime) AS BIGINT) AS h,
         CAST(isodow(tpep_pickup_datetime) - 1 AS BIGINT) AS w,
         date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS u
  FROM taxi_trips WHERE coalesce({_RANGE}, false) OR coalesce({_COMPLETE}, false)),
s AS (
  SELECT list(DISTINCT h ORDER BY h) AS hs, list(DISTINCT w ORDER BY w) AS ws,
    avg(CASE WHEN NOT isnan(d) THEN d END) AS md, stddev_pop(CASE WHEN NOT isnan(d) THEN d END) AS sd,
    avg(CASE WHEN NOT isnan(u) THEN u END) AS mu, stddev_pop(CASE WHEN NOT isnan(u) THEN u END) AS su FROM f)
SELECT trip_id,
  list_concat(list_transform(hs, lambda x: CASE WHEN x = h THEN 1.0 ELSE 0.0 END),
              list_transform(ws, lambda x: CASE WHEN x = w THEN 1.0 ELSE 0.0 END),
              [(d - md) / CASE WHEN sd = 0 THEN 1 ELSE sd END, (u - mu) / CASE WHEN su = 0 THEN 1 ELSE su END])
  AS features, fare_amount
FROM f, s
"""
