"""Declared schemas of the tables the jobs read.

Reading with a declared schema keeps types stable across files and lets the
Parquet reader prune columns and push filters without a schema inference pass.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()
_TS, _NTZ, _DATE, _B = T.TimestampType(), T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRICE_TICKS = _schema(
    ("tick_id", _L), ("symbol", _S), ("ts", _TS), ("price", _D), ("qty", _D),
    ("venue", _S), ("side", _S), ("conditions", T.ArrayType(_S)), ("ingest_ts", _TS),
)

DAILY_BARS = _schema(
    ("symbol", _S), ("bar_date", _DATE), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("adj_close", _D), ("volume", _L), ("delivered_at", _TS),
)

TAXI_TRIPS = _schema(
    ("trip_id", _L), ("vendor_id", _L), ("tpep_pickup_datetime", _NTZ),
    ("tpep_dropoff_datetime", _NTZ), ("passenger_count", _D), ("trip_distance", _D),
    ("ratecode_id", _L), ("store_and_fwd_flag", _S), ("pu_location_id", _L),
    ("do_location_id", _L), ("payment_type", _L), ("fare_amount", _D),
    ("tip_amount", _D), ("total_amount", _D),
)

SIGNAL_FEATURES = ["ret_1d", "ret_5d", "ret_20d", "vol_20d", "volume_ratio", "rsi_14",
                   "gap_open", "spread_bps"]

SIGNAL_SAMPLES = _schema(
    ("sample_id", _L), ("symbol", _S), ("asof_date", _DATE),
    *[(name, _D) for name in SIGNAL_FEATURES], ("to_predict", _L),
)

EXPERIMENTS = _schema(
    ("experiment_id", _S), ("name", _S), ("artifact_location", _S), ("lifecycle_stage", _S),
    ("creation_time", _TS),
)

RUNS = _schema(
    ("run_id", _S), ("experiment_id", _S), ("run_name", _S), ("status", _S),
    ("start_time", _TS), ("end_time", _TS), ("artifact_uri", _S),
    ("params", T.MapType(_S, _S)), ("metrics", T.MapType(_S, _D)),
)

CLASS_SCORES = _schema(
    ("run_id", _S), ("row_key", _L), ("label", _L), ("prediction", _L), ("score", _D),
)

FARE_SCORES = _schema(("run_id", _S), ("trip_id", _L), ("target", _D), ("prediction", _D))

MODEL_EVENTS = _schema(
    ("event_id", _L), ("model_name", _S), ("event_type", _S), ("event_ts", _TS),
    ("run_id", _S), ("source", _S), ("version", _L), ("stage", _S),
)

VALIDATION_CRITERIA = _schema(
    ("recipe", _S), ("metric", _S), ("threshold", _D), ("greater_is_better", _B),
)

SCHEMAS: dict[str, T.StructType] = {
    "price_ticks": PRICE_TICKS,
    "daily_bars": DAILY_BARS,
    "taxi_trips": TAXI_TRIPS,
    "signal_samples": SIGNAL_SAMPLES,
    "experiments": EXPERIMENTS,
    "runs": RUNS,
    "class_scores": CLASS_SCORES,
    "fare_scores": FARE_SCORES,
    "model_events": MODEL_EVENTS,
    "validation_criteria": VALIDATION_CRITERIA,
}
