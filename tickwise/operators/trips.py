"""Trip-table filters and time features for the fare model.

All are row-wise projections or filters: no shuffle, fully code-generated,
and the filters push NULL checks into the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import duration_minutes, hour_of_day, is_number, weekday_monday0

FARE_RANGE = (0.0, 1000.0)      # plausible fare, both bounds exclusive
DISTANCE_RANGE = (0.0, 400.0)   # plausible distance in miles, both bounds exclusive
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def in_range(c: str, low: float, high: float) -> Column:
    """low < c < high; NULL or NaN is False (never NULL)."""
    x = F.col(c)
    return F.coalesce(is_number(c) & (x > F.lit(low)) & (x < F.lit(high)), F.lit(False))


def range_test(fare: str = "fare_amount", distance: str = "trip_distance") -> Column:
    return in_range(fare, *FARE_RANGE) & in_range(distance, *DISTANCE_RANGE)


def completeness_test(schema: T.StructType) -> Column:
    """No column NULL and no floating column NaN."""
    checks = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            checks.append(is_number(f.name))
        else:
            checks.append(F.col(f.name).isNotNull())
    out = F.lit(True)
    for c in checks:
        out = out & c
    return out


def range_filter(trips: DataFrame) -> DataFrame:
    return trips.where(range_test())


def complete_rows(trips: DataFrame) -> DataFrame:
    return trips.where(completeness_test(trips.schema))


def post_split_filter(trips: DataFrame, combine: str = "or") -> DataFrame:
    """Keep rows passing the range test or being complete ('or'), or both ('and')."""
    if combine == "or":
        return trips.where(range_test() | completeness_test(trips.schema))
    if combine == "and":
        return trips.where(range_test() & completeness_test(trips.schema))
    raise ValueError("combine must be 'or' or 'and'")


def with_trip_features(trips: DataFrame, drop_timestamps: bool = True) -> DataFrame:
    """Add pickup_dow (Monday 0), pickup_hour and trip_duration in minutes."""
    out = trips.withColumns({
        "pickup_dow": weekday_monday0(PICKUP),
        "pickup_hour": hour_of_day(PICKUP),
        "trip_duration": duration_minutes(PICKUP, DROPOFF),
    })
    return out.drop(PICKUP, DROPOFF) if drop_timestamps else out


TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


_CLOCK_PARTS = {"H": lambda ts: F.hour(ts), "m": lambda ts: F.minute(ts), "s": lambda ts: F.second(ts),
                "S": lambda ts: F.lpad((F.extract(F.lit("SECOND"), ts) * 1_000_000 % 1_000_000).cast("int"), 6, "0")}


def clock_text(ts: Column, pattern: str) -> Column:
    """The clock reading of a zone-less timestamp as text, also where the session's zone skips that hour.

    Dates go through ``date_format``; hours (H), minutes, seconds and fractions are written from their numbers.
    """
    parts = []
    for piece in re.findall(r"'[^']*'|H+|m+|s+|S+|[^HmsS']+", pattern):
        if piece[0] == "'":
            parts.append(F.lit(piece[1:-1] or "'"))
        elif piece[0] == "S":
            parts.append(F.substring(_CLOCK_PARTS["S"](ts), 1, len(piece)))
        elif piece[0] in _CLOCK_PARTS:
            number = _CLOCK_PARTS[piece[0]](ts).cast("string")
            parts.append(F.lpad(number, 2, "0") if len(piece) == 2 else number)
        elif re.search(r"[ahkKnNAVzOXxZ]", piece):
            raise ValueError(f"pattern {pattern!r} has letters that zone-less times can't be written with")
        elif re.search("[A-Za-z]", piece):
            parts.append(F.date_format(F.to_date(ts), piece))
        else:
            parts.append(F.lit(piece))
    return F.concat(*parts)


def timestamps_to_string(df: DataFrame, pattern: str = TIMESTAMP_TEXT) -> DataFrame:
    """Every timestamp column (with or without zone) as text in ``pattern``.

    Zoned timestamps are written in the session time zone; zone-less ones
    keep their own wall clock.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(clock_text(F.col(f.name), pattern).alias(f.name))
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(f.name), pattern).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
