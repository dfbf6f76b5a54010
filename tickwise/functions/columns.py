"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Time helpers work on epoch microseconds, so their result does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN (never NULL itself)."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def is_missing(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def price_delta(close: str | Column = "close", open_: str | Column = "open") -> Column:
    """Close minus open of the same bar (NULL if either is NULL, NaN if either is NaN)."""
    return col_of(close) - col_of(open_)


def direction_label(delta: str | Column) -> Column:
    """1 when the delta is a number above 0; 0 for zero, negative, NULL or NaN.

    Spark orders NaN above every number, so ``NaN > 0`` is true; the NaN guard
    keeps a NaN delta from counting as a rise.
    """
    d = col_of(delta)
    return F.when(is_number(d) & (d > 0), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def utc_hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(col_of(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def weekday_monday0(ts: str | Column) -> Column:
    """Day of the week of the wall-clock value, Monday 0 to Sunday 6."""
    return F.weekday(col_of(ts)).cast("bigint")


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(col_of(ts)).cast("bigint")


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to what the clock shows; for zone-less times no zone plays a part."""
    ts = col_of(ts)
    seconds = F.unix_date(F.to_date(ts)).cast("bigint") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Signed minutes with fractions between two clock readings, from exact microseconds."""
    return (wall_clock_micros(end) - wall_clock_micros(start)).cast("double") / F.lit(float(MICROS_PER_MINUTE))


def seeded_hash(seed: int, *keys: str | Column) -> Column:
    """A 64-bit hash of a seed and key columns; the same on any partitioning."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *[col_of(k) for k in keys])


def unit_interval(hash64: Column) -> Column:
    """Map a 64-bit hash to [0, 1) using its low 53 bits."""
    mask = (1 << 53) - 1
    return hash64.bitwiseAND(F.lit(mask)).cast("double") / F.lit(float(1 << 53))


def safe_ratio(num: Column, den: Column, when_zero: float | None = 0.0) -> Column:
    """num / den, or ``when_zero`` when den is 0 or NULL."""
    fallback = F.lit(when_zero).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(num.cast("double") / den.cast("double"))


def number_rank_key(c: str | Column, integral: bool = False) -> Column:
    """The value as a sort key, NULL for NULL and NaN: as a field of a struct, NULL ranks below every number."""
    return col_of(c) if integral else F.nanvl(col_of(c), F.lit(None))


def time_id_key(ts: str | Column, id_col: str | Column) -> Column:
    """An exact, fixed-width sort key for ordering by (timestamp, bigint id).

    Packs epoch microseconds and the id into one decimal(38, 0):
    ``micros * 2^64 + (id + 2^63)``. Ordering by it equals ordering by the pair,
    and unlike a struct key it lets ``min_by``/``max_by`` run in hash
    aggregation (no sort of the input). Exact for timestamps in years
    1 to 9999.
    """
    micros = F.unix_micros(col_of(ts)).cast("decimal(38,0)")
    shifted_id = col_of(id_col).cast("decimal(38,0)") + F.lit(str(2 ** 63)).cast("decimal(38,0)")
    return (micros * F.lit(str(2 ** 64)).cast("decimal(38,0)") + shifted_id).cast("decimal(38,0)")
