"""Order-free comparison of result tables from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import numpy as np


def norm(value, places: int = 6):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, (float, np.floating)):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        rounded = round(float(value), places)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, np.integer)):
        return int(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(norm(v, places) for v in value)
    if hasattr(value, "asDict"):
        return norm(value.asDict(), places)
    if hasattr(value, "toArray"):
        return norm(list(value.toArray()), places)
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns=None):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    columns = columns or names
    idx = [names.index(c) for c in columns]
    out = []
    for row in rows:
        out.append(tuple(norm(_duck_value(row[i])) for i in idx))
    return out


def _duck_value(v):
    if isinstance(v, dict) and set(v.keys()) == {"key", "value"}:
        return dict(zip(v["key"], v["value"]))
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _coarse(row):
    return tuple(round(v, 3) if isinstance(v, float) else (_coarse(v) if isinstance(v, tuple) else v)
                 for v in row)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in _coarse(row))


def assert_same_rows(left, right, label=""):
    lc, rc = Counter(left), Counter(right)
    if lc != rc and len(left) == len(right):
        # Sums in a different order can land either side of a rounding edge:
        # pair rows up in a coarse order and compare values with a tolerance.
        ls, rs = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
        if all(_close(a, b) for a, b in zip(ls, rs)):
            return
    if lc != rc:
        only_l = list((lc - rc).elements())[:5]
        only_r = list((rc - lc).elements())[:5]
        raise AssertionError(
            f"{label}: {len(left)} vs {len(right)} rows; only left {only_l}; only right {only_r}")


def assert_matches_sql(df, con, sql, label=""):
    columns = df.columns
    assert_same_rows(spark_rows(df, columns), duck_rows(con, sql, columns), label)
