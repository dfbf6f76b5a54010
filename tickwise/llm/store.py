"""Intermediate tables in the shared folder: each is written once and read back, which cuts its lineage.

Reading files drops the partitioning of the plan that wrote them, so later joins shuffle both sides and
adaptive execution can split hot keys. The files stay until the shared folder is cleared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import job_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, rows: int, *by: str, seed: int = 0) -> DataFrame:
    """Up to ``rows`` rows, those with the smallest hashes of the columns ``by``, which should tell rows apart.

    Rows are first filtered by hash to little more than are wanted, so tasks sort and send no more than that.
    """
    total, whole = df.count(), 1 << 40
    place = F.pmod(F.xxhash64(F.lit(seed), *by), F.lit(whole))
    some = df.where(place < int(whole * 1.2 * rows / total)) if total > 1.2 * rows else df
    return some.orderBy(place, *by).limit(rows)
