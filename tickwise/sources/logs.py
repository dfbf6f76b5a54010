"""Append-only Parquet logs: the registry event log and the run table.

A log is a folder of Parquet files that only ever grows. A logical log may
combine a read-only base table (e.g. the events delivered so far) with the
rows this library appends; readers see their union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class AppendOnlyLog:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.base = base

    def _written(self) -> DataFrame | None:
        fs_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = fs_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(fs_path):
            return None
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read(self) -> DataFrame:
        parts = [p for p in (self.base, self._written()) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0].select(*self.schema.fieldNames())
        for p in parts[1:]:
            out = out.unionByName(p.select(*self.schema.fieldNames()))
        return out

    def append(self, rows: DataFrame) -> None:
        rows.select(*self.schema.fieldNames()).write.mode("append").parquet(self.path)

    def append_rows(self, rows: list[tuple]) -> None:
        self.append(self.spark.createDataFrame(rows, self.schema))
