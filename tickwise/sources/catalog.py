"""Named tables and versioned datasets on plain Parquet.

``overwrite_table`` replaces a catalog table's content; ``name_location`` points
a table at files that are already written. ``VersionedDataset``
keeps every write as a new ``snapshot_version`` partition (0, 1, 2, ...),
never rewriting an earlier one, so readers can ask for the newest version
and jobs can record which version they read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "snapshot_version"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def overwrite_table(df: DataFrame, name: str, path: str | None = None, fmt: str = "parquet") -> None:
    """Replace the content of catalog table ``name`` (created when missing)."""
    writer = df.write.format(fmt).mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def name_location(spark: SparkSession, name: str, location: str) -> None:
    """Let catalog table ``name`` hold the Parquet files at ``location``.

    The files that the table held before stay where they are, so nothing is copied or removed. A table of
    that name with other columns is an error.
    """
    stored = spark.read.parquet(location).schema
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet")
        return
    if [(f.name, f.dataType) for f in spark.table(name).schema] != [(f.name, f.dataType) for f in stored]:
        raise ValueError(f"table {name!r} has other columns than the files at {location}")
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{quoted}'", {"name": name})


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A stored table by name, as a distributed DataFrame; an unknown name fails."""
    return spark.table(name)


class VersionedDataset:
    """Append-only versions of one dataset under ``root/snapshot_version=N``.

    Each write goes to a fresh attempt folder inside its version folder; the
    version counts once an attempt holds Spark's success marker. Nothing is
    ever overwritten or removed: an attempt interrupted by a stop is simply
    never committed, and the next write of that version uses a new attempt.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> dict[int, str]:
        """Committed versions and the attempt folder holding each."""
        if not path_exists(self.spark, self.root):
            return {}
        fs, jpath = _fs(self.spark, self.root)
        jvm_path = self.spark._jvm.org.apache.hadoop.fs.Path
        out = {}
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(f"{VERSION}=")):
                continue
            attempts = sorted(a.getPath().getName() for a in fs.listStatus(status.getPath()) if a.isDirectory())
            for attempt in attempts:
                folder = jvm_path(status.getPath(), attempt)
                if fs.exists(jvm_path(folder, "_SUCCESS")):
                    out[int(name.split("=", 1)[1])] = folder.toString()
                    break
        return out

    def versions(self) -> list[int]:
        return sorted(self._committed())

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def location(self, version: int) -> str:
        """The folder that holds the files of one version."""
        return self._committed()[version]

    def append(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number; earlier versions are never touched."""
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        df.write.mode("errorifexists").parquet(f"{self.root}/{VERSION}={version}/attempt={uuid.uuid4().hex}")
        return version

    def read(self, version: int | None = None) -> DataFrame | None:
        """Rows of one version (default the newest) with ``snapshot_version``; None when empty."""
        committed = self._committed()
        v = (max(committed) if committed else None) if version is None else version
        if v is None or v not in committed:
            return None
        rows = self.spark.read.parquet(committed[v])
        return rows.select(F.lit(v).cast("bigint").alias(VERSION), *rows.columns)

    def history(self) -> DataFrame | None:
        """Rows of all versions, each with its ``snapshot_version``; None when there are none."""
        committed = self._committed()
        if not committed:
            return None
        rows = self.spark.read.option("basePath", self.root).parquet(*committed.values()).drop("attempt")
        return rows.withColumn(VERSION, F.col(VERSION).cast("bigint"))
