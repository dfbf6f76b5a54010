"""File sources and sinks: CSV with a header, row-keyed CSV, multi-location reads, prediction output.

Declared schemas are preferred; type inference is an option of the CSV
reader. Zone-less timestamps are read as ``timestamp_ntz`` with an explicit
pattern, so no session time zone shifts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.linalg import VectorUDT

TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
FORMATS = ("csv", "parquet")


# What a quoted empty field is read as at first; an empty field without quotes is NULL.
_EMPTY = "\x01"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",",
             timestamp_pattern: str = TIMESTAMP_PATTERN) -> DataFrame:
    """Read CSV with a header by declared schema, or with inferred types.

    Fields may hold line breaks, quotes and outer blanks; empty text and NULL stay apart.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("multiLine", True).option("escape", '"')
              .option("timestampFormat", timestamp_pattern).option("timestampNTZFormat", timestamp_pattern)
              .option("nanValue", "NaN").option("nullValue", "").option("emptyValue", _EMPTY))
    rows = (reader.option("inferSchema", True) if schema is None else reader.schema(schema)).csv(path)
    text = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    return rows.withColumns({c: F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")) for c in text})


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",",
             infer: bool = False, timestamp_pattern: str = TIMESTAMP_PATTERN) -> DataFrame:
    """Read CSV with a header row: by declared schema, or by type inference when ``infer``."""
    return read_csv(spark, path, None if infer else schema, sep, timestamp_pattern)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",",
              timestamp_pattern: str = TIMESTAMP_PATTERN) -> None:
    """Write CSV with a header that ``read_csv`` reads back equal; NULL is an empty field, NaN is 'NaN'."""
    (df.write.mode(mode).option("header", True).option("sep", sep).option("escape", '"')
     .option("timestampFormat", timestamp_pattern).option("timestampNTZFormat", timestamp_pattern)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def csv_scan_indexed(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     sep: str = ",") -> DataFrame:
    """Read CSV whose first column is a row key (its header field may be empty) as ``row_id``.

    With ``schema`` (of the other columns) the file is read with row_id
    bigint followed by those columns; otherwise types are inferred.
    """
    if schema is not None:
        full = T.StructType([T.StructField("row_id", T.LongType(), True), *schema.fields])
        return read_csv(spark, path, full, sep)
    raw = read_csv(spark, path, sep=sep)
    first = raw.columns[0]
    return raw.withColumnRenamed(first, "row_id").withColumn("row_id", F.col("row_id").cast("bigint"))


def multi_location_scan(spark: SparkSession, paths: list[str], fmt: str,
                        schema: T.StructType | None = None) -> DataFrame:
    """All rows of every listed location, columns matched by name in the first location's order.

    Nothing is deduplicated: a location listed twice contributes twice. An
    unknown format fails before anything is read; a missing location fails.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    if not paths:
        raise ValueError("no locations given")
    parts = []
    for p in paths:
        parts.append(read_csv(spark, p, schema) if fmt == "csv" else spark.read.parquet(p))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)  # fails where a location has other columns
    return out


def drop_vectors(df: DataFrame) -> DataFrame:
    keep = [f.name for f in df.schema.fields if not isinstance(f.dataType, (VectorUDT, T.ArrayType))]
    return df.select(*keep)


def write_predictions(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write scored rows without vector or array columns, replacing what is at ``path``."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    rows = drop_vectors(df)
    if fmt == "csv":
        write_csv(rows, path, "overwrite")
    else:
        rows.write.mode("overwrite").parquet(path)


def read_predictions(spark: SparkSession, path: str, fmt: str, schema: T.StructType | str) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
