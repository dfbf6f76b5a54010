"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Each record is a gzip member of its own. The reader cuts archives into byte ranges; a task looks for gzip
magic in its range, takes a place for a record only if it decompresses to WARC headers, and reads every
record that starts in the range, also past its end. Damaged members are skipped. A payload may itself be an
archive whose members stand verbatim in the outer one: what begins before the last record of earlier ranges
ends is part of that record, and is dropped.

Of pages with equal payloads the one with the largest id becomes a response record, the others revisit
records that refer to it and keep its HTTP headers, so that their payload's length is still known. A null
page counts as an empty payload. Rows that repeat the largest id are responses too; a null id never is the
largest, unless there is no other.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.store import saved
from tickwise.session import job_dir, ship_package
from tickwise.sources.tables import read_table

RANGE_BYTES = 8 << 20
CHUNK_BYTES = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_NAME = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One compressed record; a revisit leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda n: f"<{_NAME}{'' if n is None else n}>"
    uri = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page)}",
               f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        headers += [f"WARC-Refers-To: {name(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", text: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write the pages as archives under ``folder``, one per task; returns their path and size.

    Payloads shorter than ``least_bytes`` are never revisits. A task that runs again writes a new file, and
    only files of finished tasks are returned.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    shared = saved(rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                   .agg(F.max("page").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "warc-shared")
    again = F.col("refers_to").isNotNull() & ~F.col("page").eqNullSafe(F.col("refers_to"))
    rows = rows.join(shared, "digest", "left").select("page", "url", "payload", "refers_to", again.alias("revisit"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = pafs.FileSystem.from_uri(folder)
        store.create_dir(at)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{at}/{name}", compression=None) as file:
            for batch in batches:
                for row in range(batch.num_rows):
                    record = record_bytes(*(column[row].as_py() for column in batch.columns), date)
                    file.write(record)
                    size += len(record)
        if size:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return saved(rows.mapInArrow(write, "path string, size long"), "warc-files")


def _parse(record: bytes) -> dict | None:
    """The fields of an uncompressed record, or nothing if it isn't one."""
    head, found, block = record.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not first.startswith("WARC/1."):
        return None
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    block = block[:int(headers.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if headers.get("content-type", "").startswith("application/http") \
        else (b"", b"", block)
    kind, digest, length = headers.get("warc-type"), payload_digest(payload), len(payload)
    if kind == "revisit":
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
        sizes = [line for line in http.decode("latin-1").split("\r\n") if line.lower().startswith("content-length:")]
        length = int(sizes[0].partition(":")[2]) if sizes else None
    return {"record_id": headers.get("warc-record-id", "").strip("<>"), "record_type": kind,
            "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": length, "payload": payload}


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """Every record whose gzip member starts at or after ``start`` and before ``end``, and where it begins and ends."""
    file.seek(start)
    data, base, at = file.read(end - start + len(_MAGIC) - 1), start, 0
    while (at := data.find(_MAGIC, at)) >= 0 and base + at < end:
        unpack, parts, used = zlib.decompressobj(31), [], at
        try:
            while not unpack.eof:
                if used == len(data):
                    file.seek(base + len(data))
                    if not (more := file.read(CHUNK_BYTES)):
                        break
                    data += more
                parts.append(unpack.decompress(data[used:used + CHUNK_BYTES]))
                used = min(used + CHUNK_BYTES, len(data))
                if len(parts) == 1 and not parts[0].startswith(b"WARC/1."[:len(parts[0])]):
                    break
        except zlib.error:
            unpack = zlib.decompressobj(31)
        record = _parse(b"".join(parts)) if unpack.eof else None
        if record:
            following = used - len(unpack.unused_data)
            yield record | {"_begin": base + at, "_end": base + following}
            at = following
        else:
            at += 1


def read_archives(spark: SparkSession, files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of archives given by path and size: record_id, record_type, target_uri, refers_to,
    payload_digest and payload_bytes (both of the full payload), and payload if asked for."""
    ship_package(spark)
    ranges = files.where("size > 0").select(
        "path", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(RANGE_BYTES))).alias("start"),
        "size").withColumn("end", F.least(F.col("start") + RANGE_BYTES, "size")).drop("size")
    fields = {"record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "refers_to": pa.string(),
              "payload_digest": pa.string(), "payload_bytes": pa.int64(), **({"payload": pa.binary()} if payloads else {})}
    places = {"_path": pa.string(), "_start": pa.int64(), "_begin": pa.int64(), "_end": pa.int64()}
    schema = pa.schema([*fields.items(), *places.items()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, at = pafs.FileSystem.from_uri(part["path"])
                with store.open_input_file(at) as file:
                    rows, held = [], 0
                    for record in records_in_range(file, part["start"], part["end"]):
                        held += len(record["payload"]) + 500
                        rows.append({**record, "_path": part["path"], "_start": part["start"]})
                        if held > CHUNK_BYTES * 4:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    types = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    spread = ranges.repartition(spark.sparkContext.defaultParallelism * 4, "path", "start")
    found = saved(spread.mapInArrow(read, ", ".join(f"{f.name} {types[f.type]}" for f in schema)), "warc-records")
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    inside = found.groupBy("_path", "_start").agg(F.min("_begin").alias("first"), F.max("_end").alias("last")).withColumn(
        "reach", F.max("last").over(before)).where("first < reach").select("_path", "_start", "reach")
    return found.join(inside, ["_path", "_start"], "left").where("reach is null or _begin >= reach").select(*fields)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as archives in the shared folder and read every record back."""
    files = write_archives(read_table(spark, tables_dir, "pages"), job_dir(spark, "warc"))
    page = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("long")
    return read_archives(spark, files, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
