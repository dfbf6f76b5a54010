"""WARC archives: exact round trips over any byte ranges, damaged and foreign members included."""

from __future__ import annotations

import gzip
import random

import pyarrow as pa
import pytest

from tickwise.llm import warc

PAGES = [(1, "http://a/", "<p>one</p>"), (2, None, None), (3, "http://a/\r\nX: y", ""), (4, "u", "<p>one</p>"),
         (5, "é", "long " * 300_000), (None, "n", "<p>one</p>"), (6, "z", "\x1f\x8b\x08 WARC/1.1\r\n\r\né"), (6, "z", "other"), (6, "z", "other")]


@pytest.mark.parametrize("range_bytes", [37, 1 << 20])
def test_round_trip(spark, scratch_dir, monkeypatch, range_bytes):
    monkeypatch.setattr(warc, "RANGE_BYTES", range_bytes)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", pages_clash())
    files = warc.write_archives(pages, f"{scratch_dir}/archives")
    got = warc.read_archives(spark, files).collect()
    assert len(got) == len(PAGES)
    latest = {}
    for page, _, html in PAGES:
        latest[html or ""] = max(latest.get(html or "", -1), -1 if page is None else page)
    name = lambda n: f"urn:page:{'' if n is None else n}"
    want = []
    for page, _, html in PAGES:
        payload, first = (html or "").encode(), page == latest[html or ""]
        want.append((name(page), "response" if first else "revisit", None if first else name(latest[html or ""]),
                     warc.payload_digest(payload), len(payload), payload if first else b""))
    have = [(r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, bytes(r.payload)) for r in got]
    assert sorted(have, key=str) == sorted(want, key=str)


def pages_clash():
    from pyspark.sql import functions as F
    return F.lit("a column with the name of one in use")


def test_ranges_meet_every_record_once():
    """Deliberately damaged and foreign members, made up for the test."""
    draw = random.Random(8)
    parts = []
    for i in range(60):
        parts.append(warc.record_bytes(i, "u", draw.randbytes(draw.randint(0, 400)), None, False, "2025-01-01T00:00:00Z"))
        parts.append(draw.choice([b"", b"", b"\x1f\x8b\x08junk", gzip.compress(b"not an archive record")]))
    data = b"".join(parts)
    for step in (1, 64, 1000, len(data)):
        file = pa.BufferReader(data)
        seen = [r["record_id"] for a in range(0, len(data), step) for r in warc.records_in_range(file, a, min(a + step, len(data)))]
        assert seen == [f"urn:page:{i}" for i in range(60)]
    assert gzip.decompress(parts[0]).startswith(b"WARC/1.1\r\n")


def test_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(pages, f"{scratch_dir}/none")).collect() == []


@pytest.mark.parametrize("range_bytes", [4000, 50_000, 1 << 20])
def test_archives_inside_archives_are_payloads(spark, scratch_dir, monkeypatch, range_bytes):
    """Made-up pages, one of which is itself an archive; it doesn't compress, so its members stand verbatim in the outer one."""
    monkeypatch.setattr(warc, "RANGE_BYTES", range_bytes)
    draw = random.Random(3)
    members = [warc.record_bytes(100 + i, "in", draw.randbytes(9000), None, False, "2025-01-01T00:00:00Z") for i in range(40)]
    inner = b"".join(members)
    outer = [warc.record_bytes(i, "out", payload, None, False, "2025-01-01T00:00:00Z") for i, payload in enumerate((b"a", inner, b"c" * 50, inner))]
    assert sum(member in outer[1] for member in members) > 5
    with open(f"{scratch_dir}/x.warc.gz", "wb") as file:
        file.write(b"".join(outer))
    files = spark.createDataFrame([(f"{scratch_dir}/x.warc.gz", sum(map(len, outer)))], "path string, size long")
    got = {r.record_id: bytes(r.payload) for r in warc.read_archives(spark, files).collect()}
    assert got == {"urn:page:0": b"a", "urn:page:1": inner, "urn:page:2": b"c" * 50, "urn:page:3": inner}
