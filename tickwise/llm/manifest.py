"""A Merkle manifest: one digest for a whole dataset, and for every row a proof that it belongs to it.

A row's leaf is the SHA-256 of its columns, each written as byte length, ``:`` and value, or as ``-`` for null.
Leaves of a group ascend by an integer key. Eight neighbouring digests become one, level by level, up to the
group's subroot; subroots ascend by group (null first) and are reduced likewise to the root.

No sort tells a leaf its place. Keys are gathered into bitmaps of 32,768 keys each, whose counts are added up
into a directory; a leaf's place is what the directory holds before its bitmap plus the bits set before its own.
Leaves are then dealt by place into slots of 4,096, a part that one task reduces by four levels at a time.

Null keys come first. Rows that share a key stand side by side, by digest; each has a leaf of its own. Rows
with a null group form one group. Texts may be empty or of any length, and an empty table has an empty manifest.
Only leaves travel between tasks, never the rows' texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.store import saved
from tickwise.operators.ranking import number_within, running_sums
from tickwise.session import ship_package

FAN = 8
DEEP = 4  # levels that one task reduces at a time, for parts of 4,096 leaves
_BITS = 15  # log2 of the keys in a bitmap
_NO_KEY = -(1 << 48) - 1  # before the first bitmap of any 64-bit key
_DIRECTORY = 4096  # blocks of bitmaps that are added up on their own


def _leaf(columns: list[str]) -> Column:
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _leaves(rows: DataFrame, columns: list[str], key: str, group: str, received: Mapping[str, str]) -> DataFrame:
    """Per row: grp ("" for null, else "=" and the group), key, node and, where it differs, the received leaf."""
    leaf, other = _leaf(columns), _leaf([received.get(c, c) for c in columns])
    hashed = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("grp"),
                         F.col(key).cast("long").alias("key"), leaf.alias("node"), other.alias("got"))
    return hashed.withColumn("got", F.when(F.col("got") != F.col("node"), F.col("got")))


def _placed(leaves: DataFrame) -> DataFrame:
    """The leaves with ``at``, their place in the group from 0, and ``n``, the group's leaves."""
    leaves = leaves.withColumns({
        "high": F.coalesce(F.shiftright("key", _BITS), F.lit(_NO_KEY)),
        "low": F.coalesce(F.col("key").bitwiseAND((1 << _BITS) - 1), F.lit(0).cast("long"))})
    maps = saved(leaves.groupBy("grp", "high").agg(F.bitmap_construct_agg("low").alias("bits"), F.count("node").alias("held")),
                 "manifest-bitmaps")
    first, last = maps.where(F.col("high") != _NO_KEY).agg(F.min("high"), F.max("high")).first()
    width = max(1, -(-((last or 0) - (first or 0) + 1) // _DIRECTORY))
    block = F.floor((F.col("high") - (first or 0)) / width)
    before = running_sums(maps.select("grp", "high", "held"), ["grp"], block, [F.col("high")], ["held"], inclusive=False)
    totals = maps.groupBy("grp").agg(F.sum("held").alias("n"))

    # Keys that several rows share: how many more rows each has, and the rows' order among themselves.
    crowded = maps.where(F.col("held") > F.bitmap_count("bits")).select("grp", "high")
    place = ["grp", "high", "low"]
    shared = saved(leaves.join(crowded, ["grp", "high"], "left_semi").groupBy(*place).count().where("count > 1"), "manifest-shared")
    more = shared.groupBy("grp", "high").agg(F.collect_list(F.struct("low", (F.col("count") - 1).alias("more"))).alias("extra"))
    index = maps.select("grp", "high", "bits").join(before, ["grp", "high"]).join(totals, "grp").join(more, ["grp", "high"], "left")
    if shared.isEmpty():
        leaves = leaves.withColumn("tie", F.lit(0).cast("long"))
    else:
        twins = number_within(leaves.join(shared, place, "left_semi"), place, F.substring("node", 1, 4), [F.col("node"), F.col("got")], "tie")
        leaves = leaves.join(shared, place, "left_anti").withColumn("tie", F.lit(0).cast("long")).unionByName(
            twins.withColumn("tie", F.col("tie") - 1))

    full = F.expr("bitmap_count(substring(bits, 1, int(low div 8)))")
    rest = F.expr("bit_count(cast(conv(hex(substring(bits, int(low div 8) + 1, 1)), 16, 10) as int) & (shiftleft(1, int(low % 8)) - 1))")
    extra = F.expr("coalesce(aggregate(extra, 0L, (sum, e) -> sum + if(e.low < low, e.more, 0L)), 0L)")
    return leaves.join(index, ["grp", "high"]).select("grp", "key", "node", "got", "n", (F.col("held_cum") + full + rest + extra + F.col("tie")).alias("at"))


def _levels(nodes: list[bytes], total: int, deep: int) -> list[list[bytes]]:
    """The nodes of a part and what they become, up to ``deep`` levels higher or to the group's only node."""
    levels = [nodes]
    while total > 1 and len(levels) <= deep:
        nodes = [sha256(b"".join(nodes[i:i + FAN])).hexdigest().encode() for i in range(0, len(nodes), FAN)]
        levels.append(nodes)
        total = -(-total // FAN)
    return levels


def _siblings(levels: list[list[bytes]], slot: int) -> list[bytes]:
    """What stands left and right of a node's way up, level by level."""
    found = []
    for nodes in levels[:-1]:
        run = slot - slot % FAN
        found += [b"".join(nodes[run:slot]), b"".join(nodes[slot + 1:run + FAN])]
        slot //= FAN
    return found


def _parts(nodes: DataFrame, deep: int) -> DataFrame:
    return nodes.withColumn("part", F.floor(F.col("at") / FAN ** deep))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _slots(rows: list[tuple], node: int, at: int) -> list[bytes]:
    held, first = [b""] * len(rows), min(row[at] for row in rows)
    for row in rows:
        held[row[at] - first] = row[node].encode()
    return held


def _tops(nodes: DataFrame, deep: int) -> DataFrame:
    """One node per part, ``deep`` levels higher."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for (grp, part), rows in groupby(_rows(batches), itemgetter(0, 1)):
            rows = list(rows)
            top = _levels(_slots(rows, 4, 2), rows[0][3], deep)[-1][0]
            found.append((grp, part, -(-rows[0][3] // FAN ** deep), top.decode()))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["grp", "at", "n", "node"])

    dealt = _parts(nodes, deep).select("grp", "part", "at", "n", "node").repartition("grp", "part").sortWithinPartitions("grp", "part")
    return dealt.mapInArrow(reduce, "grp string, at long, n long, node string")


def _climbed(nodes: DataFrame, deep: int) -> DataFrame:
    """For saved nodes (grp, at, n, node): the group's last node (top) and each node's siblings on the way there (path)."""
    if (nodes.agg(F.max("n")).first()[0] or 0) <= 1:
        return nodes.select("grp", "at", F.col("node").alias("top"), F.array().cast("array<string>").alias("path"))

    def paths(grp: str, top: str, above: list[str], levels: list[list[bytes]], rows: list[tuple]) -> list[tuple]:
        return [(grp, at, top, [s.decode() for s in _siblings(levels, at % FAN ** deep)] + above) for _, _, at, *_ in rows]

    out = pa.schema([("grp", pa.string()), ("at", pa.int64()), ("top", pa.string()), ("path", pa.list_(pa.string()))])
    return saved(_descended(nodes.withColumns({"key": F.lit(None).cast("long"), "got": F.lit(None).cast("string")}),
                            _climbed(saved(_tops(nodes, deep), "manifest-nodes"), deep), paths, deep, out,
                            "grp string, at long, top string, path array<string>"), "manifest-paths")


def _descended(nodes: DataFrame, above: DataFrame, output: Callable, deep: int, arrow: pa.Schema, schema: str) -> DataFrame:
    """``output(group, top, path above, levels, rows)`` of every part, whose way further up is in ``above``."""
    none = {c: F.lit(None).cast(t) for c, t in {"n": "long", "node": "string", "key": "long", "got": "string"}.items()}
    heads = above.select("grp", F.col("at").alias("part"), F.lit(-1).cast("long").alias("at"),
                         *(c.alias(name) for name, c in none.items()), "top", "path")
    rows = _parts(nodes, deep).select("grp", "part", "at", "n", "node", "key", "got", F.lit(None).cast("string").alias("top"),
                                F.lit(None).cast("array<string>").alias("path"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (grp, _), held in groupby(_rows(batches), itemgetter(0, 1)):
            head, *held = held
            found = output(grp, head[-2], head[-1], _levels(_slots(held, 4, 2), held[0][3], deep), held)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), arrow)], schema=arrow)

    return heads.unionByName(rows).repartition("grp", "part").sortWithinPartitions("grp", "part", "at").mapInArrow(write, schema)


def _proved(grp: str, ends: str, above: list[str], levels: list[list[bytes]], rows: list[tuple]) -> list[tuple]:
    subroot, root = ends.split(" ")
    above = [s.encode() for s in above]
    ways = [_siblings(levels[1:], place) + above for place in range(len(levels[1]))] if len(levels) > 1 else [above]
    found = []
    for _, _, at, _, node, key, got, *_ in rows:
        slot = at - rows[0][2]
        way = _siblings(levels[:2], slot) + ways[slot // FAN if len(levels) > 1 else 0]
        folded = (got or node).encode()
        for left, right in zip(way[::2], way[1::2]):
            folded = sha256(left + folded + right).hexdigest().encode()
        folded = folded.decode()
        found.append((grp[1:] or None if grp != "=" else "", at, key, node, subroot, root, sha256(b"".join(way)).hexdigest(), folded, folded == root))
    return found


_PROOF = {"position": "long", "key": "long", "leaf": "string", "subroot": "string", "root": "string", "proof_sha256": "string",
          "folded_root": "string", "verified": "boolean"}


def manifest(rows: DataFrame, columns: list[str], key: str = "doc_id", group: str = "lang",
             received: Mapping[str, str] | None = None, deep: int = DEEP) -> DataFrame:
    """For every row its leaf, its place in the group, the group's subroot, the root, and the check of its proof.

    ``received`` names columns that hold other columns' values as they came back from elsewhere, say
    ``{"text": "text_read_back"}``. ``folded_root`` is recomputed from the received values and the siblings in the
    manifest; ``verified`` tells whether it equals ``root``, so a single changed byte is found.
    ``proof_sha256`` is the digest of the siblings from the leaf up, left to right. A task reduces
    ``deep`` levels at a time, parts of ``8 ** deep`` leaves.
    """
    ship_package(rows.sparkSession)
    leaves = saved(_leaves(rows, columns, key, group, received or {}), "manifest-leaves")
    placed = saved(_placed(leaves), "manifest-places")
    above = _climbed(saved(_tops(placed, deep), "manifest-nodes"), deep)
    ends = number_within(above.where("at = 0").select("grp", "top"), [], F.substring("grp", 1, 4), [F.col("grp")], "nth")
    ends = saved(ends.select(F.lit("").alias("grp"), (F.col("nth") - 1).alias("at"), F.col("grp").alias("of"), F.col("top").alias("node")),
                 "manifest-subroots")
    roots = _climbed(saved(ends.select("grp", "at", F.lit(ends.count()).cast("long").alias("n"), "node"), "manifest-nodes"), deep)
    roots = ends.select("at", "of").join(roots, "at").select(F.col("of").alias("grp"), F.col("top").alias("root"), F.col("path").alias("last"))
    above = above.join(roots, "grp").select("grp", "at", F.concat_ws(" ", "top", "root").alias("top"), F.concat("path", "last").alias("path"))
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    out = _descended(placed, above, _proved, deep, pa.schema([("grp", pa.string()), *((c, types[t]) for c, t in _PROOF.items())]),
                     "grp string, " + ", ".join(f"{c} {t}" for c, t in _PROOF.items()))
    return out.select(F.col("key").alias(key), F.col("grp").alias(group), *(c for c in _PROOF if c != "key"))
