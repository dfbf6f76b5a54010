"""Balanced shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many places of a ring. A row's key gives it a place as well, and the next shard clockwise
takes the row, unless that shard is full: then the row goes on clockwise to the next one that has room. With no
slack, shards hold the same number of rows or one more. With some slack fewer rows are passed on, so fewer
move when a shard is added.

The ring has 65,536 cells, so only a count per cell reaches the driver, whatever the size of the table. Rows
of a cell are numbered on their own, and runs of these numbers go to one shard each.

Rows that share a key start from the same cell, rows without one from a cell given by their text. Texts may be
null, empty or of any length; an empty table has empty shards. The table's other columns are left as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.sources.tables import read_table

CELL_BITS = 16
NODES = 64  # places of each shard on the ring


def ring(shards: int, nodes: int = NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise; a node moves on from a cell that is taken."""
    cells = 1 << CELL_BITS
    if shards * nodes > cells:
        raise ValueError(f"{shards} shards with {nodes} nodes each don't fit on {cells} cells")
    taken: dict[int, int] = {}
    for node in range(nodes):
        for shard in range(shards):
            cell = int.from_bytes(sha256(f"{shard}:{node}".encode()).digest()[:8]) % cells
            while cell in taken:
                cell = (cell + 1) % cells
            taken[cell] = shard
    return sorted(taken.items())


def capacities(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """How many rows each shard takes at most; without slack, exactly as many as there are."""
    if slack:
        return [-(-int(rows * (1 + slack)) // shards) + 1] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def runs(counts: Mapping[int, int], shards: int, slack: float = 0.0, nodes: int = NODES) -> list[tuple[int, int, int, int]]:
    """(cell, first row, shard, slot of that row) of every run of a cell's rows, from the rows in each cell.

    First every shard takes what lies before its own nodes; what finds it full then goes on clockwise together.
    """
    places = ring(shards, nodes)
    room = capacities(sum(counts.values()), shards, slack)
    used = [0] * shards
    waiting: list[list[tuple[int, int, int]]] = [[] for _ in places]  # before each node: cell, first row, rows
    node = 0
    for cell in sorted(counts):
        while node < len(places) and places[node][0] < cell:
            node += 1
        waiting[node % len(places)].append((cell, 0, counts[cell]))
    found = []
    while any(waiting):
        passed: list[list[tuple[int, int, int]]] = [[] for _ in places]
        for node, (_, shard) in enumerate(places):
            for cell, first, rows in waiting[node]:
                taken = min(rows, room[shard] - used[shard])
                if taken:
                    found.append((cell, first, shard, used[shard]))
                    used[shard] += taken
                if taken < rows:
                    passed[(node + 1) % len(places)].append((cell, first + taken, rows - taken))
        waiting = passed
    return found


def sharded(rows: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slack: float = 0.0, nodes: int = NODES,
            shard: str = "shard", slot: str = "slot") -> DataFrame:
    """The rows with the columns ``shard`` (from 0) and ``slot`` (the row's number in its shard, without gaps).

    Columns that already have these names, as in a table that was sharded before, are replaced.
    """
    rows = rows.drop(shard, slot)
    names = [f"c{i}" for i in range(len(rows.columns))]
    key, text = (names[rows.columns.index(c)] for c in (key, text))
    place = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key))
    placed = rows.toDF(*names).withColumn("cell", F.shiftrightunsigned(place, 64 - CELL_BITS))
    counts = dict(placed.groupBy("cell").count().collect())
    dealt = rows.sparkSession.createDataFrame(runs(counts, shards, slack, nodes), "cell long, first long, shard int, slot long")
    dealt = dealt.groupBy("cell").agg(F.array_sort(F.collect_list(F.struct("first", "shard", "slot"))).alias("runs"))
    order = [F.col(key), F.xxhash64(text)]
    numbered = placed.withColumn("nth", F.row_number().over(Window.partitionBy("cell").orderBy(*order)) - 1).join(dealt, "cell")
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("nth")), -1)
    out = numbered.withColumn("run", run).select(*names, F.col("run.shard").alias("s"),
                                                 (F.col("run.slot") + F.col("nth") - F.col("run.first")).alias("n"))
    return out.toDF(*rows.columns, shard, slot)


def write_shards(rows: DataFrame, path: str, shards: int, **settings) -> None:
    """Write the rows as Parquet folders ``shard=0``, ``shard=1`` and so on; ``path`` must not exist."""
    sharded(rows, shards, **settings).write.partitionBy(settings.get("shard", "shard")).parquet(path)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Where each document goes: shards of equal row counts, with the size and checksum that a reader can check."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(documents, shards, text="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
