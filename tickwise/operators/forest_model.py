"""Random forests fitted and applied by Spark jobs, however many rows there are and however large the trees grow.

Features are cut into at most 32 bins. Training rows that agree in all bins and the label are kept once, with their
number, and a tree draws how often it takes them from the Poisson distribution with that mean, which is what drawing
for each of them adds up to. So a forest depends on its training rows alone, not on how they are laid out.

Large nodes are cut level by level: tasks count the labels per bin over their own rows, and Spark adds the counts up.
That gets slow once nodes are many and small. So the rows of a node with few rows are brought together, and one task
grows everything below it, a *piece* of the tree. Trees whose leaves hold a fixed share of the rows have few nodes and
are cut by counts throughout.

A model keeps the tops of its trees and, as a table, their pieces. Scoring sends each distinct row of bins down the
tops, then to the pieces that it reaches. Leaves vote in whole numbers, so sums don't depend on their order.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import is_number, seeded_hash
from tickwise.session import checkpoint, ship_package

BINS = 32
#: About so many rows, chosen by the hash of their key, give the bins' edges.
EDGE_ROWS = 16_384
#: Rows are packed into 64 blocks, as long as those have a size between these.
BLOCKS, SMALLEST_BLOCK, LARGEST_BLOCK = 64, 8_192, 262_144
#: A node with at most so many rows is finished by one task.
PIECE_ROWS = 100_000
#: Trees whose leaves hold at least this share of the rows have no pieces.
BOUNDED_SHARE = 0.03
#: The vote of a leaf in which every row has label 1.
FULL_VOTE = 1 << 30
SAVED_FILES = 16
LEAF, PIECE = -1, -2
NODE = {"feature": np.int8, "cut": np.uint8, "left": np.int32, "vote": np.int32}
TREES = "tree long, node long, feature binary, cut binary, left binary, vote binary"

_CHANCE = np.cumsum([0.36787944117144233 / f for f in (1, 1, 2, 6, 24, 120, 720, 5040, 40320)])
#: The 16-bit numbers from which on a single row is taken once, twice and so on.
_FROM = np.searchsorted((np.arange(1 << 16) + 0.5) / (1 << 16), _CHANCE, "right")
_FROM = _FROM[_FROM < 1 << 16].astype(np.uint16)


@dataclass(frozen=True)
class Forest:
    """A bootstrap forest that tries floor(sqrt(features)) features per cut."""

    trees: int = 100
    impurity: str = "gini"
    min_leaf_share: float = 0.0
    seed: int = 4284
    label: str = "label"

    def __post_init__(self):
        if self.impurity not in ("gini", "entropy"):
            raise ValueError(f"unknown impurity {self.impurity!r}")


@dataclass
class _Top:
    """The top of one tree, which the driver holds: flat lists of nodes, and the rows and ones of each."""

    forest: Forest
    number: int
    feature: list[int] = field(default_factory=lambda: [LEAF])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    vote: list[int] = field(default_factory=lambda: [0])
    place: list[int] = field(default_factory=list)
    open: list[int] = field(default_factory=lambda: [0])
    total: float | None = None

    def __post_init__(self):
        self.place = self.place or [int(_mixed(np.array([self.forest.seed << 20 | self.number]))[0])]


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    z = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _below(places: np.ndarray) -> np.ndarray:
    """The places of the left and right nodes under each node, side by side."""
    return _mixed((places.astype(np.uint64)[:, None] << np.uint64(1)) ^ np.arange(2, dtype=np.uint64)).ravel()


def _tried(places: np.ndarray, features: int) -> np.ndarray:
    """The features that each node tries, from its place in its tree."""
    drawn = _mixed(places.astype(np.uint64)[:, None] + np.arange(features, dtype=np.uint64))
    return np.argsort(drawn, axis=1)[:, :max(1, int(features ** 0.5))]


def _purity(counts: np.ndarray, impurity: str) -> np.ndarray:
    """How pure nodes are, times their rows, from their rows by label (last axis)."""
    zeros, ones = counts[..., 0], counts[..., 1]
    size = zeros + ones
    if impurity == "gini":
        return (zeros * zeros + ones * ones) / np.maximum(size, 1)
    return sum(sign * n * np.log(np.maximum(n, 1)) for sign, n in ((1, zeros), (1, ones), (-1, size)))


def _best_cuts(counts: np.ndarray, least: float, impurity: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each node the tried feature (-1: no cut helps), the last bin on its left, and rows by label of the node and its left.

    ``counts`` has the axes node, tried feature, bin and label.
    """
    left = counts.cumsum(axis=2)
    whole = left[:, 0, -1].copy()
    left = left[:, :, :-1]
    right = whole[:, None, None] - left
    gain = _purity(left, impurity) + _purity(right, impurity)
    gain[(left[..., 0] + left[..., 1] < least) | (right[..., 0] + right[..., 1] < least)] = -np.inf
    flat, row = gain.reshape(len(gain), -1), np.arange(len(gain))
    best = flat.argmax(axis=1)
    found = flat[row, best] > _purity(whole, impurity) + 1e-9 * whole.sum(axis=1)
    which, cut = np.divmod(best, BINS - 1)
    return np.where(found, which, -1), cut, whole, left[row, which, cut]


def _votes(counts: np.ndarray) -> np.ndarray:
    return np.round(counts[:, 1] / np.maximum(counts.sum(axis=1), 1) * FULL_VOTE).astype(np.int64)


def _grow(keys: np.ndarray, times: np.ndarray, place: int, least: float, impurity: str) -> dict[str, np.ndarray]:
    """Everything below one node, as flat arrays. A row's ``keys`` are twice its bins plus its label."""
    features = keys.shape[1]
    ones = float(times[keys[:, 0] & 1 == 1].sum())
    counts, places = np.array([[times.sum() - ones, ones]]), np.array([place], np.uint64)
    slot, levels, known = np.zeros(len(keys), np.int64), [], 1
    while len(counts):
        open_ = (counts.min(axis=1) > 0) & (counts.sum(axis=1) >= 2 * least)
        level = {"feature": np.full(len(counts), LEAF), "cut": np.zeros(len(counts), int), "left": np.zeros(len(counts), int), "vote": _votes(counts)}
        levels.append(level)
        kept = np.flatnonzero(open_[slot])
        slot = (np.cumsum(open_) - 1)[slot[kept]]
        order = np.argsort(slot.astype(np.uint16), kind="stable")  # under 65,536 nodes have two of the rows
        kept, slot = kept[order], slot[order]
        keys, times, places = keys[kept], times[kept], places[open_]
        tried, flat, found = _tried(places, features), keys.ravel(), []
        for start in range(0, len(places), 1024):
            end = min(start + 1024, len(places))
            a, b = np.searchsorted(slot, (start, end))
            base, at = (slot[a:b] - start) * (2 * BINS), np.arange(a, b) * features
            cells = [np.bincount(base + flat[at + tried[slot[a:b], j]], times[a:b], (end - start) * 2 * BINS) for j in range(tried.shape[1])]
            found.append(_best_cuts(np.stack(cells).reshape(-1, end - start, BINS, 2).swapaxes(0, 1), least, impurity))
        if not found:
            break
        which, cut, whole, left = (np.concatenate(part) for part in zip(*found))
        split = which >= 0
        feature = np.where(split, tried[np.arange(len(which)), which], LEAF)
        at = np.flatnonzero(open_)
        level["feature"][at], level["cut"][at] = feature, cut
        level["left"][at[split]] = known + 2 * np.arange(split.sum())
        known += 2 * int(split.sum())
        kept = np.flatnonzero(split[slot])
        slot = slot[kept]
        keys, times = keys[kept], times[kept]
        right = keys[np.arange(len(keys)), feature[slot]] > 2 * cut[slot] + 1
        slot = 2 * (np.cumsum(split) - 1)[slot] + right
        counts, places = np.stack([left, whole - left], axis=1)[split].reshape(-1, 2), _below(places[split])
    return {c: np.concatenate([level[c] for level in levels]).astype(t) for c, t in NODE.items()}


def _top_ends(top, columns: np.ndarray) -> np.ndarray:
    """The node of a tree's top in which every row ends; ``columns`` are the rows' keys, feature by feature."""
    now = np.zeros(columns.shape[1], next(t for t in (np.uint8, np.uint16, np.int64) if len(top.feature) <= np.iinfo(t).max))
    for node, feature in enumerate(top.feature):  # nodes come after those above them
        if feature >= 0:
            step = (columns[feature] > 2 * top.cut[node] + 1).astype(now.dtype)
            now += (now == node) * (step + now.dtype.type(top.left[node] - node))
    return now


def _ends(nodes: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The node of a piece in which every row ends."""
    now, flat, width = np.zeros(len(keys), np.int64), keys.ravel(), keys.shape[1]
    moving = np.flatnonzero(nodes["feature"][now] >= 0)
    while len(moving):
        at = now[moving]
        at = nodes["left"][at] + (flat[moving * width + nodes["feature"][at]] > 2 * nodes["cut"][at].astype(np.int64) + 1)
        now[moving] = at
        moving = moving[nodes["feature"][at] >= 0]
    return now


def _edges(rows: DataFrame, features: list[str], key: list[str], seed: int) -> list[list[float]]:
    """Per feature the upper ends of all bins but the last: its values if they are few, else quantiles."""
    held = rows.count()
    if not held:
        raise ValueError("a forest needs training rows with a label and all features")
    share = min(1.0, EDGE_ROWS / held)
    near = F.pmod(seeded_hash(seed, *key), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = rows.where(near).select(*(F.col(c).cast("double") for c in features)).toPandas().to_numpy(np.float64)
    out = []
    for values in sample.T:
        few = np.unique(values)
        cuts = few[:-1] if len(few) <= BINS else np.unique(np.quantile(values, np.arange(1, BINS) / BINS, method="inverted_cdf"))
        out.append(cuts.tolist())
    return out


def binned(features: list[str], edges: list[list[float]]) -> Column:
    """A row's bins, one byte per feature; a missing value lies above all cuts."""
    @F.pandas_udf("binary")
    def bins(*columns: pd.Series) -> pd.Series:
        found = np.stack([np.searchsorted(e, c.to_numpy(np.float64)) for e, c in zip(edges, columns)], axis=1).astype(np.uint8)
        return pd.Series(found.view(f"V{len(edges)}").ravel().tolist(), dtype=object)

    return bins(*(F.col(c).cast("double") for c in features))


def _packed(rows: DataFrame) -> DataFrame:
    """Distinct rows (bins, y, n) in blocks: their keys, row after row, and numbers."""
    rows = checkpoint(rows)
    held = rows.count()
    blocks = max(1, -(-held // min(max(held // BLOCKS, SMALLEST_BLOCK), LARGEST_BLOCK)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("bins", "ascending"), ("y", "ascending")])
        bins = np.frombuffer(b"".join(table["bins"].to_pylist()), np.uint8).reshape(table.num_rows, -1)
        keys = 2 * bins + table["y"].to_numpy().astype(np.uint8)[:, None]
        return pa.table({"block": table["block"][:1], "keys": pa.array([keys.tobytes()], pa.binary()),
                         "n": pa.array([table["n"].to_numpy().astype(np.int64).tobytes()], pa.binary())})

    placed = rows.withColumn("block", F.pmod(F.xxhash64("bins"), F.lit(blocks)))
    return checkpoint(placed.groupBy("block").applyInArrow(pack, "block long, keys binary, n binary").repartition(min(blocks, 1024)))


def _blocks(batches: Iterator[pa.RecordBatch], features: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["block"], np.frombuffer(row["keys"], np.uint8).reshape(-1, features), np.frombuffer(row["n"], np.int64)


def _taken(n: np.ndarray, many: np.ndarray, top: _Top, block: int) -> np.ndarray:
    """How often a tree's bootstrap sample has each row of a block."""
    draw = np.random.default_rng([top.forest.seed, top.number, block])
    drawn, times = draw.integers(0, 1 << 16, len(n), np.uint16), np.zeros(len(n), np.uint8)
    for start in _FROM:  # comparing is much faster than looking up
        times += drawn >= start
    if len(many):
        times = times.astype(np.int64)
        times[many] = draw.poisson(n[many])
    return times


def _cut_level(blocks: DataFrame, tops: list[_Top], features: int) -> None:
    """One more level of every tree's top, from counts over all rows."""
    waiting = {t: top for t, top in enumerate(tops) if top.open}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(float)
        tried = {t: _tried(np.array([top.place[node] for node in top.open], np.uint64), features) for t, top in waiting.items()}
        for block, keys, n in _blocks(batches, features):
            columns, many = np.ascontiguousarray(keys.T), np.flatnonzero(n > 1)
            for t, top in waiting.items():
                times, now = _taken(n, many, top, block), _top_ends(top, columns)
                taken, cells = times > 0, []
                for node, mine in zip(top.open, tried[t]):
                    at = np.flatnonzero((now == node) & taken) if node else slice(None)
                    weights = times[at].astype(np.float64)
                    cells.append([np.bincount(columns[f][at], weights, 2 * BINS) for f in mine])
                sums[t] = sums[t] + np.array(cells)
        if sums:
            yield pa.RecordBatch.from_pydict({"tree": list(sums), "counts": [c.astype(np.int64).tobytes() for c in sums.values()]})

    def cut(table: pa.Table) -> pa.Table:
        t = table["tree"][0].as_py()
        top = waiting[t]
        counts = reduce(np.add, (np.frombuffer(c, np.int64) for c in table["counts"].to_pylist())).reshape(len(top.open), -1, BINS, 2).astype(np.float64)
        total = counts[0, 0].sum() if top.total is None else top.total
        which, at, whole, left = _best_cuts(counts, max(1.0, top.forest.min_leaf_share * total), top.forest.impurity)
        tried = _tried(np.array([top.place[node] for node in top.open], np.uint64), features)
        feature = np.where(which >= 0, tried[np.arange(len(which)), which], LEAF)
        return pa.table({"tree": [t] * len(at), "node": top.open, "feature": feature, "cut": at,
                         "zeros": whole[:, 0], "ones": whole[:, 1], "left_zeros": left[:, 0], "left_ones": left[:, 1]})

    found = blocks.mapInArrow(count, "tree long, counts binary").groupBy("tree").applyInArrow(
        cut, "tree long, node long, feature long, cut long, zeros double, ones double, left_zeros double, left_ones double")
    for top in waiting.values():
        top.open = []
    for r in sorted(found.collect()):
        top = tops[r.tree]
        whole, left = np.array([r.zeros, r.ones]), np.array([r.left_zeros, r.left_ones])
        if r.node == 0:
            top.total, top.vote[0] = whole.sum(), int(_votes(whole[None])[0])
        if r.feature < 0:
            continue
        top.feature[r.node], top.cut[r.node], top.left[r.node] = r.feature, r.cut, len(top.feature)
        least = max(1.0, top.forest.min_leaf_share * top.total)
        for place, counts in zip(_below(np.array([top.place[r.node]], np.uint64)), (left, whole - left)):
            more = counts.min() > 0 and counts.sum() >= 2 * least
            piece = more and counts.sum() <= PIECE_ROWS and top.forest.min_leaf_share < BOUNDED_SHARE
            if more and not piece:
                top.open.append(len(top.feature))
            top.feature.append(PIECE if piece else LEAF)
            top.cut.append(0)
            top.left.append(0)
            top.vote.append(int(_votes(counts[None])[0]))
            top.place.append(int(place))


def _partitions(pieces: int) -> int:
    """Enough for all cores, with a few pieces each."""
    return min(pieces, 48 + pieces // 16)


def _grow_pieces(blocks: DataFrame, tops: list[_Top], features: int) -> DataFrame:
    """Brings the rows of every piece together and grows it."""
    pieces = {t: [node for node, f in enumerate(top.feature) if f == PIECE] for t, top in enumerate(tops)}
    number = sum(map(len, pieces.values()))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, keys, n in _blocks(batches, features):
            columns, many = np.ascontiguousarray(keys.T), np.flatnonzero(n > 1)
            for t, nodes in pieces.items():
                if not nodes:
                    continue
                times, now, out = _taken(n, many, tops[t], block), _top_ends(tops[t], columns), []
                taken = times > 0
                for node in nodes:
                    at = np.flatnonzero((now == node) & taken)
                    out.append((t, node, keys[at].tobytes(), times[at].astype(np.int32).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["tree", "node", "keys", "times"])

    def grow(table: pa.Table) -> pa.Table:
        t, node = table["tree"][0].as_py(), table["node"][0].as_py()
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint8).reshape(-1, features)
        times = np.frombuffer(b"".join(table["times"].to_pylist()), np.int32).astype(np.float64)
        top = tops[t]
        total = times.sum() if top.total is None else top.total
        nodes = _grow(keys, times, top.place[node], max(1.0, top.forest.min_leaf_share * total), top.forest.impurity)
        return pa.table({"tree": [t], "node": [node], **{c: pa.array([v.tobytes()], pa.binary()) for c, v in nodes.items()}})

    sent = blocks.mapInArrow(send, "tree long, node long, keys binary, times binary")
    return sent.repartition(_partitions(number), "tree", "node").groupBy("tree", "node").applyInArrow(grow, TREES)


def fit_forests(df: DataFrame, features: list[str], key: list[str], forests: Iterable[Forest]) -> list[ForestModel]:
    """Fits forests on the rows that have a label and a number in every feature, all in the same jobs.

    Forests that differ in their number of trees alone share their first trees. All use the label of the first one.
    """
    forests = list(forests)
    spark, label, seed = df.sparkSession, forests[0].label, forests[0].seed
    ship_package(spark)
    rows = df.where(reduce(Column.__and__, map(is_number, features)) & F.col(label).isNotNull())
    rows = checkpoint(rows.select(*dict.fromkeys([*key, *features, label])))
    edges = _edges(rows, features, key, seed)
    each = rows.select(binned(features, edges).alias("bins"), (F.col(label) == 1).cast("long").alias("y"))
    packed = each.groupBy("bins", "y").agg(F.count(F.lit(1)).alias("n"))
    blocks = _packed(packed)
    largest: dict[Forest, int] = {}
    for forest in forests:
        kind = replace(forest, trees=0)
        largest[kind] = max(largest.get(kind, 0), forest.trees)
    tops, first, fit = [], {}, uuid.uuid4().hex
    for kind, trees in largest.items():
        first[kind] = len(tops)
        tops += [_Top(kind, i) for i in range(trees)]
    distinct = blocks.agg(F.sum(F.length("n") / 8)).first()[0]
    for top in tops:
        if distinct <= PIECE_ROWS and top.forest.min_leaf_share < BOUNDED_SHARE:
            top.feature, top.open = [PIECE], []
    while any(top.open for top in tops):
        _cut_level(blocks, tops, len(features))
    flat = [{c: np.array(getattr(top, c), dtype).tobytes() for c, dtype in NODE.items()} for top in tops]
    pieces = checkpoint(_grow_pieces(blocks, tops, len(features))) if any(PIECE in top.feature for top in tops) else None
    models = []
    for forest in forests:
        start = first[replace(forest, trees=0)]
        mine = flat[start:start + forest.trees]
        below = None
        if forest.min_leaf_share < BOUNDED_SHARE and pieces is not None:
            below = pieces.where(F.col("tree").between(start, start + forest.trees - 1)).withColumn("tree", F.col("tree") - start)
        models.append(ForestModel(mine, below, features, edges, (fit, start)))
    return models


@dataclass
class Tree:
    """One tree for inspection: the nodes of its top (number -1) and of its pieces."""

    parts: dict[int, dict[str, np.ndarray]]

    @property
    def toDebugString(self) -> str:
        lines = [f"Tree with {sum(len(p['feature']) for p in self.parts.values())} nodes"]
        for number, part in sorted(self.parts.items()):
            for node, (feature, cut, left, vote) in enumerate(zip(*(part[c].tolist() for c in NODE))):
                does = f"feature {feature}, bins to {cut}: {left}, others: {left + 1}" if feature >= 0 else "piece" if feature == PIECE else vote / FULL_VOTE
                lines.append(f"  {number}.{node} {does}")
        return "\n".join(lines)


def _nodes(row) -> dict[str, np.ndarray]:
    return {c: np.frombuffer(row[c], dtype) for c, dtype in NODE.items()}


class ForestModel(Model, MLReadable, MLWritable):
    """A fitted forest: adds ``prediction`` and ``probability`` (a vector) to rows, and is saved with its trees."""

    features = Param(Params._dummy(), "features", "feature columns", TypeConverters.toListString)
    edges = Param(Params._dummy(), "edges", "upper ends of every feature's bins", TypeConverters.toList)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)

    def __init__(self, tops: list[dict[str, bytes]], pieces: DataFrame | None, features: list[str] | None = None, edges: list[list[float]] | None = None,
                 origin: tuple[str, int] | None = None):
        """``origin`` is the fit that grew the trees and the first one's number in it: forests may share trees."""
        super().__init__()
        self.tops, self.pieces, self.origin = tops, pieces, origin or (uuid.uuid4().hex, 0)
        if features is not None:
            self._set(features=features, edges=edges, numTrees=len(tops))

    @property
    def trees(self) -> list[Tree]:
        """All trees, brought to the driver to look at them."""
        parts = [{-1: _nodes(top)} for top in self.tops]
        for row in self.pieces.collect() if self.pieces else ():
            parts[row["tree"]][row["node"]] = _nodes(row)
        return [Tree(part) for part in parts]

    def first_trees(self, trees: int) -> ForestModel:
        pieces = self.pieces.where(F.col("tree") < trees) if self.pieces else None
        return ForestModel(self.tops[:trees], pieces, self.getOrDefault("features"), self.getOrDefault("edges"), self.origin)

    def _transform(self, df: DataFrame) -> DataFrame:
        share = F.get("_shares", 0)
        return with_shares([self], df).withColumns({
            "probability": array_to_vector(F.array(1 - share, share)), "prediction": (share > 0.5).cast("double")}).drop("_shares")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _Writer(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        tops = [(t, -1, *(top[c] for c in NODE)) for t, top in enumerate(self.model.tops)]
        self.sparkSession.createDataFrame(tops, TREES).coalesce(1).write.parquet(f"{path}/tops")
        if self.model.pieces:
            self.model.pieces.coalesce(SAVED_FILES).write.parquet(f"{path}/pieces")


class _Reader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        read = self.sparkSession.read.schema(TREES)
        tops = [row.asDict() for row in sorted(read.parquet(f"{path}/tops").collect(), key=lambda row: row["tree"])]
        deeper = any(PIECE in _nodes(top)["feature"] for top in tops)
        model = self.cls(tops, read.parquet(f"{path}/pieces") if deeper else None)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def _bins_of(forests: list[ForestModel]) -> Column:
    """A row's bins, which forests from the same training rows share."""
    features, edges = forests[0].getOrDefault("features"), forests[0].getOrDefault("edges")
    if any(f.getOrDefault("edges") != edges or f.getOrDefault("features") != features for f in forests):
        raise ValueError("forests scored together must share their features and bins")
    return binned(features, edges)


def _join_shares(forests: list[ForestModel], rows: DataFrame) -> DataFrame:
    blocks = _packed(rows.select(F.col("_bins").alias("bins"), F.lit(0).alias("y"), F.lit(1).alias("n")).distinct())
    shares = _shares(forests, blocks, len(forests[0].getOrDefault("features"))).withColumnRenamed("bins", "_bins")
    return rows.join(shares, "_bins", "left").drop("_bins")


def with_shares(forests: list[ForestModel], df: DataFrame) -> DataFrame:
    """Adds ``_shares``: the probability of label 1 by each forest. The forests must come from the same training rows."""
    ship_package(df.sparkSession)
    return _join_shares(forests, df.withColumn("_bins", _bins_of(forests)))


def counted_shares(forests: list[ForestModel], df: DataFrame, by: list[str]) -> DataFrame:
    """The columns ``by``, ``_shares`` as in ``with_shares``, and ``rows``: how many rows have them.

    Rows are counted before they are scored, so a line is made for each distinct row of bins, not for every row.
    """
    ship_package(df.sparkSession)
    rows = df.select(*by, _bins_of(forests).alias("_bins")).groupBy(*by, "_bins").agg(F.count(F.lit(1)).alias("rows"))
    return _join_shares(forests, checkpoint(rows))


class _LoadedTop:
    def __init__(self, row):
        for c, values in _nodes(row).items():
            setattr(self, c, values.tolist())
        self.votes = np.where(np.array(self.feature) == PIECE, 0, self.vote).astype(np.int64)
        self.pieces = [node for node, f in enumerate(self.feature) if f == PIECE]


def _groups(forests: list[ForestModel]) -> dict[tuple[int, ...], list[int]]:
    """For each set of forests the trees that just these share, by their numbers in the first of them."""
    owners: dict[tuple[str, int], list[tuple[int, int]]] = defaultdict(list)
    for i, forest in enumerate(forests):
        fit, start = forest.origin
        for t in range(len(forest.tops)):
            owners[fit, start + t].append((i, t))
    groups = defaultdict(list)
    for places in owners.values():
        groups[tuple(i for i, _ in places)].append(places[0][1])
    return dict(groups)


def _shares(forests: list[ForestModel], blocks: DataFrame, features: int) -> DataFrame:
    """The probability of label 1 by each forest, for every row of bins. Trees that forests share are gone down once."""
    sizes, many = np.array([f.getOrDefault("numTrees") for f in forests]), len(forests)
    groups = _groups(forests)
    belongs = np.array([[i in members for members in groups] for i in range(many)]).astype(np.int64)
    tops = [(g, t, _LoadedTop(forests[members[0]].tops[t])) for g, (members, trees) in enumerate(groups.items()) for t in trees]
    schema = "block long, trees long, tree long, node long, at binary, keys binary, votes binary"
    names = [part.split()[0] for part in schema.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [pa.binary()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per block the votes of all leaves in the tops."""
        for block, keys, _ in _blocks(batches, features):
            votes, columns = np.zeros((len(groups), len(keys)), np.int64), np.ascontiguousarray(keys.T)
            for group, _, top in tops:
                votes[group] += top.votes[_top_ends(top, columns)]
            yield batch([(block, -1, -1, -1, None, keys.tobytes(), votes.tobytes())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows that go on to a piece."""
        for block, keys, _ in _blocks(batches, features):
            columns = np.ascontiguousarray(keys.T)
            for group, tree, top in tops:
                if top.pieces:
                    now = _top_ends(top, columns)
                    found = [(node, np.flatnonzero(now == node)) for node in top.pieces]
                    yield batch([(block, group, tree, node, at.astype(np.int32).tobytes(), keys[at].tobytes(), None) for node, at in found])

    def finish(pieces: pa.Table, sent: pa.Table) -> pa.Table:
        out = {c: [] for c in names}
        if pieces.num_rows:
            nodes = _nodes(pieces.slice(0, 1).to_pylist()[0])
            for row in sent.to_pylist():
                ends = _ends(nodes, np.frombuffer(row["keys"], np.uint8).reshape(-1, features))
                for c, v in {**row, "keys": None, "votes": nodes["vote"][ends].tobytes()}.items():
                    out[c].append(v)
        return pa.table({c: pa.array(out[c], pa.int64() if i < 4 else pa.binary()) for i, c in enumerate(names)})

    def add_up(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        top = next(r for r in rows if r["trees"] == -1)
        votes = np.frombuffer(top["votes"], np.int64).reshape(len(groups), -1).copy()
        for r in rows:
            if r["trees"] >= 0:
                votes[r["trees"], np.frombuffer(r["at"], np.int32)] += np.frombuffer(r["votes"], np.int32)
        bins = np.frombuffer(top["keys"], np.uint8).reshape(-1, features) >> 1
        shares = (belongs @ votes / (sizes[:, None] * FULL_VOTE)).T
        at = pa.array(np.arange(len(bins) + 1, dtype=np.int32) * many)
        return pa.table({"bins": pa.array(np.ascontiguousarray(bins).view(f"V{features}").ravel().tolist(), pa.binary()),
                         "_shares": pa.ListArray.from_arrays(at, pa.array(shares.ravel()))})

    votes = blocks.mapInArrow(down, schema)
    if any(top.pieces for *_, top in tops):
        by, number = ["trees", "tree", "node"], _partitions(sum(len(top.pieces) for *_, top in tops))
        pieces = reduce(DataFrame.unionByName, (
            forests[members[0]].pieces.where(F.col("tree").between(trees[0], trees[-1])).withColumn("trees", F.lit(g).cast("long"))
            for g, (members, trees) in enumerate(groups.items()) if forests[members[0]].pieces))
        spread = lambda df: df.repartition(number, *by).groupBy(*by)
        votes = votes.unionByName(spread(pieces).cogroup(spread(blocks.mapInArrow(send, schema))).applyInArrow(finish, schema))
    return votes.groupBy("block").applyInArrow(add_up, "bins binary, _shares array<double>")
