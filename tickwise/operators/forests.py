"""Many random forests grown at once, one per training set, level by level.

Fitting one model after another leaves a cluster idle when there are thousands of small training sets, and a
model per task fails when one set holds most rows. Here the rows of every part (a symbol, a year) are packed into
blocks of a few thousand, stored once. ``members`` says which parts train which forest, so overlapping training
sets share their blocks. Each level is one pass: tasks route the rows of their blocks down the trees and count
labels per open node, tried feature and bin; Spark adds the counts up over all blocks of a forest, and the best cut
of every node follows from its counts.

Everything random is a hash of the seed with a row's key or a node's place, and sums are whole numbers. So a
forest depends on its own training rows alone: not on other forests, on the layout of the data or on lost tasks.

Trees vote with the share of label 1 in their leaves. A leaf holds at least ``min_leaf_share`` of its tree's
bootstrap sample, which bounds the size of a tree whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import seeded_hash
from tickwise.session import checkpoint, ship_package

BLOCK_ROWS = 16_384
#: Up to so many pairs of forest and part, what is known of the forests is sent to all blocks.
FEW_MEMBERS = 512
BINS = 32
#: Rows per part from which bin edges are taken, those with the smallest hashes.
EDGE_ROWS = 8_192
NODE_BITS, FEATURE_BITS, BIN_BITS = 40, 6, 5
TREES_PER_PASS = 16
_POISSON = np.cumsum([0.36787944117144233 / f for f in (1, 1, 2, 6, 24, 120, 720, 5040, 40320)])

NODES = ("forest string, tree long, node long, feature long, threshold double, total double, share double, "
         "left_share double, right_share double, left_open boolean, right_open boolean")


@dataclass(frozen=True)
class Settings:
    """Gini forests with bootstrap samples, trying floor(sqrt(features)) features per cut."""

    features: int
    trees: int = 50
    min_leaf_share: float = 0.1
    seed: int = 4284

    def __post_init__(self):
        if not 0.03 <= self.min_leaf_share <= 0.5:
            raise ValueError("min_leaf_share must lie between 0.03 and 0.5; it bounds the trees' size")
        if not 0 < self.features < 1 << FEATURE_BITS:
            raise ValueError("forests take 1 to 63 features")

    @property
    def tried(self) -> int:
        return max(1, int(self.features ** 0.5))


def blocks(rows: DataFrame, part: str, key: list[str], features: list[str], label: str, tag: str | None = None,
           seed: int = 4284, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rows packed by ``part``: their hashes, labels, features (row after row) and, for scoring, a ``tag`` each.

    Rows need a number in every feature; a label may be null where rows are only scored. Blocks are dealt out evenly,
    about ``block_rows`` rows to a task, so that tasks stay small as histories grow.
    """
    hashed = rows.select(F.col(part).cast("string").alias("part"), seeded_hash(seed, *key).alias("h"), F.col(label).cast("double").alias("y"),
                         F.array(*(F.col(c).cast("double") for c in features)).alias("x"), F.col(tag or part).cast("string").alias("tag"))
    hashed = checkpoint(hashed)
    sizes = hashed.groupBy("part").agg(F.count(F.lit(1)).alias("held"))
    packed = hashed.join(sizes, "part").groupBy("part", F.pmod("h", F.ceil(F.col("held") / block_rows)).alias("block")).agg(
        F.first("held").alias("held"), F.collect_list(F.struct("h", "y", "x", "tag")).alias("rows"))
    packed = packed.select("part", "held", F.col("rows.h").alias("h"), F.col("rows.y").alias("y"),
                           F.flatten("rows.x").alias("x"), F.col("rows.tag").alias("tag"))
    return checkpoint(packed.repartition(max(1, -(-hashed.count() // block_rows))))


def _edges(packed: DataFrame, members: DataFrame, settings: Settings) -> DataFrame:
    """Per forest the cuts that are tried, feature after feature: quantiles of its own training rows."""
    d = settings.features
    near = lambda i: F.pmod(F.xxhash64(F.get("h", i)), F.lit(1 << 30)) * F.col("held") < F.lit(EDGE_ROWS * (1 << 30))
    picked = F.filter(F.sequence(F.lit(0), F.size("h") - 1), near)
    row = packed.select("part", "held", F.explode(F.transform(picked, lambda i: F.slice("x", i * d + 1, d))).alias("x"))
    row = row.withColumn("times", F.greatest(F.lit(1), F.round(F.col("held") / EDGE_ROWS)).cast("long"))
    at = [float(q) / BINS for q in range(1, BINS)]
    cuts = [F.percentile(F.get("x", f), F.array(*map(F.lit, at)), F.col("times")) for f in range(d)]
    return row.join(members, "part").groupBy("forest").agg(F.concat(*cuts).alias("edges"))


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    z = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _tried(codes: np.ndarray, settings: Settings) -> np.ndarray:
    """The features that each node tries, from the node's place."""
    place = _mixed(codes ^ settings.seed)[:, None] + np.arange(settings.features, dtype=np.uint64)
    return np.argsort(_mixed(place), axis=1, kind="stable")[:, :settings.tried]


def _samples(hashes: np.ndarray, trees: np.ndarray) -> np.ndarray:
    """How often each row is in each tree's bootstrap sample."""
    drawn = _mixed(hashes.view(np.uint64)[:, None] ^ _mixed(trees + 1)[None, :])
    return np.searchsorted(_POISSON, (drawn >> np.uint64(11)) / float(1 << 53))


class _Trees:
    """The trees of one forest as flat arrays: cuts first, then the leaves they lead to."""

    def __init__(self, nodes: dict[str, np.ndarray], trees: int):
        code = (nodes["tree"] << NODE_BITS) | nodes["node"]
        order = np.argsort(code)
        nodes, code = {c: v[order] for c, v in nodes.items()}, code[order]
        cut = nodes["feature"] >= 0
        roots = np.arange(trees, dtype=np.int64) << NODE_BITS | 1
        below = (code >> NODE_BITS << NODE_BITS) | ((code & ((1 << NODE_BITS) - 1)) << 1)
        known = np.concatenate([code[cut], below[cut], below[cut] + 1, roots])
        self.codes = np.unique(known)
        at = lambda wanted: np.searchsorted(self.codes, wanted)
        size = len(self.codes)
        self.feature, self.threshold = np.full(size, -1), np.zeros(size)
        self.left, self.right = np.arange(size), np.arange(size)
        self.share, self.open = np.full(size, np.nan), np.zeros(size, bool)
        for side, step in (("left", 0), ("right", 1)):
            child = at(below[cut] + step)
            self.share[child], self.open[child] = nodes[f"{side}_share"][cut], nodes[f"{side}_open"][cut]
            getattr(self, side)[at(code[cut])] = child
        top = (code & ((1 << NODE_BITS) - 1)) == 1
        self.share[at(code[top])] = nodes["share"][top]
        self.feature[at(code[cut])], self.threshold[at(code[cut])] = nodes["feature"][cut], nodes["threshold"][cut]
        self.roots = at(roots)

    def reached(self, x: np.ndarray, trees: np.ndarray) -> np.ndarray:
        """Where every row ends in each of the trees."""
        now = np.broadcast_to(self.roots[trees], (len(x), len(trees))).copy()
        row = np.arange(len(x))[:, None]
        while (self.feature[now] >= 0).any():
            low = x[row, np.maximum(self.feature[now], 0)] <= self.threshold[now]
            now = np.where(low, self.left[now], self.right[now])
        return now


_NODE_COLUMNS = ["tree", "node", "feature", "threshold", "share", "left_share", "right_share", "left_open", "right_open"]


def _sender(members: DataFrame):
    """How blocks meet what is known of their forests.

    A few forests over long histories share most blocks: moving blocks to forests would copy them for each, and
    bring all of the longest history to one task. So the forests' small tables go to the blocks. Many forests
    are too large for that, but hold few blocks each.
    """
    return F.broadcast if members.count() <= FEW_MEMBERS else lambda table: table


def _with_trees(work: DataFrame, nodes: DataFrame | None, send) -> DataFrame:
    """The blocks with their forest's nodes as lists."""
    empty = {c: t for c, t in (part.split() for part in NODES.split(", "))}
    if nodes is None:
        return work.select("*", *(F.array().cast(f"array<{empty[c]}>").alias(c) for c in _NODE_COLUMNS))
    lists = nodes.groupBy("forest").agg(F.collect_list(F.struct(*_NODE_COLUMNS)).alias("n"))
    return work.join(send(lists), "forest").select(*work.columns, *(F.col(f"n.{c}").alias(c) for c in _NODE_COLUMNS))


def _values(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return np.asarray(batch.column(name)[row].values.to_numpy(zero_copy_only=False))


def _forest_of(batch: pa.RecordBatch, row: int, trees: int) -> _Trees:
    return _Trees({c: _values(batch, c, row) for c in _NODE_COLUMNS}, trees)


def _counts(batches: Iterator[pa.RecordBatch], level: int, settings: Settings) -> Iterator[pa.RecordBatch]:
    """Per forest and cell (tree, node, tried feature, bin): rows and rows of label 1, with repeats as sampled.

    Node 0 of a tree stands for its whole sample, the tree after the last one for the rows themselves.
    """
    d, k = settings.features, settings.tried
    for batch in batches:
        for row in range(batch.num_rows):
            x, y, h = _values(batch, "x", row).reshape(-1, d), _values(batch, "y", row), _values(batch, "h", row)
            cuts = _values(batch, "edges", row).reshape(d, -1)
            bins = np.stack([np.searchsorted(cuts[f], x[:, f], "left") for f in range(d)], axis=1)
            forest = _forest_of(batch, row, settings.trees)
            shift = FEATURE_BITS + BIN_BITS
            cells, held, ones = [np.array([settings.trees << (NODE_BITS + shift)])], [np.array([len(y)])], [np.array([int(y.sum())])]
            for start in range(0, settings.trees, TREES_PER_PASS):
                trees = np.arange(start, min(start + TREES_PER_PASS, settings.trees), dtype=np.int64)
                times, ends = _samples(h, trees), forest.reached(x, trees)
                code = forest.codes[ends]
                open_ = (code & ((1 << NODE_BITS) - 1) == 1) if level == 0 else forest.open[ends] & ((code & ((1 << NODE_BITS) - 1)) >> level == 1)
                cells.append(trees << (NODE_BITS + shift))
                held.append(times.sum(axis=0))
                ones.append((times * y[:, None]).sum(axis=0).astype(np.int64))
                r, t = np.nonzero(open_ & (times > 0))
                if not len(r):
                    continue
                nodes, which = np.unique(code[r, t], return_inverse=True)
                tried = _tried(nodes, settings)
                flat = (which[:, None] * k + np.arange(k)) * BINS + bins[r[:, None], tried[which]]
                weight = np.repeat(times[r, t], k)
                n = np.bincount(flat.ravel(), weight, len(nodes) * k * BINS)
                n1 = np.bincount(flat.ravel(), weight * np.repeat(y[r], k), len(nodes) * k * BINS)
                full = np.flatnonzero(n)
                node, rest = np.divmod(full, k * BINS)
                cells.append(nodes[node] << shift | (rest // BINS) << BIN_BITS | rest % BINS)
                held.append(n[full].astype(np.int64))
                ones.append(n1[full].astype(np.int64))
            cell = np.concatenate(cells).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([batch.column("forest")[row].as_py()] * len(cell)), pa.array(cell),
                                              pa.array(np.concatenate(held)), pa.array(np.concatenate(ones))], ["forest", "cell", "n", "n1"])


def _best_cuts(table: pa.Table, level: int, settings: Settings) -> pa.Table:
    """The best cut of every open node of one forest, from its counts; a root without one is kept as a leaf."""
    cell, n, n1 = (table.column(c).to_numpy() for c in ("cell", "n", "n1"))
    k, low = settings.tried, (1 << NODE_BITS) - 1
    code = cell >> (FEATURE_BITS + BIN_BITS)
    whole = (code & low) == 0
    total, ones = np.zeros(settings.trees + 1), np.zeros(settings.trees + 1)
    total[code[whole] >> NODE_BITS], ones[code[whole] >> NODE_BITS] = n[whole], n1[whole]
    nodes, which = np.unique(code[~whole], return_inverse=True)
    counts = np.zeros((2, len(nodes), k, BINS))
    place = which, (cell[~whole] >> BIN_BITS) & ((1 << FEATURE_BITS) - 1), cell[~whole] & (BINS - 1)
    counts[0][place], counts[1][place] = n[~whole], n1[~whole]
    tree = nodes >> NODE_BITS
    least = np.maximum(settings.min_leaf_share * total[tree], 1)[:, None, None]
    left, left1 = counts.cumsum(axis=3)[..., :-1]
    all_, all1 = counts[:, :, 0].sum(axis=2)
    right, right1 = all_[:, None, None] - left, all1[:, None, None] - left1
    with np.errstate(divide="ignore", invalid="ignore"):
        purity = (left1 ** 2 + (left - left1) ** 2) / left + (right1 ** 2 + (right - right1) ** 2) / right
        before = (all1 ** 2 + (all_ - all1) ** 2) / all_
    purity[(left < least) | (right < least)] = -1
    flat = purity.reshape(len(nodes), k * (BINS - 1))
    best = flat.argmax(axis=1) if len(nodes) else np.zeros(0, np.int64)
    row = np.arange(len(nodes))
    found = flat[row, best] > before * (1 + 1e-12)
    feature, cut = _tried(nodes, settings)[row, best // (BINS - 1)], best % (BINS - 1)
    pick = lambda a: a.reshape(flat.shape)[row, best]
    shares, opens = [], []
    for size, one in ((pick(left), pick(left1)), (pick(right), pick(right1))):
        shares.append(one / np.maximum(size, 1))
        opens.append((size >= 2 * least[:, 0, 0]) & (one > 0) & (one < size))
    out = {"tree": tree, "node": nodes & low, "feature": np.where(found, feature, -1), "cut": np.where(found, cut, 0), "total": total[tree],
           "share": all1 / np.maximum(all_, 1), "left_share": shares[0], "right_share": shares[1],
           "left_open": opens[0] & found, "right_open": opens[1] & found}
    if level:
        out = {c: v[found] for c, v in out.items()}
    else:  # a tree whose sample is empty votes like all rows
        none = np.setdiff1d(np.arange(settings.trees), tree)
        fill = {"tree": none, "node": 1, "feature": -1, "share": ones[-1] / max(total[-1], 1)}
        out = {c: np.concatenate([v, np.broadcast_to(np.asarray(fill.get(c, 0), v.dtype), len(none))]) for c, v in out.items()}
    out["forest"] = pa.array([table.column("forest")[0].as_py()] * len(out["tree"]), pa.string())
    return pa.table({c.split()[0]: out[c.split()[0]] for c in _CUTS.split(", ")})


_CUTS = NODES.replace("threshold double", "cut long")


def grow_forests(packed: DataFrame, members: DataFrame, settings: Settings) -> DataFrame:
    """The nodes of every forest in ``members`` (forest, part), fitted on the blocks of its parts."""
    spark = packed.sparkSession
    ship_package(spark)
    members = members.select(F.col("forest").cast("string").alias("forest"), F.col("part").cast("string").alias("part"))
    edges, send = checkpoint(_edges(packed, members, settings)), _sender(members)
    work = packed.select("part", "h", "y", "x").join(send(members), "part").join(send(edges), "forest")
    done, level = None, 0
    while True:
        found = checkpoint(_grown(work, edges, done, level, settings, send))
        done = found if done is None else done.unionByName(found)
        unfinished = found.where("left_open or right_open").select("forest").distinct()
        if unfinished.isEmpty():
            return done
        work = work.join(send(unfinished), "forest", "left_semi")
        level += 1


def _grown(work: DataFrame, edges: DataFrame, nodes: DataFrame | None, level: int, settings: Settings, send) -> DataFrame:
    """The nodes that one more level adds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counts(batches, level, settings)

    def cut(table: pa.Table) -> pa.Table:
        return _best_cuts(table, level, settings)

    counts = _with_trees(work, nodes, send).mapInArrow(count, "forest string, cell long, n long, n1 long")
    sums = counts.groupBy("forest", "cell").agg(F.sum("n").alias("n"), F.sum("n1").alias("n1"))
    cuts = sums.groupBy("forest").applyInArrow(cut, _CUTS).join(edges, "forest")
    threshold = F.element_at("edges", (F.col("feature") * (BINS - 1) + F.col("cut") + 1).cast("int"))
    return cuts.withColumn("threshold", F.when(F.col("feature") >= 0, threshold).otherwise(0.0)).select(*(c.split()[0] for c in NODES.split(", ")))


def score_forests(packed: DataFrame, members: DataFrame, nodes: DataFrame, settings: Settings) -> DataFrame:
    """Every row of the parts that ``members`` gives a forest: forest, part, tag, label, probability of label 1, prediction."""
    ship_package(packed.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x, forest = _values(batch, "x", row).reshape(-1, settings.features), _forest_of(batch, row, settings.trees)
                votes = np.zeros(len(x))
                for start in range(0, settings.trees, TREES_PER_PASS):
                    votes += forest.share[forest.reached(x, np.arange(start, min(start + TREES_PER_PASS, settings.trees)))].sum(axis=1)
                same = {c: pa.array([batch.column(c)[row].as_py()] * len(x), pa.string()) for c in ("forest", "part")}
                share = votes / settings.trees
                yield pa.RecordBatch.from_pydict({**same, "tag": batch.column("tag")[row].values.cast(pa.string()),
                                                  "label": batch.column("y")[row].values, "probability": pa.array(share)})

    members = members.select(F.col("forest").cast("string").alias("forest"), F.col("part").cast("string").alias("part"))
    send = _sender(members)
    work = _with_trees(packed.select("part", "x", "y", "tag").join(send(members), "part"), nodes, send)
    rows = work.mapInArrow(score, "forest string, part string, tag string, label double, probability double")
    return rows.withColumns({"label": F.col("label").cast("long"), "prediction": (F.col("probability") > 0.5).cast("long")})
