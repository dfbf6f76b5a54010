"""Merkle manifests against building the tree from sorted rows."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from tickwise.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The last node, and for every node what stands left and right of its way there."""
    ways = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, way in enumerate(ways):
            run = nodes[at[i] // 8 * 8:at[i] // 8 * 8 + 8]
            way.append(("".join(run[:at[i] % 8]), "".join(run[at[i] % 8 + 1:])))
            at[i] //= 8
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def plain(rows):
    """Rows (doc_id, lang, text, text read back) as a manifest describes them, by sorting."""
    order = lambda v: (v is not None, v)
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    groups = {g: sorted(groups[g], key=lambda r: (order(r[0]), leaf(*r[:3]))) for g in sorted(groups, key=order)}
    trees = {g: tree([leaf(*r[:3]) for r in held]) for g, held in groups.items()}
    root, last = tree([top for top, _ in trees.values()])
    for (g, held), end in zip(groups.items(), last):
        for at, (row, way) in enumerate(zip(held, trees[g][1])):
            way, folded = way + end, leaf(row[0], row[1], row[3])
            for left, right in way:
                folded = digest(left, folded, right)
            yield (row[0], g, at, leaf(*row[:3]), trees[g][0], root, digest(*(s for pair in way for s in pair)), folded, folded == root)


def described(spark, rows, deep=4):
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, back string")
    got = manifest.manifest(df.selectExpr("*", "1 AS at", "'x' AS node"), COLUMNS, received={"text": "back"}, deep=deep)
    return sorted(map(repr, map(tuple, got.collect())))


@pytest.mark.parametrize("deep", [1, 4])
def test_equals_a_tree_of_sorted_rows(spark, deep):
    """Small parts make many levels of parts from few rows."""
    draw = random.Random(deep)
    ids = draw.sample(range(-50, 40_000), 700) + [5 << 40, -(5 << 40), (1 << 63) - 1, -(1 << 63)]
    langs = ["en"] * 9 + ["de", None, "", "=", "é", "z"]
    rows = [(i, draw.choice(langs), draw.choice(["", None, "Text", "ü" * 3000]), None) for i in ids]
    rows = [(*r[:3], r[2].lower() if r[2] and r[0] % 3 == 0 else r[2]) for r in rows] + [(70_000, "one", "leaf", "Leaf")]
    assert described(spark, rows, deep) == sorted(map(repr, plain(rows)))


def test_null_and_repeated_keys(spark):
    rows = [(i % 7 if i % 5 else None, "en" if i % 3 else None, f"t{i % 4}", f"t{i % 4}") for i in range(90)]
    rows += [(i, "en", "x", "y") for i in range(3, 40)]
    assert described(spark, rows) == sorted(map(repr, plain(rows)))


def test_small_tables(spark):
    assert described(spark, []) == []
    rows = [(1, "en", "a", "a")]
    assert described(spark, rows) == sorted(map(repr, plain(rows)))
