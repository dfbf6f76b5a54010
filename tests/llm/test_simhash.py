"""SimHash against hashing one shingle at a time and comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tickwise.llm import simhash


def plain(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + shingle]) for i in range(max(len(words) - shingle + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints, ids):
    root = list(range(len(prints)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                root[find(i)] = find(j)
    groups = {}
    for i, key in enumerate(ids):
        groups.setdefault(find(i), []).append(key)
    return [min((k for k in groups[find(i)] if k is not None), default=None) for i in range(len(ids))]


TEXTS = ["", None, "One", "one TWO", "a b c", "A  b\tc\n", "É é È", "w " * 5000, "x y z " * 40 + "q", "x y z " * 40]


def test_fingerprints_equal_plain_ones():
    assert simhash.fingerprints(pa.array(TEXTS)).tolist() == [plain(t) for t in TEXTS]
    assert simhash.fingerprints(pa.array([], pa.string())).tolist() == []


@pytest.mark.parametrize("crowd", [50, 3])
def test_components_equal_all_pairs(spark, monkeypatch, crowd):
    """Made-up fingerprints: chains and crowds of near ones, and others that share half their bits."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    draw = random.Random(crowd)
    prints = [0, 1, 3]
    for _ in range(25):
        now = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 12])):
            prints.append(now)
            now ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
        prints += [now ^ (draw.getrandbits(30) << draw.choice([0, 34])) for _ in range(6)]
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    got = dict(simhash._rooted(spark.createDataFrame([(p,) for p in signed], "fp long")).collect())
    assert [got[s] for s in signed] == least_reachable(prints, signed)


def test_documents_keep_one_of_each_component(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["alpha", "beta", "gamma", "delta", "eps"]) for _ in range(draw.randint(1, 400))) for _ in range(40)]
    texts += [t + " end" for t in texts[:25]] + TEXTS + TEXTS[:3]
    draw.shuffle(texts)
    rows = [(i + 5 if i % 17 else None, t, "clash") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    prints = [plain(r[1]) for r in rows]
    want = least_reachable(prints, [r[0] for r in rows])
    got = simhash.near_duplicates(docs).collect()
    order = lambda r: tuple(str(x) for x in r)
    assert sorted(map(order, got)) == sorted(order((r[0], f"{p:016x}", w)) for r, p, w in zip(rows, prints, want))
    left = simhash.keep_one(docs)
    assert left.schema == docs.schema
    assert sorted(r.doc_id for r in left.where("doc_id is not null").collect()) == sorted({*want} - {None})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == [] and simhash.keep_one(docs).collect() == []


def test_columns_of_any_name_pass_through(spark):
    names = ["_id", "_print", "_key", "_text", "c1"]
    docs = spark.createDataFrame([(i, "word " * (i % 4), *[f"{n}{i}" for n in names]) for i in range(12)], ["doc_id", "text", *names])
    got = simhash.keep_one(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(simhash.near_duplicates(docs).toPandas()["component_id"].unique())
    assert all([r[n] for n in names] == [f"{n}{r.doc_id}" for n in names] for r in got)
