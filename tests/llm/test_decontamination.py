"""Benchmark passages against a search for every window at every place."""

from __future__ import annotations

import random
import re

from tickwise.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(texts, items, window):
    out = []
    for text in texts:
        words = WORD.findall(lower(text))
        hit, names = set(), set()
        for item, passage in items:
            sequence = WORD.findall(lower(passage))
            size = min(window, len(sequence))
            for j in range(len(sequence) - size + 1) if size else ():
                for i in range(len(words) - size + 1):
                    if words[i:i + size] == sequence[j:j + size]:
                        hit.update(range(i, i + size))
                        names.add(str(item) if item is not None else "")
        out.append((len(words), len(hit), sorted(names)))
    return out


def cases(seed, shortest):
    draw = random.Random(seed)
    text = lambda n, v: " ".join(draw.choice(["A", "b", "é", "d4", "ee", "Z"][:v]) + draw.choice(["", ",", ".\n"]) for _ in range(n))
    items = [(i, text(draw.randint(shortest, 9), draw.randint(2, 4))) for i in range(12)] + [(3, text(6, 3)), (None, text(7, 2))]
    items += [(90, ""), (91, None), (92, "?!")]
    texts = [text(draw.randint(0, 40), 6) + " " + draw.choice(items)[1:][0].__str__() for _ in range(150)] + ["", None, "..."]
    return texts, items


def test_hits_equal_every_window_search(spark, monkeypatch):
    for seed, shortest, block in ((1, 4, 1 << 20), (2, 1, 60), (3, 5, 100)):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        texts, items = cases(seed, shortest)
        docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, n_hit string")
        table = spark.createDataFrame(items, "item_id long, text string")
        got = sorted(decontamination.find_passages(docs, table, window=4).collect())
        assert [(r.n_words, r.n_hit, r["items"]) for r in got] == brute(texts, items, 4)


def test_removal_cuts_hits_and_keeps_clean_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Start here, {passage.upper()}! And then much more plain text follows after it, as it should.", "a"),
            (2, f"{passage} end", "b"), (3, "clean text stays", None), (None, None, "d"), (5, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _items string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    got = {r.doc_id: r.text for r in decontamination.remove_passages(docs, items).collect()}
    assert got == {1: "Start here, ! And then much more plain text follows after it, as it should.",
                   3: "clean text stays", None: None, 5: ""}


def test_removal_counts_the_hits_of_all_blocks_before_it_cuts(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    passages = [(i, " ".join(words[6 * i:6 * i + 12])) for i in range(9)]  # each shares six words with the next
    plain = lambda n: " ".join(f"plain{i}" for i in range(n))
    docs = spark.createDataFrame([(1, f"{' '.join(words)} {plain(61)}", "a"), (2, f"{' '.join(words)} {plain(50)}", "b"),
                                  (3, plain(5), None), (4, None, "d")], "c1 long, text string, _hits string")
    items = spark.createDataFrame(passages, "item_id long, text string")
    for block in (1 << 20, 100):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        got = decontamination.remove_passages(docs, items)
        assert got.schema == docs.schema
        assert {r[0]: r[1:] for r in got.collect()} == {1: (f" {plain(61)}", "a"), 3: (plain(5), None), 4: (None, "d")}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontamination.find_passages(docs, none).collect()] == [0]
    assert decontamination.remove_passages(docs, none).count() == 1
    assert decontamination.find_passages(docs.limit(0), none).collect() == []
