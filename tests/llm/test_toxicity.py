"""Toxicity scores: features against plain sets, held-out accuracy, odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tickwise.llm import toxicity
from tickwise.llm.text import fold


def test_features_count_distinct_words_per_gram():
    texts = ["Idiots, idiotic IDIOT idiot!", None, "", "x", "né né", "ab " * 500, "дурак, дурацкий 😀дурак"]
    doc, column, value = toxicity.text_features(pa.array(texts))
    got = [sorted(value[doc == i].tolist()) for i in range(len(texts))]
    for text, values in zip(texts, got):
        words = {w.strip(",!").lower() for w in (text or "").split()}
        grams: dict = {}
        for word in words:
            marked = f" {word} "
            for n in toxicity.SIZES:
                for i in range(len(marked) - n + 1):
                    grams.setdefault(marked[i:i + n], []).append(word)
        assert np.allclose(values, sorted(np.log2(len(w) + 1) for w in grams.values()))


def test_held_out_rows_are_told_apart(spark):
    """Made-up texts; a made-up insult marks the toxic ones."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8)))
    rows, labels = [], []
    for i in range(800):
        words = [word() for _ in range(draw.randint(5, 60))]
        toxic = draw.random() < 0.15
        if toxic:
            words[draw.randrange(len(words))] = draw.choice(["Zornwicht!", "zornwichtig", "ZORNWICHT"])
        rows.append((i, " ".join(words), 1))
        labels.append((i, 1, int(toxic)))
    rows += [(None, None, 1), (900, "", 1), (901, "zornwicht " * 50_000, 1), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").withColumn("out", fold("doc_id", 4) == 2)
    table = spark.createDataFrame([*labels, (None, 0, 1), (3, 0, None)], "doc_id long, quality int, toxic int")
    got = toxicity.score_toxicity(docs, table, "out").collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    truth = {i: t for i, _, t in labels}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(held) > 100 and sum(r.predicted == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    assert {r.doc_id: r.predicted for r in got}[901] == 1
    assert {r.score for r in toxicity.score_toxicity(docs, table.limit(0), "out").collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), table, "out").collect() == []


def test_log_count_ratios_equal_plain_ones():
    draw = random.Random(2)
    toxic, other = ([draw.randint(0, 9) for _ in range(50)] for _ in range(2))
    ratio, kept = toxicity.log_count_ratio(np.array(toxic), np.array(other), 10, 12)
    for r, t, o, k in zip(ratio, toxic, other, kept):
        assert np.isclose(r, np.log((t + 1) / 12 / ((o + 1) / 14))) and k == (t + o > 0)
