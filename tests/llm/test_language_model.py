"""The language model: slopes against differences, exact base scores, chances that add up, held-out gain."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tickwise.llm import language_model, recurrent


def test_slopes_equal_differences():
    draw = np.random.default_rng(0)
    model = recurrent.RecurrentModel(draw.integers(0, 50, recurrent.HEAD + recurrent.TAIL_CLASSES))
    for name in model.weights:
        model.weights[name] = model.weights[name].astype(np.float64) * 3
    before, ids = draw.integers(0, recurrent.HEAD + recurrent.TAIL_CLASSES, (2, 6, 5))
    fresh = draw.random((6, 5)) < 0.3
    state = draw.normal(size=(5, recurrent.HIDDEN)).astype(np.float32)
    _, slopes, _ = model.slopes(state, before, ids, fresh)
    for name, weight in model.weights.items():
        for _ in range(4):
            at = tuple(draw.integers(0, n) for n in weight.shape)
            if name == "embed":
                at = (before[draw.integers(6), draw.integers(5)], at[1])
            if name == "words":
                at = (ids[0, 0] // recurrent.MEMBERS % recurrent.HEAD_CLASSES, *at[1:])
            old, losses = weight[at], []
            for move in (1e-3, -1e-3):
                weight[at] = old + move
                losses.append(model.slopes(state, before, ids, fresh)[0])
            weight[at] = old
            assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-3, rel=2e-2, abs=2e-2)


def test_scores_add_up_over_windows_and_words():
    draw = np.random.default_rng(3)
    model = recurrent.RecurrentModel()
    size = recurrent.HEAD + recurrent.TAIL_CLASSES
    text = draw.integers(0, size, 70)
    alone = model.score(text, np.array([0]))[0]
    together = model.score(np.concatenate([text[:5], text, text[:1]]), np.array([0, 5, 75]))
    assert together[1] == pytest.approx(alone, rel=1e-5)
    every = np.array([[*text[:20], last] for last in range(size)])
    chance = np.exp(model.score(every.ravel(), np.arange(size) * 21) - model.score(text[:20], np.array([0]))[0])
    assert chance.sum() == pytest.approx(1, rel=1e-4)


@pytest.mark.parametrize("frequent", [1 << 17, 20])
def test_document_scores(spark, monkeypatch, frequent):
    """Made-up texts in two languages: the base score is exact, and the model does better on held-out texts."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    draw = random.Random(7)
    tongues = [[a + b for a in "bcdfg" for b in "aeiou"], [a + b for a in "aeiou" for b in "lmnrs"]]
    texts = [" ".join(draw.choice(tongues[i % 2]).title() for _ in range(draw.randint(5, 80))) for i in range(1500)]
    texts += [None, "", "never seen before\tÉé", "x " * 30_000]
    rows = [(i if i != 3 else None, t, i % 5 == 1 or i >= 1500, 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, out boolean, score double")
    got = language_model.score_texts(docs, "out").collect()
    assert len(got) == len(rows) + 1
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts = Counter(w for _, t, out, _ in [*rows, rows[0]] if not out for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    truth = {i: split(t) for i, t, _, _ in rows}
    gain = 0.0
    for r in got:
        words = truth[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0
        gain += r.score - r.base_score if r.held_out and r.doc_id < 1500 else 0
    assert gain > 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, out boolean")
    assert [(r.n_tokens, r.n_known, r.base_score) for r in language_model.score_texts(docs, "out").collect()] == [(3, 0, 0.0)]
    assert language_model.score_texts(docs.limit(0), "out").collect() == []


def test_scores_dont_depend_on_the_layout(spark, monkeypatch):
    """Made-up texts in several shards, read by one task and by seven."""
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 4_000)
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choice("abcdefghijkl") for _ in range(draw.randint(5, 60))), i % 5 == 1) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, out boolean")
    one, seven = (dict(language_model.score_texts(docs.repartition(n), "out").select("doc_id", "score").collect()) for n in (1, 7))
    assert one == pytest.approx(seven, rel=1e-5)
