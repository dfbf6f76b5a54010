"""Secret spans against the plain patterns, the field against all tag sequences. All credentials are made up."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tickwise.llm import secrets

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain(text):
    text = text or ""
    out = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 12]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(out + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    piece = ["token", "TOKEN=", "password : ", "api_key='", "apikey", "AKIA", "AKIAABCDEFGHIJKLMN", "Z9", "0123456789abcdef",
             "deadbeef", "é", " ", "\n", "=", "secret=token=abcdefghijkl", "x.y-z/w+v_u", '"', "plain", "words", "ſecret=abcdefghijklmn"]
    texts = ["".join(draw.choice(piece) for _ in range(draw.randint(0, 25))) for _ in range(400)]
    word = lambda: "".join(draw.choice("abcdefghé") for _ in range(draw.randint(2, 8)))
    value = lambda: "".join(draw.choice("ABCXYZabcxyz0123456789") for _ in range(30))
    texts += [" ".join([*(word() for _ in range(20)), f"token = {value()}", *(word() for _ in range(9))]) for _ in range(200)]
    texts += [" ".join(word() for _ in range(60)) for _ in range(200)]
    texts += ["the credential = " + value() + " is new", None, "", "w " * 100_000]
    return [(i, t) for i, t in enumerate(texts)] + [(None, "token=abcdefghijklmnop"), (1, texts[1])]


def test_pattern_spans_are_all_found_and_masked(spark, rows):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string")
    got = secrets.find_secrets(docs).collect()
    kind = {k: i for i, k in enumerate(secrets.KINDS)}
    have = sorted((str(r.doc_id), [(s.start, kind[s.kind], s.end) for s in r.spans if s.kind != "learned"]) for r in got)
    assert have == sorted((str(i), plain(t)) for i, t in rows)
    assert any(s.kind == "learned" for r in got if r.doc_id == 800 for s in r.spans)  # a name no pattern knows
    assert not any(r.spans for r in got if r.doc_id is not None and 600 <= r.doc_id < 800)
    masked = secrets.mask_secrets(docs)
    assert masked.schema == docs.schema and masked.count() == len(rows)
    left = {r.doc_id: r.text for r in masked.collect()}
    assert left[None] == "[secret]" and left[801] is None and left[700] == rows[700][1]


def test_secrets_that_go_on_after_a_pattern_are_masked_whole(spark, rows):
    draw = random.Random(4)
    value = lambda: "".join(draw.choice("ABCXYZabcxyz0123456789") for _ in range(20))
    more = ["he says password=Abcdefghij12$restOfIt to them", "he says password=Zb3cXy9a1Cz7!x0Y4b8 to them"]
    more += [f"so {rows[600 + i][1][:90]} password={value()} {rows[600 + i][1][90:]}" for i in range(200)]
    docs = spark.createDataFrame([*rows, *((900 + i, t) for i, t in enumerate(more))], "doc_id long, text string")
    left = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert [left[900], left[901]] == ["he says [secret] to them"] * 2
    spans = {r.doc_id: r.spans for r in secrets.find_secrets(docs).collect()}
    assert [(s.start, s.end) for s in spans[900] if s.kind == "assign"] == [(8, 29)]


def test_secrets_of_several_tokens_are_learnt_as_one_span(spark, rows):
    field = secrets.fit_field(spark.createDataFrame(rows, "doc_id long, text string"), "text")
    texts = pa.array([rows[800][1]])
    words = secrets.split_words(texts)
    tokens, word = secrets.split_tokens(words)
    tags = field.tag(words, tokens, word)[:tokens.first[1]].tolist()
    begin = tags.index(secrets.BEGIN)
    assert tags[begin:begin + 5] == [secrets.BEGIN, *[secrets.INSIDE] * 4]
    (start, kind, end), = secrets.find_spans(texts, field)[0][1]
    assert (texts[0].as_py()[start:end], kind) == (rows[800][1].split()[3], 3)


def test_tokens_are_cut_where_letters_meet_digits_and_at_signs():
    tokens, word = secrets.split_tokens(secrets.split_words(pa.array(["é1 pass=Ab12$c", None, "$x"])))
    assert [t.decode() for t in tokens.array().to_pylist()] == ["é", "1", "pass", "=", "Ab", "12$", "c", "$", "x"]
    assert word.tolist() == [0, 0, 1, 1, 1, 1, 1, 2, 2] and tokens.first.tolist() == [0, 7, 7, 9]


def test_decoding_finds_the_best_of_all_tag_sequences():
    draw, field = np.random.default_rng(1), secrets.SecretField()
    field.step = draw.normal(size=(3, 3))
    lines = [1, 4, 0, 5, 2]
    score, first = draw.normal(size=(sum(lines), 3)) * 2, np.append(0, np.cumsum(lines))
    step, tags = field._steps(), field.decode(score, first)
    worth = lambda s, path: sum(s[i, t] for i, t in enumerate(path)) + sum(step[a, b] for a, b in itertools.pairwise(path))
    for a, b in itertools.pairwise(first):
        paths = [p for p in itertools.product(range(3), repeat=b - a) if not p or p[0] != secrets.INSIDE]
        assert tuple(tags[a:b]) == max(paths, key=lambda p: worth(score[a:b], p))


def test_chances_equal_those_over_all_tag_sequences():
    draw, field = np.random.default_rng(2), secrets.SecretField()
    field.step = draw.normal(size=(3, 3))
    score, step = draw.normal(size=(2, 4, 3)), field._steps()
    chance, _ = field._chances(score)
    for one, got in zip(score, chance):
        want = np.zeros((4, 3))
        for path in itertools.product(range(3), repeat=4):
            if path[0] != secrets.INSIDE:
                weight = np.exp(sum(one[i, t] for i, t in enumerate(path)) + sum(step[a, b] for a, b in itertools.pairwise(path)))
                want[range(4), path] += weight
        assert np.allclose(got, want / want.sum(1, keepdims=True))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.find_secrets(docs).collect() == [] and secrets.mask_secrets(docs).collect() == []
