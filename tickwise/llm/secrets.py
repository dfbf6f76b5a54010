"""Secrets in text: fixed patterns, and a conditional random field for those the patterns miss.

Words are cut into tokens where letters meet digits and around quotes, brackets and signs that assign or
list. The field tags every token as the begin of a secret, inside one, or outside. A token speaks by its shape
and letters, to its neighbours too, and by those of the word it is from; the file speaks by how many of its
words hold digits. Weights are learnt from at most ``FIT_WINDOWS`` windows around secrets that a pattern
names, and as many around other tokens, those of the smallest hashes. Viterbi decoding runs over the lines in which any word could be tagged at all;
elsewhere "outside" is known to win. What it tags is a span of kind ``learned``, unless patterns' spans
hold all of it.

Offsets count code points, ends are exclusive. Null texts count as empty and hold nothing; every row is
searched for itself, whatever its id.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.store import hashed_sample, saved
from tickwise.llm.text import WORDS, Words, slices, split_words, text_bytes
from tickwise.session import ship_package
from tickwise.sources.tables import read_table

KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS, _HEX = re.compile(r"AKIA[A-Z0-9]{14,}"), re.compile(r"[0-9a-f]{16,}")
#: A secret that a pattern finds goes on to the next space, quote, bracket or sign that lists.
_REST = re.compile(r"""[^\s"'`,;()\[\]{}<>&|]*""")
_APART_SIGNS, _AROUND = "\"'`,;:=()[]{}<>&|", "\"'`.,;:()[]{}<>&|"
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_IS_HEX = np.array([chr(c) in "0123456789abcdef" for c in range(256)])

#: Of characters in tokens: letter, digit, sign that stands apart, sign that belongs to what precedes it.
_LETTER, _DIGIT, _APART, _JOINS = range(4)
_KIND = np.array([_DIGIT if chr(c) in "0123456789" else _APART if chr(c) in _APART_SIGNS else
                  _LETTER if c >= 128 or chr(c).isalpha() else _JOINS for c in range(256)], np.int8)

FIT_WINDOWS, WINDOW, STEPS, RATE, PENALTY = 2_000, 24, 100, 0.1, 1e-3
BEGIN, INSIDE, OUTSIDE = range(3)
NEVER = -1e4
NEIGHBOURS = (-3, -2, -1, 0, 1)  # a name, a sign and a quote may come before a secret
_WIDTHS = (10, 16, 5, 7, 5, 512)  # of the word features, in the order of word_features
_FIRST = np.cumsum((0, *_WIDTHS))
_LEVELS = 6  # of the file feature


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of the patterns."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), kind, m.end()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    return sorted(found)


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places that the spans hold, as spans that neither overlap nor touch, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _may_match(words: Words) -> np.ndarray:
    """The texts that hold a name, a key's first letters or a run of hex digits; no other can match a pattern."""
    raw = words.text.tobytes()
    places: list[int] = []
    for name, where in [*((n, raw.lower()) for n in _NAMES), (b"AKIA", raw)]:
        at = where.find(name)
        while at >= 0:
            places.append(at)
            at = where.find(name, at + 1)
    run = _IS_HEX[words.text]
    for step in (1, 2, 4, 8):
        run = run[:-step] & run[step:] if len(run) > step else run[:0]
    places = np.concatenate([np.array(places, np.int64), np.flatnonzero(run)])
    return np.unique(np.searchsorted(words.text_offsets, places, "right") - 1)


def split_tokens(words: Words) -> tuple[Words, np.ndarray]:
    """The tokens of the words, and the word that each is from."""
    own = _KIND[words.data] != _JOINS
    own[words.offsets[:-1]] = True
    kind = _KIND[words.data[np.maximum.accumulate(np.where(own, np.arange(len(own)), 0))]]
    begins = np.zeros(len(own), bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins[words.offsets[:-1]] = True
    offsets = np.append(np.flatnonzero(begins), len(own))
    word = np.searchsorted(words.offsets, offsets[:-1], "right") - 1
    return Words(words.data, offsets, words.starts[word] + offsets[:-1] - words.offsets[word],
                 np.searchsorted(offsets, words.offsets[words.first]), words.text, words.text_offsets), word


def _coded(words: Words, tokens: Words, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of the distinct words and tokens, and which of them each token, its word, and each word is."""
    coded = pa.concat_arrays([tokens.array(), words.array()]).dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False)
    own, whole = ids[:len(word)], ids[len(word):]
    return word_features(coded.dictionary), own, whole[word], whole


def word_features(words: pa.Array) -> np.ndarray:
    """For each word the numbers of its features: length, kinds of characters, share of digits, changes of
    kind, last character, letters."""
    data, offsets = text_bytes(words)
    kind = np.select([(data >= 97) & (data <= 122), (data >= 65) & (data <= 90), (data >= 48) & (data <= 57), data >= 128],
                     [0, 1, 2, 0], 3)
    size = np.maximum(np.diff(offsets), 1)
    begin = np.minimum(offsets[:-1], max(len(data) - 1, 0))
    if not len(data):
        return np.zeros((len(words), len(_WIDTHS)), np.int64) + _FIRST[:-1]
    held = [np.add.reduceat(kind == k, begin, dtype=np.int64) for k in range(4)]
    change = np.append(False, kind[1:] != kind[:-1])
    change[begin] = False
    place = np.arange(len(data)) - np.repeat(begin, np.diff(offsets))
    letters = np.where(kind < 2, data | 32, 0).astype(np.uint64) * (place.astype(np.uint64) * np.uint64(2654435761) + np.uint64(97))
    last = data[begin + size - 1]
    columns = [np.searchsorted([3, 5, 8, 12, 16, 20, 32, 48, 64], size, "left"), sum((h > 0) << k for k, h in enumerate(held)),
               4 * held[2] // size, np.searchsorted([1, 2, 4, 8, 16, 32], np.add.reduceat(change, begin, dtype=np.int64), "right"),
               np.select([last == 61, last == 58, (last == 34) | (last == 39), kind[begin + size - 1] == 3], [1, 2, 3, 4], 0),
               (np.add.reduceat(letters, begin) >> np.uint64(7)) % np.uint64(_WIDTHS[-1])]
    return np.column_stack(columns).astype(np.int64) + _FIRST[:-1]


def _digit_level(words: Words, distinct: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Per text, the share of its words that hold digits, in _LEVELS steps."""
    digits = np.append(0, np.cumsum(((distinct[:, 1] - _FIRST[1]) >> 2 & 1)[ids])) if len(ids) else np.zeros(1, int)
    n = np.maximum(words.counts, 1)
    return np.minimum(np.ceil(10 * (digits[words.first[1:]] - digits[words.first[:-1]]) / n), _LEVELS - 1).astype(np.int64)


class SecretField:
    """Weights for tokens by feature, place and tag, for files by level and tag, and between neighbouring tags.

    The last place is that of the word which a token is from.
    """

    def __init__(self) -> None:
        self.word = np.zeros((len(NEIGHBOURS) + 1, _FIRST[-1], 3))
        self.file = np.zeros((_LEVELS, 3))
        self.step = np.zeros((3, 3))
        self.learnt = False

    def tables(self, features: np.ndarray) -> np.ndarray:
        """What each distinct token or word adds for each tag, by where it stands."""
        return sum(np.take(self.word, column, 1) for column in features.T)

    def fit(self, features: np.ndarray, ids: np.ndarray, whole: np.ndarray, level: np.ndarray, tags: np.ndarray) -> None:
        """Maximum likelihood by Adam. ids, whole (of each token's word) and tags: a row per window, padded with -1."""
        n, length = ids.shape
        real = tags >= 0
        shifted = [np.full_like(ids, -1) for _ in NEIGHBOURS]
        for at, move in zip(shifted, NEIGHBOURS):
            at[:, max(0, -move):length - max(0, move)] = ids[:, max(0, move):length + min(0, move)]
            if move:
                at[::2] = -1  # every other window is silent about neighbours, so that shape tells by itself
        shifted.append(whole)
        gold = np.where(real, tags, OUTSIDE)
        both = (real[:, 1:] & real[:, :-1]).astype(float)
        gold_steps = np.bincount((3 * gold[:, :-1] + gold[:, 1:]).ravel(), both.ravel(), 9).reshape(3, 3)
        params = [self.word, self.file, self.step]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for turn in range(1, STEPS + 1):
            table = np.concatenate([self.tables(features), np.zeros((len(self.word), 1, 3))], 1)
            score = sum(np.take(t, at, 0, mode="wrap") for t, at in zip(table, shifted)) + self.file[level][:, None]
            score = np.where(real[..., None], score, [NEVER, NEVER, 0.0])
            chance, pairs = self._chances(score)
            miss = (chance - np.eye(3)[gold]) * real[..., None]
            slopes = [np.zeros_like(p) for p in params]
            for place, at in enumerate(shifted):
                by_word = np.stack([np.bincount(at.ravel() + 1, miss[..., t].ravel(), len(features) + 1)[1:] for t in range(3)], 1)
                for column in features.T:
                    for t in range(3):
                        slopes[0][place, :, t] += np.bincount(column, by_word[:, t], _FIRST[-1])
            np.add.at(slopes[1], level, miss.sum(1))
            slopes[2] += np.einsum("ijkl,ij->kl", pairs, both) - gold_steps
            for p, slope, (first, second) in zip(params, slopes, moments):
                slope = slope / n + PENALTY * p
                first += 0.1 * (slope - first)
                second += 0.01 * (slope ** 2 - second)
                p -= RATE * (first / (1 - 0.9 ** turn)) / (np.sqrt(second / (1 - 0.99 ** turn)) + 1e-8)
        self.learnt = True

    def _steps(self) -> np.ndarray:
        allowed = self.step.copy()
        allowed[OUTSIDE, INSIDE] = NEVER
        return allowed

    def _chances(self, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward: the chance of each tag at each word, and of each pair of neighbouring tags."""
        step, length = np.exp(self._steps()), score.shape[1]
        own = np.exp(score - np.maximum(np.maximum(score[..., 0], score[..., 1]), score[..., 2])[..., None])
        ahead, back = own.copy(), np.ones_like(own)
        ahead[:, 0, INSIDE] = 0
        share = lambda x: x / (x @ np.ones(3))[..., None]  # only ratios between tags matter at a place
        for i in range(1, length):
            ahead[:, i] *= share(ahead[:, i - 1]) @ step
            j = length - 1 - i
            back[:, j] = share((own[:, j + 1] * back[:, j + 1]) @ step.T)
        pairs = (share(ahead)[:, :-1, :, None] * step) * (own[:, 1:] * back[:, 1:])[:, :, None]
        return share(ahead * back), pairs / (pairs.reshape(*pairs.shape[:2], 9) @ np.ones(9))[..., None, None]

    def decode(self, score: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest tags of some lines, by Viterbi; line i has the words first[i] to first[i + 1]."""
        step, size = self._steps(), np.diff(first)
        order = np.argsort(-size, kind="stable")
        begin, size = first[:-1][order], size[order]
        best, came = score.copy(), np.zeros(score.shape, np.int8)
        best[begin[size > 0], INSIDE] += NEVER
        for i in range(1, size.max(initial=0)):
            at = begin[:np.searchsorted(-size, -i)] + i
            through = best[at - 1][:, :, None] + step
            came[at] = through.argmax(1)
            best[at] += through.max(1)
        tags = np.full(len(score), OUTSIDE)
        for i in range(size.max(initial=0) - 1, -1, -1):
            n, longer = np.searchsorted(-size, -i), np.searchsorted(-size, -i - 1)
            at = begin[:n] + i
            tags[at[longer:]] = best[at[longer:]].argmax(1)
            tags[at[:longer]] = came[at[:longer] + 1, tags[at[:longer] + 1]]
        return tags

    def tag(self, words: Words, tokens: Words, word: np.ndarray) -> np.ndarray:
        """The tag of every token."""
        tags = np.full(len(word), OUTSIDE)
        if not self.learnt or not len(tags):
            return tags
        features, ids, whole, word_ids = _coded(words, tokens, word)
        table, doc = self.tables(features), tokens.doc
        score = self.file[_digit_level(words, features, word_ids)][doc] + table[-1][whole]
        for place, move in enumerate(NEIGHBOURS):
            near = np.clip(np.arange(len(ids)) + move, 0, len(ids) - 1)
            score += table[place][ids[near]] * (doc[near] == doc)[:, None] if move else table[place][ids]
        # What a secret can gain at most by steps between tags: at each begin, with the step that leaves it, and inside.
        step = self._steps() - self.step[OUTSIDE, OUTSIDE]
        at_begin = max(0.0, step[:, BEGIN].max()) + max(0.0, step[:OUTSIDE, OUTSIDE].max())
        gain = score[:, :OUTSIDE] - score[:, OUTSIDE:]
        could = (gain[:, BEGIN] + at_begin > 0) | (gain[:, INSIDE] + step[:OUTSIDE, INSIDE].max() > 0)
        breaks = np.flatnonzero(words.text == 10)
        line = np.searchsorted(breaks, tokens.starts) + doc
        edges = np.append(np.flatnonzero(np.append(True, line[1:] != line[:-1])), len(line))
        some = np.flatnonzero(np.add.reduceat(could, edges[:-1], dtype=np.int64))
        size = np.diff(edges)[some]
        first = np.append(0, np.cumsum(size))
        at = np.arange(first[-1]) + np.repeat(edges[some] - first[:-1], size)
        tags[at] = self.decode(score[at], first)
        return tags


def _mark_values(tags: np.ndarray, tokens: Words, text: int, raw: str) -> None:
    """Tag the tokens of a text that hold what a pattern calls secret, without the name it is assigned to."""
    spans = [m.span(2) for m in _ASSIGN.finditer(raw) if len(m[2]) >= 12]
    spans += [m.span() for pattern in (_ACCESS, _HEX) for m in pattern.finditer(raw)]
    starts = tokens.starts[tokens.first[text]:tokens.first[text + 1]] - tokens.text_offsets[text]
    at = size = 0
    for a, b in _joined([(a, _REST.match(raw, b).end()) for a, b in _joined(spans)]):
        begin = size + len(raw[at:a].encode())
        at, size = b, begin + len(raw[a:b].encode())
        first = np.searchsorted(starts, begin, "right") - 1 + tokens.first[text]
        tags[first:np.searchsorted(starts, size) + tokens.first[text]] = INSIDE
        tags[first] = BEGIN


def fit_field(docs: DataFrame, text: str, seed: int = 0) -> SecretField:
    """Learn from windows of tokens: all around pattern secrets, and one of each text without any."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words = split_words(rows.column("text"), WORDS)
                tokens, word = split_tokens(words)
                features, ids, whole, word_ids = _coded(words, tokens, word)
                level = _digit_level(words, features, word_ids)
                packed = np.ravel_multi_index((features - _FIRST[:-1]).T, _WIDTHS)
                tags = np.full(len(ids), OUTSIDE)
                for i in _may_match(words):
                    _mark_values(tags, tokens, i, rows.column("text")[i].as_py())
                doc, hashed = tokens.doc, rows.column("hash").to_numpy()
                held = np.zeros(rows.num_rows, bool)
                held[doc[tags == BEGIN]] = True
                plain = np.flatnonzero(~held & (tokens.counts > 0))
                middle = np.concatenate([np.flatnonzero(tags == BEGIN), tokens.first[plain] + hashed[plain] % tokens.counts[plain]])
                out = {"secret": [], "hash": [], "level": [], "tokens": [], "words": [], "tags": []}
                for at in middle:
                    i = doc[at]
                    a, b = max(at - WINDOW, tokens.first[i]), min(at + WINDOW + 1, tokens.first[i + 1])
                    while tags[a] == INSIDE:  # a window doesn't begin inside a secret
                        a += 1
                    out["secret"].append(bool(tags[at] == BEGIN))
                    out["hash"].append(int(hashed[i] ^ (at - tokens.first[i]) * 7919))
                    out["level"].append(int(level[i]))
                    out["tokens"].append(packed[ids[a:b]])
                    out["words"].append(packed[whole[a:b]])
                    out["tags"].append(tags[a:b])
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                    [("secret", pa.bool_()), ("hash", pa.int64()), ("level", pa.int64()),
                     *((name, pa.list_(pa.int64())) for name in ("tokens", "words", "tags"))]))

    rows = docs.select(F.col(text).alias("text"), F.pmod(F.xxhash64(F.lit(seed), F.col(text)), F.lit(1 << 62)).alias("hash"))
    found = rows.mapInArrow(windows, "secret boolean, hash long, level long, tokens array<long>, words array<long>, tags array<long>")
    found = saved(found.distinct(), "secret-windows")  # copies of a text count once
    sample = [r for secret in (True, False) for r in
              hashed_sample(found.where(F.col("secret") == secret), FIT_WINDOWS, "hash", "tokens", "words", seed=seed).collect()]
    field = SecretField()
    if any(r["secret"] for r in sample):
        ids, whole, tags = (np.full((len(sample), 2 * WINDOW + 1), -1) for _ in range(3))
        inside = np.arange(2 * WINDOW + 1) < np.array([len(r["tokens"]) for r in sample])[:, None]
        packed, place = np.unique(np.concatenate([r[name] for name in ("tokens", "words") for r in sample]), return_inverse=True)
        ids[inside], whole[inside] = np.split(place, 2)
        tags[inside] = np.concatenate([r["tags"] for r in sample])
        features = np.column_stack(np.unravel_index(packed, _WIDTHS)) + _FIRST[:-1]
        field.fit(features, ids, whole, np.array([r["level"] for r in sample]), tags)
    return field


def _widened(raw: str, places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places with all that is joined to them: no part of a secret stays because its tokens look plain."""
    out, done = [], 0
    for a, b in places:
        a += len(raw[a:b]) - len(raw[a:b].lstrip(_AROUND))
        b = a + len(raw[a:b].rstrip(_AROUND))
        if b <= max(a, done):
            continue
        while a > done and not (raw[a - 1].isspace() or raw[a - 1] in _APART_SIGNS):
            a -= 1
        b = done = _REST.match(raw, b).end()
        out.append((a, a + len(raw[a:b].rstrip(_AROUND))))
    return _joined(out)


def find_spans(texts: pa.Array, field: SecretField) -> dict[int, tuple[str, list[tuple[int, int, int]]]]:
    """For each text with secrets: the text, and (start, kind, end) in order."""
    words = split_words(texts, WORDS)
    found = {int(i): pattern_spans(texts[i].as_py()) for i in _may_match(words)}
    tokens, word = split_tokens(words)
    tags = field.tag(words, tokens, word)
    for i, spans in found.items():
        if spans:  # what goes on after a pattern's end is secret too
            _mark_values(tags, tokens, i, texts[i].as_py())
    begins = np.flatnonzero(tags == BEGIN)
    breaks = np.flatnonzero(np.append(tags != INSIDE, True))
    ends = breaks[np.searchsorted(breaks, begins, "right")]
    stops = tokens.starts[ends - 1] + tokens.offsets[ends] - tokens.offsets[ends - 1]
    some, first = np.unique(np.searchsorted(tokens.first, begins, "right") - 1, return_index=True)
    for i, own in zip(some.tolist(), map(slice, first, np.append(first[1:], len(begins)))):
        raw, base = texts[i].as_py(), words.text_offsets[i]
        points = np.append(0, np.cumsum(words.text[base:words.text_offsets[i + 1]] & 0xC0 != 0x80))  # before each byte
        places = zip(points[tokens.starts[begins[own]] - base].tolist(), points[stops[own] - base].tolist())
        known = _joined([(a, b) for a, _, b in found.get(i, ())])
        for start, end in _widened(raw, list(places)):
            before = bisect.bisect_right(known, start, key=lambda span: span[0])
            if not (before and end <= known[before - 1][1]):
                found.setdefault(i, []).append((start, 3, end))
    return {i: (texts[i].as_py(), sorted(spans)) for i, spans in found.items() if spans}


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key and spans, an array of (start, end, kind) by start, then kind."""
    ship_package(docs.sparkSession)
    field = docs.sparkSession.sparkContext.broadcast(fit_field(docs, text))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found = find_spans(rows.column("text"), field.value)
                spans = [[{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in found[i][1]] if i in found else []
                         for i in range(rows.num_rows)]
                yield pa.RecordBatch.from_arrays([rows.column("key"), pa.array(spans, pa.list_(span))], ["key", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        search, f"key {kind}, spans array<struct<start: long, end: long, kind: string>>").withColumnRenamed("key", key)


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The rows, in all their columns, with every secret replaced by the mask."""
    ship_package(docs.sparkSession)
    field = docs.sparkSession.sparkContext.broadcast(fit_field(docs, text))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                if found := find_spans(rows.column(text), field.value):
                    texts = rows.column(text).to_pylist()
                    for i, (raw, spans) in found.items():
                        parts, at = [], 0
                        for start, _, end in spans:
                            if start >= at:
                                parts += [raw[at:start], mask]
                            at = max(at, end)
                        texts[i] = "".join([*parts, raw[at:]])
                    at = rows.schema.get_field_index(text)
                    rows = rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))
                yield rows

    return docs.mapInArrow(clean, docs.schema)


def _listed(spans: str, *kinds: str) -> Column:
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each pattern, and where all of them are."""
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_listed("spans", *KINDS[:3]), 256).alias("base_sha256"), _listed("spans", *KINDS).alias("spans"))
