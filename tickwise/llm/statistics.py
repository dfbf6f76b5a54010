"""Rule statistics of whole texts, computed for all texts of a slice at once.

Windows of words are compared by 64-bit hashes. A null text counts as an empty one: every count is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.text import WORDS, Words, slices, split_words
from tickwise.session import ship_package

REPEAT_WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct",
          "n_top_word", "n_after_same", "n_upper", "n_digits", "n_marks", "n_wide"]

#: Ratios of the counts that say how a text is written rather than how long it is.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"), "repeated_words": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"), "distinct_words": ("n_distinct", "n_words"),
    "top_word": ("n_top_word", "n_words"), "same_as_last": ("n_after_same", "n_words"),
    "upper_case": ("n_upper", "word_chars"), "digits": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}
FEATURES = [*RATIOS, "log_words"]

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_SYMBOLS, _MARKS = _bytes("#*$%&|<>"), _bytes("!?;:.,\"'()[]{}=+/\\^~`@_-#*$%&|<>")
_DIGITS, _UPPER = _bytes("0123456789"), _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LEADS = np.array([not 0x80 <= b < 0xC0 for b in range(256)])  # first bytes of characters
_WIDE = np.arange(256) >= 0xC0


def _scramble(values: np.ndarray) -> np.ndarray:
    """64 well-mixed bits for each number."""
    x = values.astype(np.uint64) * _MIX + _MIX
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each offset and the next."""
    out = np.zeros(len(offsets) - 1, np.int64)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(flags, offsets[full], dtype=np.int64)
    return out


def repeated_words(ids: np.ndarray, first: np.ndarray, window: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words inside windows that the text holds twice or more."""
    n = len(ids) - window + 1
    covered = np.zeros(len(ids) + 1, np.int32)
    if n > 0:
        word, key = _scramble(ids), np.zeros(n, np.uint64)
        for i in range(window):
            key = key * np.uint64(0xD6E8FEB86659FD93) + word[i:i + n]
        doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
        inside = np.flatnonzero(doc[:n] == doc[window - 1:])
        key = key[inside] ^ _scramble(doc[inside])
        ordered = np.sort(key)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            maybe = np.zeros(1 << 20, bool)
            maybe[twice & np.uint64((1 << 20) - 1)] = True
            near = np.flatnonzero(maybe[key & np.uint64((1 << 20) - 1)])
            starts = inside[near[np.isin(key[near], twice)]]
            covered[starts] += 1
            covered[starts + window] -= 1  # starts are distinct, so each is counted
    return _sums(np.cumsum(covered[:-1]) > 0, first)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per text: lines that hold a word, and those among them that equal an earlier line."""
    text, edges = words.text, words.text_offsets
    begins = np.union1d(np.flatnonzero(text[:-1] == 10) + 1 if len(text) else [], edges[:-1]).astype(np.int64)
    begins = begins[begins < len(text)]
    ends = np.append(begins[1:], len(text))
    held = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    lines = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [
        None, pa.py_buffer(np.append(begins, len(text)).astype(np.int64)), pa.py_buffer(text)])
    ends_with_break = np.zeros(len(begins), bool)
    if len(begins):
        ends_with_break = text[ends - 1] == 10
    if ends_with_break.any():  # the last line of a text has no line break of its own
        bare = np.ones(len(text), bool)
        bare[ends[ends_with_break] - 1] = False
        size = ends - begins - ends_with_break
        lines = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [
            None, pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int64)), pa.py_buffer(text[bare])])
    doc = np.searchsorted(edges, begins, "right") - 1
    same = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n = len(edges) - 1
    total = np.bincount(doc[held], minlength=n)
    distinct = np.unique(doc[held] * np.int64(len(begins) + 1) + same[held]) // (len(begins) + 1)
    return total, total - np.bincount(distinct, minlength=n)


def count_all(texts: pa.Array) -> dict[str, np.ndarray]:
    """Every count of COUNTS for every text."""
    words = split_words(texts, WORDS)
    ids, distinct = words.encode()
    ids = ids.astype(np.int64)
    doc, first, edges = words.doc, words.first, words.offsets[words.first]
    n = len(first) - 1
    pair, times = np.unique(doc * np.int64(len(distinct) + 1) + ids, return_counts=True)
    owner = pair // (len(distinct) + 1)
    top = np.zeros(n, np.int64)
    np.maximum.at(top, owner, times)
    after = np.zeros(len(ids), bool)
    after[1:] = (ids[1:] == ids[:-1]) & (doc[1:] == doc[:-1])
    lines, duplicates = _lines(words)
    chars = lambda table: _sums(table[words.data], edges)
    return {"n_words": words.counts, "word_chars": chars(_LEADS), "n_symbols": chars(_SYMBOLS),
            "n_dup_lines": duplicates, "n_repeat_words": repeated_words(ids, first), "n_lines": lines,
            "n_distinct": np.bincount(owner, minlength=n), "n_top_word": top, "n_after_same": _sums(after, first),
            "n_upper": chars(_UPPER), "n_digits": chars(_DIGITS), "n_marks": chars(_MARKS), "n_wide": chars(_WIDE)}


def with_counts(docs: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """The columns ``carry`` and a long column for each of COUNTS."""
    ship_package(docs.sparkSession)
    names = [f"c{i}" for i in range(len(carry))]  # columns may have any names, also those of the counts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "_text"):
                counts = count_all(rows.column("_text"))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in names), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                    [*names, *COUNTS])

    schema = ", ".join([*(f"{c} {docs.schema[of].dataType.simpleString()}" for c, of in zip(names, carry)),
                        *(f"{c} long" for c in COUNTS)])
    rows = docs.select(*[F.col(of).alias(c) for c, of in zip(names, carry)], F.col(text).alias("_text"))
    return rows.mapInArrow(count, schema).withColumnsRenamed(dict(zip(names, carry)))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row of FEATURES per text, on a log scale so that no single text stretches it; ratios over nothing are 0."""
    ratio = [counts[a] / np.maximum(counts[b], 1) for a, b in RATIOS.values()]
    return np.log1p(np.column_stack([*ratio, counts["n_words"]]).astype(np.float64))
