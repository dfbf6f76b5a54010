"""Whole texts as numpy word arrays, for operators that run inside Arrow batches.

``split_words`` cuts every text of a batch at separator bytes in one vectorised pass. A null text has
no words. ``slices`` bounds how many bytes of text are worked on at once; a single longer text is one
slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20

_ASCII_SPACE = b" \t\n\x0b\x0c\r"
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def byte_table(separators: bytes = _ASCII_SPACE, lower: bool = False) -> tuple[bytes, np.ndarray]:
    """A translation table and the bytes that separate words, for ``split_words``."""
    table = bytes(_LOWER.get(c, c) if lower else c for c in range(256))
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    return table, is_word


WORDS = byte_table()
LOWER_WORDS = byte_table(lower=True)
#: Words of letters, digits and every character outside ASCII; A-Z in lower case.
ALNUM_WORDS = byte_table(
    bytes(c for c in range(128) if not chr(c).isalnum()), lower=True)


@dataclass
class Words:
    """The words of some texts: word i is ``data[ends[i-1]:ends[i]]`` and began at byte ``starts[i]``."""

    data: np.ndarray    # bytes of all words, without separators
    offsets: np.ndarray  # int64, one more than there are words
    starts: np.ndarray  # int64, of each word in the joined texts
    first: np.ndarray   # int64, index of each text's first word, and the number of words at the end
    text: np.ndarray    # uint8, the joined texts after translation
    text_offsets: np.ndarray  # int64, where each text begins in ``text``

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def array(self) -> pa.Array:
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self.offsets) - 1,
            [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)])

    def encode(self) -> tuple[np.ndarray, list[bytes]]:
        """Each word's index in the list of distinct words, and that list."""
        coded = self.array().dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, joined, and the offset of each; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if buffers[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, table: tuple[bytes, np.ndarray] = WORDS) -> Words:
    translate, is_word = table
    raw, text_offsets = text_bytes(texts)
    text = np.frombuffer(raw.tobytes().translate(translate), np.uint8)
    inside = is_word[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = text_offsets[:-1][text_offsets[:-1] < len(text)]
    begins[cut] = inside[cut]  # a word never goes on from one text into the next
    starts = np.flatnonzero(begins)
    kept = np.cumsum(inside, dtype=np.int32 if len(inside) < 1 << 31 else np.int64)
    offsets = np.append(kept[starts] - 1, kept[-1] if len(kept) else 0).astype(np.int64)
    return Words(text[inside], offsets, starts, np.searchsorted(starts, text_offsets), text, text_offsets)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of the batch with at most ``limit`` bytes of text, or one longer text."""
    ends = text_bytes(batch.column(column))[1]
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def fold(key: str, parts: int) -> Column:
    """CRC-32 of the key written as text, modulo ``parts``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % parts
