"""Token counts of whole texts under a public tokenizer, returning lengths only.

Tokenizers that drop white space never join two words, so a text's count is the sum over its words:
each distinct word of a slice is encoded once. Other tokenizers encode whole texts; one longer than
``LONG_BYTES`` is first cut before single spaces between letters, where no token reaches across.
Slices of about equal bytes keep batches balanced whatever the lengths of the texts.

A null or empty text has 0 bytes and 0 tokens. Repeated rows and null ids are counted like any other row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.text import slices, split_words, text_bytes
from tickwise.session import ship_package
from tickwise.sources.tables import read_table

LONG_BYTES = 1 << 16
SAFE_CUT = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")

_LOADED: dict = {}


def _load(vocabulary: str) -> tuple[Callable[[list[str]], np.ndarray], bool]:
    """A function giving the token counts of texts, and whether the tokenizer drops white space."""
    if vocabulary not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def lengths(texts: list[str]) -> np.ndarray:
            coded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return np.fromiter((len(c) for c in coded), np.int64, len(coded))

        alone = lengths(["a", " ", " a", "\n\n"])
        _LOADED[vocabulary] = lengths, alone.tolist() == [1, 0, 1, 0]
    return _LOADED[vocabulary]


def _by_word(texts: pa.Array, lengths: Callable) -> np.ndarray:
    words = split_words(texts)
    ids, distinct = words.encode()
    each = np.concatenate([np.zeros(0, np.int64)] + [
        lengths([w.decode("utf-8", "replace") for w in distinct[i:i + 20_000]])
        for i in range(0, len(distinct), 20_000)])
    total = np.concatenate([[0], np.cumsum(each[ids])])
    return total[words.first[1:]] - total[words.first[:-1]]


def _whole(texts: pa.Array, lengths: Callable) -> np.ndarray:
    pieces, owner = [], []
    for i, text in enumerate(texts.to_pylist()):
        text, begin = text or "", 0
        while len(text) - begin > LONG_BYTES and (cut := SAFE_CUT.search(text, begin + LONG_BYTES)):
            pieces.append(text[begin:cut.start()])
            owner.append(i)
            begin = cut.start()
        pieces.append(text[begin:])
        owner.append(i)
    return np.bincount(owner, weights=lengths(pieces), minlength=len(texts)).astype(np.int64)


def count_tokens(docs: DataFrame, vocabulary_path: str, key: str = "doc_id", text: str = "text",
                 limit: int = 2048) -> DataFrame:
    """Per row: key, n_bytes (UTF-8), n_tokens without added special tokens, over_limit (n_tokens > limit)."""
    ship_package(docs.sparkSession)
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, drops_space = _load(vocabulary.value)
        for batch in batches:
            for rows in slices(batch):
                texts = rows.column("text")
                n = (_by_word if drops_space else _whole)(texts, lengths)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), pa.array(np.diff(text_bytes(texts)[1])), pa.array(n)],
                    ["key", "n_bytes", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return (rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long")
            .select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document under the lower-casing word vocabulary in ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), path)
