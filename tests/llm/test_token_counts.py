"""Token counts against encoding each whole text at once."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from tickwise.llm import token_counts

TEXTS = ["", None, " ", "Hello, World's  end\n\n42 times", "<|endoftext|>a <|startoftext|> b<|endoftext|>",
         "été ́x  nbsp em\x0b\x0ctab", "ΣΑΣ Σ", "ab\x1ccd\x00 �",
         "word " * 30_000, "x" * 100_000, "same text", "same text", "日本語 のテキスト 🙂🙂"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_whole_text_encoding(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    rows = [(i if i else None, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, path, limit=5).collect()}
    assert len(got) == len(TEXTS)
    for i, text, _ in rows:
        want = len(whole.encode(text or "", add_special_tokens=False))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), want, want > 5)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
