"""Rule statistics against a plain count of one text at a time."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from tickwise.llm import statistics


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(lines), len(set(words)), max(Counter(words).values(), default=0))


def test_counts_equal_plain_counts():
    draw = random.Random(3)
    piece = ["a", "b", "é", "日本#", "$", " ", " ", " ", "\n", "\n", "\t", "\r", "\x0b", "<x>", "\x00", "🙂"]
    texts = ["".join(draw.choice(piece[:draw.randint(3, 16)]) for _ in range(draw.randint(0, 120))) for _ in range(400)]
    texts += [None, "", "\n", "a\na\n", "a\n\na", "one two three four five six seven eight " * 3, "é" * 3000]
    draw.shuffle(texts)
    for part in (texts, texts[:1], [None], ["", ""], []):
        got = statistics.count_all(pa.array(part, pa.string()))
        assert list(zip(*(got[c].tolist() for c in statistics.COUNTS[:8]))) == [plain(t) for t in part]
