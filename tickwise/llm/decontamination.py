"""Benchmark passages in training text, found with a generalised suffix automaton of the test items.

The automaton holds every run of words of every item. Streaming a text's words through it gives, at each
word, the longest run ending there that some item contains; runs of ``window`` words or more are hits, and
so are whole items shorter than that. Only stretches whose neighbouring words also stand side by side in
some item can hold a hit, so only those are streamed.

Words are letters, digits and characters outside ASCII, A-Z in lower case. Null texts have no words; items
without words never occur; items sharing an id count once, a null id as an empty one. Every row gives one
row, repeated ids included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.store import saved
from tickwise.llm.text import ALNUM_WORDS, Words, slices, split_words
from tickwise.session import ship_package
from tickwise.sources.tables import read_table

WINDOW = 10
#: Item bytes in one automaton, which takes about a hundred times as much memory in every worker. More items are
#: searched for in as many passes over the texts.
BLOCK_BYTES = 4 << 20


class PassageAutomaton:
    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        self.window = window
        words = split_words(pa.array([text for _, text in items], pa.large_string()), ALNUM_WORDS)
        ids, distinct = words.encode()
        self.vocabulary = {word: i for i, word in enumerate(distinct)}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ended: dict[int, set[str]] = {}
        whole: list[tuple[list[int], str]] = []
        pairs = []
        for i, (item, _) in enumerate(items):
            sequence = ids[words.first[i]:words.first[i + 1]].tolist()
            pairs += [a * len(distinct) + b for a, b in zip(sequence, sequence[1:])]
            state = 0
            for n, word in enumerate(sequence, 1):
                state = self._extend(state, word)
                if n >= window:
                    ended.setdefault(state, set()).add(item)
            if 0 < len(sequence) < window:
                whole.append((sequence, item))
        self.pairs = np.unique(np.array(pairs, np.int64))
        self.shortest = min([window, *(len(s) for s, _ in whole)])
        self._name_items(ended, whole)

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the run that ends in state ``last``; the state of the longer run."""
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Part ``known`` so that the runs no longer than one word after ``last`` get a state of their own."""
        short = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = short
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _name_items(self, ended: dict[int, set[str]], whole: list[tuple[list[int], str]]) -> None:
        """For each state: the items holding its last ``window`` words, and the short items it ends with."""
        for state in sorted(ended, key=self.length.__getitem__, reverse=True):
            names, above = ended[state], self.link[state]
            while above > 0 and self.length[above] >= self.window and not names <= ended.setdefault(above, set()):
                ended[above] |= names
                above = self.link[above]
        self.items = ended
        self.short: dict[int, list[tuple[int, str]]] = {}
        for sequence, item in whole:
            state = 0
            for word in sequence:
                state = self.next[state][word]
            self.short.setdefault(state, []).append((len(sequence), item))

    def _stretches(self, ids: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of words that follow one another in some item, long enough to hold a hit."""
        joined = np.zeros(len(ids) + 1, bool)  # word i goes on from word i - 1
        near = np.flatnonzero((ids[1:] >= 0) & (ids[:-1] >= 0))
        pair = ids[near] * np.int64(len(self.vocabulary)) + ids[near + 1]
        if len(self.pairs):
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            joined[near[self.pairs[at] == pair] + 1] = True
        joined[first] = False
        begins = np.flatnonzero(~joined[:-1] & (ids >= 0))
        breaks = np.flatnonzero(~joined)
        ends = breaks[np.searchsorted(breaks, begins, "right")]
        long = ends - begins >= self.shortest
        return zip(begins[long].tolist(), ends[long].tolist())

    def search(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words are hit, and for each text with hits the items found in it."""
        codes, distinct = words.encode()
        known = np.array([self.vocabulary.get(w, -1) for w in distinct] or [-1], np.int64)
        ids = known[codes] if len(codes) else np.zeros(0, np.int64)
        hit, found = np.zeros(len(ids) + 1, np.int32), {}
        window, link, length, following = self.window, self.link, self.length, self.next
        for begin, end in self._stretches(ids, words.first):
            state = run = 0
            names: set[str] = set()
            for i, word in enumerate(ids[begin:end].tolist(), begin + 1):
                while state and word not in following[state]:
                    state = link[state]
                    run = length[state]
                state = following[state].get(word, 0)
                run = run + 1 if state else 0
                if run >= window:
                    hit[i - run] += 1
                    hit[i] -= 1
                    same = state
                    while length[link[same]] >= window:
                        same = link[same]
                    names |= self.items[same]
                if self.short:
                    above = state
                    while above > 0:
                        for size, item in self.short.get(above, ()):
                            if size <= run:
                                hit[i - size] += 1
                                hit[i] -= 1
                                names.add(item)
                        above = link[above]
            if names:
                found.setdefault(int(np.searchsorted(words.first, begin, "right")) - 1, set()).update(names)
        return np.cumsum(hit[:-1]) > 0, found


def _automata(items: DataFrame, item_key: str, text: str, window: int) -> Iterator[PassageAutomaton]:
    """One automaton for each block of at most about BLOCK_BYTES of items; only one block is held at a time."""
    rows = items.select(F.coalesce(F.col(item_key).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield PassageAutomaton([(r["item"], r["text"]) for r in part.collect()], window)


def _cut(texts: pa.Array, words: Words, hit: np.ndarray, most: float) -> tuple[list, np.ndarray]:
    """The texts without their hit words, and which of them have no larger share of hits than ``most``."""
    sums = np.concatenate([[0], np.cumsum(hit)])
    n_hit = sums[words.first[1:]] - sums[words.first[:-1]]
    out = texts.to_pylist()
    for i in np.flatnonzero(n_hit):
        raw, base = out[i].encode(), words.text_offsets[i]
        kept, at = [], 0
        begin, end = words.first[i], words.first[i + 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[begin:end], [0]]).astype(np.int8))) + begin
        for a, b in edges.reshape(-1, 2):
            kept.append(raw[at:words.starts[a] - base])
            at = words.starts[b - 1] - base + words.offsets[b] - words.offsets[b - 1]
        out[i] = b"".join([*kept, raw[at:]]).decode()
    return out, n_hit <= most * words.counts


def _search(docs: DataFrame, text: str, automaton: PassageAutomaton, carry: list[str]) -> DataFrame:
    """Adds this block's hits to _hits (begin and end of each run of hit words) and _items."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                words = split_words(rows.column(text), ALNUM_WORDS)
                hit, found = shared.value.search(words)
                runs, names = [], []
                for i, (before, items) in enumerate(zip(rows.column("_hits").to_pylist(),
                                                        rows.column("_items").to_pylist())):
                    if i in found or before:
                        own = hit[words.first[i]:words.first[i + 1]]
                        for a, b in zip(before[::2], before[1::2]):
                            own[a:b] = True
                        before = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]).astype(np.int8))).tolist()
                    runs.append(before)
                    names.append(sorted({*items, *found.get(i, ())}))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in carry), pa.array(words.counts), pa.array(runs, pa.list_(pa.int64())),
                     pa.array(names, pa.list_(pa.string()))], [*carry, "_words", "_hits", "_items"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return docs.select(*dict.fromkeys([*carry, text, "_hits", "_items"])).mapInArrow(
        search, f"{schema}, _words long, _hits array<long>, _items array<string>")


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Per row: key, n_words, n_hit, hits (word index where each run of hit words begins and ends), items."""
    ship_package(docs.sparkSession)
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"),
                        F.array().cast("array<long>").alias("_hits"), F.array().cast("array<string>").alias("_items"))
    automata = _automata(items, item_key, "text", window)
    automaton = next(automata)
    for following in automata:
        found = saved(_search(found, "_text", automaton, ["_key", "_text"]), "passages")
        automaton = following
    # _hits alternates begin, end, begin, end: taking each from what came before adds up end - begin.
    size = F.aggregate("_hits", F.lit(0).cast("long"), lambda total, at: at - total)
    return _search(found, "_text", automaton, ["_key"]).select(
        F.col("_key").alias(key), F.col("_words").alias("n_words"), size.alias("n_hit"),
        F.col("_hits").alias("hits"), F.col("_items").alias("items"))


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                    window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """The documents with every hit word cut out; those with a larger share of hits than ``most`` go."""
    ship_package(docs.sparkSession)
    schema, names = docs.schema, [f"c{i}" for i in range(len(docs.columns))]
    place = docs.columns.index(text)
    found = docs.toDF(*names).withColumns({"_hits": F.array().cast("array<long>"), "_items": F.array().cast("array<string>")})
    automata = _automata(items, item_key, "text", window)
    automaton = next(automata)
    for following in automata:  # texts stay whole until the hits of all items are known
        found = saved(_search(found, names[place], automaton, names), "passages")
        automaton = following
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, names[place]):
                columns = rows.columns[:len(names)]
                words = split_words(columns[place], ALNUM_WORDS)
                hit, _ = shared.value.search(words)
                for first, runs in zip(words.first.tolist(), rows.column("_hits").to_pylist()):
                    for a, b in zip(runs[::2], runs[1::2]):
                        hit[first + a:first + b] = True
                keep = None
                if hit.any():
                    cut, keep = _cut(columns[place], words, hit, most)
                    columns[place] = pa.array(cut, columns[place].type)
                rows = pa.RecordBatch.from_arrays(columns, schema.names)
                yield rows if keep is None else rows.filter(pa.array(keep))

    return found.select(*names, "_hits").mapInArrow(clean, schema)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words belong to benchmark passages, and which items these come from."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
