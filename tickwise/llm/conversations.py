"""Repair the turn structure of conversations: an optional system turn, then user and assistant in turn.

Rows of a conversation are taken by turn (nulls first; ties by role and text). Each row counts under its
first fault: blank (no character but white space), duplicate (role and text seen earlier) or truncated (the
last character isn't one of ``.!?``). Four edits lead to a well-formed conversation: keep a row (K, 0), give
it the role user or assistant (R, 2), delete it (D, 3; a must for blank and duplicate rows) or insert an
empty turn (I, 2). A truncated row that stays costs 1 more. The cheapest edits are chosen; among equally cheap
ones, those whose letters come first in ASCII order.

Four states tell how a conversation may go on: nothing yet, after a system turn, after a user turn, after an
assistant turn. Long conversations are cut in the middle: forward costs of the first half and backward costs
of the second meet there, the cheapest crossing is fixed, and each half is solved on its own, so memory
grows with the rows alone (Hirschberg's method). Forward costs carry the order of their letters, which
settles ties: no way to a cut is the beginning of another, as each ends with a row's own letter.

A worker keeps one byte a row of the conversation at hand; texts are streamed past the letters. Null roles and
texts count as one space, null conversation ids form one conversation. Tables may be empty, and other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import ship_package

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
DIRECT = 64  # rows that are solved without another cut
_FINE, _CUT_SHORT, _BLANK, _REPEATED = range(4)  # faults, in the two upper bits of a row's code
_NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}

Ends = dict[int, tuple[int, str]]  # cost and letters that finish a conversation, by state


def _moves(code: int) -> list[tuple[int, int, int, str]]:
    """(from, to, cost, letters) of a row: up to two inserted turns, then its own letter; the best per pair."""
    initial, fault = code & 3, code >> 2
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, cost, letters = start, 0, ""
        for _ in range(3):
            ways = [(state, DELETE, "D")]
            if fault < _BLANK:
                extra = TRUNCATED if fault == _CUT_SHORT else 0
                ways.append((_NEXT[state], REROLE + extra, "R"))
                if initial == _NEXT[state] or (initial == SYSTEM and state == NOTHING):
                    ways.append((initial, extra, "K"))
            for to, more, letter in ways:
                option = cost + more, letters + letter
                best[start, to] = min(best.get((start, to), option), option)
            state, cost, letters = _NEXT[state], cost + INSERT, letters + "I"
    return [(start, to, *way) for (start, to), way in best.items()]


MOVES = [_moves(code) for code in range(16)]
FINISH: Ends = {NOTHING: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}


def _forward(codes: memoryview, start: int) -> dict[int, tuple[int, int]]:
    """Per state after the rows: the least cost, and the place of its letters among those of all states."""
    reached = {start: (0, 0)}
    for code in codes:
        best: dict[int, tuple[int, int, str]] = {}
        for before, to, cost, letters in MOVES[code]:
            if before in reached:
                spent, place = reached[before]
                option = spent + cost, place, letters
                if to not in best or option < best[to]:
                    best[to] = option
        order = sorted(best, key=lambda to: best[to][1:])
        reached = {to: (best[to][0], place) for place, to in enumerate(order)}
    return reached


def _backward(codes: memoryview, ends: Ends) -> dict[int, int]:
    """Per state before the rows: the least cost to the end."""
    left = {state: cost for state, (cost, _) in ends.items()}
    for code in reversed(codes):
        best: dict[int, int] = {}
        for before, to, cost, _ in MOVES[code]:
            if to in left and cost + left[to] < best.get(before, 1 << 62):
                best[before] = cost + left[to]
        left = best
    return left


def cheapest_edits(codes: memoryview, start: int = NOTHING, ends: Ends = FINISH, direct: int = DIRECT) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for rows given as codes, the letters least among equals."""
    if len(codes) > direct:
        middle = len(codes) // 2
        reached, left = _forward(codes[:middle], start), _backward(codes[middle:], ends)
        crossing = min((cost + left[state], place, state) for state, (cost, place) in reached.items() if state in left)[2]
        first = cheapest_edits(codes[:middle], start, {crossing: (0, "")}, direct)
        second = cheapest_edits(codes[middle:], crossing, ends, direct)
        return first[0] + second[0], first[1] + second[1]
    best = {start: (0, "")}
    for code in codes:
        ways = [(to, (best[before][0] + cost, best[before][1] + letters))
                for before, to, cost, letters in MOVES[code] if before in best]
        best = {}
        for to, way in ways:
            best[to] = min(best.get(to, way), way)
    return min((cost + ends[state][0], letters + ends[state][1]) for state, (cost, letters) in best.items() if state in ends)


@lru_cache(1 << 14)
def _common_edits(codes: bytes) -> tuple[int, str]:
    return cheapest_edits(memoryview(codes))


def replay(letters: str, rows: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(letter, role, text) of every turn of the repaired conversation, from its edits and its (role, text) rows."""
    state, following = NOTHING, iter(rows)
    for letter in letters:
        if letter == "I":
            state = _NEXT[state]
            yield letter, _ROLES[state], ""
            continue
        role, text = next(following)
        if letter == "D":
            continue
        state = SYSTEM if letter == "K" and role.startswith("s") else _NEXT[state]
        yield letter, role if letter == "K" else _ROLES[state], text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema, sizes: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about 4 MB."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sizes(row)
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_FACTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _summarise(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(id, facts, letters) of each conversation, from its sorted (id, turn, code) rows."""
    for key, turns in groupby(rows, itemgetter(0)):
        codes, low, last, distinct = bytearray(), None, None, 0
        for _, turn, code in turns:
            codes.append(code)
            if turn is not None:
                low = turn if low is None else low
                distinct += turn != last
                last = turn
        cost, letters = _common_edits(bytes(codes)) if len(codes) <= DIRECT else cheapest_edits(memoryview(codes))
        code = np.frombuffer(codes, np.uint8)
        faults = np.bincount(code >> 2, minlength=4)
        pairs = (code[:-1] & 3) * 4 + (code[1:] & 3)
        legal = np.isin(pairs, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        yield (key, 0 if low is None else last - low + 1 - distinct, int(faults[_BLANK]), int(faults[_REPEATED]),
               int(faults[_CUT_SHORT]), int((~legal).sum()), cost, letters)


def _turns(conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows under names of their own, with what sorts equal turns."""
    space = F.lit(" ")
    named = conversations.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"),
                                 F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text"))
    return named.withColumns({"head": F.substring("text", 1, 32), "hash": F.xxhash64("role", "text")})


def _in_order(*first: str) -> list:
    return [*first, F.col("turn").asc_nulls_first(), "role", "head", "hash"]


def _code(repeat: Column) -> Column:
    """A row's role initial and first fault in one number."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", _BLANK).when(repeat, _REPEATED).when(last.isin(".", "!", "?"), _FINE).otherwise(_CUT_SHORT))
    initial = F.substring("role", 1, 1)
    state = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    return (fault * 4 + state).cast("int")


def _edited(turns: DataFrame) -> DataFrame:
    """Per conversation: conv, its facts, and letters."""
    ship_package(turns.sparkSession)
    nth = F.row_number().over(Window.partitionBy("conv", "hash").orderBy(F.col("turn").asc_nulls_first()))
    kind = turns.schema["conv"].dataType.simpleString()
    # One shuffle by conversation serves the window as well. A text's own columns stay behind.
    coded = (turns.select("conv", "turn", "role", "head", "hash", _code(F.lit(False)).alias("code"))
             .repartition("conv").withColumn("nth", nth)
             .sortWithinPartitions(*_in_order("conv"), "nth")
             .select("conv", "turn", F.when((F.col("nth") > 1) & (F.shiftright("code", 2) != _BLANK),
                                            F.lit(_REPEATED * 4) + F.col("code").bitwiseAND(3))
                     .otherwise(F.col("code")).alias("code")))
    schema = f"conv {kind}, " + ", ".join(f"{c} long" for c in _FACTS) + ", letters string"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is not None:
            arrow = pa.schema([("conv", first.schema.field(0).type), *((c, pa.int64()) for c in _FACTS), ("letters", pa.string())])
            yield from _batches(_summarise(_rows(_chained(first, batches))), arrow, lambda row: len(row[-1]))

    return coded.mapInArrow(summarise, schema)


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _streamed(turns: DataFrame, output: Callable, schema: str, arrow: list[tuple[str, pa.DataType]], size: Callable) -> DataFrame:
    """``output(id, facts, turns of the repaired conversation)`` of every conversation, as rows.

    Each conversation's letters come first in its partition and its rows follow in order, so a text is held no
    longer than its own turn.
    """
    facts = [F.lit(None).cast("long").alias(c) for c in _FACTS]
    rows = turns.select("conv", F.lit(1).alias("part"), "turn", "role", "head", "hash", "text", *facts)
    edits = _edited(turns).select(
        "conv", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("head"),
        F.lit(0).cast("long").alias("hash"), F.col("letters").alias("text"), *_FACTS)
    ordered = (edits.union(rows).repartition("conv").sortWithinPartitions(*_in_order("conv", "part"))
               .select("conv", "role", "text", *_FACTS))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return

        def results() -> Iterator[tuple]:
            for key, parts in groupby(_rows(_chained(first, batches)), itemgetter(0)):
                _, _, letters, *known = next(parts)
                yield from output(key, known, letters, replay(letters, ((role, text) for _, role, text, *_ in parts)))

        yield from _batches(results(), pa.schema([("conv", first.schema.field(0).type), *arrow]), size)

    return ordered.mapInArrow(write, f"conv {turns.schema['conv'].dataType.simpleString()}, {schema}")


def _digest(key, facts: list[int], letters: str, turns: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for number, (_, role, text) in enumerate(turns):
        digest.update(f"{chr(10) if number else ''}{role}:{text}".encode())
    yield key, *facts, letters, digest.hexdigest()


def _listed(key, facts: list[int], letters: str, turns: Iterator[tuple[str, str, str]]) -> Iterator[tuple]:
    for number, (letter, role, text) in enumerate(turns):
        yield key, number, role, text, letter


def repaired_turns(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """The repaired conversations: id, turn (from 0, without gaps), role, text and edit (K, R or I)."""
    rows = _streamed(_turns(conversations, conv, turn, role, text), _listed, "turn long, role string, text string, edit string",
                     [("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())],
                     lambda row: len(row[3]))
    return rows.select(F.col("conv").alias(conv), F.col("turn").alias(turn), F.col("role").alias(role),
                       F.col("text").alias(text), "edit")


def repair_report(conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text", listed: DataFrame | None = None) -> DataFrame:
    """Per conversation: its faults, what the cheapest repair costs, and which repair that is.

    ``gaps`` counts turn numbers missing between the first and the last; blank, duplicate and truncated count
    rows by first fault; ``illegal`` counts neighbours whose roles don't follow each other; ``audit`` holds the
    edits' letters and ``repaired_sha256`` the digest of the repaired ``role:text`` lines. ``listed`` may hold
    ids (in a column named as ``conv``) of conversations to report even if all their rows were lost: they have
    no faults, cost nothing and are repaired to an empty text.
    """
    schema = ", ".join(f"{c} long" for c in _FACTS) + ", audit string, repaired_sha256 string"
    arrow = [*((c, pa.int64()) for c in _FACTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
    rows = _streamed(_turns(conversations, conv, turn, role, text), _digest, schema, arrow, lambda row: len(row[-2]))
    if listed is not None:
        ids = listed.select(F.col(conv).alias("listed")).distinct()
        rows = ids.join(rows, ids["listed"].eqNullSafe(rows["conv"]), "left").select(
            F.col("listed").alias("conv"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in _FACTS),
            F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    return rows.select(F.col("conv").alias(conv), *_FACTS, "audit", "repaired_sha256")
