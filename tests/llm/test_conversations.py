"""Conversation repair against trying every edit. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from tickwise.llm import conversations

INSERTED = ["", "u", "a", "ua", "au"]


def faults(rows):
    """(blank, duplicate, truncated or '' per row) of (role, text) rows in order."""
    seen, out = set(), []
    for role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def every_repair(rows):
    """(cost, letters, repaired rows) of every allowed repair that inserts at most two turns in a place."""
    choices = []
    for (role, text), fault in zip(rows, faults(rows)):
        extra = fault == "truncated"
        ways = [("D", 3, [])]
        if fault in ("", "truncated"):
            ways += [("K", extra, [(role, text)]), ("R", 2 + extra, [("user", text)]), ("R", 2 + extra, [("assistant", text)])]
        choices.append(ways)
    names = {"u": "user", "a": "assistant"}
    for picked in itertools.product(*choices):
        for added in itertools.product(INSERTED, repeat=len(rows) + 1):
            letters, cost, turns = "", 0, []
            for new, way in itertools.zip_longest(added, picked, fillvalue=("", 0, [])):
                letters += "I" * len(new) + way[0]
                cost += 2 * len(new) + way[1]
                turns += [(names[c], "") for c in new] + way[2]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns)):
                yield cost, letters, turns


def plain(rows):
    if not rows:
        return 0, "", hashlib.sha256(b"").hexdigest()
    cost, letters, turns = min(every_repair(rows))
    return cost, letters, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def made_up(draw, length):
    roles = ["system", "user", "user", "assistant", "assistant", "tool", ""]
    return [(draw.choice(roles), draw.choice(["One.", "two", " ", "", "Three! \n", "vier ", "fünf?"])) for _ in range(length)]


def test_report_equals_trying_every_repair(spark):
    draw = random.Random(1)
    talks = {i: made_up(draw, draw.choice([1, 1, 2, 2, 3])) for i in range(60)}
    rows = [(i, t, r, x, "clash") for i, talk in talks.items() for t, (r, x) in enumerate(talk)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, code string")
    got = {r.conv_id: r for r in conversations.repair_report(df).collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        found, row = faults(talk), got[i]
        assert (row.cost, row.audit, row.repaired_sha256) == plain(talk), talk
        assert [row.blank, row.duplicate, row.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(talk, talk[1:])]
        assert (row.gaps, row.illegal) == (0, sum(p not in ("su", "ua", "au") for p in pairs))


@pytest.mark.parametrize("direct", [1, 2, 5])
def test_cutting_in_the_middle_changes_nothing(direct):
    draw = random.Random(direct)
    for _ in range(300):
        codes = memoryview(bytes(draw.choice([1, 2, 2, 3, 3, 6, 7, 0, 10, 14]) for _ in range(draw.randint(1, 40))))
        assert conversations.cheapest_edits(codes, direct=direct) == conversations.cheapest_edits(codes, direct=1000)


def test_odd_rows(spark):
    long_text = "word " * 200_000 + "end."
    rows = [(1, None, None, None), (1, 5, "user", "Hi."), (1, 5, "user", "Hi."), (1, 9, "assistant", long_text),
            (None, None, "user", "a."), (None, None, "assistant", "b."), (3, 2, "assistant", "b")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    listed = spark.createDataFrame([(1,), (None,), (3,), (4,), (4,)], "conv_id long")
    got = {r.conv_id: r[1:] for r in conversations.repair_report(df, listed=listed).collect()}
    talks = {1: [(" ", " "), ("user", "Hi."), ("user", "Hi."), ("assistant", long_text)],
             None: [("assistant", "b."), ("user", "a.")], 3: [("assistant", "b")], 4: []}
    facts = {1: (3, 1, 1, 0, 2), None: (0, 0, 0, 0, 0), 3: (0, 0, 0, 1, 0), 4: (0, 0, 0, 0, 0)}
    assert got == {i: (*facts[i], *plain(talk)) for i, talk in talks.items()}
    turns = conversations.repaired_turns(df.where("conv_id = 1")).orderBy("turn").collect()
    assert [(t.turn, t.role, t.text, t.edit) for t in turns] == [(0, "user", "Hi.", "K"), (1, "assistant", long_text, "K")]


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(df).collect() == [] and conversations.repaired_turns(df).collect() == []


def test_a_very_long_conversation(spark):
    df = spark.range(0, 60_000).selectExpr("'x' AS conv_id", "id AS turn", "if(id % 7 = 0, 'user', if(id % 2 = 0, 'user', 'assistant')) AS role",
                                           "concat(id, '.') AS text")
    row = conversations.repair_report(df).first()
    assert len(row.audit.replace("I", "")) == 60_000 and row.truncated == row.gaps == 0 and row.cost <= 2 * 60_000 // 7
