"""Conversation repair against a search over all edits."""

import hashlib
import random
import re

import pytest

from ddlharvest.llm import chat_repair

ROLES = ["system", "user", "assistant", "user", "assistant", "tool", ""]
# Made-up turns: sound ones, one without an end, one without a word.
TEXTS = ["a.", "b!", "c?", "d. ", "e", " \n", "f.", "g."]


def faults(rows):
    out = []
    for i, (role, text) in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        out.append("blank" if not words else "duplicate" if (role, text) in rows[:i] else None if words[-1] in ".!?" else "truncated")
    return out


def every_repair(rows, most):
    """All repairs up to a cost, as (cost, audit, repaired turns): each edit is simply tried."""
    found = []

    def go(i, cost, audit, turns):
        if cost > most:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in turns)):
            found.append((cost, audit, turns))
        for role in ("user", "assistant"):
            go(i, cost + 2, audit + "I", [*turns, (role, "")])
        if i < len(rows):
            (role, text), fault = rows[i], faults(rows)[i]
            go(i + 1, cost + 3, audit + "D", turns)
            if fault in (None, "truncated"):
                broken = fault is not None
                go(i + 1, cost + broken, audit + "K", [*turns, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + 2 + broken, audit + "R", [*turns, (new, text)])

    go(0, 0, "", [])
    return found


def repaired(rows):
    repair, edits = chat_repair.Repair(), []
    for i, row in enumerate(rows):
        edits += repair.add(i, *row)
    edits += repair.end()
    return repair.cost, "".join(e for e, _, _ in edits), [(role, row.text if row else "") for _, row, role in edits if role is not None]


@pytest.mark.parametrize("block", [1, 2, 32])
def test_repair_is_the_cheapest_with_the_least_edits(monkeypatch, block):
    monkeypatch.setattr(chat_repair, "BLOCK", block)
    dice = random.Random(block)
    for _ in range(60):
        rows = [(dice.choice(ROLES), dice.choice(TEXTS)) for _ in range(dice.randrange(4))]
        got = repaired(rows)
        assert got == min(every_repair(rows, got[0]))


def test_blocks_do_not_change_the_repair(monkeypatch):
    dice = random.Random(8)
    chats = [[(dice.choice(ROLES), f"{dice.randrange(40)}{dice.choice('.!x')}") for _ in range(60)] for _ in range(20)]
    monkeypatch.setattr(chat_repair, "BLOCK", 100)
    whole = [repaired(rows) for rows in chats]
    monkeypatch.setattr(chat_repair, "BLOCK", 7)
    assert [repaired(rows) for rows in chats] == whole


def test_lower_bounds_never_exceed_the_cost():
    dice = random.Random(9)
    for _ in range(300):
        rows = [chat_repair.Row(0, dice.choice(ROLES), "", dice.choice([None, None, "blank", "truncated"])) for _ in range(8)]
        (way,) = chat_repair.search(rows, {"": chat_repair.Way(0, 0, "")}, last=True).values()
        assert chat_repair.lower_bounds(rows)[0] <= way.cost


# Made-up rows: nulls in every column, a repeated row, equal turns, a gap, a clashing column name.
ROWS = [
    (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes", "x"), (1, 1, "assistant", "Yes", "x"), (1, 4, "user", "Why?", "x"),
    (2, None, None, None, None), (2, 0, "user", "a.", None), (2, 0, "assistant", "b.", None), (None, 3, "system", "s.", None), (None, None, "user", "u.", None),
]


def test_report_and_edits_of_rows(spark):
    rows = spark.createDataFrame(ROWS, "conv_id long, turn int, role string, text string, edit string").repartition(3)
    every = spark.createDataFrame([(i,) for i in (1, 2, 7, 7, None)], "conv_id long")
    report = {r.conv_id: r for r in chat_repair.report_repairs(rows, every).collect()}
    edits = {}
    for e in sorted(chat_repair.repair_chats(rows).collect(), key=lambda e: e.step):
        edits.setdefault(e.conv_id, []).append(e)
    assert set(report) == {1, 2, 7, None} and set(edits) == {1, 2, None}
    for conv_id, own in edits.items():
        key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
        plain = [(r[2] or "", r[3] or "") for r in sorted((r for r in ROWS if r[0] == conv_id), key=key)]
        cost, audit, turns = min(every_repair(plain, report[conv_id].cost))
        assert (cost, audit) == (report[conv_id].cost, report[conv_id].audit) == (cost, "".join(e.edit for e in own))
        assert [(e.role, e.text) for e in own if e.role is not None] == turns
        assert report[conv_id].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    one = report[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert tuple(report[7])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_no_rows(spark):
    rows = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_repair.report_repairs(rows).collect() == chat_repair.repair_chats(rows).collect() == []
