"""Conversation repair against a search over all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from tradeflow.llm import conversations as C

COST = {"K": 0, "R": C.REROLE_COST, "D": C.DELETE_COST, "I": C.INSERT_COST}


def brute_edits(turns):
    """Try every sequence of edits, with up to two insertions in a row."""
    best = None

    def go(i, roles, edits, cost, inserted):
        nonlocal best
        if not re.fullmatch(r"(s?(ua)*u?)?", roles) or (best and cost > best[0]):
            return
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            best = min(best or (cost, edits), (cost, edits))
        if inserted < 2:
            for r in "ua":
                go(i, roles + r, edits + "I", cost + COST["I"], inserted + 1)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, roles, edits + "D", cost + COST["D"], 0)
            if fault not in (C.BLANK, C.DUPLICATE):
                more = C.TRUNCATED_COST if fault == C.TRUNCATED else 0
                go(i + 1, roles + initial, edits + "K", cost + more, 0)
                for r in "ua":
                    go(i + 1, roles + r, edits + "R", cost + COST["R"] + more, 0)

    go(0, "", "", 0, 0)
    return best[1]


def test_edits_equal_a_search_over_all_edits():
    rng = random.Random(3)
    for _ in range(400):
        faults = [None, None, None, C.BLANK, C.DUPLICATE, C.TRUNCATED]
        turns = [(rng.choice("suat"), rng.choice(faults)) for _ in range(rng.randint(0, 5))]
        assert C.cheapest_edits(turns) == brute_edits(turns), turns


def test_settled_edits_and_hash_collisions_change_nothing(monkeypatch):
    rng = random.Random(5)
    turns = [(rng.choice("suua"), rng.choice([None, None, C.TRUNCATED, C.BLANK])) for _ in range(3000)]
    whole = C.cheapest_edits(turns)
    repair, parts = C.Repair(), []
    for i, turn in enumerate(turns):
        repair.add(*turn)
        if i % 7 == 0:
            parts.append(repair.settled())
    assert "".join(parts) + repair.finish() == whole
    monkeypatch.setattr(C, "_MODULUS", 2)
    assert C.cheapest_edits(turns[:300]) == C.cheapest_edits(turns[:300])
    collided = C.cheapest_edits(turns[:300])
    monkeypatch.undo()
    assert collided == C.cheapest_edits(turns[:300])


def test_reports(spark):
    long_text = "word " * 40000 + "."
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"),
        (2, 0, "system", "Be kind.", "x"), (2, 3, "assistant", "Yes.", "x"), (2, 3, "assistant", "Yes.", "x"), (2, None, None, None, "x"),
        (3, 5, "user", "cut off", "x"), (3, 6, "assistant", long_text, "x"),
        (None, None, "user", "", None),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    listed = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "c long")
    got = {r.conversation: tuple(r)[1:] for r in C.conversation_reports(table, listed).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Hello!"))
    # A blank turn, a system turn, an assistant turn and its repeat: without a user turn the system turn becomes one.
    assert got[2] == (2, 1, 1, 0, 3, 5, "DRKD", sha("user:Be kind.\nassistant:Yes."))
    assert got[3] == (0, 0, 0, 1, 0, 4, "DD", sha(""))
    assert got[4] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert got[None] == (0, 1, 0, 0, 0, 2, "D", sha(""))
    edits = C.repair_conversations(table).where("conversation = 1").orderBy("step").collect()
    assert [(r.edit, r.new_role, r.text) for r in edits] == [("K", "user", "Hi."), ("K", "assistant", "Hello!")]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert C.conversation_reports(empty).count() == 0
