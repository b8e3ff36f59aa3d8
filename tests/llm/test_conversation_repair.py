"""Repaired conversations against an exhaustive search; all chat turns here are made up for the test."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm import conversations
from ledgerline.llm.edits import AUDIT, edit_part, join_parts

SCHEMA = "conv_id long, turn long, role string, text string, place long, part string"


def cheapest(turns):
    """All ways to edit ``turns`` (initial and fault each), one after the other: the least (cost, audit)."""
    def proper(roles):
        rest = roles.removeprefix("s")
        return not roles or (rest and rest == "ua" * (len(rest) // 2))

    found = {("", 0, "")}
    for initial, fault in turns:
        added = {(roles + new, cost + 5 * len(new), audit + "I" * len(new))
                 for roles, cost, audit in found for new in ("", "u", "a", "ua", "au")}
        found = {(roles, cost + 2, audit + "D") for roles, cost, audit in added}
        if fault not in "bd":
            cut = 5 * (fault == "t")
            found |= {(roles + initial, cost + cut, audit + "K") for roles, cost, audit in added}
            found |= {(roles + new, cost + cut + 1, audit + "R") for roles, cost, audit in added for new in "ua"}
    ends = {(cost + 5 * len(new), audit + "I" * len(new)) for roles, cost, audit in found
            for new in ("", "a", "ua") if proper(roles + new)}
    return min(ends)


@pytest.mark.parametrize("modulus", [2**61 - 1, 3])
def test_edits_are_the_cheapest_with_the_least_audit(modulus):
    # A tiny modulus makes most hashes collide, which must not change a result.
    pick = random.Random(3)
    for _ in range(60):
        turns = [(pick.choice("suuaax"), pick.choice("   tbd")) for _ in range(pick.randint(1, 4))]
        cut = pick.randint(0, len(turns) - 1)
        parts = [part for part in (turns[:cut], turns[cut:]) if part]
        solved = [edit_part("".join(a + b for a, b in part), "-sua", modulus) for part in parts]
        cost, moves = join_parts(solved)
        assert (cost, "".join(moves).translate(AUDIT)) == cheapest(turns), turns


def test_long_conversations_with_colliding_hashes_agree_with_sure_ones():
    pick = random.Random(4)
    turns = "".join(pick.choice("suuaax") + pick.choice("   tbd") for _ in range(400))
    assert edit_part(turns, "-", 5) == edit_part(turns, "-")


def repaired(repair):
    turns = {}
    for row in repair.turns.orderBy("place", "step").collect():
        turns.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    return turns


def test_repair(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PART_TURNS", 2)
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 4, "user", "More?"),
        (1, 5, "assistant", "Sure!"), (1, 5, "assistant", "Sure!"), (1, 6, "user", " \n"),
        (2, None, None, "Who spoke?"), (2, 3, "assistant", None), (2, 7, "assistant", "Nobody."),
        (3, 1, "assistant", "It was cut off"), (None, 1, "user", "Lost?"), (None, 2, "user", "Found."),
    ]
    repair = conversations.repair_conversations(spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA))
    found = {row["conv_id"]: tuple(row)[1:] for row in repair.audits.collect()}
    assert found == {
        # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (1, 1, 1, 0, 1, 4, "KKKKKDD"), 2: (3, 1, 0, 0, 2, 3, "RDK"), 3: (0, 0, 0, 1, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 1, "KR")}
    assert repaired(repair) == {
        1: [(role, text) for _, _, role, text in rows[:5]], 2: [("user", "Who spoke?"), ("assistant", "Nobody.")],
        None: [("user", "Lost?"), ("assistant", "Found.")]}


def test_no_conversations(spark):
    repair = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.audits.count() == repair.turns.count() == 0
