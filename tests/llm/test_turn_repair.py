"""Conversation repair: known repairs, and the search against every possible edit list."""

from __future__ import annotations

import itertools

import pytest

from cohortflow.llm import turn_repair as tr

FINE, BLANK, DUPLICATE, TRUNCATED = 0, 1, 2, 3


@pytest.mark.parametrize("initials, faults, cost, audit", [
    ("", [], 0, ""),
    ("suaua", [0] * 5, 0, "KKKKK"),
    ("s", [0], 3, "D"),
    ("u", [0], 2, "KI"),
    ("uua", [0, DUPLICATE, 0], 3, "KDK"),
    ("ua", [0, TRUNCATED], 1, "KK"),
    ("au", [0, 0], 4, "IKKI"),
])
def test_known_repairs(initials, faults, cost, audit):
    found = tr.cheapest_repair(initials, bytes(faults))
    assert found == (cost, audit)


def _least(initials, faults, longest):
    """The best of all edit lists with at most ``longest`` letters."""
    best = (3 * len(initials), "D" * len(initials))
    for size in range(longest + 1):
        for letters in itertools.product("DIKR", repeat=size):
            if sum(x != "I" for x in letters) != len(initials):
                continue
            cost, at, role = 0, 0, ""
            for letter in letters:
                following = "a" if role == "u" else "u"
                if letter == "I":
                    cost, role = cost + 2, following
                    continue
                own, fault, at = initials[at], faults[at], at + 1
                if letter == "D":
                    cost += 3
                elif fault in (BLANK, DUPLICATE) or (
                        letter == "K" and own != following and not (own == "s" and role == "")):
                    break
                else:
                    cost += 2 * (letter == "R") + (fault == TRUNCATED)
                    role = own if letter == "K" else following
            else:
                if role in ("", "a"):
                    best = min(best, (cost, "".join(letters)))
    return best


def test_search_equals_every_edit_list():
    for n in range(4):
        for initials in itertools.product("suat", repeat=n):
            for faults in ([0] * n, [3] * n, [i % 4 for i in range(n)], [(i + 2) % 4 for i in range(n)]):
                assert tr.cheapest_repair("".join(initials), bytes(faults)) == _least(initials, faults, n + 3)


def test_long_conversation():
    cost, audit = tr.cheapest_repair("su" * 20_000, bytes(40_000))
    assert len(audit) >= 40_000 and cost > 0


def test_reports_and_repaired_turns(spark):
    # Made-up turns: a repeated question, a cut-off answer, a gap in the numbers and an extra column.
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Why?", "x"), (1, 2, "user", "Why?", "x"),
            (1, 5, "assistant", "Because", "x"), (2, None, None, None, None), (3, 1, "assistant", "Hello!", "x")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (4,)], "conv_id int")
    plans = tr.plan_repairs(turns, ids)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (2, 0, 1, 1, 1, 4, "KKDK"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 2, "IK"), 4: (0,) * 6 + ("",)}
    repaired = tr.repair_turns(turns, plans)
    assert sorted(tuple(r) for r in repaired.collect()) == [
        (1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Why?", "K"), (1, 2, "assistant", "Because", "K"),
        (3, 0, "user", "", "I"), (3, 1, "assistant", "Hello!", "K")]
    assert tr.conversation_digests(repaired).count() == 2
    assert tr.plan_repairs(turns.limit(0)).count() == 0
