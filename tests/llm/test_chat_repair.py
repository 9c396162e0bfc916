"""Repair of conversations: faults by hand, costs against all possible edits."""

from __future__ import annotations

import random
import re

import pytest

from aqflow.llm.chat_repair import apply_edits, cheapest_edits, repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, cost string"


def brute_force(turns: str) -> tuple[int, str]:
    """Tries every edit script with up to two insertions in a row."""
    best = [(10**9, "")]

    def go(i, audit, cost, roles, inserted):
        if cost > best[0][0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, audit))
        if i < len(turns):
            truncated = 3 if turns[i].isupper() else 0
            go(i + 1, audit + "D", cost + 4, roles, 0)
            if turns[i] != "-":
                go(i + 1, audit + "K", cost + truncated, roles + turns[i].lower(), 0)
                for role in "ua":
                    go(i + 1, audit + "R", cost + 3 + truncated, roles + role, 0)
        if inserted < 2:
            for role in "ua":
                go(i, audit + "I", cost + 3, roles + role, inserted + 1)

    go(0, "", 0, "", 0)
    return best[0]


def test_cheapest_of_all_edits():
    rng = random.Random(3)
    for _ in range(400):
        turns = "".join(rng.choices("uuuaaasUAS-x", k=rng.randint(0, 6)))
        assert cheapest_edits(turns) == brute_force(turns), turns


def test_long_conversations_join_their_spans():
    assert cheapest_edits("ua" * 5000) == (0, "K" * 10_000)
    cost, audit = cheapest_edits("s" + "ua" * 40 + "u" + "ua" * 40)  # the fault is near a cut
    assert (cost, len(audit)) == (3, 163)
    roles = "".join(role[0] for role, _ in apply_edits(audit, [(r, "") for r in "s" + "ua" * 40 + "u" + "ua" * 40]))
    assert re.fullmatch("s(ua)+", roles)


def test_faults_and_repaired_turns(spark):
    # All messages are made up for the test.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 3, "user", "Hello."), (2, 5, "user", "Hello."), (2, 9, "assistant", " \n"), (2, None, "assistant", "cut off"),
        (3, None, None, None), (3, None, None, None),
        (None, 1, "user", "No id!"), (None, 2, "assistant", "None."),
        (4, 1, "user", "Ends in a space. \t"), (4, 1, "user", "Ends in a hard space.\xa0"),
    ]
    found = repair_conversations(spark.createDataFrame([(*row, "other") for row in rows], COLUMNS))
    found = {row["conv_id"]: tuple(row)[1:8] + ([tuple(t) for t in row["repaired"]],) for row in found.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")]),
        2: (4, 1, 1, 1, 1, 15, "DKDDI", [("user", "Hello."), ("assistant", "")]),
        3: (0, 2, 0, 0, 1, 8, "DD", []),
        None: (0, 0, 0, 0, 0, 0, "KK", [("user", "No id!"), ("assistant", "None.")]),
        4: (0, 0, 0, 1, 1, 6, "KR", [("user", "Ends in a hard space.\xa0"), ("assistant", "Ends in a space. \t")]),
    }


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], COLUMNS)).collect() == []


@pytest.mark.parametrize("copies", [1, 3])
def test_repaired_conversations_need_no_repair(spark, copies):
    rng = random.Random(copies)
    texts = ["Yes.", "No!", "Why?", "and", "", " "]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts) + rng.choice(["", str(t) + "."]), "") for c in range(40) for t in range(rng.randint(1, 9))]
    repaired = repair_conversations(spark.createDataFrame(rows * copies, COLUMNS))
    for row in repaired.collect():
        roles = "".join(t["role"][0] for t in row["repaired"])
        assert re.fullmatch("(s?(ua)+)?", roles), row
