"""Repair of conversation structure, against a search over all edits."""

import hashlib
import random
import re

import pytest

from velostream.llm import conversations as conv

ROWS = "conv_id long, turn long, role string, text string, edit string"
LEGAL = re.compile(r"(s?(ua)+)?")


def by_search(rows):
    """The cheapest edits of (role, text) rows, found by trying all that cost no more than deleting every row."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    best = [(4 * len(rows), "D" * len(rows), [])]

    def go(at, cost, audit, made):
        if cost > best[0][0]:
            return
        if at == len(rows) and LEGAL.fullmatch("".join(role[:1] or " " for role, _ in made)):
            best[0] = min(best[0], (cost, audit, made))
        for role in ("user", "assistant"):
            go(at, cost + 3, audit + "I", [*made, (role, "")])
        if at < len(rows):
            go(at + 1, cost + 4, audit + "D", made)
            if faults[at] in ("", "truncated"):
                more = 3 * (faults[at] == "truncated")
                go(at + 1, cost + more, audit + "K", [*made, rows[at]])
                for role in ("user", "assistant"):
                    go(at + 1, cost + more + 3, audit + "R", [*made, (role, rows[at][1])])

    go(0, 0, "", [])
    cost, audit, made = best[0]
    lines = "\n".join(f"{role}:{text}" for role, text in made)
    return [faults.count(f) for f in conv.FAULTS] + [cost, audit, hashlib.sha256(lines.encode()).hexdigest()]


def test_repairs_equal_a_search_over_all_edits(spark):
    # Made-up turns with every fault and unknown roles.
    pick = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Yes.", "No!", "cut", " \n", "", "Why?", "ok.\t"]
    talks = {k: [(pick.choice(roles), pick.choice(texts)) for _ in range(pick.randint(1, 4))] for k in range(120)}
    rows = [(k, turn, role, text, "clashing name") for k, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    pick.shuffle(rows)
    got = {r.conv_id: [r.blank, r.duplicate, r.truncated, r.cost, r.audit, r.repaired_sha256]
           for r in conv.repair_report(spark.createDataFrame(rows, ROWS)).collect()}
    assert got == {k: by_search(talk) for k, talk in talks.items()}


def test_turn_numbers_and_neighbours(spark):
    rows = [(1, 2, "user", "a.", ""), (1, 7, "assistant", "b.", ""), (1, 7, "assistant", "b.", ""), (1, None, "system", "c.", ""),
            (2, None, None, None, ""), (None, 0, "user", "d.", ""), (None, 1, "assistant", "e.", "")]
    got = {r.conv_id: r for r in conv.repair_report(spark.createDataFrame(rows, ROWS)).collect()}
    assert (got[1].gaps, got[1].illegal, got[1].duplicate, got[1].audit, got[1].cost) == (4, 1, 1, "KKKD", 4)
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].repaired_sha256) == (0, 1, "D", hashlib.sha256(b"").hexdigest())
    assert got[None].audit == "KK"


def test_repaired_turns_and_empty_table(spark):
    frame = spark.createDataFrame([(1, 0, "assistant", "Hi.", ""), (1, 1, "user", "Hello.", "")], ROWS)
    turns = [tuple(r) for r in conv.apply_repairs(frame, conv.plan_repairs(frame)).collect()]
    assert turns == [(1, 0, "user", "", "I"), (1, 1, "assistant", "Hi.", "K"), (1, 2, "user", "Hello.", "K"), (1, 3, "assistant", "", "I")] \
        or [t[4] for t in turns] == ["R", "R"]
    assert conv.repair_report(frame.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    # Made-up: 60,000 turns, every third one lost.
    rows = spark.range(60_000).filter("id % 3 > 0").selectExpr(
        "1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text", "'' AS edit")
    row = conv.repair_report(rows).first()
    assert row.gaps == 19_999 and len(row.audit.replace("I", "")) == 40_000 and row.cost > 0


@pytest.mark.parametrize("signatures", [["", "ua", "xua", "sua", "ua"], ["u" * 50, "a" + "u" * 50, "A" * 30]])
def test_shared_ends_change_nothing(signatures):
    shared = conv.SharedEnds()
    assert [shared.cheapest(s) for s in signatures] == [conv.SharedEnds().cheapest(s) for s in signatures]
