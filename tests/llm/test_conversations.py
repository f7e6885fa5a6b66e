"""Conversation repair against an exhaustive search.  All turns here are invented for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from textmod.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, n int, letter string"


def least_edits(letters):
    """Cheapest edits, alphabetically least, by uniform-cost search over (turn, roles so far)."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, roles = heapq.heappop(heap)
        state = i, roles[-1:]
        if state in seen:
            continue
        seen.add(state)
        if i == len(letters) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        moves = [(5, "I", i, r) for r in "ua"]
        if i < len(letters):
            moves.append((2, "D", i + 1, ""))
            if letters[i] != "x":
                cut = 5 * letters[i].isupper()
                moves += [(cut, "K", i + 1, letters[i].lower()), *[(cut + 1, "R", i + 1, r) for r in "ua"]]
        for paid, edit, at, role in moves:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + paid, edits + edit, at, roles + role))


def expected(rows):
    """The audit of one conversation, turn by turn."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, letters, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        letter = role[0] if role[0] in "sua" else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    cost, audit = least_edits(letters)
    turns = {t for t, *_ in rows if t is not None}
    lines, left, last = [], list(rows), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else left.pop(0)[1:]
        if edit in "IR":
            role = "assistant" if last == "u" else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
            last = role[0]
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **counts,
            "illegal": sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows)),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


def test_edits_match_exhaustive_search():
    for n in range(4):
        for letters in map("".join, itertools.product("suaoUAx", repeat=n)):
            assert conversations.cheapest_edits(letters) == least_edits(letters)
    rng = random.Random(1)
    for _ in range(500):
        letters = "".join(rng.choices("suaoSUAOx", [1, 5, 5, 1, 1, 2, 2, 1, 3], k=rng.randrange(4, 14)))
        assert conversations.cheapest_edits(letters) == least_edits(letters)


@pytest.fixture(scope="module")
def talks():
    """Random conversations with nulls, repeated rows and turns, white space of other kinds, and one of 3,000 turns."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", " ", "Yes.", "No!", "Why? \r\n", "cut off", "a.\nb", "Fine. "]
    roles = ["user", "assistant", "system", None, "tool", ""]
    talks = {c: [(rng.choice([None, *range(9)]), rng.choices(roles[:5], [8, 8, 2, 1, 1])[0], rng.choice(texts) if rng.random() < .5 else f"Text {i}.")
                 for i in range(rng.randrange(1, 11))] for c in range(150)}
    talks[500] = [(i, "user" if i % 2 == 0 else "assistant", f"Turn {i}." if i % 7 else "Cut") for i in range(3000)]
    return talks


def test_repairs_match_brute_force(spark, talks):
    rows = [(c, *row, 1, "clash") for c, talk in talks.items() for row in talk]
    got = {r.conv_id: r.asDict() for r in conversations.conversation_repairs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got.keys() == talks.keys()
    for c, talk in talks.items():
        if c != 500:
            assert got[c] == {"conv_id": c, **expected(talk)}, talk
    assert (got[500]["duplicate"], got[500]["truncated"], len(got[500]["audit"])) == (427, 2, 3000)


def test_repaired_turns_are_in_form(spark, talks):
    judged = conversations.judged_turns(spark.createDataFrame([(c, *row, 1, "") for c, talk in talks.items() for row in talk], SCHEMA))
    found = {}
    for r in conversations.repaired_turns(judged, conversations.conversation_audits(judged)).collect():
        found.setdefault(r.conv_id, {})[r.turn] = r.role[0]
    for roles in found.values():
        assert re.fullmatch("s?(ua)+", "".join(roles[i] for i in range(len(roles))))


def test_empty_table_and_missing_ids(spark):
    assert conversations.conversation_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, 0, "user", "Hi.", 1, ""), (None, 1, "assistant", "Hello.", 1, "")]
    assert [(r.conv_id, r.audit) for r in conversations.conversation_repairs(spark.createDataFrame(rows, SCHEMA)).collect()] == [(None, "KK")]
