"""Conversation repair against a search through all edits (the chat turns are made up for the test)."""

import functools
import hashlib
import itertools
import random

import pytest

from memberlens.llm.conversation_repair import Repair, Turn, repair_conversations, repair_report

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Cost and letters of the best edits, by trying every edit at every place."""
    @functools.cache
    def rest(at, last, inserted):
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []
        new = next(r for r in NEXT[last] if r != "s")
        if inserted < 3:
            cost, letters = rest(at, new, inserted + 1)
            found.append((cost + 2, "I" + letters))
        if at < len(turns):
            role, fault = turns[at]
            cost, letters = rest(at + 1, last, 0)
            found.append((cost + 3, "D" + letters))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                cost, letters = rest(at + 1, new, 0)
                found.append((cost + 2 + more, "R" + letters))
                if role and role in NEXT[last]:
                    cost, letters = rest(at + 1, role, 0)
                    found.append((cost + more, "K" + letters))
        return min(found, default=(10**6, ""))
    return rest(0, "", 0)


def repaired(turns):
    repair, edits = Repair(), []
    for role, fault in turns:
        edits += repair.add(Turn(0, role, "x", fault))
    edits += repair.finish()
    letters = "".join(e[0] for e in edits)
    cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e[0]] + (e[0] != "D" and e[1] is not None and e[1].fault == "truncated")
               for e in edits)
    roles = "".join(e[2][:1] for e in edits if e[2] is not None)
    return (cost, letters), roles


def sound(roles):
    pairs = roles.removeprefix("s")
    return roles == "" or (pairs != "" and pairs == "ua" * (len(pairs) // 2))


def test_every_short_conversation_gets_the_cheapest_edits():
    kinds = [*itertools.product("sua", (None, "truncated")), ("", None), ("u", "blank")]
    for n in range(5):
        for turns in itertools.product(kinds, repeat=n):
            got, roles = repaired(turns)
            assert got == cheapest(turns), turns
            assert sound(roles), turns


def test_long_random_conversations_get_the_cheapest_edits():
    rng = random.Random(1)
    for _ in range(300):
        turns = tuple((rng.choice("suauauax "), rng.choice([None] * 5 + ["truncated", "duplicate", "blank"]))
                      for _ in range(rng.randint(5, 60)))
        got, roles = repaired(turns)
        assert got == cheapest(turns), turns
        assert sound(roles)


def test_settled_edits_leave_the_tree():
    repair, open_edits = Repair(), 0
    for k in range(2000):
        settled = len(list(repair.add(Turn(k, "ua"[k % 2], "x", None))))
        open_edits += 1 - settled
        assert open_edits < 10


SCHEMA = "conv_id long, turn long, role string, text string, fault string, place int"
TURNS = [
    (1, 0, "user", "Hi.", "x", 1), (1, 1, "assistant", "Yes?", "x", 1), (1, 3, "user", "No end", "x", 1),
    (2, None, "assistant", "Well.", "x", 1), (2, 5, "user", None, "x", 1),
    (3, 1, "user", "Same.", "x", 1), (3, 1, "user", "Same.", "x", 1), (3, 2, None, "Odd.", "x", 1),
    (4, 0, "system", "  \n", "x", 1),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_of_each_conversation(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).repartition(3)
    everyone = spark.createDataFrame([(k,) for k in (1, 1, 2, 3, 4, 5)], "conv_id long")
    got = {row.conv_id: tuple(row)[1:] for row in repair_report(turns, everyone).collect()}
    assert got == {
        1: (1, 0, 0, 1, 0, 3, "KKD", digest("user:Hi.\nassistant:Yes?")),
        2: (0, 1, 0, 0, 0, 5, "IKD", digest("user:\nassistant:Well.")),
        3: (0, 0, 1, 0, 2, 5, "KDR", digest("user:Same.\nassistant:Odd.")),
        4: (0, 1, 0, 0, 0, 3, "D", digest("")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
    }


def test_edits_hold_the_repaired_texts(spark):
    rows = repair_conversations(spark.createDataFrame(TURNS, SCHEMA)).where("conv_id = 2").collect()
    assert [(r.edit, r.turn, r.old_role, r.fault, r.role, r.text) for r in rows] == [
        ("I", None, None, None, "user", ""), ("K", None, "assistant", None, "assistant", "Well."),
        ("D", 5, "user", "blank", None, None)]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None)]])
def test_empty_tables_and_rows_of_nulls(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    assert [r.audit for r in repair_report(turns, turns).collect()] == ["D"] * len(rows)
