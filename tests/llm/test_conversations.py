"""Conversation repair against a plain search, on made-up conversations."""

import hashlib
import itertools
import random

import pytest

from wordcell.llm.conversations import FOLLOWS, STRETCH, cheapest_edits, repair_conversations, repaired

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def plain_search(rows, start=0, ends=(0, 3)):
    """The least (cost, audit) by keeping the best way to every state after every row."""

    def insert(ways):
        for _ in range(4):
            for state, (cost, audit) in list(ways.items()):
                for role in "ua":
                    if (role, state) in FOLLOWS:
                        put(ways, FOLLOWS[role, state], (cost + 3, audit + "I"))
        return ways

    def put(ways, state, way):
        ways[state] = min(ways.get(state, way), way)

    ways = insert({start: (0, "")})
    for row in rows:
        after = {}
        for state, (cost, audit) in ways.items():
            put(after, state, (cost + 4, audit + "D"))
            for role in "sua" if row != "d" else "":
                if (role, state) in FOLLOWS:
                    extra = 3 * row.isupper()
                    if role == row.lower():
                        put(after, FOLLOWS[role, state], (cost + extra, audit + "K"))
                    elif role != "s":
                        put(after, FOLLOWS[role, state], (cost + extra + 3, audit + "R"))
        ways = insert(after)
    return min((ways[end] for end in ends if end in ways), default=None)


def test_edits_match_a_plain_search():
    for size in range(5):
        for rows in map("".join, itertools.product("suaxdUA", repeat=size)):
            assert cheapest_edits(rows) == plain_search(rows), rows
            if size < 3:
                for start, end in itertools.product(range(4), repeat=2):
                    assert cheapest_edits(rows, start, (end,)) == plain_search(rows, start, (end,))
    rng = random.Random(5)
    for _ in range(200):
        rows = "".join(rng.choices("suauauauaxdUA", k=rng.randint(5, 70)))
        assert cheapest_edits(rows) == plain_search(rows), rows


def expected(rows):
    """What one conversation should give, from its rows in order."""
    letters, seen, counts = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    for _, role, text in rows:
        solid = text.strip("\t\n\v\f\r ")
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if not solid:
            counts["blank"] += 1
        elif (role, text) in seen:
            counts["duplicate"] += 1
        elif solid[-1] not in ".!?":
            counts["truncated"] += 1
            letter = letter.upper()
        letters += "d" if not solid or (role, text) in seen else letter
        seen.add((role, text))
    roles = [role[:1] for _, role, _ in rows]
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    turns = {turn for turn, _, _ in rows if turn is not None}
    cost, audit = plain_search(letters)
    lines = "\n".join(f"{role}:{text}" for role, text in repaired([row[1:] for row in rows], audit))
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **counts, "cost": cost, "audit": audit,
            "repaired_sha256": hashlib.sha256(lines.encode()).hexdigest()}


@pytest.mark.parametrize("partitions", [1, 7])
def test_conversations_match_a_plain_repair(spark, partitions):
    rng = random.Random(11)
    said = ["Good day.", "Well?", "No", "  ", "", "Yes! ", "é" * 5000 + "."]
    talks = {key: [(turn, rng.choice(["user", "assistant", "assistant", "system", "tool"]), rng.choice(said) + rng.choice(["", "", f" {turn}."]))
                   for turn in range(0, 12, rng.choice([1, 1, 3]))] for key in range(30)}
    talks[30] = [(turn, ["user", "assistant"][turn % 2], rng.choice(["So.", f"Number {turn}.", f"Broken {turn}", ""]))
                 for turn in range(3 * STRETCH + 5)]
    talks[None] = [(None, "user", "Hello."), (None, "user", "Hello."), (4, "assistant", "Hello.")]
    talks[31] = [(None, " ", " "), (7, "", "x")]
    rows = [(key, turn, role if role != " " else None, text if text != " " else None, "x") for key, talk in talks.items() for turn, role, text in talk]
    rng.shuffle(rows)
    got = {row["conv_id"]: row.asDict() for row in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(partitions)).collect()}
    assert set(got) == set(talks)
    for key, talk in talks.items():
        assert got[key] == {"conv_id": key, **expected(talk)}, key


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
