"""Repair the turns of conversations with the cheapest edits.

A whole conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Edits, with their costs: K keeps a row (0), R gives it the role user
or assistant (3), D deletes it (4), and I inserts an empty user or assistant turn (3).
Blank rows and repeats of an earlier row must go, and a row that breaks off mid-sentence
costs 3 more unless it is deleted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What may follow: after nothing (0), a system turn (1), a user turn (2) or an assistant turn (3).
FOLLOWS = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
WHOLE = (0, 3)
KEEP, RENAME, DELETE, INSERT, MEND = 0, 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
# Longer conversations are repaired in stretches of this many rows.
STRETCH = 256
BLANK, SENTENCE_END = r"^[\x20\x09-\x0D]*\z", r"[.!?][\x20\x09-\x0D]*\z"

Edits = tuple[int, str]


def _role_after(state: int) -> str:
    return "a" if state == 2 else "u"


@lru_cache(None)
def _edges(row: str) -> tuple[dict[int, list], dict[int, list]]:
    """Edits of a row (of none: insertions) by the state before and by the state after: (cost, edit, other state)."""
    edges = []
    for state in range(4):
        turned = FOLLOWS[_role_after(state), state]
        if not row:
            edges.append((state, INSERT, "I", turned))
            continue
        edges.append((state, DELETE, "D", state))
        if row != "d":
            extra = MEND if row.isupper() else 0
            edges.append((state, RENAME + extra, "R", turned))
            if (row.lower(), state) in FOLLOWS:
                edges.append((state, KEEP + extra, "K", FOLLOWS[row.lower(), state]))
    return ({s: [(cost, edit, b) for a, cost, edit, b in edges if a == s] for s in range(4)},
            {s: [(cost, edit, a) for a, cost, edit, b in edges if b == s] for s in range(4)})


@lru_cache(100_000)
def cheapest_edits(rows: str, start: int = 0, ends: tuple[int, ...] = WHOLE) -> Edits | None:
    """Cost and initials of the cheapest edits from one state to one of others, of equal ones the first in ASCII.

    ``rows`` has a letter for each row: s, u or a for its role, x for another, in upper
    case if it breaks off, or d if it must be deleted.  Bidirectional Dijkstra: one search
    starts before the first row and one behind the last.  They go on while a crossing as
    cheap as the best one may be left, and the least audit of all those crossings wins.
    """
    best: Edits | None = (0, "") if not rows and start in ends else None
    known = {(0, start): (0, "")}, {(len(rows), end): (0, "") for end in ends}
    # At equal cost, states that are fewer rows away come first: keeping a row costs nothing.
    heaps = [(0, 0, "", start)], [(0, 0, "", end) for end in sorted(ends)]
    while all(heaps) and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, passed, audit, state = heappop(heaps[back])
        at = len(rows) - passed if back else passed
        if known[back][at, state] != (cost, audit):
            continue
        row = rows[at - 1 : at] if back else rows[at : at + 1]
        for step, letter in ((0, ""), (1, row)) if row else ((0, ""),):
            for more, edit, other in _edges(letter)[back][state]:
                node = at - step if back else at + step, other
                label = cost + more, edit + audit if back else audit + edit
                if node in known[back] and known[back][node] <= label:
                    continue
                known[back][node] = label
                heappush(heaps[back], (label[0], passed + step, label[1], other))
                if met := known[not back].get(node):
                    whole = label[0] + met[0], met[1] + label[1] if back else label[1] + met[1]
                    best = min(best or whole, whole)
    return best


def repaired(rows: Iterable[tuple[str, str]], audit: str, state: int = 0) -> Iterator[tuple[str, str]]:
    """The (role, text) rows that the edits leave; ``state`` is the one before the first row."""
    rows = iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[_role_after(state)]
        state = FOLLOWS[role[0], state]
        yield role, text


class Repair:
    """Takes the rows of one conversation in order and repairs it; holds the texts of one stretch at a time."""

    def __init__(self, key):
        self.key, self.letters, self.rows = key, [], []
        # For each state that can be reached: cost, audit, and the repaired text so far as (hash, rows).
        self.ways = {0: (0, "", hashlib.sha256(), 0)}
        self.turns, self.last, self.counts = [], None, dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)

    def add(self, turn: int | None, role: str, text: str, blank: bool, repeat: bool, ends: bool) -> None:
        repeat = repeat or self.last == (turn, role, text)
        fault = "blank" if blank else "duplicate" if repeat else "" if ends else "truncated"
        if fault:
            self.counts[fault] += 1
        if self.last and self.last[1][:1] + role[:1] not in LEGAL:
            self.counts["illegal"] += 1
        if turn is not None:  # the first, the last and how many
            self.turns = [self.turns[0], turn, self.turns[2] + (turn != self.turns[1])] if self.turns else [turn, turn, 1]
        self.last = turn, role, text
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        self.letters.append("d" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        self.rows.append((role, text))
        if len(self.rows) == STRETCH:
            self._advance([(state,) for state in range(4)])

    def _advance(self, targets: list[tuple[int, ...]]) -> None:
        letters, ways = "".join(self.letters), {}
        for ends in targets:
            found = [(way[0] + more[0], way[1] + more[1], start, more[1]) for start, way in self.ways.items()
                     if (more := cheapest_edits(letters, start, ends))]
            if found:
                cost, audit, start, edits = min(found)
                digest, n = self.ways[start][2].copy(), self.ways[start][3]
                for role, text in repaired(self.rows, edits, start):
                    digest.update(("\n" * (n > 0) + f"{role}:{text}").encode())
                    n += 1
                ways[ends[0]] = cost, audit, digest, n
        self.ways, self.letters, self.rows = ways, [], []

    def result(self) -> dict:
        self._advance([WHOLE])
        cost, audit, digest, _ = self.ways[0]
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return {"conv_id": self.key, "gaps": gaps, **self.counts, "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and a digest of the repaired turns.

    Rows (conv_id, turn, role, text) are taken by turn, NULL first; those of one turn by
    role and text.  A NULL role or text counts as one space, and NULL is a conv_id like
    others.  ``gaps`` counts the turn numbers that are missing between the first and the
    last.  A row's first fault counts: blank, repeat of an earlier row's role and text,
    or broken off.  ``illegal`` counts neighbours in an order that no whole conversation
    has.  The digest is the SHA-256 of the repaired ``role:text`` rows, one on a line.
    Other columns are ignored; an empty table gives no rows.

    A conversation of any length passes through its task as a sorted stream.
    """
    order = F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"))
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("said", F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    # Rows that occur once, nearly all, are neither joined nor kept.
    firsts = (rows.groupBy("said").agg(F.min(order).alias("first"), F.count("*").alias("times")).where("times > 1")
              .select("said", "first"))
    marked = rows.join(firsts, "said", "left").select(
        "conv_id", "turn", "role", "text", F.col("text").rlike(BLANK).alias("blank"),
        F.coalesce(order > F.col("first"), F.lit(False)).alias("repeat"), F.col("text").rlike(SENTENCE_END).alias("ends"))
    key = rows.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, done, current = None, [], None
        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type)] + [
                (c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in RESULT.split(", ")])
            for start in range(0, batch.num_rows, STRETCH):
                for conversation, *row in zip(*(column.to_pylist() for column in batch.slice(start, STRETCH).columns)):
                    if current is None or current.key != conversation:
                        done += [current.result()] if current else []
                        current = Repair(conversation)
                    current.add(*row)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if current:
            yield pa.RecordBatch.from_pylist([current.result()], schema)

    return (marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
            .mapInArrow(repair, f"conv_id {key}, {RESULT}"))
