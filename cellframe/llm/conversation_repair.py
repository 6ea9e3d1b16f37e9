"""Repair the order of roles in conversations by the cheapest edits: keep, rerole, delete and insert turns.

A repaired conversation is an optional system turn followed by pairs of a user and an assistant turn. Dynamic
programming walks through the turns with the best edits that lead to each state. Edits are letters in linked nodes, so
states share the edits that they have in common. Of equally cheap edits the first in ASCII order win: prefix hashes and
ancestors at powers of two find where two lists of edits first differ.

Conversations are streamed in order. Once all states agree on the edits of some turns, these are written and let go, so
a task holds a few turns of a conversation, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: What the repaired turns so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: No state can make up for a greater lead: two inserted turns and a deleted one lead from any state to any other.
LEAD = 2 * INSERT + DELETE
#: Turns of a conversation after which agreed edits are written.
SETTLE = 1 << 12
WHITE = " \t\n\v\f\r"

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Edits:
    """Lists of edits as nodes of a tree: each holds its last letter and points to the edits before it."""

    def __init__(self) -> None:
        self.letters, self.depths, self.hashes = [""], [0], [0]
        self.lifts: list[list[int]] = [[]]  # ancestors 1, 2, 4, ... letters back

    def add(self, before: int, letter: str) -> int:
        lifts, up = [before], before
        while len(self.lifts[up]) >= len(lifts):
            up = self.lifts[up][len(lifts) - 1]
            lifts.append(up)
        self.lifts.append(lifts)
        self.letters.append(letter)
        self.depths.append(self.depths[before] + 1)
        self.hashes.append((self.hashes[before] * _BASE + ord(letter)) % _PRIME)
        return len(self.letters) - 1

    def ancestor(self, node: int, depth: int) -> int:
        away, k = self.depths[node] - depth, 0
        while away:
            if away & 1:
                node = self.lifts[node][k]
            away, k = away >> 1, k + 1
        return node

    def word(self, node: int, after: int = 0) -> str:
        out = []
        while node != after:
            out.append(self.letters[node])
            node = self.lifts[node][0]
        return "".join(reversed(out))

    def _same(self, a: int, b: int) -> bool:
        while a != b:
            if self.letters[a] != self.letters[b]:
                return False
            a, b = self.lifts[a][0], self.lifts[b][0]
        return True

    def precedes(self, a: int, b: int) -> bool:
        """Whether the edits of ``a`` come before those of ``b`` in ASCII order."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        if self.hashes[x] == self.hashes[y]:
            return self.depths[a] < self.depths[b] if self._same(x, y) else self.word(a) < self.word(b)
        for k in reversed(range(len(self.lifts[x]))):
            if k < len(self.lifts[x]) and self.hashes[self.lifts[x][k]] != self.hashes[self.lifts[y][k]]:
                x, y = self.lifts[x][k], self.lifts[y][k]
        if not self._same(self.lifts[x][0], self.lifts[y][0]):  # equal hashes of different edits
            return self.word(a) < self.word(b)
        return self.letters[x] < self.letters[y]

    def shared(self, nodes: list[int]) -> int:
        """The last node that all of ``nodes`` have in common."""
        depth = min(self.depths[x] for x in nodes)
        held = {self.ancestor(x, depth) for x in nodes}
        while len(held) > 1:
            width = min(len(self.lifts[x]) for x in held)
            steps = [k for k in range(width) if len({self.lifts[x][k] for x in held}) > 1]
            held = {self.lifts[x][steps[-1] if steps else 0] for x in held}
        return held.pop()


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    edit: str
    turn: int | None
    was: str | None
    fault: str | None
    role: str | None
    text: str | None
    cost: int


class Repair:
    """The repair of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.edits, self.states = Edits(), {START: (0, 0)}
        self.waiting: list[Turn] = []
        self.settled, self.limit = START, SETTLE

    def _insert(self) -> None:
        for state, before in ((USER, (START, SYSTEM, ASSISTANT)), (ASSISTANT, (USER,))):
            found = {state: (*self.states[state], "")} if state in self.states else {}
            for other in before:
                if other in self.states:
                    self._offer(found, state, self.states[other][0] + INSERT, self.states[other][1], "I")
            self._take(found)

    def _offer(self, found: dict, state: int, cost: int, node: int, letter: str) -> None:
        old = found.get(state)
        if old and cost == old[0]:
            a, b = self.edits.add(node, letter), self.edits.add(old[1], old[2]) if old[2] else old[1]
            found[state] = (cost, a, "") if self.edits.precedes(a, b) else (cost, b, "")
        elif not old or cost < old[0]:
            found[state] = cost, node, letter

    def _take(self, found: dict) -> None:
        for state, (cost, node, letter) in found.items():
            self.states[state] = cost, self.edits.add(node, letter) if letter else node

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Take the next turn; returns edits that no later turn can change."""
        self._insert()
        found: dict[int, tuple[int, int, str]] = {}
        role, extra = STATE.get(turn.role[:1]), TRUNCATED if turn.fault == "truncated" else 0
        for state, (cost, node) in self.states.items():
            self._offer(found, state, cost + DELETE, node, "D")
            if turn.fault not in ("blank", "duplicate"):
                due = ASSISTANT if state == USER else USER
                self._offer(found, due, cost + REROLE + extra, node, "R")
                if role == due or role == SYSTEM and state == START:
                    self._offer(found, role, cost + extra, node, "K")
        least = min(x[0] for x in found.values())
        self.states = {}
        self._take({k: x for k, x in found.items() if x[0] <= least + LEAD})
        self.waiting.append(turn)
        if len(self.waiting) >= self.limit:
            yield from self._settle([x[1] for x in self.states.values()])
            self.limit = 2 * len(self.waiting) + SETTLE

    def end(self) -> Iterator[Edit]:
        self._insert()
        ends = [self.states[x] for x in (START, ASSISTANT) if x in self.states]
        cost, node = min(ends, key=lambda x: x[0])
        for other in ends:
            if other[0] == cost and other[1] != node and self.edits.precedes(other[1], node):
                node = other[1]
        yield from self._settle([node])

    def _settle(self, nodes: list[int]) -> Iterator[Edit]:
        """Write the edits that ``nodes`` share and go on with the rest."""
        root = self.edits.shared(nodes)
        taken = 0
        for letter in self.edits.word(root):
            due = ASSISTANT if self.settled == USER else USER
            if letter == "I":
                self.settled = due
                yield Edit("I", None, None, None, NAMES[due], "", INSERT)
                continue
            turn = self.waiting[taken]
            taken += 1
            if letter == "D":
                yield Edit("D", turn.turn, turn.role, turn.fault, None, None, DELETE)
                continue
            self.settled = STATE[turn.role[0]] if letter == "K" else due
            cost = (REROLE if letter == "R" else 0) + (TRUNCATED if turn.fault else 0)
            yield Edit(letter, turn.turn, turn.role, turn.fault, turn.role if letter == "K" else NAMES[due], turn.text, cost)
        del self.waiting[:taken]
        left, known = Edits(), {root: 0}
        for state, (cost, node) in list(self.states.items()):
            path = []
            while node not in known and node:
                path.append(node)
                node = self.edits.lifts[node][0]
            if node in known:
                for x in reversed(path):
                    known[x] = left.add(known[node], self.edits.letters[x])
                    node = x
                self.states[state] = cost, known[node]
        self.edits = left


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The edits that repair each conversation, one row each and in order within the partitions of the result.

    ``edit`` is K (keep), R (rerole), D (delete) or I (insert an empty turn). ``turn``, ``was`` and ``fault`` tell the
    number, role and first fault of the turn that came in; ``role`` and ``text`` are those of the repaired turn, null if
    deleted; ``cost`` is that of the edit. Faults are: blank; duplicate, role and text as in an earlier turn; truncated,
    no end mark after the last word. Blank and duplicate turns are deleted.

    Turns are ordered by number, null first, then by role and a hash of the text. A null role or text counts as empty,
    and a role by its first letter. Turns without a conversation form one of their own. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    role = F.coalesce(F.col(role_col), F.lit(""))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"), role.alias("role"), said.alias("said"), text.alias("text"))
    # what was said before is found on hashes alone; a row without text goes ahead of each turn that repeats an earlier one
    place = F.struct(F.col("turn").isNotNull(), "turn")
    places = rows.groupBy("conv", "said", "turn").agg(F.first("role").alias("role"))
    first = places.groupBy("conv", "said").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = first.select(F.col("conv").alias("of"), F.col("said").alias("as"), "first")
    again = places.join(first, F.col("conv").eqNullSafe(F.col("of")) & (F.col("said") == F.col("as"))).where(place > F.col("first"))
    told = rows.unionByName(again.select("conv", "turn", "role", "said", F.lit(None).cast("string").alias("text")))
    ordered = told.repartition("conv").sortWithinPartitions("conv", "turn", "role", "said", F.col("text").asc_nulls_first())
    schema = T.StructType([T.StructField(conv_col, rows.schema["conv"].dataType), *T.StructType.fromDDL(
        "edit string, turn bigint, was string, fault string, role string, text string, cost int")])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            conv: Any = None
            work: Repair | None = None
            last = None
            for batch in batches:
                for now, turn, role, said, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                    if work is None or now != conv:
                        if work:
                            yield from ((conv, *x) for x in work.end())
                        conv, work, last = now, Repair(), None
                    known, last = (turn, said) == last, (turn, said)
                    if text is None:
                        continue
                    words = text.rstrip(WHITE)
                    fault = "blank" if not words else "duplicate" if known else "truncated" if words[-1] not in ".!?" else None
                    yield from ((conv, *x) for x in work.add(Turn(turn, role, text, fault)))
            if work:
                yield from ((conv, *x) for x in work.end())

        yield from _batches(edits(), schema)

    return ordered.mapInArrow(repair, schema)


def _batches(rows: Iterable[tuple], schema: T.StructType, most: int = 2000) -> Iterator[pa.RecordBatch]:
    held, arrow = [], to_arrow_schema(schema)
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*held, strict=True), arrow, strict=True)], arrow)
            held = []
    if held:
        yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*held, strict=True), arrow, strict=True)], arrow)


def repair_report(edits: DataFrame, conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row for each conversation in ``conversations``, from its edits as ``repair_conversations`` returns them.

    gaps counts the turn numbers missing between the lowest and the highest; blank, duplicate and truncated the faults;
    illegal the neighbours that may not follow each other by their roles. audit lists the edits, cost adds them up, and
    repaired_sha256 is the hash of the repaired turns as ``role:text`` lines. A conversation without turns has zeros.
    """
    fields = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
    schema = T.StructType([edits.schema[conv_col], *T.StructType.fromDDL(fields)])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            conv, open_ = None, False
            for batch in batches:
                for now, edit, turn, was, fault, role, text, cost in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                    if not open_ or now != conv:
                        if open_:
                            yield result()
                        conv, open_, audit, digest, between, before, total = now, True, [], hashlib.sha256(), "", None, 0
                        lowest, highest, distinct, illegal = None, None, 0, 0
                        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

                        def result():
                            gaps = highest - lowest + 1 - distinct if distinct else 0
                            return conv, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()

                    if role is not None:
                        digest.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                    audit.append(edit)
                    total += cost
                    if fault:
                        faults[fault] += 1
                    if edit != "I":
                        illegal += before is not None and before[:1] + was[:1] not in ("su", "ua", "au")
                        before = was
                        if turn is not None:
                            distinct += turn != highest
                            lowest, highest = turn if lowest is None else lowest, turn
            if open_:
                yield result()

        yield from _batches(reports(), schema)

    found = edits.mapInArrow(report, schema).withColumnRenamed(conv_col, "conv")
    every = conversations.select(conv_col).distinct()
    zero = {x: F.coalesce(x, F.lit(0)) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    nothing = F.lit(hashlib.sha256().hexdigest())
    return every.join(found, F.col(conv_col).eqNullSafe(F.col("conv")), "left").select(
        conv_col, *(v.alias(k) for k, v in zero.items()), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
