"""Repairing the structure of conversations by generalised LR parsing.

A well-formed conversation is empty or has an optional system turn and then pairs
of a user and an assistant turn.  Turns are read in order by an LR automaton that
may also delete a turn, give it another role, or insert an empty one, each at a
cost.  All ways to read the turns so far are kept side by side as stacks that
share their lower parts.  What may follow depends only on a stack's top here, so of
stacks with equal tops the one with the least (cost, edits) stays.

Conversations are streamed through the tasks in order, and edits leave as soon as
all stacks agree on them, so a conversation of any length takes little memory.
"""

import hashlib
from collections.abc import Iterator
from functools import cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
ROLES = {"u": "user", "a": "assistant"}
WAITING_TURNS = 256

# Productions of the role grammar as (left side, number of symbols), by the state that completes them.
REDUCE = {"pair": ("Pair", 2), "first": ("Pairs", 1), "more": ("Pairs", 2)}
# Next state by (state, symbol); s, u and a are initials of roles.
NEXT = {
    ("start", "s"): "system",
    ("start", "u"): "user",
    ("start", "Pairs"): "pairs",
    ("start", "Pair"): "first",
    ("system", "u"): "user",
    ("system", "Pairs"): "pairs",
    ("system", "Pair"): "first",
    ("pairs", "u"): "user",
    ("pairs", "Pair"): "more",
    ("user", "a"): "pair",
}
COMPLETE = {"start", "pairs"}

EDITS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
    "fault": pa.string(),
    "edit": pa.string(),
    "new_role": pa.string(),
}
REPORT = {
    "conv_id": pa.int64(),
    "gaps": pa.int64(),
    "blank": pa.int64(),
    "duplicate": pa.int64(),
    "truncated": pa.int64(),
    "illegal": pa.int64(),
    "cost": pa.int64(),
    "audit": pa.string(),
    "repaired_sha256": pa.string(),
}
SPARK_TYPES = {pa.int64(): "bigint", pa.string(): "string"}


class Stack(NamedTuple):
    top: str
    below: "Stack | None"


class Reading(NamedTuple):
    """A way to read the turns so far; of two, the lesser is better."""

    cost: int
    edits: str
    stack: Stack


class Turn(NamedTuple):
    turn: int | None
    role: str | None
    text: str
    fault: str | None


@cache
def shift(stack: Stack, initial: str) -> Stack | None:
    """The stack after a turn of this role and all reductions that follow; None where no such turn may stand."""
    state = NEXT.get((stack.top, initial))
    if state is None:
        return None
    stack = Stack(state, stack)
    while stack.top in REDUCE:
        symbol, length = REDUCE[stack.top]
        for _ in range(length):
            stack = stack.below
        stack = Stack(NEXT[stack.top, symbol], stack)
    return stack


def _best(readings: Iterator[Reading]) -> dict[str, Reading]:
    best: dict[str, Reading] = {}
    for reading in readings:
        top = reading.stack.top
        if top not in best or reading[:2] < best[top][:2]:
            best[top] = reading
    return best


def with_inserts(readings: dict[str, Reading]) -> dict[str, Reading]:
    """The best reading for every stack top that inserted turns can lead to."""
    fresh = list(readings.values())
    while fresh:
        longer = [
            Reading(r.cost + COSTS[INSERT], r.edits + INSERT, stack)
            for r in fresh
            for role in ROLES
            if (stack := shift(r.stack, role))
        ]
        merged = _best(iter([*readings.values(), *longer]))
        fresh = [r for top, r in merged.items() if readings.get(top) != r]
        readings = merged
    return readings


def read_turn(readings: dict[str, Reading], role: str | None, fault: str | None) -> dict[str, Reading]:
    """Readings after one more turn."""

    def ways() -> Iterator[Reading]:
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for cost, edits, stack in with_inserts(readings).values():
            yield Reading(cost + COSTS[DELETE], edits + DELETE, stack)
            if fault in ("blank", "duplicate"):
                continue
            if kept := shift(stack, (role or "")[:1]):
                yield Reading(cost + COSTS[KEEP] + extra, edits + KEEP, kept)
            for other in ROLES:
                if changed := shift(stack, other):
                    yield Reading(cost + COSTS[REROLE] + extra, edits + REROLE, changed)

    return _best(ways())


class Repair:
    """Repairs one conversation, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.readings = {"start": Reading(0, "", Stack("start", None))}
        self.waiting: list[Turn] = []
        self.next_role = "u"

    def add(self, turn: Turn) -> Iterator[tuple]:
        self.readings = read_turn(self.readings, turn.role, turn.fault)
        self.waiting.append(turn)
        if len(self.waiting) % WAITING_TURNS == 0:
            agreed = commonprefix([r.edits for r in self.readings.values()])
            self.readings = {top: r._replace(edits=r.edits[len(agreed) :]) for top, r in self.readings.items()}
            yield from self._settle(agreed)

    def end(self) -> Iterator[tuple]:
        yield from self._settle(min(r for top, r in with_inserts(self.readings).items() if top in COMPLETE).edits)

    def _settle(self, edits: str) -> Iterator[tuple]:
        """Rows of ``EDITS`` for edits that no later turn can change."""
        at = 0
        for edit in edits:
            turn = Turn(None, None, "", None)
            if edit != INSERT:
                turn = self.waiting[at]
                at += 1
            role = turn.role if edit == KEEP else None if edit == DELETE else ROLES[self.next_role]
            if role is not None:
                self.next_role = "a" if role[:1] == "u" else "u"
            yield self.conv_id, *turn, edit, role
        del self.waiting[:at]


def _faults(order: Column) -> Column:
    """The first fault of a turn, or NULL."""
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(order)
    return (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(seen) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


def _rows(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))


def _schema(types: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {SPARK_TYPES[kind]}" for name, kind in types.items())


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) at least cost.

    One row per turn and per inserted turn, those of a conversation together and in
    order: the turn, its ``fault`` (``blank``, ``duplicate`` of an earlier role and
    text, ``truncated`` without a final ``.``, ``!`` or ``?``, or NULL), ``edit`` (K
    keeps, R changes the role, D deletes, I inserts) and ``new_role``, NULL where the
    turn goes.  Rows with a ``new_role`` are the repaired conversation.

    Turns with equal numbers are ordered by role and text, NULL numbers come first.
    NULL texts and roles count as empty; an empty role fits nowhere and is changed.
    Rows with a NULL ``conv_id`` are one conversation.  Other columns are ignored.
    """
    empty = F.lit("")
    turns = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
    )
    order = F.col("turn").asc_nulls_first()
    turns = turns.repartition("conv_id").withColumn("fault", _faults(order))
    turns = turns.sortWithinPartitions("conv_id", order, "role", "text")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = None
        for part in parts:
            rows: list[tuple] = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in part.columns), strict=True):
                if repair is None or repair.conv_id != conv_id:
                    rows += repair.end() if repair else ()
                    repair = Repair(conv_id)
                rows += repair.add(Turn(*turn))
            yield _rows(rows, EDITS)
        if repair:
            yield _rows(list(repair.end()), EDITS)

    return turns.mapInArrow(batches, _schema(EDITS))


class Report:
    """Sums up the edits of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first_turn = self.last_turn = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.begun = False

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.cost += COSTS[edit]
        self.audit.append(edit)
        if new_role is not None:
            self.text.update(f"{chr(10) * self.begun}{new_role}:{text}".encode())
            self.begun = True
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        if self.role is not None and (self.role[:1], role[:1]) not in {("s", "u"), ("u", "a"), ("a", "u")}:
            self.illegal += 1
        self.role = role

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, exactly as :func:`repair_conversations` returns them.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles may
    not follow each other, ``audit`` has the edits in order, and ``repaired_sha256`` is
    the hash of the repaired turns as ``role:text`` lines.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for part in parts:
            rows = []
            for conv_id, *edit in zip(*(column.to_pylist() for column in part.columns), strict=True):
                if report is None or report.conv_id != conv_id:
                    rows += [report.row()] if report else []
                    report = Report(conv_id)
                report.add(*edit)
            yield _rows(rows, REPORT)
        if report:
            yield _rows([report.row()], REPORT)

    return edits.mapInArrow(batches, _schema(REPORT))
