"""Repairing the turn structure of conversations with the cheapest edits.

A training conversation alternates between user and assistant, after at most one
system turn.  Broken ones are repaired by keeping, re-assigning, deleting and
inserting turns at the least total cost.

Conversations are dealt over tasks by their id and sorted by turn, and every task
streams through its rows, so memory does not grow with the length of a conversation:

1. Backwards through the turns, a dynamic program over the four places in the
   alternation finds the cheapest way to end from each place.  It carries four small
   numbers from row to row and leaves one byte of choices on each row.
2. Spark sorts the rows forwards again, spilling them if a conversation is very long,
   and the second pass follows the choices.

The two passes and the search for repeated turns need different orders of the same
partitions, so turns are shuffled once.  A conversation is always read by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

# Places in the alternation: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_INITIALS = {USER: "u", ASSISTANT: "a"}
_NEVER = 1_000
_LETTERS = "DIKR"

_EDITS = "conversation {id}, turn {turn}, edit string, fault string, cost long, role string, text string, old_role string, rest {rest}"


@cache
def _choices(after: tuple[int, ...], kind: str | None) -> tuple[tuple[int, ...], int, int]:
    """Cheapest ends from each place before a row, given those after it: (costs above their least, that least, choices).

    ``kind`` is the row's role initial and fault, or None behind the last row.
    Of equally cheap edits the alphabetically first one is chosen, which makes the
    whole list of edits the first one, too: edits that cost the same are never a
    beginning of one another.
    """
    options: list[dict[str, int]] = [{} for _ in after]
    for place in range(4):
        if kind is None:
            options[place] = {KEEP: after[place]}
            continue
        initial, fault = kind[0], kind[1:]
        options[place][DELETE] = COSTS[DELETE] + after[place]
        if fault in ("blank", "duplicate"):
            continue
        extra = TRUNCATED_COST if fault == "truncated" else 0
        wanted = _NEXT[place]
        options[place][REROLE] = COSTS[REROLE] + extra + after[wanted]
        if initial == _INITIALS[wanted]:
            options[place][KEEP] = extra + after[wanted]
        if initial == "s" and place == START:
            options[place][KEEP] = extra + after[SYSTEM]
    best = [min(o.values()) for o in options]
    for _ in range(3):
        best = [min(best[p], COSTS[INSERT] + best[_NEXT[p]]) for p in range(4)]
    packed = 0
    for place in range(4):
        options[place][INSERT] = COSTS[INSERT] + best[_NEXT[place]]
        packed |= _LETTERS.index(min(e for e, c in options[place].items() if c == best[place])) << 2 * place
    least = min(best)
    return tuple(b - least for b in best), least, packed


_END = _choices((0, _NEVER, _NEVER, 0), None)


def _backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows from last to first turn, each with its byte of choices and its distance from the end."""
    conversation, after, distance = None, _END[0], 0
    for batch in batches:
        choices, distances = [], []
        for key, kind in zip(batch.column("conversation").to_pylist(), batch.column("kind").to_pylist()):
            if key != conversation:
                conversation, after, distance = key, _END[0], 0
            after, _, packed = _choices(after, kind)
            distance += 1
            choices.append(packed)
            distances.append(distance)
        new = [pa.array(choices, pa.int32()), pa.array(distances, pa.int64())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, "choices", "distance"])


def _forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each edit, in order; inserted turns have no text, turn or other columns."""
    place, conversation, started = START, None, False
    schema = None

    def inserted(choices: int) -> Iterator[str]:
        nonlocal place
        while _LETTERS[choices >> 2 * place & 3] == INSERT:
            place = _NEXT[place]
            yield ROLES[_INITIALS[place]]

    for batch in batches:
        schema = batch.schema
        columns = [batch.column(c).to_pylist() for c in ("conversation", "kind", "role", "choices")]
        at, keys, edits, faults, costs, roles = [], [], [], [], [], []

        def add(row, key, edit, fault, cost, role):
            for values, value in zip((at, keys, edits, faults, costs, roles), (row, key, edit, fault, cost, role)):
                values.append(value)

        for row, (key, kind, role, choices) in enumerate(zip(*columns)):
            if key != conversation or not started:
                if started:
                    for new in inserted(_END[2]):
                        add(None, conversation, INSERT, None, COSTS[INSERT], new)
                place, conversation, started = START, key, True
            for new in inserted(choices):
                add(None, key, INSERT, None, COSTS[INSERT], new)
            edit, fault = _LETTERS[choices >> 2 * place & 3], kind[1:] or None
            cost = COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
            if edit != DELETE:
                place = SYSTEM if edit == KEEP and kind[0] == "s" else _NEXT[place]
            add(row, key, edit, fault, cost, ROLES[_INITIALS[place]] if edit == REROLE else role)
        yield _edits(batch, at, keys, edits, faults, costs, roles)
    if started and (rest := list(inserted(_END[2]))):
        none = pa.RecordBatch.from_pylist([], schema)
        n = len(rest)
        yield _edits(none, [None] * n, [conversation] * n, [INSERT] * n, [None] * n, [COSTS[INSERT]] * n, rest)


def _edits(batch: pa.RecordBatch, at, keys, edits, faults, costs, roles) -> pa.RecordBatch:
    rows = pa.array(at, pa.int64())
    turn, text, old, rest = (batch.column(c).take(rows) for c in ("turn", "text", "role", "rest"))
    text = text.fill_null("")
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, batch.schema.field("conversation").type), turn, pa.array(edits, pa.string()), pa.array(faults, pa.string()),
         pa.array(costs, pa.int64()), pa.array(roles, pa.string()), text, old, rest],
        ["conversation", "turn", "edit", "fault", "cost", "role", "text", "old_role", "rest"])


def _planned(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns in forward order within their partitions, each with its choices."""
    names = (conversation, turn, role, text)
    rest = [F.col(f"`{c}`") for c in turns.columns if c not in names] or [F.lit(0).alias("none")]
    rows = turns.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(names, ("conversation", "turn", "role", "text"))], F.struct(*rest).alias("rest"))
    rows = rows.repartition("conversation")
    alike = Window.partitionBy("conversation").orderBy("role", "text", "turn")
    repeated = F.lag("role", 1).over(alike).eqNullSafe(F.col("role")) & F.lag("text", 1).over(alike).eqNullSafe(F.col("text"))
    rows = rows.withColumn("repeated", repeated & (F.row_number().over(alike) > 1))
    blank = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(blank, "blank").when(F.col("repeated"), "duplicate").when(~ended, "truncated").otherwise("")
    initial = F.when(F.coalesce(F.length("role"), F.lit(0)) > 0, F.substring("role", 1, 1)).otherwise(" ")
    rows = rows.withColumn("kind", F.concat(initial, fault))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", choices int, distance long"
    order = ("conversation", "turn", "role", "text", "repeated")
    rows = rows.sortWithinPartitions(*[F.desc(c) for c in order]).mapInArrow(_backwards, schema)
    return rows.sortWithinPartitions("conversation", F.desc("distance"))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation alternate, one row each: ``(conversation, turn, edit, fault, cost, role, text, old_role, rest)``.

    ``edit`` is K for a kept turn, R for one with a new role, D for a deleted and I for an
    inserted one; the repaired conversation are the rows other than D.  ``fault`` is
    ``blank``, ``duplicate`` (same role and text as an earlier turn), ``truncated`` (no
    sentence end) or null.  ``rest`` holds the other columns.

    Turns are taken in order of ``turn``, nulls first; equal ones by role and text.  A
    null text is blank, and a null or empty role fits nowhere.  A conversation
    without any turn worth keeping ends up empty.  Rows with a null id form one
    conversation.  Rows of a conversation follow each other within a partition, in order.
    """
    return _edited(turns, conversation, turn, role, text, _forwards, None)


def _edited(turns: DataFrame, conversation: str, turn: str, role: str, text: str, step, schema: str | None) -> DataFrame:
    rows = _planned(turns, conversation, turn, role, text)
    kinds = {n: rows.schema[c].dataType.simpleString() for n, c in (("id", "conversation"), ("turn", "turn"), ("rest", "rest"))}
    return rows.mapInArrow(step, (schema or _EDITS).format(**kinds))


_SUMMARY = ("conversation {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
            "audit string, repaired_sha256 string")


class _Summary:
    """Running figures of one conversation."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.low = self.high = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.repaired = hashlib.sha256()
        self.kept = False

    def add(self, turn, edit, fault, cost, role, text, old_role) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != INSERT:
            initial = (old_role or " ")[0]
            self.illegal += self.initial is not None and self.initial + initial not in LEGAL_PAIRS
            self.initial = initial
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.high:
                self.low = turn if self.low is None else self.low
                self.high = turn
                self.turns += 1
        if edit != DELETE:
            self.repaired.update(f"{chr(10) if self.kept else ''}{role}:{text}".encode())
            self.kept = True

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest())


def _summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    now, kind = None, None

    def rows(done: list[_Summary]) -> pa.RecordBatch:
        columns = list(zip(*[s.row() for s in done]))
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for batch in _forwards(batches):
        kind, done = batch.schema.field("conversation").type, []
        wanted = ("conversation", "turn", "edit", "fault", "cost", "role", "text", "old_role")
        for key, *edit in zip(*[batch.column(c).to_pylist() for c in wanted]):
            if now is None or key != now.conversation:
                done += [now] if now else []
                now = _Summary(key)
            now.add(*edit)
        if done:
            yield rows(done)
    if now:
        yield rows([now])


def summarise_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """What ``repair_conversations`` does to each conversation, one row each.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated``
    count turns by fault, and ``illegal`` the neighbours whose roles do not follow
    each other.  ``audit`` lists the edits, and ``repaired_sha256`` is a digest of the
    repaired ``role:text`` lines.  Conversations are digested while they stream by.
    """
    return _edited(turns, conversation, turn, role, text, _summarised, _SUMMARY)
