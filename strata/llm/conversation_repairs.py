"""Repair the structure of conversations with the fewest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user's and
an assistant's turn.  The cheapest edits are found by a Viterbi search over the rows in order.  Each
state (what the last turn kept was) has one survivor: a path in a tree of back pointers.  Nodes
count their children; a path that dies frees its nodes, and once all survivors descend from
one node, the edits up to it are settled and leave memory.  So a task streams through
conversations of any length, holding only rows whose edits still depend on what follows.

Of equally cheap repairs the one whose edit letters come first in ASCII order is taken.  That
compares whole paths, but needs no walk through them: survivors have used up equally many rows
and end in an edit of a row, so none is the beginning of another, and their order never changes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

START, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
#: _LEAD[y][x]: a survivor in state x that costs more than one in state y by over this much can't win any more.
_LEAD = [[0, 0, 2, 0], [7, 0, 2, 4], [5, 2, 0, 2], [3, 0, 2, 0]]

_EDITS = "conv_id bigint, edit string, role string, text string, turn bigint, old_role string, fault string, cost int"


def _steps(initial: str) -> list[tuple[int, int, str, int]]:
    """(state before, state after, letters, cost) of all ways to use a row that stays, by its role's
    first letter."""
    steps = []
    for before in range(4):
        if before == START and initial == "s":
            steps.append((START, SYSTEM, KEEP, 0))
        state, letters, cost = before, "", 0
        for _ in range(2):  # a second insertion would only lead back to the first state
            after = _NEXT[state]
            if initial == _ROLES[after][0]:
                steps.append((before, after, letters + KEEP, cost))
            else:
                steps.append((before, after, letters + RENAME, cost + RENAME_COST))
            state, letters, cost = after, letters + INSERT, cost + INSERT_COST
    return steps


_STAYS = {initial: _steps(initial) for initial in "sua?"}


class _Node:
    """One used row on a survivor's path: its edits, the role it leads to, and the nodes after it."""

    __slots__ = ("before", "edits", "row", "state", "after")

    def __init__(self, before: _Node | None, edits: str, row: tuple | None, state: int) -> None:
        self.before, self.edits, self.row, self.state, self.after = before, edits, row, state, set()
        if before is not None:
            before.after.add(self)


class Repair:
    """The search over one conversation; rows go in by ``add``, and settled edits come out."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.root = _Node(None, "", None, START)
        self.survivors = {START: (0, 0, self.root)}  # state: cost, place in ASCII order, node

    def add(self, row: tuple) -> Iterator[tuple]:
        """Take (turn, role, text, fault) and give back the edits settled by it."""
        _, role, _, fault = row
        ways = [(cost + DELETE_COST, order, DELETE, state, state) for state, (cost, order, _) in self.survivors.items()]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            ways += [(self.survivors[before][0] + cost + extra, self.survivors[before][1], letters, before, after)
                     for before, after, letters, cost in _STAYS[role[:1] if role[:1] in ("s", "u", "a") else "?"] if before in self.survivors]
        best: dict[int, tuple] = {}
        for way in ways:
            if way[4] not in best or way < best[way[4]]:
                best[way[4]] = way
        lead = [min(best[y][0] + _LEAD[y][x] for y in best) for x in range(4)]
        ranked = sorted((way for x, way in best.items() if way[0] <= lead[x]), key=lambda way: way[1:3])
        old, self.survivors = self.survivors, {}
        for place, (cost, _, letters, before, after) in enumerate(ranked):
            self.survivors[after] = cost, place, _Node(old[before][2], letters, row, after)
        for _, _, node in old.values():
            self._free(node)
        yield from self._settled()

    def finish(self) -> Iterator[tuple]:
        """The edits that are left when the conversation ends."""
        ends = []
        for state, (cost, order, node) in self.survivors.items():
            missing = 0
            while state not in (START, ASSISTANT):
                state, missing = _NEXT[state], missing + 1
            ends.append((cost + missing * INSERT_COST, order, INSERT * missing, node))
        _, _, missing, last = min(ends, key=lambda end: end[:3])
        for _, _, node in self.survivors.values():
            if node is not last:
                self._free(node)
        yield from self._settled()
        state = last.state
        for _ in missing:
            state = _NEXT[state]
            yield self._inserted(state)

    def _free(self, node: _Node) -> None:
        while not node.after and node is not self.root:
            before, node.before = node.before, None
            before.after.remove(node)
            node = before

    def _settled(self) -> Iterator[tuple]:
        while len(self.root.after) == 1:
            (node,) = self.root.after
            state = self.root.state
            for _ in node.edits[:-1]:
                state = _NEXT[state]
                yield self._inserted(state)
            turn, role, text, fault = node.row
            edit = node.edits[-1]
            cost = {KEEP: 0, RENAME: RENAME_COST, DELETE: DELETE_COST}[edit]
            if fault == "truncated" and edit != DELETE:
                cost += TRUNCATED_COST
            yield self.conv_id, edit, _ROLES[node.state] if edit == RENAME else role, text, turn, role, fault, cost
            node.before = node.row = None
            self.root = node

    def _inserted(self, state: int) -> tuple:
        return self.conv_id, INSERT, _ROLES[state], "", None, None, None, INSERT_COST


def _table(rows: list[tuple]) -> pa.RecordBatch:
    types = {"conv_id": pa.int64(), "turn": pa.int64(), "cost": pa.int32()}
    names = [field.split()[0] for field in _EDITS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], types.get(name, pa.string())) for i, name in enumerate(names)],
                                      names=names)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose rows follow each other, also across batches."""
    current, out = None, []
    for batch in batches:
        for conv_id, *row in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "turn", "role", "text", "fault")), strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    out += current.finish()
                current = Repair(conv_id)
            out += current.add(tuple(row))
        if out:
            yield _table(out)
            out = []
    if current is not None:
        yield _table(list(current.finish()))


def row_faults(rows: DataFrame) -> DataFrame:
    """Conversation rows with their first ``fault``, in one partition per conversation: ``blank`` (only
    white space), ``duplicate`` (role and text were there before), ``truncated`` (no full stop, question
    or exclamation mark at the end), or null."""
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    # One shuffle, by conversation; the window and the sort both use it.
    rows = rows.repartition("conv_id").withColumn("said", said)
    earlier = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(F.asc_nulls_first("turn"))) > 1
    last = F.right(F.rtrim(F.col("text"), F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(last == "", "blank").when(earlier, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.withColumn("fault", fault).drop("said")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation well-formed, row by row in order.

    Takes ``conv_id``, ``turn``, ``role``, ``text`` and gives one row per edit: ``edit`` (K keep, R give another
    role, D delete, I insert an empty turn), the new ``role`` and the ``text``, and of the row edited its
    ``turn``, ``old_role`` and ``fault`` (see ``row_faults``), with the ``cost``.  Without the deleted rows this is
    the repaired conversation.  All rows of a conversation stand in one partition, in order.

    Blank and duplicate rows are always deleted.  Roles count by their first letter.  Rows follow each
    other by turn (null first), then role and text.  A null role or text is one space.  Rows without
    a conv_id are left out; other columns are ignored, and no rows give no edits.
    """
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(F.col(x), F.lit(" ")).alias(x) for x in ("role", "text")))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    return row_faults(rows).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", "fault").mapInArrow(_repair, _EDITS)


_REPORT = {"gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint", "cost": "bigint",
           "audit": "string", "repaired_sha256": "string"}


class _Summary:
    """What one conversation's edits add up to, one edit at a time."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.faults, self.cost, self.illegal, self.audit = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, []
        self.initial, self.first, self.last, self.turns = None, None, None, 0
        self.text, self.lines = hashlib.sha256(), 0

    def add(self, edit: str, role: str, text: str, turn: int | None, old_role: str | None, fault: str | None, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault is not None:
            self.faults[fault] += 1
        if edit != INSERT:
            if self.initial is not None:
                self.illegal += self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.text.update(f"{chr(10) * (self.lines > 0)}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def table(done: list[_Summary]) -> pa.RecordBatch:
        columns = zip(*(s.row() for s in done), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["conv_id", *_REPORT])

    current, done = None, []
    for batch in batches:
        for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                done += [current] if current is not None else []
                current = _Summary(conv_id)
            current.add(*edit)
        if done:
            yield table(done)
            done = []
    if current is not None:
        yield table([current])


def repair_report(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: the faults found, the repair and a digest of its result.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` rows by their first fault;
    ``illegal`` neighbours whose roles can't follow each other; ``cost`` and ``audit`` are the cost and
    letters of the edits (see ``repair_conversations``), and ``repaired_sha256`` hashes the repaired
    ``role:text`` lines.  ``conv_ids`` may name conversations (column ``conv_id``) of which no row is left: they
    count as empty ones.
    """
    found = repair_conversations(conversations).mapInArrow(_summarize, "conv_id bigint, " + ", ".join(f"{k} {v}" for k, v in _REPORT.items()))
    if conv_ids is None:
        return found
    nothing = {name: 0 for name, kind in _REPORT.items() if kind == "bigint"} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}

    def or_nothing(name: str) -> Column:
        return F.coalesce(name, F.lit(nothing[name]).cast(_REPORT[name])).alias(name)

    every = conv_ids.select(F.col("conv_id").cast("bigint").alias("conv_id")).dropna().distinct()
    return every.join(found, "conv_id", "left").select("conv_id", *map(or_nothing, _REPORT))
