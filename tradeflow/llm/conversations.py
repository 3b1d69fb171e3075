"""Repair the structure of chat conversations by the cheapest sequence of edits.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Turns are kept, given another
role, or deleted; missing turns are inserted without text. Blank turns and exact
repeats are always deleted. :data:`KEEP` and its neighbours give the costs.

The edits of one conversation are found by dynamic programming over its turns.
A state is the role that the repaired conversation ended with so far, and each
state remembers its cheapest edits as the last node of a linked list. The lists
share their common beginnings. Of equally cheap edits the alphabetically first
win: every node knows a rolling hash of the edits up to it and its ancestors 1,
2, 4, ... steps back, so two lists are compared at the end of their longest
common beginning, which a search over those ancestors finds. As equal beginnings
are the same nodes, a hash collision shows at once and the lists are then
compared edit by edit.

Edits that all states agree on are final. They leave the task as soon as a block
of turns has been read, so a conversation may be longer than memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST = 1, 2, 5
#: Added for every turn that stays although its text breaks off.
TRUNCATED_COST = 5
#: Turns read between two attempts to pass on final edits, and rows per output batch.
BLOCK = 4096

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_MODULUS = (1 << 61) - 1
_BASE = 911382323


class Edits:
    """The last of a list of edits, linked to the edits before it."""

    __slots__ = ("edit", "length", "hash", "back")

    def __init__(self, edit: str, before: Edits | None):
        self.edit = edit
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(edit)) % _MODULUS if before else 0
        back = [before] if before else []
        while back and len(back[-1].back) >= len(back):
            back.append(back[-1].back[len(back) - 1])
        self.back = back

    def at(self, length: int) -> Edits:
        """The node that ends the first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.back[min(len(node.back), (node.length - length).bit_length()) - 1]
        return node

    def since(self, start: Edits) -> str:
        """The edits after ``start``, which must be among the ancestors."""
        out, node = [], self
        while node is not start:
            out.append(node.edit)
            node = node.back[0]
        return "".join(reversed(out))


def comes_first(a: Edits, b: Edits) -> bool:
    """True when the edits of ``a`` sort before those of ``b``."""
    size = min(a.length, b.length)
    x, y = a.at(size), b.at(size)
    if x is y:
        return a.length < b.length
    if x.hash != y.hash:
        for k in range(len(x.back) - 1, -1, -1):
            if k < len(x.back) and x.back[k].hash != y.back[k].hash:
                x, y = x.back[k], y.back[k]
        if x.back[0] is y.back[0]:
            return x.edit < y.edit
    root = a.at(0)
    return a.since(root) < b.since(b.at(0))


def _better(old: tuple[int, Edits] | None, cost: int, edit: str, before: Edits) -> tuple[int, Edits]:
    if old is not None and old[0] < cost:
        return old
    new = Edits(edit, before)
    return (cost, new) if old is None or cost < old[0] or comes_first(new, old[1]) else old


class Repair:
    """The cheapest edits of one conversation, turn by turn.

    ``best`` holds for each last role the cost and the edits that lead to it.
    """

    def __init__(self) -> None:
        self.root = Edits("", None)
        self.best: list[tuple[int, Edits] | None] = [(0, self.root), None, None, None]
        self._insert()

    def _insert(self) -> None:
        """Let turns be inserted after what has been read; two in a row are the most that can pay."""
        for target, sources in ((_USER, (_START, _SYSTEM, _ASSISTANT)), (_ASSISTANT, (_USER,))):
            for source in sources:
                if self.best[source] is not None:
                    cost, edits = self.best[source]
                    self.best[target] = _better(self.best[target], cost + INSERT_COST, INSERT, edits)

    def add(self, initial: str, fault: str | None) -> None:
        """Read a turn whose role begins with ``initial``."""
        after: list[tuple[int, Edits] | None] = [None] * 4
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, known in enumerate(self.best):
            if known is None:
                continue
            cost, edits = known
            after[state] = _better(after[state], cost + DELETE_COST, DELETE, edits)
            if fault in (BLANK, DUPLICATE):
                continue
            target = _NEXT[state]
            if initial == "s" and state == _START:
                after[_SYSTEM] = _better(after[_SYSTEM], cost + extra, KEEP, edits)
            if initial == ("u" if target == _USER else "a"):
                after[target] = _better(after[target], cost + extra, KEEP, edits)
            else:
                after[target] = _better(after[target], cost + extra + REROLE_COST, REROLE, edits)
        self.best = after
        self._insert()

    def settled(self) -> str:
        """The edits that all states share; they are final and are forgotten here."""
        live = [known[1] for known in self.best if known]
        low, high = 0, min(edits.length for edits in live)
        while low < high:
            middle = (low + high + 1) // 2
            if len({id(edits.at(middle)) for edits in live}) == 1:
                low = middle
            else:
                high = middle - 1
        shared = live[0].at(low)
        final = shared.since(self.root)
        self.root, links = Edits("", None), {}
        for state, known in enumerate(self.best):
            if known:
                node, path = self.root, ""
                for edit in known[1].since(shared):
                    path += edit
                    node = links.get(path) or links.setdefault(path, Edits(edit, node))
                self.best[state] = (known[0], node)
        return final

    def finish(self) -> str:
        """The edits not passed on yet of the cheapest repair as a whole."""
        a, b = self.best[_START], self.best[_ASSISTANT]
        if a is None or (b is not None and (b[0] < a[0] or (b[0] == a[0] and comes_first(b[1], a[1])))):
            a = b
        return a[1].since(self.root)


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> str:
    """The initials of the cheapest edits for turns given as ``(role initial, fault)``."""
    repair = Repair()
    for initial, fault in turns:
        repair.add(initial, fault)
    return repair.finish()


class _Conversation:
    """Turns waiting for their edits, and the role that the repaired conversation ended with."""

    def __init__(self, name) -> None:
        self.name, self.repair, self.waiting, self.last, self.step = name, Repair(), deque(), _START, 0

    def apply(self, edits: str) -> Iterator[tuple]:
        for edit in edits:
            turn, role, text, fault = (None, None, None, None) if edit == INSERT else self.waiting.popleft()
            cost = TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
            cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
            new_role = None
            if edit != DELETE:
                self.last = _SYSTEM if edit == KEEP and role[:1] == "s" else _NEXT[self.last]
                new_role = role if edit == KEEP else _ROLE[self.last]
            yield self.name, self.step, edit, cost, fault, turn, role, text, new_role
            self.step += 1


def _repaired_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    current = None
    for batch in batches:
        for name, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or name != current.name:
                if current is not None:
                    yield from current.apply(current.repair.finish())
                current = _Conversation(name)
            current.waiting.append((turn, role, text, fault))
            current.repair.add(role[:1], fault)
            if len(current.waiting) % BLOCK == 0:
                yield from current.apply(current.repair.settled())
    if current is not None:
        yield from current.apply(current.repair.finish())


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Gather rows into record batches of at most ``BLOCK`` rows and about 16 MB of text."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == BLOCK or size > 1 << 24:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _fault(text: Column, copy: Column) -> Column:
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(copy > 1, DUPLICATE)
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
    )


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The edits that repair every conversation, one row per edit.

    Turns are taken in the order of ``turn``, nulls first; turns of one number
    follow each other by role and text, so repeated rows come next to each
    other. A null role or text counts as one space, a null conversation is one
    of its own, other columns are ignored, and an empty table gives no rows.

    Returns ``conversation, step, edit, cost, fault, turn, role, text,
    new_role``: ``edit`` is K (kept), R (other role), D (deleted) or I
    (inserted), ``fault`` the first of blank, duplicate and truncated that holds,
    ``role`` and ``text`` are those found (null for inserted turns), and
    ``new_role`` is the role after the repair (null for deleted turns).

    All rows of a conversation come out of one task in the order of ``step``.
    They are sorted by Spark, which spills, and read as a stream.
    """
    found = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    ).repartition("conversation")
    copies = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    ordered = (
        found.withColumn("copy", F.row_number().over(copies))
        .select("conversation", "turn", "role", "text", _fault(F.col("text"), F.col("copy")).alias("fault"))
        .sortWithinPartitions("conversation", "turn", "role", "text")
    )
    schema = T.StructType(
        [T.StructField("conversation", ordered.schema["conversation"].dataType)]
        + T._parse_datatype_string(
            "step long, edit string, cost long, fault string, turn long, role string, text string, new_role string"
        ).fields
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            yield from _in_batches(_repaired_rows(_chain(first, batches)), _arrow(first.schema.field(0).type))

    return ordered.mapInArrow(run, schema)


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _arrow(conversation: pa.DataType) -> pa.Schema:
    return pa.schema(
        [("conversation", conversation), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()), ("fault", pa.string())]
        + [("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("new_role", pa.string())]
    )


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Report:
    def __init__(self, name) -> None:
        self.name, self.faults, self.illegal, self.cost, self.audit = name, dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0), 0, 0, []
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns, self.hash, self.empty = 0, hashlib.sha256(), True

    def add(self, edit, cost, fault, turn, role, text, new_role) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            initial = role[:1]
            if self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au"):
                self.illegal += 1
            self.last_initial = initial
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.hash.update(("" if self.empty else "\n").encode() + f"{new_role}:{text or ''}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.name, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    current = None
    for batch in batches:
        for name, _, *edit in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or name != current.name:
                if current is not None:
                    yield current.row()
                current = _Report(name)
            current.add(*edit)
    if current is not None:
        yield current.row()


def conversation_reports(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it, and a digest of the repaired text.

    ``conversation`` is followed by ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate`` and ``truncated`` (turns with that first fault), ``illegal``
    (neighbours whose roles must not follow each other), ``cost``, ``audit`` (the
    edits' initials) and ``repaired_sha256``, the SHA-256 of the repaired turns
    written as ``role:text`` lines. A conversation's digest needs all of its
    text in order, so one task reads it, as a stream.

    ``conversations`` may list more conversations in its first column; those
    without turns are reported with zeros and empty texts. ``columns`` are those
    of :func:`repair_conversations`.
    """
    repaired = repair_conversations(turns, **columns)
    schema = T.StructType([repaired.schema["conversation"], *T._parse_datatype_string(_REPORT).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
            fields = [first.schema.field(0), *(pa.field(n, pa.int64()) for n in numbers), pa.field("audit", pa.string()), pa.field("repaired_sha256", pa.string())]
            yield from _in_batches(_reports(_chain(first, batches)), pa.schema(fields))

    reports = repaired.mapInArrow(run, schema)
    if conversations is None:
        return reports
    listed = conversations.select(F.col(conversations.columns[0]).alias("_listed")).distinct()
    nothing = {f.name: F.lit(0 if f.dataType == T.LongType() else "") for f in schema.fields[1:]}
    nothing["repaired_sha256"] = F.lit(hashlib.sha256().hexdigest())
    return listed.join(reports, F.col("_listed").eqNullSafe(F.col("conversation")), "left").select(
        F.col("_listed").alias("conversation"), *(F.coalesce(F.col(name), value).alias(name) for name, value in nothing.items())
    )
