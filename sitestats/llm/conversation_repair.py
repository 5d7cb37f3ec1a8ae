"""Repair the turn structure of conversations with the fewest changes.

A good conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Every row is kept, given
another role or deleted, and empty turns may be inserted; the cheapest edits
that give a good conversation are a shortest path, found row by row (Viterbi).

Each state that the conversation can be in keeps its best path as a chain of
back pointers.  Once all surviving paths share an ancestor, the edits up to it
are final and are emitted, so memory holds only what is still undecided and
never a whole conversation.  Equal costs are settled by the paths' edit letters,
compared over their full length: a path's place among the survivors is carried
along, and since no row's letters begin another's, the first difference decides.

Rows are taken by turn, null first, then by role and text.  Null roles and
texts count as one blank.  Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

#: What a conversation can end in so far: nothing, its system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: (state, role initial) -> next state; other turns are not allowed.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The only initial that a user or assistant turn can have in each state.
DUE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
#: OUTDONE[x][y]: a path in state x cannot win if it costs more than one in y by more than this,
#: as the path in y can take over its later edits at no more extra cost.
OUTDONE = {
    START: {USER: INSERT_COST + DELETE_COST, ASSISTANT: DELETE_COST},
    SYSTEM: {START: 0, USER: INSERT_COST, ASSISTANT: 0},
    USER: {START: INSERT_COST, SYSTEM: INSERT_COST, ASSISTANT: INSERT_COST},
    ASSISTANT: {START: 0, USER: INSERT_COST},
}

SPACE = " \t\n\v\f\r"
BLANK = rf"\A[{SPACE}]*\z"
UNFINISHED = rf"[^.!?{SPACE}][{SPACE}]*\z"

#: ``edit`` is a letter above.  ``role`` and ``text`` are those after the repair, null for deleted
#: rows; ``turn``, ``old_role`` and ``fault`` describe the row before it, null for inserted ones.
EDITS = """position long, edit string, cost long, turn long, old_role string, fault string, role string, text string"""


class _Step:
    """Edits of one path at one row, pointing back to the step before."""

    __slots__ = ("before", "edits", "following")

    def __init__(self, before: "_Step | None", edits: tuple) -> None:
        self.before, self.edits, self.following = before, edits, []
        if before:
            before.following.append(self)


class Repair:
    """Shortest repair of one conversation whose rows arrive one by one."""

    def __init__(self) -> None:
        self.root = _Step(None, ())
        # state -> (cost, place of the path's letters among the survivors, last step)
        self.paths = {START: (0, 0, self.root)}

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> Iterator[tuple]:
        """Take the next row and return the edits that are final now."""
        initial = role[:1]
        extra = TRUNCATED_COST if fault == "truncated" else 0
        best: dict[int, tuple] = {}

        def offer(state: int, cost: int, place: int, letters: str, before: _Step, new_role: str | None) -> None:
            known = best.get(state)
            if known is None or (cost, place, letters) < known[:3]:
                best[state] = (cost, place, letters, before, new_role)

        for state, (cost, place, step) in self.paths.items():
            offer(state, cost + DELETE_COST, place, DELETE, step, None)
            if fault in ("blank", "duplicate"):
                continue
            kept = cost + extra
            due = DUE[state]
            if (state, initial) in NEXT:
                offer(NEXT[state, initial], kept, place, KEEP, step, role)
            if initial != due:
                offer(NEXT[state, due], kept + REROLE_COST, place, REROLE, step, ROLES[due])
            # An inserted turn comes right before the row it makes room for.
            between = NEXT[state, due]
            other = DUE[between]
            letter, new_role = (KEEP, role) if initial == other else (REROLE, ROLES[other])
            offer(NEXT[between, other], kept + INSERT_COST + (letter == REROLE) * REROLE_COST, place,
                  INSERT + letter, step, new_role)

        alive = {state: path for state, path in best.items()
                 if not any(other in best and path[0] > best[other][0] + most for other, most in OUTDONE[state].items())}
        places = {key: i for i, key in enumerate(sorted({path[1:3] for path in alive.values()}))}
        old = [step for _, _, step in self.paths.values()]
        self.paths = {}
        for state, (cost, place, letters, before, new_role) in alive.items():
            edits = [_inserted(new_role)] if letters[0] == INSERT else []
            letter = letters[-1]
            price = {KEEP: extra, REROLE: extra + REROLE_COST, DELETE: DELETE_COST}[letter]
            edits.append((letter, price, turn, role, fault, new_role, None if letter == DELETE else text))
            self.paths[state] = (cost, places[place, letters], _Step(before, tuple(edits)))
        for step in old:
            while not step.following and step.before:        # no path comes from here any more
                step.before.following.remove(step)
                step = step.before
        return self._final()

    def _final(self) -> Iterator[tuple]:
        """Edits up to the last step that all surviving paths share."""
        while len(self.root.following) == 1:
            self.root = self.root.following[0]
            self.root.before = None
            yield from self.root.edits

    def end(self) -> Iterator[tuple]:
        """Edits that were undecided until the conversation ended."""
        ends = [(cost, place, "", step) for state, (cost, place, step) in self.paths.items() if state in (START, ASSISTANT)]
        if USER in self.paths:
            cost, place, step = self.paths[USER]
            ends.append((cost + INSERT_COST, place, INSERT, step))
        _, _, closing, step = min(ends, key=lambda end: end[:3])
        chain = []
        while step is not self.root:
            chain.append(step)
            step = step.before
        for step in reversed(chain):
            yield from step.edits
        if closing:
            yield _inserted("user")


def _inserted(following: str) -> tuple:
    """An empty turn before a user turn comes from the assistant, and the other way round."""
    return INSERT, INSERT_COST, None, None, None, ROLES["a" if following[:1] == "u" else "u"], ""


def _faults(rows: DataFrame) -> DataFrame:
    """The first fault of every row: blank, a duplicate of an earlier row, or truncated."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    return rows.withColumn("seen", F.row_number().over(same)).withColumn(
        "fault", F.when(F.col("text").rlike(BLANK), "blank").when(F.col("seen") > 1, "duplicate")
        .when(F.col("text").rlike(UNFINISHED), "truncated"))


def repair(conversations: DataFrame) -> DataFrame:
    """Every edit of the cheapest repairs, conversation by conversation and in order.

    ``conversations`` has the columns ``conv_id``, ``turn``, ``role`` and
    ``text``; others are ignored.  The result has ``conv_id`` and the columns of
    :data:`EDITS`.  Rows with an ``edit`` other than D are the repaired
    conversation.  One task streams through a conversation from sorted files.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text"))
    # The windows over equal rows need no further shuffle, as they lie within a conversation.
    ordered = _faults(rows.repartition("conv_id")).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "seen")
    schema = _schema(rows, EDITS)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, work, position = None, None, 0
        for batch in itertools.chain(batches, [None]):       # None closes the last conversation
            out: list[tuple] = []
            rows = zip(*(column.to_pylist() for column in batch.columns)) if batch else [(object(), None, "", "", None)]
            for conv_id, *row in rows:
                if work is None or conv_id != current:
                    final = work.end() if work else ()
                    out += ((current, position + i, *edit) for i, edit in enumerate(final))
                    current, work, position = conv_id, Repair(), 0
                for edit in work.add(*row) if batch else ():
                    out.append((conv_id, position, *edit))
                    position += 1
            yield _batch(out, schema)

    return ordered.select("conv_id", "turn", "role", "text", "fault").mapInArrow(edits, schema)


def _schema(like: DataFrame, columns: str) -> T.StructType:
    return T.StructType([like.schema["conv_id"], *T.StructType.fromDDL(columns).fields])


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, to_arrow_type(field.dataType)) for column, field in zip(columns, schema)], names=schema.names)


#: Figures of one conversation before its repair, the price and letters of the repair, and its result's digest.
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_GOOD_PAIR = re.compile("su|ua|au")


class _Report:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self) -> None:
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.letters: list[str] = []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, edit: str, cost: int, turn: int | None, old_role: str | None, fault: str | None,
            role: str | None, text: str | None) -> None:
        self.letters.append(edit)
        self.cost += cost
        if edit != INSERT:
            if turn is not None:
                self.turns += turn != self.last          # rows come by turn
                self.first = turn if self.first is None else self.first
                self.last = turn
            self.illegal += self.role is not None and not _GOOD_PAIR.fullmatch(self.role + old_role[:1])
            self.role = old_role[:1]
            if fault:
                self.faults[fault] += 1
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.digest.hexdigest()


def report(edits: DataFrame) -> DataFrame:
    """One row of :data:`REPORT` for every conversation in ``edits``, a result of :func:`repair`.

    It follows the edits in the order in which :func:`repair` emits them and
    holds one conversation's figures and letters at a time, not its texts.
    """
    schema = _schema(edits, REPORT)

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, figures = None, None
        for batch in batches:
            out = []
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if figures is None or conv_id != current:
                    if figures:
                        out.append((current, *figures.row()))
                    current, figures = conv_id, _Report()
                figures.add(*row)
            yield _batch(out, schema)
        if figures:
            yield _batch([(current, *figures.row())], schema)

    return edits.select("conv_id", "edit", "cost", "turn", "old_role", "fault", "role", "text").mapInArrow(reports, schema)
