"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn. Rows that are blank or repeat an earlier row have to go; cut-off texts may stay at a price.
The edits are found by dynamic programming from the last row to the first: for each state of the
conversation so far, what does the rest cost? Such vectors are kept only at checkpoints, one for
every block of about the square root of the rows. A walk forward computes the vectors of one
block at a time again and takes the first letter, in ASCII order, of the edits that keep to the
least cost.

A conversation can be very long, so none is gathered in memory. Each row is sent twice to its
conversation's task: first a short outline without text, from which the edits follow, then the
row with its text. The sort puts all outlines of a conversation before its texts, and both are
read as a stream.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits and their costs; a row cut off in mid-sentence costs ``CUT_OFF`` more if it stays.
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF = 5

WHITE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"
#: What a row suffers from; the first that applies counts.
_SOUND, _BLANK, _TRUNCATED, _DUPLICATE = range(4)
#: What came last: nothing, a system, a user or an assistant turn. A conversation may end at ``_ENDS``.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = (_START, _ASSISTANT)
_ROLES = "sua"
#: The turn that has to follow, and the state after it.
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 60

Vector = tuple[int, ...]


def _choices(role: int, fault: int) -> list[list[tuple[str, int, int]]]:
    """For each state, edits of a row in ASCII order: letter, cost and next state."""
    found = []
    for state in range(4):
        edits = [(DELETE, COSTS[DELETE], state)]
        if fault in (_SOUND, _TRUNCATED):
            extra = CUT_OFF if fault == _TRUNCATED else 0
            if role == _NEXT[state] or (role == _SYSTEM and state == _START):
                edits.append((KEEP, COSTS[KEEP] + extra, role))
            edits.append((REROLE, COSTS[REROLE] + extra, _NEXT[state]))
        found.append(edits)
    return found


#: By the number of a row, ``4 * role + fault``, with role 0 for any other role.
_CHOICES = [_choices(role, fault) for role in range(4) for fault in range(4)]


def _with_inserts(costs: list[int]) -> Vector:
    for _ in range(3):  # no state is more than three insertions from another
        costs = [min(costs[s], COSTS[INSERT] + costs[_NEXT[s]]) for s in range(4)]
    return tuple(costs)


_LAST = _with_inserts([0 if s in _ENDS else _NEVER for s in range(4)])


def _before(row: int, after: Vector) -> Vector:
    """What a row and the rest cost from each state, given the costs of the rest."""
    return _with_inserts([min(cost + after[to] for _, cost, to in edits) for edits in _CHOICES[row]])


def cheapest_edits(rows: bytes) -> tuple[int, str]:
    """The least cost, and the ASCII-least edits of that cost, one letter each."""
    n = len(rows)
    block = math.isqrt(n) + 1
    vector = _LAST
    checkpoints = {n: vector}
    for i in range(n - 1, -1, -1):
        vector = _before(rows[i], vector)
        if i % block == 0:
            checkpoints[i] = vector
    cost, state, edits = vector[_START], _START, []
    for start in range(0, n + 1, block):
        end = min(start + block, n)
        vectors = [checkpoints[end]]
        for i in range(end - 1, start - 1, -1):
            vectors.append(_before(rows[i], vectors[-1]))
        vectors.reverse()
        for here, after, row in zip(vectors, vectors[1:], rows[start:end]):
            letter = INSERT
            while letter == INSERT:
                options = [(e, to) for e, c, to in _CHOICES[row][state] if c + after[to] == here[state]]
                if COSTS[INSERT] + here[_NEXT[state]] == here[state]:
                    options.append((INSERT, _NEXT[state]))
                letter, state = min(options)
                edits.append(letter)
    while _LAST[state]:
        edits.append(INSERT)
        state = _NEXT[state]
    return cost, "".join(edits)


@dataclass
class Outline:
    """What is wrong with a conversation, and the edits that mend it."""

    gaps: int = 0
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    audit: str = ""


def _outline(rows: Iterable[tuple]) -> Outline:
    found = Outline()
    states, faults, digests = bytearray(), bytearray(), bytearray()
    first = last = None
    distinct = 0
    for _, _, turn, role, fault, digest, _ in rows:
        state = _ROLES.find(role[0]) + 1 if role else 0
        if states and (states[-1], state) not in ((_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)):
            found.illegal += 1
        states.append(state)
        faults.append(fault)
        digests += digest
        if turn is not None and turn != last:
            first, last = turn if first is None else first, turn
            distinct += 1
    if distinct:
        found.gaps = last - first + 1 - distinct
    fault = np.frombuffer(faults, np.uint8).copy()
    repeated = np.ones(len(fault), bool)
    repeated[np.unique(np.frombuffer(digests, "V16"), return_index=True)[1]] = False
    fault[repeated & (fault != _BLANK)] = _DUPLICATE
    found.blank, found.duplicate, found.truncated = (int((fault == f).sum()) for f in (_BLANK, _DUPLICATE, _TRUNCATED))
    found.cost, found.audit = cheapest_edits((np.frombuffer(states, np.uint8) * 4 + fault).tobytes())
    return found


def _repaired(audit: str, rows: Iterator[tuple]) -> Iterator[tuple[str, int | None, str, str]]:
    """Edit, turn, role and text of each row that the repaired conversation has."""
    state = _START
    for edit in audit:
        turn, role, text = (None, "", "") if edit == INSERT else itemgetter(2, 3, 6)(next(rows))
        if edit == DELETE:
            continue
        state = _ROLES.find(role[0]) + 1 if edit == KEEP else _NEXT[state]
        yield edit, turn, role if edit == KEEP else _NAMES[state], text


def _streamed(table: DataFrame) -> DataFrame:
    """Outlines and texts of all rows, each conversation in one task and in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    shown = F.rtrim(text, F.lit(WHITE))
    fault = (
        F.when(shown == "", _BLANK).when(~F.right(shown, F.lit(1)).isin(*_SENTENCE_ENDS), _TRUNCATED).otherwise(_SOUND)
    )
    rows = table.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.left(text, F.lit(64)).alias("head"),
        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("digest"),
        fault.alias("fault"),
    )
    twice = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("part"))
    twice = twice.withColumn("text", F.when(F.col("part") == 1, F.col("text")))
    order = ["conv_id", "part", "turn", "role", "head", "digest"]
    return (
        twice.repartition("conv_id")
        .sortWithinPartitions(*order)
        .select("conv_id", "part", "turn", "role", "fault", "digest", "text")
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, Outline, Iterator[tuple]]]:
    """Each conversation's id, outline and rows with text, which have to be read before the next."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for conversation, own in groupby(rows, itemgetter(0)):
        parts = groupby(own, itemgetter(1))
        outline = _outline(next(parts)[1])
        yield conversation, outline, next(parts)[1]


def _apply(table: DataFrame, rows_of: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Rows that ``rows_of`` gives for each conversation, in batches of bounded size."""
    names = [field.split()[0] for field in schema.split(", ")]
    fields = pa.schema([(n, pa.int64() if f.endswith("bigint") else pa.string()) for n, f in zip(names, schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for conversation in _conversations(batches):
            for row in rows_of(*conversation):
                held.append(row)
                size += 100 + len(row[-1])
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], fields)
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], fields)

    return _streamed(table).mapInArrow(run, schema)


def repair(table: DataFrame) -> DataFrame:
    """The repaired conversations, row by row.

    ``place`` counts the rows of a conversation from 0, and ``edit`` tells whether a row was kept
    (K), given another role (R) or inserted with an empty text (I). Other columns are dropped.

    Rows are taken by turn, nulls first, then by role and text. A null role or text is one space,
    so it is another role or blank. Rows without a conversation's id form one conversation.
    """

    def rows_of(conversation, outline, rows):
        for place, (edit, turn, role, text) in enumerate(_repaired(outline.audit, rows)):
            yield conversation, place, edit, turn, role, text

    return _apply(table, rows_of, "conv_id bigint, place bigint, edit string, turn bigint, role string, text string")


def repair_report(table: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the repair's cost and edits, and what it gives.

    ``repaired_sha256`` is the digest of the repaired rows, each as ``role:text``, one a line.
    """

    def rows_of(conversation, outline, rows):
        whole = hashlib.sha256()
        for place, (_, _, role, text) in enumerate(_repaired(outline.audit, rows)):
            whole.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        o = outline
        yield conversation, o.gaps, o.blank, o.duplicate, o.truncated, o.illegal, o.cost, whole.hexdigest(), o.audit

    counts = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
    found = _apply(table, rows_of, f"conv_id bigint, {counts}, repaired_sha256 string, audit string")
    return found.select(*found.columns[:-2], "audit", "repaired_sha256")
