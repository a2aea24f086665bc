"""Edits against a search of all edits, and repairs of made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from marketrecon.llm.conversations import cheapest_edits, repair, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
_SOUND = re.compile(r"(s?(ua)+)?\Z")
_BEGUN = re.compile(r"(s?(ua)*u?)?\Z")


def _searched(rows):
    """Least cost and ASCII-least edits by trying edits in order of cost, then letters."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(rows) and _SOUND.match(roles):
            return cost, edits
        steps = [(5, "I", at, role) for role in "ua"]
        if at < len(rows):
            role, fault = divmod(rows[at], 4)
            steps.append((2, "D", at + 1, ""))
            if fault in (0, 2):
                extra = 5 if fault else 0
                steps.append((extra, "K", at + 1, "?sua"[role]))
                steps += [(1 + extra, "R", at + 1, r) for r in "ua"]
        for price, letter, to, new in steps:
            if _BEGUN.match(roles + new):
                heapq.heappush(heap, (cost + price, edits + letter, to, roles + new))


@pytest.mark.parametrize("seed", range(3))
def test_edits_are_the_cheapest_and_ascii_least(seed):
    rng = random.Random(seed)
    for _ in range(150):
        faults = (0, 0, 0, 0, 2, 1, 3)
        rows = bytes(4 * rng.choice((0, 1, 2, 2, 3, 3)) + rng.choice(faults) for _ in range(rng.randrange(8)))
        assert cheapest_edits(rows) == _searched(rows)


def test_long_conversation_of_many_batches(spark):
    # Made-up chat: 30,000 pairs in one conversation, one question lost, beside short ones.
    pairs = [(7, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(60_000) if i != 31_000]
    short = [(i, t, ("user", "assistant")[t], "Yes.") for i in range(100, 200) for t in range(2)]
    table = spark.createDataFrame(pairs + short, SCHEMA)
    report = {r.conv_id: r for r in repair_report(table).collect()}
    assert len(report) == 101 and report[150].audit == "KK"
    long = report[7]
    assert (long.gaps, long.duplicate, long.illegal, long.cost) == (1, 0, 1, 2)
    assert long.audit.count("D") == 1 and len(long.audit) == len(pairs)
    rows = repair(table).where("conv_id = 7").orderBy("place").collect()
    assert [r.role for r in rows] == ["user", "assistant"] * (len(rows) // 2)
    text = "\n".join(f"{r.role}:{r.text}" for r in rows)
    assert hashlib.sha256(text.encode()).hexdigest() == long.repaired_sha256


def test_faults_and_repairs_by_hand(spark):
    # Made-up chat turns with one fault each.
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hello."),
        (1, 1, "user", "Hello."),
        (1, 2, "user", "Hi!"),
        (1, 5, "assistant", " \t"),
        (2, None, "user", "How?"),
        (2, 4, "tool", "So."),
        (3, 0, "user", "cut of"),
    ]
    got = {r.conv_id: tuple(r)[1:-1] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        1: (2, 1, 1, 0, 2, 5, "KKDRD"),
        2: (0, 0, 0, 0, 1, 1, "KR"),
        3: (0, 0, 0, 1, 0, 2, "D"),
    }


def test_odd_rows_extra_columns_and_empty_table(spark):
    rows = [(None, None, None, None), (None, 1, "user", "A."), (4, 1, "", ""), (5, 1, None, "B."), (5, 1, None, "B.")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as part", "2 as fault", "3 as head")
    got = {r.conv_id: (r.blank, r.duplicate, r.cost, r.audit) for r in repair_report(table).collect()}
    assert got == {None: (1, 0, 4, "DD"), 4: (1, 0, 2, "D"), 5: (0, 1, 4, "DD")}
    assert repair(table).isEmpty()
    assert repair_report(table.limit(0)).isEmpty()
