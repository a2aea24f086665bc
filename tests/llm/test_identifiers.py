"""Known formats against Python's own matching, and keys that only their context reveals.

All addresses, numbers and keys are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from marketrecon.llm import identifiers
from tests.llm.tables import docs, odd_rows

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _ok(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _plain(text):
    spans = [
        (m.start(), i, m.end(), kind)
        for i, (kind, rule) in enumerate(RULES.items())
        for m in re.finditer(rule, text or "")
        if _ok(kind, m[0])
    ]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))


def test_known_kinds_equal_plain_matching(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        "é a.b@c-d.example.com, x@y z@q.w.e_r@t.u\n10.0.0.255 1.2.3.256 001.2.3.4.5.6.7.8",
        "4539 1488 0343 6467 and 4539148803436467 79927398713 +1 (201) 555-0123. +12 34",
        "1" * 3000 + " " + "a." * 3000 + "@b" + ".c" * 5000,
    ]
    texts += ["".join(rng.choice("0123456789.+- @ab()é") for _ in range(200)) for _ in range(150)]
    texts += ["".join(rng.choice("04 -") for _ in range(90)) for _ in range(150)] + [None, ""]
    docs(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    for row in identifiers.identifier_report(spark, str(tmp_path)).collect():
        expected = _plain(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row.n_card == expected.count("card:") and row.n_email == expected.count("email:")
        assert set(filter(None, expected.split(","))) <= set(row.spans.split(","))


def test_contexts_reveal_unknown_formats(spark):
    rng = random.Random(4)
    rows = [(i, f"w secret={rng.getrandbits(80):020x} w") for i in range(30)]
    rows += [(90, "w secret=tiger77x w"), (91, "w section77x w"), (92, "w room=tiger77x2 w")]
    got = {r.row.doc_id: [s.value for s in r.others] for r in identifiers.find_identifiers(docs(spark, rows)).collect()}
    assert got[90] == ["tiger77x"] and got[91] == [] and got[92] == []
    assert all(len(got[i]) == 1 for i in range(30))


@pytest.mark.parametrize("limit", [0, identifiers.BROADCAST_CONTEXTS], ids=["shuffled", "broadcast"])
def test_trusted_contexts_extract_any_word(spark, monkeypatch, limit):
    monkeypatch.setattr(identifiers, "BROADCAST_CONTEXTS", limit)
    rng = random.Random(5)
    rows = [(i, f"w customer no. {rng.getrandbits(80):020x} w") for i in range(30)]
    words = ["12345678", "AB-1234-56", "tiger", "x7"]
    rows += [(100 + i, f"é, (customer no. {word}, then w {word}.") for i, word in enumerate(words)]
    # Ordinary words after "mail " outnumber the addresses, so it reveals nothing.
    rows += [(200 + i, f"mail a{i}@b.example and mail w{i}") for i in range(9)] + [(300, "mail tiger77x")]
    got = {r.row.doc_id: r.others for r in identifiers.find_identifiers(docs(spark, rows)).collect()}
    assert [[(s.start, s.value) for s in got[100 + i]] for i in range(4)] == [[(17, word)] for word in words]
    assert all(got[i] == [] for i in (*range(200, 209), 300))


def test_discovery_goes_on_while_it_finds_more(spark):
    rng = random.Random(6)
    keys = [f"{rng.getrandbits(80):020x}" for _ in range(8)]
    # Each context is trusted only once the one before it has revealed a string that both share.
    strings = [[*keys, "name0x"]] + [[*keys[:7], f"name{i - 1}x", f"name{i}x"] for i in range(1, 5)]
    rows = [(i, " ".join(f"field{i}={x}" for x in line)) for i, line in enumerate(strings)]
    got = {r.row.doc_id: {s.value for s in r.others} for r in identifiers.find_identifiers(docs(spark, rows)).collect()}
    assert got == {i: set(line) for i, line in enumerate(strings)}


def test_odd_rows(spark):
    table = docs(spark, odd_rows()).selectExpr("*", "1 as row", "2 as id", "3 as known", "4 as keys")
    found = identifiers.find_identifiers(table)
    assert found.count() == 9 and found.where("size(known) > 0").count() == 0
    assert identifiers.find_identifiers(table.limit(0)).count() == 0
