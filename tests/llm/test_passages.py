"""Removed bytes against brute force over all strings, and odd texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from marketrecon.llm.passages import LENGTH, without_repeats
from marketrecon.llm.words import text_key
from tests.llm.tables import docs, odd_rows, prose


def _brute(texts):
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if starts[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def _ours(table):
    cut = without_repeats(table).withColumn("digest", F.sha2("kept", 256))
    joined = table.select("doc_id", text_key("text").alias("key")).join(cut, "key")
    return {
        r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), r.digest)
        for r in joined.collect()
    }


def test_removed_bytes_equal_brute_force(spark):
    rng = random.Random(4)
    passages = [prose(rng, rng.randrange(30, 120)) for _ in range(6)]
    texts = []
    for i in range(80):
        parts = [prose(rng, rng.randrange(5, 90))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 2)
            parts += [passage[cut:], prose(rng, rng.randrange(8))]
        texts.append("é".join(parts))
    texts += ["ab" * 150, "x" * 199, "x" * 200, "y" * 201, texts[0], texts[0], None, "", "ñ" * 100 + "q"]
    table = docs(spark, list(enumerate(texts)))
    assert _ours(table) == dict(enumerate(_brute(texts)))


def test_odd_rows(spark):
    table = docs(spark, odd_rows()).selectExpr("*", "1 as key", "2 as once", "3 as copies")
    cut = without_repeats(table).collect()
    assert len(cut) == 5
    assert sum(len(r.spans) for r in cut) == 1  # the text that occurs three times
    assert without_repeats(table.limit(0)).count() == 0
