"""Token files against the tokenizer itself, and wavelet matrix queries against plain lists."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from marketrecon.llm import tokens
from tests.llm.tables import docs, odd_rows, prose

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")


@pytest.mark.parametrize("size,top", [(1, 1), (7, 2), (300, 9), (1000, 50257), (64, 70000)])
def test_wavelet_matrix_queries(size, top):
    rng = random.Random(size)
    ids = [rng.randrange(top) for _ in range(size)]
    built = tokens.WaveletMatrix.build(np.array(ids, np.uint32))
    assert built.ids().tolist() == ids
    assert [built[i] for i in range(size)] == ids
    for token in {ids[0], ids[-1], top + 1, 3}:
        places = [i for i, x in enumerate(ids) if x == token]
        assert built.count(token) == len(places)
        assert built.count(token, size // 3, size // 2) == sum(size // 3 <= p < size // 2 for p in places)
        assert [built.find(token, k) for k in range(len(places) + 1)] == places + [-1]


@needs_tokenizer
def test_files_hold_what_the_tokenizer_gives(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    rng = random.Random(6)
    odd = ["", " ", "a  b", " a", "a ", "a \n b", "\n\nx", "it's  o'clock", "é  ñ 　x", "<|endoftext|> a", "1 234, x\t y"]
    texts = odd + ["".join(rng.choice("ab '\n\t.é1") for _ in range(60)) for _ in range(60)] + [prose(rng, 300)]
    table = docs(spark, list(enumerate(texts)))
    monkeypatch.setattr(tokens, "SHARD_TOKENS", 500)
    tokens.write_tokens(table.repartition(3), f"{tmp_path}/t", TOKENIZER)
    plain = Tokenizer.from_file(TOKENIZER)
    start = 0
    for row, text in zip(tokens.read_tokens(spark, f"{tmp_path}/t").orderBy("doc_id").collect(), texts):
        expected = plain.encode(text, add_special_tokens=False).ids + [tokens.END_ID]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.start == start
        start += len(expected)


@needs_tokenizer
def test_odd_rows(spark, tmp_path):
    table = docs(spark, odd_rows()).selectExpr("*", "1 as id", "2 as shard", "3 as value")
    tokens.write_tokens(table, f"{tmp_path}/t", TOKENIZER)
    rows = tokens.read_tokens(spark, f"{tmp_path}/t").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 1, 2, 3, 3, 4, 5, 6]
    tokens.write_tokens(table.limit(0), f"{tmp_path}/none", TOKENIZER)
    assert tokens.read_tokens(spark, f"{tmp_path}/none").count() == 0


@needs_tokenizer
def test_words_are_encoded_without_the_tokenizers_whole_work():
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    from tokenizers import Tokenizer

    encoder, plain = tokens.Encoder(definition), Tokenizer.from_str(definition)
    seen = []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder._tokenizer = Watched()
    # Odd texts, made up for the test.
    texts = ["Señor, it's 12.5%\nof it'stle!", "x\n\ny ''re a_b <|endoftext|>", "ª× 東京 we'LL 'sun", "tab\there\u00a0now ..'s"]
    for text, ids in zip(texts, encoder(pa.array(texts))):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids + [tokens.END_ID]
    assert not any("it" in piece for piece in seen)
    assert {" <|endoftext|>", " 東京"} <= set(seen)
