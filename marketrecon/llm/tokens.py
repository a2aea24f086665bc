"""Token files: documents as token ids in wavelet matrices.

A shard's file holds the ids of consecutive documents as a wavelet matrix: one plane of bits for
each bit of an id, from the highest, each plane ordered by the planes above it. Ranks over the
planes answer which token stands at a place, how often a token occurs in a stretch and where its
k-th occurrence is, without unpacking the ids. Planes are compressed one by one.

Documents are range-partitioned by id and sorted, so shards are in order of their names and hold
ascending ids. Files are written and read by Spark and can be in any store.
"""

from __future__ import annotations

import gc
import json
import os
import re
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketrecon.llm.words import documents, text_or_empty
from marketrecon.session import work_dir

#: The id that ends each document, and tokens after which a shard is closed.
END_ID = 2
SHARD_TOKENS = 4_000_000
_KNOWN_PIECES = 600_000
_BATCH_TEXTS = 5000
# What such tokenizers encode alone, in texts of ASCII and Latin letters with no white space but
# single spaces and line ends; in other texts, Unicode tables would have to agree.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_SIMPLE = re.compile(rf" ?[!-~{_LATIN}]+(?:\n[!-~{_LATIN}]+)*")
_UNITS = re.compile(rf"'(?:[sdmt]|ll|ve|re)| ?[{_LATIN}]+| ?[0-9]+| ?[^ \n0-9{_LATIN}]+|\n")
_PLAIN_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = np.arange(256, dtype="<u2")
_BYTE_LETTERS[[b for b in range(256) if b not in _PLAIN_BYTES]] = np.arange(256, 512 - len(_PLAIN_BYTES))
_MAGIC = b"WVM1"
_NO_ID = -(2**63)


class WaveletMatrix:
    """Ids below ``2**depth`` with rank and select."""

    def __init__(self, planes: list[np.ndarray], n: int):
        self.planes, self.n = planes, n
        self.zeros = [n - int(np.bitwise_count(p).sum()) for p in planes]
        self._ranks = [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        planes = []
        for shift in range(depth - 1, -1, -1):
            bits = (ids >> shift & 1).astype(bool)
            planes.append(np.packbits(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])  # several times as fast as a mask
        return cls(planes, len(ids))

    def ids(self) -> np.ndarray:
        """All ids in order."""
        out = np.zeros(self.n, np.uint32)
        for weight, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.n).astype(bool)
            above = np.empty_like(out)
            zeros = self.n - int(bits.sum())
            above[np.flatnonzero(~bits)], above[np.flatnonzero(bits)] = out[:zeros], out[zeros:] | np.uint32(1 << weight)
            out = above
        return out

    def _ones(self, level: int, at: int) -> int:
        """Ones among the first ``at`` bits of a plane."""
        whole, rest = divmod(at, 8)
        partial = int(self.planes[level][whole]) >> 8 - rest if rest else 0
        return int(self._ranks[level][whole]) + partial.bit_count()

    def __getitem__(self, at: int) -> int:
        found = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> 7 - at % 8 & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            found = found << 1 | bit
        return found

    def _stretch(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in a stretch lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            low, high = self._ones(level, start), self._ones(level, end)
            if token >> len(self.planes) - 1 - level & 1:
                start, end = self.zeros[level] + low, self.zeros[level] + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        low, high = self._stretch(token, start, self.n if end is None else end)
        return high - low

    def find(self, token: int, k: int) -> int:
        """The place of the ``k``-th occurrence from 0, or -1."""
        low, high = self._stretch(token, 0, self.n)
        if not 0 <= k < high - low:
            return -1
        at = low + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = at >= self.zeros[level]
            wanted = at - self.zeros[level] if one else at
            left, right = 0, self.n  # the longest prefix with no more than ``wanted`` such bits
            while left < right:
                middle = (left + right + 1) // 2
                ones = self._ones(level, middle)
                if (ones if one else middle - ones) <= wanted:
                    left = middle
                else:
                    right = middle - 1
            at = left
        return at


def pack_shard(doc_ids: list[int | None], arrays: list[np.ndarray]) -> bytes:
    """A shard's file: tokens, documents, their ids and lengths, and the planes."""
    matrix = WaveletMatrix.build(np.concatenate(arrays))
    ids = np.array([_NO_ID if d is None else d for d in doc_ids], "<i8")
    lengths = np.array([len(a) for a in arrays], "<u4")
    squeeze = zstandard.ZstdCompressor(level=1).compress
    planes = [squeeze(p.tobytes()) for p in matrix.planes]
    head = struct.pack(">4sqqi", _MAGIC, matrix.n, len(ids), len(planes))
    sizes = struct.pack(f">{len(planes)}q", *map(len, planes))
    return b"".join([head, sizes, ids.tobytes(), lengths.tobytes(), *planes])


def unpack_shard(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, token counts and the matrix of a shard's file."""
    magic, n, n_docs, depth = struct.unpack_from(">4sqqi", data)
    if magic != _MAGIC:
        raise ValueError("not a token file")
    at = struct.calcsize(">4sqqi")
    sizes = struct.unpack_from(f">{depth}q", data, at)
    at += 8 * depth
    ids = np.frombuffer(data, "<i8", n_docs, at)
    lengths = np.frombuffer(data, "<u4", n_docs, at + 8 * n_docs)
    at += 12 * n_docs
    planes = []
    for size in sizes:
        planes.append(np.frombuffer(zstandard.decompress(data[at : at + size]), np.uint8))
        at += size
    return ids, lengths, WaveletMatrix(planes, n)


@contextmanager
def _no_collection() -> Iterator[None]:
    """No search for cycles while many small objects without any are made: each would walk all known pieces."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class Encoder:
    """Encode texts with a byte-level BPE tokenizer, remembering the pieces between spaces.

    Such tokenizers start a new piece at a single space between other characters, so pieces can
    be encoded alone. Texts with other runs of white space that include a space are encoded whole.
    Pieces in Latin letters are cut further, into words, numbers and signs, which recur more often.
    Each distinct piece of a batch is looked up once, and numpy lays its ids wherever it stands.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        parts = json.loads(definition)
        rule = parts["pre_tokenizer"] or {}
        cuts = rule.get("type") == "ByteLevel" and rule.get("use_regex", True) and not rule.get("add_prefix_space", True)
        self._by_unit = cuts and not parts["normalizer"]
        self._added = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) or "(?!)")
        self._numbers = list(range(max(self._tokenizer.get_vocab().values()) + 1))  # one object an id, whatever holds it
        self._known: dict[str, tuple[int, ...]] = {}

    def _is_simple(self, piece: str) -> bool:
        return self._by_unit and bool(_SIMPLE.fullmatch(piece)) and not self._added.search(piece)

    def _ids(self, pieces: list[str]) -> list[tuple[int, ...]]:
        known = self._known
        if len(known) > _KNOWN_PIECES:
            known.clear()
        whole = list({p for p in pieces if p not in known and not self._is_simple(p)})
        for piece, found in zip(whole, self._tokenizer.encode_batch_fast(whole, add_special_tokens=False)):
            known[piece] = tuple(found.ids)
        cut = [[p] if p in known else _UNITS.findall(p) for p in pieces]
        # The model itself takes a unit's bytes as letters, without the tokenizer's work around it.
        units, numbers, tokenize = list(set(chain.from_iterable(cut)).difference(known)), self._numbers, self._model.tokenize
        letters = _BYTE_LETTERS[np.frombuffer("\0".join(units).encode(), np.uint8)].tobytes().decode("utf-16-le")
        for unit, text in zip(units, letters.split(chr(_BYTE_LETTERS[0]))):
            known[unit] = tuple([numbers[t.id] for t in tokenize(text)])
        return [known[u[0]] if len(u) == 1 else tuple(chain.from_iterable([known[x] for x in u])) for u in cut]

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.split_pattern(texts, " ")
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)])
        words = split.flatten().dictionary_encode()
        codes, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary.to_pylist()

        # A space beside an empty word, or one with white space at an end, may be in a longer run.
        loose = np.array([not w or w[0].isspace() or w[-1].isspace() for w in distinct], bool)
        whole = np.logical_or.reduceat(loose[codes], edges[:-1])
        firsts = [
            texts[i].as_py() if alone else distinct[code] for i, (alone, code) in enumerate(zip(whole, codes[edges[:-1]]))
        ]
        with _no_collection():
            pieces = self._ids([" " + w for w in distinct]) + self._ids(firsts) + [()]
        codes[np.repeat(whole, np.diff(edges))] = len(pieces) - 1
        codes[edges[:-1]] = len(distinct) + np.arange(len(firsts))

        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.fromiter(chain.from_iterable(pieces), np.uint32, sizes.sum())
        starts, taken = np.cumsum(sizes) - sizes, sizes[codes]
        ends = np.concatenate([[0], np.cumsum(taken)])
        out = ids[np.repeat(starts[codes] - ends[:-1], taken) + np.arange(ends[-1])]
        for a, b in zip(ends[edges[:-1]], ends[edges[1:]]):
            yield np.append(out[a:b], np.uint32(END_ID))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The encoder of a worker process; its tasks share the pieces it knows."""
    return Encoder(definition)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, each ended by ``END_ID``, in ascending order of ``key``.

    Null keys come first, a null text is empty, and rows with one key are in any fixed order.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        task, shard, held = TaskContext.get().partitionId(), 0, 0
        ids: list[int | None] = []
        arrays: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            name = f"{task:08d}-{shard:06d}"
            return pa.RecordBatch.from_pydict({"shard": [name], "value": [pack_shard(ids, arrays)]})

        for batch in batches:
            for i in range(0, batch.num_rows, _BATCH_TEXTS):
                part = batch.slice(i, _BATCH_TEXTS)
                for doc, tokens in zip(part["id"].to_pylist(), encoder(part["text"])):
                    ids.append(doc)
                    arrays.append(tokens)
                    held += len(tokens)
                    if held >= SHARD_TOKENS:
                        yield close()
                        shard, held, ids, arrays = shard + 1, 0, [], []
        if ids:
            yield close()

    rows = docs.select(F.col(key).cast("bigint").alias("id"), text_or_empty(text).alias("text"))
    rows = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    files = rows.mapInArrow(encode, "shard string, value binary")
    # The text writer copies the bytes of a value; a folder for each shard gives it a file of its own.
    files.select("shard", F.col("value").cast("string")).write.partitionBy("shard").text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files: ``doc_id``, ``start`` (tokens before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["shard"], batch["content"]):
                docs, lengths, matrix = unpack_shard(content.as_py())
                tokens = matrix.ids().astype("<u4")
                edges = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                for i in range(0, len(docs), 2000):
                    own = edges[i : i + 2001]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "shard": [name.as_py()] * (len(own) - 1),
                            "doc_id": pa.array(docs[i : i + 2000], mask=docs[i : i + 2000] == _NO_ID),
                            "offset": own[:-1],
                            "ids": [tokens[a:b].tobytes() for a, b in zip(own, own[1:])],
                        }
                    )

    name = F.regexp_extract("path", r"shard=([^/]+)", 1).alias("shard")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    count = F.conv(F.hex(F.substring("content", 5, 8)), 16, 10).cast("bigint")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = files.select(name, count.alias("n")).select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = files.select(name, "content").mapInArrow(decode, "shard string, doc_id bigint, offset bigint, ids binary")
    return rows.join(starts, "shard").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "ids")


def token_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token files, read them back, and describe each document's ids."""
    path = work_dir(spark, "tokens")
    write_tokens(documents(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
