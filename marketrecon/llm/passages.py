"""Remove byte strings that occur elsewhere in the corpus.

Every byte covered by a 200-byte string that also starts at another place, in the same text
or another, is removed. In a suffix array such strings are neighbours with a common prefix of
200 bytes or more. Moving 200 bytes for each suffix would move the corpus 200 times, so a
suffix is represented by a 64-bit fingerprint of its first 200 bytes: suffixes are partitioned
into ranges of leading fingerprint bits, sorted there, and equal neighbours are repeats. Equal
fingerprints always share a range, so nothing is left to compare across range boundaries.

Most suffixes never travel. Each 200-byte string contains the least of its 96-byte strings'
fingerprints, its anchor. Texts first exchange these few anchors, and a suffix whose anchor
occurs once in the corpus cannot be repeated. Texts that are equal take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.llm.uniqueness import range_bits, unpack, values_found_once
from marketrecon.llm.words import documents, mix, text_key, text_or_empty

#: Length of the strings that are removed when repeated, and of an anchor.
LENGTH = 200
_ANCHOR = 96
#: Anchors among which a string's least is taken.
_INSIDE = LENGTH - _ANCHOR + 1
#: Text bytes for each range of anchors and of suffixes.
_ANCHOR_RANGE, _SUFFIX_RANGE = 256 << 20, 64 << 20

_PIECE = 1 << 17
_BASE = 0xD6E8FEB86659FD93
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int) -> np.ndarray:
    out = np.full(_PIECE + LENGTH, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def fingerprints(data: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every string of ``width`` bytes in ``data``."""
    out = np.empty(max(len(data) - width + 1, 0), np.uint64)
    for start in range(0, len(out), _PIECE):
        piece = data[start : start + _PIECE + width - 1]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * _POWER[: len(piece)], out=sums[1:])
        n = len(piece) - width + 1
        out[start : start + n] = (sums[width:] - sums[:n]) * _INVERSE[:n]
    return mix(out)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, fill, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[: n - width + 1], ahead[width - 1 : n])


def _least(prints: np.ndarray) -> np.ndarray:
    """For each 200-byte string its anchor, the least fingerprint inside it."""
    return _sliding(prints, _INSIDE, np.minimum, 2**64 - 1)


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def _anchor_values(row: dict) -> np.ndarray:
    """The anchors of a text, each as often as it stands at another place."""
    data = _bytes(row["text"])
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64)
    prints = fingerprints(data, _ANCHOR)
    around = np.zeros(len(prints) + _INSIDE - 1, np.uint64)
    around[_INSIDE - 1 : len(prints)] = _least(prints)
    return prints[_sliding(around, _INSIDE, np.maximum, 0) == prints]


def _holds(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values


def _open_suffixes(data: np.ndarray, lone_anchors: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of the strings whose anchor occurs more than once."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _least(fingerprints(data, _ANCHOR))
    turns = np.flatnonzero(np.diff(least, prepend=~least[:1]))
    lone = _holds(unpack(lone_anchors), least[turns])
    starts = np.flatnonzero(~np.repeat(lone, np.diff(turns, append=len(least))))
    return starts, fingerprints(data, LENGTH)[starts] if len(starts) else np.zeros(0, np.uint64)


def _suffix_values(row: dict) -> np.ndarray:
    return _open_suffixes(_bytes(row["text"]), row["lone_anchors"])[1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the spans to remove and the bytes that stay."""
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            out = []
            for row in batch.slice(i, 256).to_pylist():
                data = _bytes(row["text"])
                if row["copies"] == 1:
                    starts, prints = _open_suffixes(data, row["lone_anchors"])
                    starts = starts[~_holds(unpack(row["lone_suffixes"]), prints)]
                else:
                    starts = np.arange(len(data) - LENGTH + 1)
                edge = np.bincount(starts, minlength=len(data) + 1) - np.bincount(
                    starts + LENGTH, minlength=len(data) + 1
                )
                gone = np.cumsum(edge[: len(data)]) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                spans = [{"start": int(a), "end": int(b)} for a, b in turns]
                out.append({"key": row["key"], "n_bytes": len(data), "spans": spans, "kept": data[~gone].tobytes()})
            yield pa.RecordBatch.from_pylist(out, _CUT)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CUT = pa.schema([("key", pa.binary()), ("n_bytes", pa.int64()), ("spans", _SPANS), ("kept", pa.binary())])


def _by_key(once: DataFrame, name: str) -> DataFrame:
    return once.groupBy("key").agg(F.collect_list("once").alias(name))


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each distinct text of ``docs`` as (``key``, ``n_bytes``, ``spans``, ``kept``).

    ``key`` is the text's MD5 digest (see :func:`.words.text_key`), ``spans`` the maximal runs of
    removed bytes and ``kept`` the other bytes in order; cutting may split a character. A null
    text counts as empty, texts under 200 bytes stay whole, and a text that occurs twice is
    repeated everywhere.
    """
    total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    texts = (
        docs.select(text_key(text).alias("key"), text_or_empty(text).alias("text"))
        .groupBy("key")
        .agg(F.any_value("text").alias("text"), F.count("*").alias("copies"))
    )
    lone_anchors = values_found_once(texts, _anchor_values, range_bits(total, _ANCHOR_RANGE))
    marked = texts.join(_by_key(lone_anchors, "lone_anchors"), "key", "left")
    lone_suffixes = values_found_once(marked, _suffix_values, range_bits(total, _SUFFIX_RANGE))
    judged = marked.join(_by_key(lone_suffixes, "lone_suffixes"), "key", "left")
    return judged.mapInArrow(_cut, "key binary, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its bytes, what repeats remove from it and a digest of the rest."""
    docs = documents(spark, folder).select("doc_id", "text")
    cut = without_repeats(docs).select(
        "key",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return docs.select("doc_id", text_key("text").alias("key")).join(cut, "key").drop("key")
