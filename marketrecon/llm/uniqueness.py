"""Find which hashed values occur once in a whole corpus.

Values travel packed: a task sends the values of its batch to ranges of the hash space, one
row for each range, with the owners in order and how many values each has. Only a batch's
distinct values leave it, so a value in a third of all documents costs one entry for each
batch. Each range is sorted in one task, where equal neighbours are repeats, and only values
without one are sent back to their owners. Ranges are as even as the hash and their number
follows the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketrecon.llm.words import mix

#: Bytes of an owner's key (an MD5 digest).
KEY_BYTES = 16
_PACKED = "range int, owners binary, counts binary, values binary, shared binary"


def _ranges(values: np.ndarray, bits: int) -> np.ndarray:
    return (mix(values) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(values), np.int64)


def _pack(keys: list[bytes], arrays: list[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """One row for each range that has values of this batch."""
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    if not len(values):
        return
    owner = np.repeat(np.arange(len(keys)), [len(a) for a in arrays])
    order = np.argsort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[order[1:]] != values[order[:-1]]
    alone = first.copy()
    alone[:-1] &= first[1:]
    shared = values[order[first & ~alone]]
    mine = np.sort(order[alone])
    values, owner = values[mine], owner[mine]
    to, shared_to = _ranges(values, bits), _ranges(shared, bits)
    by_range, shared_by = np.argsort(to, kind="stable"), np.argsort(shared_to, kind="stable")
    names = np.frombuffer(b"".join(keys), f"S{KEY_BYTES}") if keys else None
    rows = []
    edges = np.arange((1 << bits) + 1)
    cut, shared_cut = np.searchsorted(to[by_range], edges), np.searchsorted(shared_to[shared_by], edges)
    for r in range(1 << bits):
        part, common = by_range[cut[r] : cut[r + 1]], shared_by[shared_cut[r] : shared_cut[r + 1]]
        if len(part) or len(common):
            who, counts = np.unique(owner[part], return_counts=True)
            packed = (names[who].tobytes(), counts.astype(np.uint32).tobytes(), values[part].tobytes())
            rows.append((r, *packed, shared[common].tobytes()))
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)],
        ["range", "owners", "counts", "values", "shared"],
    )


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist()), kind)


def _alone(table: pa.Table) -> pa.Table:
    """The values of one range that occur once, by owner."""
    owners = _joined(table["owners"], f"S{KEY_BYTES}")
    counts = _joined(table["counts"], np.uint32)
    values = _joined(table["values"], np.uint64)
    every = np.sort(np.concatenate([values, _joined(table["shared"], np.uint64)]))
    repeated = np.unique(every[1:][every[1:] == every[:-1]])
    at = np.minimum(np.searchsorted(repeated, values), max(len(repeated) - 1, 0))
    once = repeated[at] != values if len(repeated) else np.ones(len(values), bool)
    owner = np.repeat(np.arange(len(owners)), counts)[once]
    values = values[once]
    start = np.searchsorted(owner, np.arange(len(owners) + 1))
    has = np.flatnonzero(np.diff(start))
    offsets = np.append(start[has], len(values)).astype(np.int64) * 8
    packed = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(has), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    )
    raw = pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(KEY_BYTES), len(has), [None, pa.py_buffer(np.ascontiguousarray(owners[has]))]
    )
    return pa.table({"key": raw.cast(pa.binary()), "once": packed.cast(pa.binary())})


def values_found_once(
    rows: DataFrame, values: Callable[[dict], np.ndarray], range_bits: int, batch_values: int = 1_000_000
) -> DataFrame:
    """(``key``, ``once``): the values of each key of ``rows`` that occur nowhere else.

    ``values`` maps a row (a dict with a 16-byte ``key``) to an array of 64-bit values, each as
    often as it occurs. A key has a row of packed values for each range that holds some of its
    own, so callers group by key. ``range_bits`` sets the number of ranges, a power of two; a
    range must fit one task.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[bytes] = []
        arrays: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                for row in batch.slice(i, 64).to_pylist():
                    found = values(row)
                    if len(found):
                        keys.append(row["key"])
                        arrays.append(found)
                        held += len(found)
                    if held >= batch_values:
                        yield from _pack(keys, arrays, range_bits)
                        keys, arrays, held = [], [], 0
        yield from _pack(keys, arrays, range_bits)

    packed = rows.mapInArrow(send, _PACKED)
    return packed.groupBy("range").applyInArrow(_alone, "key binary, once binary")


def unpack(pieces: list[bytes] | None) -> np.ndarray:
    """The values in a key's ``once`` pieces, sorted."""
    return np.sort(np.frombuffer(b"".join(pieces or ()), np.uint64))


def range_bits(total: int, per_range: int) -> int:
    """Bits for enough ranges that each has about ``per_range`` of ``total``, and eight at least.

    Fewer would leave most cores idle.
    """
    return max(3, int(np.ceil(np.log2(max(total, 1) / per_range))))
