"""Split documents into shards under a byte limit by extendible hashing.

A directory indexed by the leading bits of a row hash starts with one bucket. Only a bucket
over the limit is split on its next bit, so small shards stay whole while dense stretches of
the hash space go deeper. Each pass sums bytes by ``_STEP`` further bits of the open buckets
and settles all the splits among them at once; the directory is a table of bucket sums, a
small multiple of the number of shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.llm.words import documents, text_or_empty
from marketrecon.session import materialize

#: UTF-8 bytes of text in a shard at most.
SHARD_BYTES = 64 << 20
_STEP = 10
_BITS = 60


def _row_hash(key: str, text: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key), text_or_empty(text)), 64 - _BITS)


def _settle(cells: DataFrame, depth: int, limit: int) -> DataFrame:
    """Each cell of ``depth + _STEP`` bits with the shallowest bucket around it that fits.

    A cell over the limit whose rows all have one hash cannot be split and is a bucket itself.
    Other cells over the limit have a null ``bucket``.
    """
    deepest = depth + _STEP
    levels = cells.select(
        "cell", "bytes", F.explode(F.sequence(F.lit(depth + 1 if depth else 0), F.lit(deepest))).alias("depth")
    )
    prefix = F.expr(f"shiftright(cell, {deepest} - depth)")
    fitting = (
        levels.groupBy("depth", prefix.alias("prefix"))
        .agg(F.sum("bytes").alias("bytes"), F.collect_list("cell").alias("cells"))
        .where(F.col("bytes") <= limit)
        .select("depth", "prefix", "bytes", F.explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(F.min_by(F.struct("depth", "prefix", "bytes"), "depth").alias("bucket"))
    )
    alone = F.when(F.col("one_hash"), F.struct(F.lit(deepest).alias("depth"), F.col("cell").alias("prefix"), "bytes"))
    return cells.join(fitting, "cell", "left").select("cell", F.coalesce("bucket", alone).alias("bucket"))


def shard(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with ``n_bytes``, its ``shard`` and ``shard_bytes``.

    A shard is named by its bucket's hash bits, so names sort in hash order and the only shard
    of a small table has the empty name. A null text has no bytes. Equal rows share a shard;
    only equal rows, or one text over the limit, can make a shard exceed it.
    """
    hashed = docs.select(
        F.struct("*").alias("row"),
        F.octet_length(text_or_empty(text)).cast("bigint").alias("n_bytes"),
        _row_hash(key, text).alias("hash"),
    )
    rows = materialize(hashed.select("hash", "n_bytes"), "shard-sizes")
    directories: list[tuple[int, DataFrame]] = []
    depth = 0
    while True:
        inside = rows
        if directories:
            above = directories[-1][1].where("bucket is null").select("cell")
            inside = rows.join(above, F.shiftright("hash", _BITS - depth) == F.col("cell"), "left_semi")
        deepest = depth + _STEP
        cells = inside.groupBy(F.shiftright("hash", _BITS - deepest).alias("cell")).agg(
            F.sum("n_bytes").alias("bytes"), (F.min("hash") == F.max("hash")).alias("one_hash")
        )
        directory = materialize(_settle(cells, depth, limit), "shard-directory")
        directories.append((deepest, directory))
        depth = deepest
        if depth == _BITS or directory.where("bucket is null").isEmpty():
            break
    found = hashed
    names = []
    for deepest, directory in directories:
        names.append(f"bucket_{deepest}")
        entries = directory.select(F.col("cell").alias("entry"), F.col("bucket").alias(names[-1]))
        found = found.join(entries, F.shiftright("hash", _BITS - deepest) == F.col("entry"), "left").drop("entry")
    bucket = F.coalesce(*names)
    bits = F.lpad(F.bin(bucket["prefix"]), bucket["depth"], "0")
    return found.select("row", "n_bytes", bits.alias("shard"), bucket["bytes"].alias("shard_bytes"))


def sharded_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``shard`` and ``shard_bytes``, which replace columns of these names."""
    placed = shard(docs)
    return placed.select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "shard_bytes")],
        "shard",
        "shard_bytes",
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its bytes, its shard and the shard's bytes."""
    placed = shard(documents(spark, folder).select("doc_id", "text"))
    return placed.select("row.doc_id", "n_bytes", "shard", "shard_bytes")
