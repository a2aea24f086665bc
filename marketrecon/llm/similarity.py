"""Exact Jaccard join of documents on five-word shingles, as groups of linked documents.

Jaccard distance is a metric, so distances to a pivot bound distances between documents: two
that differ by more than the radius from one pivot are no link, and all within the radius of a
pivot are in its group without comparing them with each other.

Unrelated texts have distance 1 from any pivot, which tells nothing. Three exact steps come
first. Equal texts are one. A text more than a fifth of whose shingles occur nowhere else has no
partner and leaves. The others form regions: of a text's shingles, rarest first, a fifth must
hold one of any partner's, so texts connected by such shingles form a region, and links do not
leave it.

Within a region, the text with the most common shingles is the first pivot. Later pivots come
from outside the region's largest group, more in each round, until every text outside it has
been one. Each pivot is compared with the region's other texts where the first distance allows
a link. A large region is spread over many tasks, which hold a slice of its texts and a block
of its pivots; only links leave a task, at most one for a text and one for a pair of pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.llm.uniqueness import range_bits, values_found_once
from marketrecon.llm.words import SHINGLE, documents, mix, text_key, text_or_empty
from marketrecon.operators.components import bipartite_components
from marketrecon.session import materialize

#: Linked texts share this many hundredths of their shingles at least.
SIMILARITY = 80
#: The same as a distance, with room for rounding.
RADIUS = 1 - SIMILARITY / 100 + 1e-9
#: One in so many shingles is looked up in the corpus to find texts without partners.
_SAMPLED = 3
_TEXT_RANGE = 128 << 20
#: Texts in a slice and pivots in a block of a region; pivots in the second round, and growth.
_SLICE, _BLOCK, _PIVOTS, _GROWTH = 4000, 256, 64, 4

_BASE = np.uint64(0xD6E8FEB86659FD93)
_KNOWN_WORDS = 100_000
_hashes: dict[bytes, int] = {}


def shingle_set(text: str) -> np.ndarray:
    """Sorted hashes of the distinct shingles; fewer than five words are one shingle."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(_hashes) > _KNOWN_WORDS:
        _hashes.clear()
    for w in set(words).difference(_hashes):
        _hashes[w] = xxhash.xxh3_64_intdigest(w)
    ids = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * _BASE + ids[k : k + n]
    return np.unique(mix(out))


def _sampled(row: dict) -> np.ndarray:
    found = shingle_set(row["text"])
    return found[found % np.uint64(_SAMPLED) == 0]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle counts, and the sets of texts that may have partners."""
    kind = pa.schema(
        [("key", pa.binary()), ("first_id", pa.int64()), ("n", pa.int64()), ("shingles", pa.list_(pa.int64()))]
    )
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            out = []
            for row in batch.slice(i, 256).to_pylist():
                found = shingle_set(row["text"])
                alone = row["lone"] * 100 > (100 - SIMILARITY) * len(found) or not len(found)
                shingles = None if alone else found.view(np.int64)
                out.append({"key": row["key"], "first_id": row["first_id"], "n": len(found), "shingles": shingles})
            yield pa.RecordBatch.from_pylist(out, kind)


def _regions(sets: DataFrame) -> DataFrame:
    """(``id``, ``region``, ``common``) for texts that share one of their rarest shingles."""
    each = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    spread = each.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    # Shingles of no other text come first in the order and are not listed.
    leading = F.expr(f"cast(n - ceil(n * {SIMILARITY} / 100) + 1 - (n - size(ranked)) as int)")
    rare = (
        each.join(spread, "shingle")
        .groupBy("id", "n")
        .agg(
            F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("ranked"),
            (F.sum("texts") / F.col("n")).alias("common"),
        )
        .select(
            "id",
            "common",
            F.explode(F.slice("ranked", 1, F.greatest(leading, F.lit(0)))).alias("at"),
        )
        .select("id", "common", "at.shingle")
    )
    rare = materialize(rare, "join-prefixes")
    # Texts that share a set of shingles are connected by the least of them.
    shared = rare.groupBy("shingle").agg(
        F.count("*").alias("texts"), F.min("id").alias("low"), F.max("id").alias("high"),
        F.bit_xor(F.xxhash64("id")).alias("who"),
    )
    kept = shared.where("texts > 1").groupBy("texts", "low", "high", "who").agg(F.min("shingle").alias("shingle"))
    edges = rare.join(kept.select("shingle"), "shingle").select("id", "shingle", "common")
    found = bipartite_components(edges, "id", "shingle").withColumnRenamed("component", "region")
    return found.join(edges.groupBy("id").agg(F.max("common").alias("common")), "id")


_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("distance", pa.float64())])


def _compare(texts: pa.Table, pivots: pa.Table) -> pa.Table:
    """Links between a slice of a region and a block of its pivots.

    In the first round (no distance known) each text gets a row with its distance from the
    pivot, and ``b`` is null where that is no link.
    """
    if not texts.num_rows or not pivots.num_rows:
        return _LINK.empty_table()
    ids, sizes = (pivots[c].to_numpy() for c in ("id", "n"))
    far = pivots["distance"].to_numpy()
    first = np.isnan(far.astype(float)).any()
    sets = pivots["shingles"].combine_chunks()
    posted = sets.flatten().to_numpy()
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(posted, kind="stable")
    posted, owner = posted[order], owner[order]
    out, between = [], {}
    for batch in texts.select(["id", "n", "distance", "shingles"]).to_batches(256):
        own = batch["shingles"]
        for i, (text, n, distance) in enumerate(zip(*(batch[c].to_pylist() for c in ("id", "n", "distance")))):
            if not first and np.abs(far - distance).min() > RADIUS:
                continue
            mine = own[i].values.to_numpy()
            low, high = np.searchsorted(posted, mine), np.searchsorted(posted, mine, "right")
            count = high - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owner[at], minlength=len(ids))
            either = n + sizes - common
            linked = (100 * common >= SIMILARITY * either) & (ids != text)
            if first:
                out.append((text, int(ids[0]) if linked[0] or ids[0] == text else None, 1 - common[0] / either[0]))
                continue
            linked = np.flatnonzero(linked)
            if len(linked):
                out.append((text, int(ids[linked[0]]), None))
                between |= {(int(ids[linked[0]]), int(ids[k])): None for k in linked[1:]}
    rows = out + [(a, b, None) for a, b in between]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), _LINK.types)], schema=_LINK) if rows else _LINK.empty_table()


def _numbered(count: str) -> Column:
    """One row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _links(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Compare the pivots of each region with its members, slice by slice and block by block."""
    sized = members.groupBy("region").agg(F.ceil(F.count("*") / _SLICE).cast("int").alias("slices"))
    blocks = pivots.groupBy("region").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    plan = sized.join(blocks, "region")
    texts = members.join(plan, "region").select(
        "*", F.pmod(F.xxhash64("id"), "slices").cast("int").alias("slice"), _numbered("blocks").alias("block")
    )
    against = pivots.join(plan, "region").select(
        "*", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), _numbered("slices").alias("slice")
    )
    place = ["region", "slice", "block"]
    # Both sides stem from one table; aliases tell their columns apart.
    columns = [F.col(c).alias(c) for c in (*place, "id", "n", "distance", "shingles")]
    return (
        texts.select(columns)
        .groupBy(*place)
        .cogroup(against.select(columns).groupBy(*place))
        .applyInArrow(_compare, "a bigint, b bigint, distance double")
    )


def _groups(links: DataFrame) -> DataFrame:
    """(``id``, ``group``) of all texts with links."""
    edges = links.select(F.col("a").alias("id"), "b").union(links.select("b", "b"))
    return bipartite_components(edges, "id", "b").withColumnRenamed("component", "group")


def linked_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Distinct texts as (``key``, ``first_id``, ``n``, ``id``, ``group``).

    ``key`` is the text's digest, ``first_id`` the least id among its documents (nulls aside)
    and ``n`` its number of shingles. Texts connected by links share a ``group``.
    """
    total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    texts = (
        docs.select(text_key(text).alias("key"), text_or_empty(text).alias("text"), F.col(key).alias("id"))
        .groupBy("key")
        .agg(F.any_value("text").alias("text"), F.min("id").alias("first_id"))
    )
    once = values_found_once(texts, _sampled, range_bits(total, _TEXT_RANGE))
    lone = once.groupBy("key").agg((F.sum(F.octet_length("once")) / 8).cast("bigint").alias("lone"))
    judged = texts.join(lone, "key", "left").withColumn("lone", F.coalesce("lone", F.lit(0)))
    judged = judged.mapInArrow(_sets, "key binary, first_id bigint, n bigint, shingles array<bigint>")
    judged = materialize(judged.withColumn("id", F.monotonically_increasing_id()), "join-sets")

    sets = judged.where("shingles is not null").select("id", "n", "shingles")
    members = materialize(
        sets.join(_regions(sets), "id").withColumn("distance", F.lit(None).cast("double")), "join-regions"
    )
    central = members.groupBy("region").agg(F.max_by("id", F.struct("common", "id")).alias("id"))
    used = central.select("id")
    found = materialize(_links(members, members.join(used, "id", "left_semi")), "join-links")
    links = found.where("b is not null").select("a", "b")
    near = found.select(F.col("a").alias("id"), "distance")
    members = materialize(members.drop("distance").join(near, "id"), "join-regions")
    wanted = _PIVOTS
    while True:
        groups = _groups(links)
        state = members.select("id", "region").join(groups, "id", "left")
        state = state.select("id", "region", F.coalesce("group", "id").alias("group"))
        largest = (
            state.groupBy("region", "group").agg(F.count("*").alias("texts"))
            .groupBy("region").agg(F.max_by("group", F.struct("texts", "group")).alias("largest"))
        )
        outside = state.join(largest, "region").where("group <> largest").join(used, "id", "left_anti")
        outside = materialize(outside.select("id", "region"), "join-outside")
        if outside.isEmpty():
            break
        left = outside.groupBy("region").agg(F.count("*").alias("left"))
        chosen = outside.join(left, "region").where(F.pmod(F.xxhash64("id", F.lit(wanted)), "left") < wanted)
        chosen = materialize(chosen.select("id"), "join-pivots")
        again = members.join(outside.select("region").distinct(), "region", "left_semi")
        found = materialize(_links(again, members.join(chosen, "id", "left_semi")), "join-links")
        links, used = links.union(found.select("a", "b")), used.union(chosen)
        wanted *= _GROWTH
    return judged.drop("shingles").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of linked documents, columns unchanged.

    The row with the least ``doc_id`` stays (a null only if all are null; of equal rows any).
    Rows without words have no links and all stay.
    """
    groups = linked_texts(docs).select("key", "n", "group")
    rows = docs.select(F.struct("*").alias("row"), text_key("text").alias("key")).join(groups, "key")
    first = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "key")
    kept = rows.where("n > 0").groupBy("group").agg(F.min_by("row", first).alias("row"))
    return kept.select("row.*").union(rows.where("n = 0").select("row.*"))


def similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and the least id it is linked to, directly or not."""
    docs = documents(spark, folder).select("doc_id", "text")
    texts = linked_texts(docs)
    least = texts.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = texts.join(least, "group").select("key", F.col("n").alias("n_shingles"), "component_id")
    return (
        docs.select("doc_id", text_key("text").alias("key"))
        .join(found, "key")
        .select(
            "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
        )
    )
