"""Find passages of benchmark items in documents.

A document leaks an item if a window of as many words as the item is similar enough to it.
A window that shares no five-word shingle with an item has similarity zero. So windows are laid
where a shared shingle puts the item's start, and at every start around it to which added or
lost words can have moved a similar one. Each window and item gets a 64-bit SimHash of its
shingles, weighted by their length. Fingerprints are cut into one block more than the radius,
so any two within the radius agree on a whole block, and an equality join on item and block finds
them all. Weighted Jaccard similarity of the shingles then decides.

Everything is built-in functions. Benchmark shingles, and the keys of documents that share one,
are broadcast behind a check of their number; more of them join by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.llm.words import SHINGLE, SPACE, documents, text_or_empty
from marketrecon.session import materialize

SIMILARITY = 0.8
#: Differing bits allowed between fingerprints. Texts at the similarity limit differ in about
#: ten of 64 bits, with a standard deviation of three.
RADIUS = 24
#: How far a similar window starts from where a shared shingle puts it, as a part of its words:
#: moving all shingles by a ninth leaves a similarity of 0.8.
_DRIFT = 8
#: Benchmark shingles that are broadcast at most (24 bytes each).
BROADCAST_SHINGLES = 2_000_000
#: Keys of documents to look at more closely that are broadcast at most (12 bytes each).
BROADCAST_KEYS = 2_000_000


def _words(text: str) -> Column:
    return F.split(F.btrim(F.lower(text_or_empty(text)), F.lit(" \t\n\v\f\r")), SPACE)


def _shingles(words: str) -> Column:
    """Hashes of all five-word strings in an array of words, in order; fewer words have none."""
    each = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE))
    return F.expr(
        f"case when size({words}) >= {SHINGLE} "
        f"then transform(sequence(0, size({words}) - {SHINGLE}), i -> xxhash64({each})) "
        "else array() end"
    )


def _weighted(words: str) -> Column:
    """The distinct shingles of an array of words as (hash, letters)."""
    each = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE))
    return F.expr(
        f"case when size({words}) >= {SHINGLE} then array_distinct(transform("
        f"sequence(0, size({words}) - {SHINGLE}), "
        f"i -> struct(xxhash64({each}) as h, length(concat({each})) as w))) "
        "else cast(array() as array<struct<h: bigint, w: int>>) end"
    )


def _simhash(weighted: str) -> Column:
    # Bound to a variable, the shingles are computed once and not for each bit.
    return F.expr(
        f"transform(array({weighted}), found -> aggregate(sequence(0, 63), 0L, (bits, b) -> bits | case when "
        "aggregate(found, 0L, (s, x) -> s + case when shiftright(x.h, b) & 1 = 1 then x.w else -x.w end) > 0 "
        "then shiftleft(1L, b) else 0L end))[0]"
    )


def _similarity(a: str, b: str) -> Column:
    """Letters of shared shingles over those of all."""
    letters = "aggregate({}(p.a, p.b), 0L, (s, x) -> s + x.w)"
    ratio = f"{letters.format('array_intersect')} / {letters.format('array_union')}"
    return F.expr(f"transform(array(struct({a} as a, {b} as b)), p -> {ratio})[0]")


def _blocks(fingerprint: str) -> Column:
    """One (block number, bits) for each of the ``RADIUS + 1`` blocks."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(
        *[
            F.struct(
                F.lit(k).alias("block"),
                F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << high - low) - 1)).alias("bits"),
            )
            for k, (low, high) in enumerate(zip(edges, edges[1:]))
        ]
    )


def _row_key(key: str, text: str) -> list[Column]:
    """Two hashes that name a row by content; equal rows share them."""
    return [
        F.xxhash64(F.col(key), text_or_empty(text)).alias("k1"),
        F.hash(text_or_empty(text), F.col(key)).alias("k2"),
    ]


def find_leaks(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """Leaks as (``k1``, ``k2``, ``item_id``, ``start``, ``n_words``, ``similarity``).

    ``k1`` and ``k2`` name the row of ``docs``; ``start`` is the window's first word, from 0.
    A row has one leak per item, its most similar window (the first of equals). Items of fewer
    than five words, nulls and empty texts have no shingles and leak nowhere.
    """
    known = materialize(
        items.select(F.col(item).alias("item_id"), _words("text").alias("words"))
        .withColumn("shingles", _weighted("words"))
        .where(F.size("shingles") > 0)
        .select("item_id", F.size("words").alias("n_words"), "words", "shingles", _simhash("shingles").alias("print")),
        "benchmark-items",
    )
    anchors = known.select("item_id", "n_words", F.posexplode(_shingles("words")).alias("offset", "shingle")).distinct()
    if anchors.count() <= BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)
    starts = (
        docs.select(*_row_key(key, text), _words(text).alias("words"))
        .select("k1", "k2", F.posexplode(_shingles("words")).alias("at", "shingle"))
        .join(anchors, "shingle")
        .select("k1", "k2", "item_id", "n_words", (F.col("at") - F.col("offset")).alias("start"))
        .distinct()
    )
    drift = (F.col("n_words") / _DRIFT).cast("int") + 1
    around = F.sequence(F.col("start") - drift, F.col("start") + drift)
    starts = starts.withColumn("start", F.explode(around)).where("start >= 0").distinct()
    starts = materialize(starts, "benchmark-anchors")
    # Few documents share a shingle with an item. Their keys go to the texts, not all texts to the keys.
    suspects = materialize(starts.select("k1", "k2").distinct(), "benchmark-suspects")
    if suspects.count() <= BROADCAST_KEYS:
        suspects = F.broadcast(suspects)
    hit = docs.select(*_row_key(key, text), F.col(text).alias("text")).join(suspects, ["k1", "k2"], "left_semi")
    texts = materialize(hit.dropDuplicates(["k1", "k2"]).select("k1", "k2", _words("text").alias("words")), "benchmark-texts")

    def cut(places: DataFrame) -> DataFrame:
        """The shingles ``found`` in each window; they are cut again when needed, and never shuffled."""
        window = places.join(texts, ["k1", "k2"]).withColumn("words", F.expr("slice(words, start + 1, n_words)"))
        return window.withColumn("found", _weighted("words")).drop("words")

    prints = materialize(cut(starts).withColumn("found_print", _simhash("found")).drop("found"), "benchmark-windows")
    near = (
        prints.select("*", F.explode(_blocks("found_print")).alias("entry"))
        .join(known.select("item_id", "print", F.explode(_blocks("print")).alias("entry")), ["item_id", "entry"])
        .where(F.bit_count(F.col("found_print").bitwiseXOR(F.col("print"))) <= RADIUS)
        .select("k1", "k2", "item_id", "n_words", "start")
        .distinct()
    )
    return (
        cut(near)
        .join(known.select("item_id", "shingles"), "item_id")
        .withColumn("similarity", _similarity("found", "shingles"))
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy("k1", "k2", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("best"))
        .select(
            "k1", "k2", "item_id", (-F.col("best.col2")).alias("start"), "best.n_words", "best.similarity"
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that leak no benchmark item, columns unchanged."""
    leaks = materialize(find_leaks(docs, items).select("k1", "k2").distinct(), "benchmark-leaks")
    keyed = docs.select(F.struct("*").alias("row"), *_row_key("doc_id", "text"))
    return keyed.join(leaks, ["k1", "k2"], "left_anti").select("row.*")


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document and the benchmark items it contains, with place and similarity."""
    docs = documents(spark, folder).select("doc_id", "text")
    leaks = materialize(find_leaks(docs, benchmark_items(spark, folder)), "benchmark-leaks")
    return (
        docs.select("doc_id", *_row_key("doc_id", "text"))
        .join(leaks, ["k1", "k2"])
        .select("doc_id", "item_id", "start", "n_words", "similarity")
    )
