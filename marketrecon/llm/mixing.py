"""Mix document sources to target weights.

Every source gets a share of all words by its weight, at most ``MAX_REPEATS`` times its own
words; what a small source cannot take is shared among the others by weight. A source whose
target is 2.3 times its size has each document twice and three tenths of its words once more.

Those tenths are chosen by a threshold on a hash of the row. Words are summed by source and
leading hash bits, the bucket in which the running sum passes the budget is split by further
bits, and rows below the final threshold are taken. No rows are sorted, only bucket sums, and
a third of all rows in one source is no more than its buckets. Hashes depend on the rows
alone, so a second run chooses the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketrecon.llm.words import documents, n_words, text_or_empty
from marketrecon.session import materialize

MAX_REPEATS = 3
#: Weights of the sources in code-point order (null last), over and over.
WEIGHTS = (1, 2, 3)
#: Hash bits that each pass adds to the threshold, and passes.
_STEP, _PASSES = 12, 4
_BITS = _STEP * _PASSES


def _source_key(source: str) -> Column:
    """A join key that is never null and keeps the null source apart from every name."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _row_hash(key: Column, text: Column) -> Column:
    """The leading bits of a hash of the row, as a non-negative number."""
    return F.shiftrightunsigned(F.xxhash64(key, text), 64 - _BITS)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Sources (``key``, ``source_size``) with their ``target`` words.

    With sources ordered by cap over weight, the level up to which all others fill is the
    largest quotient of what the capped ones leave and the weight that remains. The windows
    run over one row per source.
    """
    by_name = Window.orderBy(F.col("key") == "", "key")
    every = Window.partitionBy(F.lit(0))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = sizes.withColumn(
        "weight", F.element_at(weights, ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))
    ).withColumn("cap", F.col("source_size") * F.lit(float(MAX_REPEATS)))
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = ranked.withColumn(
        "level",
        (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    )
    filled = levels.withColumn("level", F.max("level").over(every))
    return filled.select(
        "key", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")
    )


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with whole ``repeats`` and the hash ``threshold`` below which rows count once more."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = targets.withColumn("repeats", F.floor(ratio)).select(
        "*",
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("bigint").alias("prefix"),
    )
    running = Window.partitionBy("key").orderBy("bucket")
    for step in range(1, _PASSES + 1):
        shift = _BITS - step * _STEP
        inside = rows.join(state.select("key", "prefix"), "key").where(
            F.shiftright("hash", shift + _STEP) == F.col("prefix")
        )
        sums = inside.groupBy("key", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        cut = (
            sums.withColumn("upto", F.sum("words").over(running))
            .join(state.select("key", "budget"), "key")
            .where(F.col("upto") > F.col("budget"))
            .groupBy("key")
            .agg(F.min_by(F.struct("bucket", "words", "upto"), "bucket").alias("cut"))
        )
        # A source without such a bucket has no words, or rounding left its budget at all of them.
        state = state.join(cut, "key", "left").select(
            "key",
            "source_size",
            "target",
            "repeats",
            (F.col("budget") - F.coalesce(F.col("cut.upto") - F.col("cut.words"), F.lit(0))).alias("budget"),
            F.coalesce("cut.bucket", F.shiftleft(F.col("prefix") + 1, _STEP) - 1).alias("prefix"),
            F.coalesce("cut.words", F.lit(0)).alias("last"),
        )
        state = materialize(state, "mix-thresholds")
    nearer = F.col("budget") * 2 >= F.col("last")
    return state.select(
        "key", "source_size", "target", "repeats", (F.col("prefix") + nearer.cast("bigint")).alias("threshold")
    )


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with ``size``, ``source_size``, ``target`` and ``repeats``.

    A null text has size 0, a null source is a source of its own, and equal rows are taken
    equally often. ``repeats`` is how often the mix takes the row, 0 to ``MAX_REPEATS``.
    """
    sized = docs.select(
        F.struct("*").alias("row"),
        _source_key(source).alias("key"),
        n_words(text).alias("size"),
        _row_hash(F.col(key), text_or_empty(text)).alias("hash"),
    )
    rows = materialize(sized.select("key", "size", "hash"), "mix-sizes")
    targets = source_targets(rows.groupBy("key").agg(F.sum("size").alias("source_size")))
    plan = _thresholds(rows, materialize(targets, "mix-targets"))
    return sized.join(plan, "key").select(
        "row",
        "size",
        "source_size",
        "target",
        (F.col("repeats") + (F.col("hash") < F.col("threshold")).cast("bigint")).alias("repeats"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged."""
    taken = mix(docs).where("repeats > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).select("row.*")


def mixture_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, its source's words and target, and the words the mix takes."""
    return mix(documents(spark, folder).select("doc_id", "text", "source")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )
