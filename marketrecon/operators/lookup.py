"""Category translation through a lookup table.

The lookup is joined without a broadcast hint: Spark broadcasts it when its measured
size is below the broadcast threshold, which a fixed-size label table always is, and
falls back to a shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How many characters a misspelled name may be away from the one it means.
MAX_EDITS = 2


def translate_categories(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each product row with its English category, or the name itself when not covered."""
    labels = lookup.select("product_category_name", "product_category_name_english")
    joined = products.select("product_id", "exported_at", "product_category_name").join(
        labels, "product_category_name", "left"
    )
    return joined.select(
        "product_id",
        "exported_at",
        "product_category_name",
        F.coalesce("product_category_name_english", "product_category_name").alias(
            "product_category_english"
        ),
    )


def untranslated_categories(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Category names the lookup does not cover, with rows and distinct products."""
    names = lookup.select("product_category_name")
    missing = products.join(names, "product_category_name", "left_anti")
    return missing.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("product_id").alias("n_products"),
    )


def translate_labels(
    df: DataFrame, column: str, lookup: DataFrame, key: str, label: str, out: str | None = None
) -> DataFrame:
    """Map ``column`` through ``lookup`` (``key`` to ``label``), keeping unmapped values.

    The lookup must hold each key once, so no row multiplies; it is joined without a hint
    and broadcast by Spark when its measured size allows.
    """
    pairs = lookup.select(F.col(key).alias("_k"), F.col(label).alias("_label"))
    joined = df.join(pairs, df[column] == pairs["_k"], "left")
    return joined.withColumn(out or column, F.coalesce("_label", column)).drop("_k", "_label")


def _shortened(text: Column) -> Column:
    """A text and every text that it gives by losing up to ``MAX_EDITS`` characters."""

    def without_one(t: Column) -> Column:
        places = F.sequence(F.lit(1), F.length(t))
        return F.when(t == "", F.array(t)).otherwise(
            F.transform(places, lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
        )

    every = last = F.array(text)
    for _ in range(MAX_EDITS):
        last = F.array_distinct(F.flatten(F.transform(last, without_one)))
        every = F.concat(every, last)
    return F.array_distinct(every)


def nearest_names(names: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Names of ``lookup`` that are nearest to those in ``names``: ``column``, ``matched_name``, ``edits``.

    An equal name matches. Else the nearest one does, letter case aside, if it is at most
    ``MAX_EDITS`` insertions, deletions or replacements away and no other is as near.

    Two texts that near become equal when each loses up to that many characters, so both sides are
    joined on their shortened forms and only the pairs found are compared.
    """
    known = lookup.select(F.col(column).alias("matched_name")).distinct()
    longest = known.agg(F.max(F.length("matched_name"))).first()[0] or 0
    asked = names.select(column).where(F.col(column).isNotNull()).distinct()
    equal = asked.join(known, F.col(column) == F.col("matched_name")).withColumn("edits", F.lit(0))
    near = asked.join(known, F.col(column) == F.col("matched_name"), "left_anti").where(
        F.length(column) <= longest + MAX_EDITS
    )
    pairs = (
        near.select(column, F.explode(_shortened(F.lower(column))).alias("_form"))
        .join(known.select("matched_name", F.explode(_shortened(F.lower("matched_name"))).alias("_form")), "_form")
        .select(column, "matched_name")
        .distinct()
        .withColumn("edits", F.levenshtein(F.lower(column), F.lower("matched_name")))
        .where(F.col("edits") <= MAX_EDITS)
    )
    by_edits = pairs.groupBy(column, "edits").agg(F.min("matched_name").alias("matched_name"), F.count("*").alias("_n"))
    nearest = by_edits.groupBy(column).agg(F.min_by(F.struct("matched_name", "edits", "_n"), "edits").alias("_best"))
    return equal.unionByName(
        nearest.where("_best._n = 1").select(column, "_best.matched_name", "_best.edits")
    )


def translate_near_categories(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """:func:`translate_categories` that also knows misspelled names, with the name and edits it found."""
    name = "product_category_name"
    labels = lookup.select(F.col(name).alias("matched_name"), "product_category_name_english")
    matches = nearest_names(products, lookup, name).join(labels, "matched_name")
    return products.select("product_id", "exported_at", name).join(matches, name, "left").select(
        "product_id",
        "exported_at",
        name,
        "matched_name",
        "edits",
        F.coalesce("product_category_name_english", name).alias("product_category_english"),
    )
