"""Profiles of text values: their formats, and the spellings of one city."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketrecon.functions.text import UNICODE_WHITESPACE

# A longest run of letters and digits with a letter in it, and one of digits alone.
_WORD_RUN = r"(?<![\p{L}\p{Nd}])\p{Nd}*+\p{L}[\p{L}\p{Nd}]*+"
_DIGIT_RUN = r"\p{Nd}+"


def value_shapes(raw: DataFrame, source: str) -> DataFrame:
    """Formats of each text column of an export as stored: 9 for digits, a for other words.

    Equal values are counted before their shape is taken, so frequent values cost one row.
    """
    columns = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    values = raw.select(*columns).unpivot([], columns, "column_name", "value")
    counted = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    shape = F.regexp_replace(F.regexp_replace("value", _WORD_RUN, "a"), _DIGIT_RUN, "9")
    return (
        counted.groupBy("column_name", shape.alias("shape"))
        .agg(F.sum("n").alias("n_rows"), F.count("value").alias("n_values"), F.min("value").alias("example"))
        .select(F.lit(source).alias("source"), "column_name", "shape", "n_rows", "n_values", "example")
    )


@F.pandas_udf(T.StringType())
def _without_accents(names: pd.Series) -> pd.Series:
    def plain(name):
        return name and "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")

    return names.map(plain)


def city_spellings(customers: DataFrame) -> DataFrame:
    """Each spelling of a city in its state with the most frequent spelling of the same city.

    Spellings are the same city if they differ only in accents and white space. Spark has no
    canonical decomposition, so accents go in Python, once for each distinct spelling.
    """
    spellings = customers.groupBy("customer_state", "customer_city").agg(F.count("*").alias("n_rows"))
    same = F.regexp_replace(_without_accents("customer_city"), f"[{UNICODE_WHITESPACE}]+", " ")
    best_first = Window.partitionBy("customer_state", "same").orderBy(F.desc("n_rows"), "customer_city")
    return spellings.withColumn("same", same).select(
        "customer_state", "customer_city", F.first("customer_city").over(best_first).alias("canonical_city"), "n_rows"
    )
