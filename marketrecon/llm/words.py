"""Words and hashes shared by the text operators.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. ``bytes.split`` splits on exactly these six, so the Python side
works on UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The same words for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Words in a shingle.
SHINGLE = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(column if isinstance(column, Column) else F.col(column), F.lit(""))


def text_key(column: str | Column) -> Column:
    """The MD5 digest of a text (null as empty), which stands for it in joins."""
    return F.unhex(F.md5(text_or_empty(column).cast("binary")))


def n_words(column: str | Column) -> Column:
    """Number of words of a text column; a null has none."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("bigint")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can choose a bucket."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _ODD
    return h ^ (h >> np.uint64(32))
