"""The paper trail of cleaning: what each changed value was, and what it became."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketrecon.operators.cleaning import string_columns
from marketrecon.operators.loaders import clean_values
from marketrecon.sources.exports import ExportSpec

_STORED = "__stored"
#: Length of ``yyyy-MM-dd HH:mm:ss``.
_TO_SECONDS = 19


def _as_text(name: str, data_type: T.DataType) -> Column:
    text = F.col(f"`{name}`").cast("string")
    return F.left(text, F.lit(_TO_SECONDS)) if isinstance(data_type, T.TimestampNTZType) else text


def correction_log(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """Each distinct value of a text column that cleaning changes, with its new value and its rows.

    Rows that the loader drops or collapses count too. Only changed values leave the scan, counted
    before they are shuffled.
    """
    columns = string_columns(raw)
    # A struct passes through cleaning as it is.
    rows = clean_values(raw.withColumn(_STORED, F.struct(*[F.col(f"`{c}`") for c in columns])), spec)
    values = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(_STORED)[c].alias("before"),
                _as_text(c, rows.schema[c].dataType).alias("after"),
            )
            for c in columns
        ]
    )
    changed = F.filter(values, lambda v: ~v["before"].eqNullSafe(v["after"]))
    return (
        rows.select(F.explode(changed).alias("v"))
        .groupBy("v.column_name", "v.before", "v.after")
        .agg(F.count("*").alias("n_rows"))
        .select(F.lit(spec.name).alias("source"), "column_name", "before", "after", "n_rows")
    )
