"""Generic cleaning steps. Each takes and returns a DataFrame and keeps column order.

They are lazy projections and filters except ``dedup_exact``, which is one
aggregation on all columns (partial aggregation runs before its shuffle, so repeated
rows collapse map-side and a heavily repeated row never lands whole on one reducer).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketrecon.functions.dates import ISO_FORMATS, likeliest_format, parse_formats, parse_timestamp_any
from marketrecon.functions.numbers import integer_text, money_text
from marketrecon.functions.text import null_if_token, strip_unicode


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string-typed columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def map_null_tokens(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn null tokens into nulls in the given (default: all string) columns."""
    cols = string_columns(df) if columns is None else list(columns)
    return df.withColumns({c: null_if_token(c) for c in cols}) if cols else df


def type_numbers(
    df: DataFrame, money: Iterable[str] = (), integers: Iterable[str] = ()
) -> DataFrame:
    """Money text to decimal(18,2), integer text to bigint; malformed values become null."""
    exprs: dict[str, Column] = {c: money_text(c) for c in money if c in df.columns}
    exprs.update({c: integer_text(c) for c in integers if c in df.columns})
    return df.withColumns(exprs) if exprs else df


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column, keeping one."""
    return df.dropDuplicates()


def row_multiplicity(df: DataFrame, name: str = "_n") -> DataFrame:
    """Each distinct full row with the number of times it occurs, in column ``name``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def trim_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Remove surrounding Unicode white space from every (or the given) text column."""
    cols = string_columns(df) if columns is None else list(columns)
    return df.withColumns({c: strip_unicode(c) for c in cols}) if cols else df


def clip_lower(c: Column | str, lower: Column | float | int = 0) -> Column:
    """Values below ``lower`` become ``lower``; null stays null (unlike greatest())."""
    c = F.col(c) if isinstance(c, str) else c
    lo = lower if isinstance(lower, Column) else F.lit(lower)
    return F.when(c < lo, lo).otherwise(c)


def fill_zero(c: Column | str, data_type: str = "decimal(18,2)") -> Column:
    """Null becomes zero of the given type."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0).cast(data_type)).cast(data_type)


def fill_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Null text becomes the given label, per column; empty strings are left alone."""
    return df.fillna(dict(labels))


def filter_allowed(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Keep rows whose value is exactly one of ``allowed``; null is dropped."""
    return df.where(F.col(column).isin(*allowed))


def conform_source(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    date_columns: Iterable[str] = (),
    day_first: bool = True,
    formats: Sequence[str] | None = None,
    ambiguous: Sequence[str] = (),
) -> DataFrame:
    """Bring an export with its own column names and date formats to the standard shape.

    ``renames`` maps the export's names to the standard ones; each of ``date_columns``
    (standard names) is parsed with every accepted format in order, day-first dates
    included when ``day_first`` is set, into ``timestamp_ntz``. ``formats`` replaces the accepted
    formats. Of ``ambiguous`` formats, such as day-first and month-first dates, each column is read
    in the one that suits most of its values, after all other formats.
    """
    out = df.withColumnsRenamed(dict(renames)) if renames else df
    cols = [c for c in date_columns if c in out.columns]
    if formats is None and not ambiguous:
        return out.withColumns({c: parse_timestamp_any(c, day_first) for c in cols}) if cols else out
    known = list(ISO_FORMATS if formats is None else formats)
    settled = {c: known + ([likeliest_format(out, c, ambiguous)] if ambiguous else []) for c in cols}
    return out.withColumns({c: parse_formats(c, f) for c, f in settled.items()}) if cols else out
