"""Timestamp parsing without guessing and without time-zone shifts.

A value is parsed only when, after surrounding white space is removed, it has exactly
one of the accepted shapes and names a real calendar instant (``2022-02-30`` is null).
The result is ``timestamp_ntz``: wall-clock time as written, never shifted by a zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketrecon.functions.text import sql_ident, sql_string, strip_unicode_sql

# The formats accepted by default, in order of preference.
ISO_FORMATS: tuple[str, ...] = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-ddTHH:mm:ss", "yyyy-MM-dd")
# The day-first format some exporters write; accepted only on request.
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"
# Its month-first twin; which of the two a source uses shows only over many values.
MONTH_FIRST_FORMAT = "MM/dd/yyyy HH:mm"

# Fields of a format, with what stands for a missing one.
_FIELDS = {"yyyy": "0000", "MM": "01", "dd": "01", "HH": "00", "mm": "00", "ss": "00"}

_ISO_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_DAY_FIRST_SHAPE = "^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"


def timestamp_sql(x: str, trimmed: bool = False) -> str:
    """SQL parsing the accepted shapes; ``trimmed`` says ``x`` is already stripped."""
    t = x if trimmed else strip_unicode_sql(x)
    # The shape test rules out the cast's lenient forms (one-digit fields, zones, fractions);
    # the cast then rejects impossible calendar values such as month 13 or February 30.
    return f"CAST(CASE WHEN {t} RLIKE '{_ISO_SHAPE}' THEN try_cast({t} AS timestamp_ntz) END AS timestamp_ntz)"


def day_first_sql(x: str) -> str:
    t = strip_unicode_sql(x)
    iso = f"regexp_replace({t}, '{_DAY_FIRST_SHAPE}', '$3-$2-$1 $4:$5:00')"
    return (
        f"CAST(CASE WHEN {t} RLIKE '{_DAY_FIRST_SHAPE}' THEN try_cast({iso} AS timestamp_ntz) END "
        "AS timestamp_ntz)"
    )


def format_sql(x: str, fmt: str) -> str:
    """SQL parsing text of exactly the shape ``fmt``, made of yyyy, MM, dd, HH, mm, ss and other characters.

    Parts that the format lacks are zero, month and day one.
    """
    parts = re.findall(r"yyyy|MM|dd|HH|mm|ss|.", fmt)
    fields = [p for p in parts if p in _FIELDS]
    shape = "".join(f"([0-9]{{{len(p)}}})" if p in _FIELDS else re.escape(p) for p in parts)
    year, month, day, hour, minute, second = (
        f"${fields.index(f) + 1}" if f in fields else default for f, default in _FIELDS.items()
    )
    shape = sql_string(f"^{shape}$")
    t = strip_unicode_sql(x)
    iso = f"regexp_replace({t}, {shape}, '{year}-{month}-{day} {hour}:{minute}:{second}')"
    return f"CAST(CASE WHEN {t} RLIKE {shape} THEN try_cast({iso} AS timestamp_ntz) END AS timestamp_ntz)"


def parse_formats(c: str, formats: Sequence[str]) -> Column:
    """The first of ``formats`` that names a real instant."""
    return F.expr(f"coalesce({', '.join(format_sql(_sql_of(c), f) for f in formats)}, NULL)")


def likeliest_format(df: DataFrame, column: str, formats: Sequence[str]) -> str:
    """The format that reads most values of a column, the first of several.

    For texts such as 03/04/2022, which alone don't tell days from months.
    """
    read = df.agg(*[F.count(parse_formats(column, [f])) for f in formats]).first()
    return formats[max(range(len(formats)), key=lambda i: (read[i], -i))]


def _sql_of(c: Column | str) -> str:
    if isinstance(c, str):
        return sql_ident(c)
    raise TypeError("date parsing takes a column name")


def parse_timestamp(c: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd`` (midnight)."""
    return F.expr(timestamp_sql(_sql_of(c)))


def parse_day_first(c: str) -> Column:
    """Parse ``dd/MM/yyyy HH:mm`` with zero seconds."""
    return F.expr(day_first_sql(_sql_of(c)))


def parse_timestamp_any(c: str, day_first: bool = True) -> Column:
    """The first accepted format that matches; optionally also day-first dates."""
    x = _sql_of(c)
    if not day_first:
        return F.expr(timestamp_sql(x))
    return F.expr(f"coalesce({timestamp_sql(x)}, {day_first_sql(x)})")
