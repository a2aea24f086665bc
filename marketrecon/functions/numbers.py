"""Money and integer text parsing.

Money text is, after surrounding white space: an optional minus sign, digits, and
optionally a point followed by digits. It is rounded half up to cents. Integer text is
the same without a point. Anything else (``12,50``, ``R$ 45.00``, ``abc``) is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketrecon.functions.text import null_if_token, sql_ident, strip_unicode, strip_unicode_sql

MONEY_PATTERN = "^-?[0-9]+([.][0-9]+)?$"
INTEGER_PATTERN = "^-?[0-9]+$"
MONEY_TYPE = "decimal(18,2)"


def _parse_sql(x: str, pattern: str, data_type: str, trimmed: bool) -> str:
    t = x if trimmed else strip_unicode_sql(x)
    # The string-to-decimal cast rounds half up; try_cast turns overflow into null.
    return f"CAST(CASE WHEN {t} RLIKE '{pattern}' THEN try_cast({t} AS {data_type}) END AS {data_type})"


def money_sql(x: str, trimmed: bool = False) -> str:
    """SQL for money text; ``trimmed`` says ``x`` is already stripped of white space."""
    return _parse_sql(x, MONEY_PATTERN, MONEY_TYPE, trimmed)


def integer_sql(x: str, trimmed: bool = False) -> str:
    return _parse_sql(x, INTEGER_PATTERN, "bigint", trimmed)


def money_text(c: Column | str) -> Column:
    """decimal(18,2) from money text; null for null, tokens, malformed or overflowing text."""
    if isinstance(c, str):
        return F.expr(money_sql(sql_ident(c)))
    t = strip_unicode(c)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast(MONEY_TYPE)).cast(MONEY_TYPE)


def integer_text(c: Column | str) -> Column:
    """bigint from integer text; null for anything else."""
    if isinstance(c, str):
        return F.expr(integer_sql(sql_ident(c)))
    t = strip_unicode(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint")).cast("bigint")


def is_malformed_number(c: Column | str, pattern: str = MONEY_PATTERN) -> Column:
    """True when the stored text is neither null, a null token, nor a number of the pattern."""
    v = null_if_token(c)
    return v.isNotNull() & ~strip_unicode(v).rlike(pattern)
