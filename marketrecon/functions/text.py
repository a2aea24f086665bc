"""Null tokens and Unicode-aware trimming as JVM-side column expressions.

Each function takes a column name (or a Column) and returns a Column. For names, the
expression is built as one Spark SQL fragment, so building a wide projection costs one
call into the JVM per column rather than one per literal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that exporters write instead of a missing value. A cell equal to one of these,
# exactly and before any trimming, is read as null (the CSV reader defaults of pandas).
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character Python's str.isspace() accepts: the set str.strip() removes.
# Spark's trim() removes only U+0020, so trimming passes this set to btrim().
UNICODE_WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def sql_ident(name: str) -> str:
    """A column name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A Spark SQL string literal; non-printable and non-ASCII characters as \\u escapes."""
    out = []
    for ch in value:
        if ch in ("'", "\\"):
            out.append("\\" + ch)
        elif " " <= ch <= "~":
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


TOKENS_SQL = ", ".join(sql_string(t) for t in NULL_TOKENS)
WHITESPACE_SQL = sql_string(UNICODE_WHITESPACE)


def null_if_token_sql(x: str) -> str:
    return f"CASE WHEN {x} IN ({TOKENS_SQL}) THEN NULL ELSE {x} END"


def strip_unicode_sql(x: str) -> str:
    return f"btrim({x}, {WHITESPACE_SQL})"


def null_if_token(c: Column | str) -> Column:
    """Null when the value is a null token, else the value unchanged (no trimming)."""
    if isinstance(c, str):
        return F.expr(null_if_token_sql(sql_ident(c)))
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip_unicode(c: Column | str) -> Column:
    """Remove surrounding Unicode white space, like Python's str.strip()."""
    if isinstance(c, str):
        return F.expr(strip_unicode_sql(sql_ident(c)))
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))
