"""Loaders: read-side cleaning recipes, one per export.

Each loader runs the shared steps in a fixed order, which changes results if altered:

1. null tokens become null and number columns are typed (``ingest``);
2. exact repeated rows collapse (``dedup_exact``), *before* trimming, so rows that differ
   only in padding both survive, while ``12.5`` and ``12.50`` are already equal;
3. date columns are parsed (orders only);
4. every text column, keys included, loses surrounding Unicode white space;
5. the export's own rules (status filter, zero fills, label fills, case folding).

Physically a loader is one projection, one aggregation on all columns (the dedup, with
map-side partial aggregation) and one projection; steps 3-5 share that last projection.
Columns the description does not know pass through: text is null-token mapped and
trimmed, other types are kept.

Every loader can count the copies that step 2 removes, in a column named by ``copies``. Loading
and all figures about repeated rows then share that one aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketrecon.functions.dates import timestamp_sql
from marketrecon.functions.numbers import integer_sql, money_sql
from marketrecon.functions.text import null_if_token_sql, sql_ident, sql_string, strip_unicode_sql
from marketrecon.operators.cleaning import dedup_exact, row_multiplicity
from marketrecon.sources.exports import (
    CUSTOMER_EXPORT,
    ITEM_EXPORT,
    ORDER_EXPORT,
    PAYMENT_EXPORT,
    PRODUCT_EXPORT,
    ExportSpec,
)

# Order statuses that count as real orders (case-sensitive, after trimming).
ALLOWED_STATUSES: tuple[str, ...] = ("delivered", "shipped", "invoiced", "processing", "canceled")

# Labels for missing values, filled after trimming.
UNKNOWN_LABEL = "unknown"
UNCATEGORIZED_LABEL = "uncategorized"

_ZERO = "CAST(0 AS decimal(18,2))"
_STATUS_LIST = ", ".join(sql_string(s) for s in ALLOWED_STATUSES)

# A rule rewrites one column's SQL, given the SQL of its trimmed (or typed) value.
Rule = Callable[[str], str]


def _kinds(raw: DataFrame, spec: ExportSpec) -> list[tuple[str, str]]:
    """(column, kind) in table order; kind is text, money, integer, date or other."""
    out = []
    for f in raw.schema.fields:
        if f.name in spec.money:
            out.append((f.name, "money"))
        elif f.name in spec.integers:
            out.append((f.name, "integer"))
        elif isinstance(f.dataType, T.StringType):
            out.append((f.name, "date" if f.name in spec.dates else "text"))
        else:
            out.append((f.name, "other"))
    return out


def _trimmed_name(name: str) -> str:
    return f"__trimmed_{name}"


def _pre_trim(df: DataFrame, names: list[str]) -> DataFrame:
    """Add the trimmed text of ``names`` as hidden columns, so a parse that both tests and
    casts the trimmed value trims it once (Catalyst keeps the two projections apart
    rather than repeat the trim)."""
    if not names:
        return df
    return df.selectExpr("*", *[f"{strip_unicode_sql(sql_ident(n))} AS {sql_ident(_trimmed_name(n))}" for n in names])


def _ingest_exprs(kinds: list[tuple[str, str]]) -> list[str]:
    exprs = []
    for name, kind in kinds:
        x = sql_ident(name)
        if kind == "money":
            exprs.append(f"{money_sql(sql_ident(_trimmed_name(name)), trimmed=True)} AS {x}")
        elif kind == "integer":
            exprs.append(f"{integer_sql(sql_ident(_trimmed_name(name)), trimmed=True)} AS {x}")
        elif kind in ("text", "date"):
            exprs.append(f"{null_if_token_sql(x)} AS {x}")
        else:
            exprs.append(x)
    return exprs


def _typed(raw: DataFrame, kinds: list[tuple[str, str]]) -> DataFrame:
    numeric = [n for n, k in kinds if k in ("money", "integer")]
    return _pre_trim(raw, numeric).selectExpr(*_ingest_exprs(kinds))


def _zero_if_null_or_negative(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} < 0 THEN {_ZERO} ELSE {x} END"


#: Each export's own rules, by column.
_RULES: dict[str, dict[str, Rule]] = {
    ORDER_EXPORT.name: {},
    ITEM_EXPORT.name: {
        "price": _zero_if_null_or_negative,
        "freight_value": lambda x: f"coalesce({x}, {_ZERO})",
    },
    PAYMENT_EXPORT.name: {"payment_value": _zero_if_null_or_negative},
    CUSTOMER_EXPORT.name: {
        "customer_city": lambda x: f"lower(coalesce({x}, {sql_string(UNKNOWN_LABEL)}))",
        "customer_state": lambda x: f"upper(coalesce({x}, {sql_string(UNKNOWN_LABEL)}))",
    },
    PRODUCT_EXPORT.name: {"product_category_name": lambda x: f"coalesce({x}, {sql_string(UNCATEGORIZED_LABEL)})"},
}


def _finish_exprs(kinds: list[tuple[str, str]], rules: dict[str, Rule]) -> list[str]:
    exprs = []
    for name, kind in kinds:
        x = sql_ident(name)
        if kind == "date":
            sql = timestamp_sql(sql_ident(_trimmed_name(name)), trimmed=True)
        elif kind == "text":
            sql = strip_unicode_sql(x)
        else:
            sql = x
        if name in rules:
            sql = rules[name](sql)
        exprs.append(f"{sql} AS {x}" if sql != x else x)
    return exprs


def ingest(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """Null tokens to null in text columns, then money and integer text to numbers."""
    return _typed(raw, _kinds(raw, spec))


def _finished(typed: DataFrame, kinds: list[tuple[str, str]], spec: ExportSpec) -> DataFrame:
    dates = [n for n, k in kinds if k == "date"]
    return _pre_trim(typed, dates).selectExpr(*_finish_exprs(kinds, _RULES[spec.name]))


def clean_values(raw: DataFrame, spec: ExportSpec) -> DataFrame:
    """Every row with its values as the export's loader makes them; no row is dropped."""
    kinds = _kinds(raw, spec)
    return _finished(_typed(raw, kinds), kinds, spec)


def _load(raw: DataFrame, spec: ExportSpec, copies: str | None) -> DataFrame:
    kinds = _kinds(raw, spec)
    typed = _typed(raw, kinds)
    if copies:
        return _finished(row_multiplicity(typed, copies), [*kinds, (copies, "other")], spec)
    return _finished(dedup_exact(typed), kinds, spec)


def typed_items(raw: DataFrame) -> DataFrame:
    """The item export typed: tokens to null, price and freight to money, line number to bigint."""
    return ingest(raw, ITEM_EXPORT)


def clean_orders(raw: DataFrame, copies: str | None = None) -> DataFrame:
    """Orders after tokens, dedup, date parsing and trimming, every status still present."""
    return _load(raw, ORDER_EXPORT, copies)


def with_allowed_status(orders: DataFrame) -> DataFrame:
    return orders.where(F.expr(f"order_status IN ({_STATUS_LIST})"))


def load_orders(raw: DataFrame, copies: str | None = None) -> DataFrame:
    """Cleaned orders with an allowed status; an order_id may repeat across snapshots."""
    return with_allowed_status(clean_orders(raw, copies))


def load_order_items(raw: DataFrame, copies: str | None = None) -> DataFrame:
    """Cleaned order lines: negative or missing price is 0.00, missing freight is 0.00.

    Negative freight is kept as exported.
    """
    return _load(raw, ITEM_EXPORT, copies)


def load_payments(raw: DataFrame, copies: str | None = None) -> DataFrame:
    """Cleaned payments: negative or missing value is 0.00; payment_type is only trimmed."""
    return _load(raw, PAYMENT_EXPORT, copies)


def load_customers(raw: DataFrame, copies: str | None = None) -> DataFrame:
    """Cleaned customer versions: missing city/state become unknown, then case is folded.

    The fill comes first, so a missing state reads ``UNKNOWN`` and a missing city
    ``unknown``. A value of only white space trims to the empty string and is not filled.
    """
    return _load(raw, CUSTOMER_EXPORT, copies)


def load_products(raw: DataFrame, copies: str | None = None) -> DataFrame:
    """Cleaned product versions: a missing category is labelled uncategorized, case kept."""
    return _load(raw, PRODUCT_EXPORT, copies)


#: As ``LOADERS``, but with orders of every status.
CLEANERS = {
    ORDER_EXPORT.name: clean_orders,
    ITEM_EXPORT.name: load_order_items,
    PAYMENT_EXPORT.name: load_payments,
    CUSTOMER_EXPORT.name: load_customers,
    PRODUCT_EXPORT.name: load_products,
}

LOADERS = {
    ORDER_EXPORT.name: load_orders,
    ITEM_EXPORT.name: load_order_items,
    PAYMENT_EXPORT.name: load_payments,
    CUSTOMER_EXPORT.name: load_customers,
    PRODUCT_EXPORT.name: load_products,
}
