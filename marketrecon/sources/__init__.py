"""Export descriptions, readers, the schema check and table sinks."""

from marketrecon.sources.exports import (
    CATEGORY_TRANSLATION,
    CUSTOMER_EXPORT,
    EXPORTS,
    ITEM_EXPORT,
    ORDER_EXPORT,
    PAYMENT_EXPORT,
    PRODUCT_EXPORT,
    ExportSpec,
    read_export,
    read_table,
)
from marketrecon.sources.schema import check_required_columns, validate_sources

__all__ = [
    "CATEGORY_TRANSLATION",
    "CUSTOMER_EXPORT",
    "EXPORTS",
    "ITEM_EXPORT",
    "ORDER_EXPORT",
    "PAYMENT_EXPORT",
    "PRODUCT_EXPORT",
    "ExportSpec",
    "check_required_columns",
    "read_export",
    "read_table",
    "validate_sources",
]
