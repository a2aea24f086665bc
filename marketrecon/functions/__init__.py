"""Column-level building blocks shared by every loader and report."""

from marketrecon.functions.dates import parse_timestamp, parse_timestamp_any
from marketrecon.functions.numbers import integer_text, is_malformed_number, money_text
from marketrecon.functions.text import NULL_TOKENS, UNICODE_WHITESPACE, null_if_token, strip_unicode

__all__ = [
    "NULL_TOKENS",
    "UNICODE_WHITESPACE",
    "integer_text",
    "is_malformed_number",
    "money_text",
    "null_if_token",
    "parse_timestamp",
    "parse_timestamp_any",
    "strip_unicode",
]
