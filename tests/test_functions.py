"""Column functions: null tokens, Unicode trimming, money, integers and dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketrecon.functions import (
    NULL_TOKENS,
    UNICODE_WHITESPACE,
    integer_text,
    is_malformed_number,
    money_text,
    null_if_token,
    parse_timestamp,
    parse_timestamp_any,
    strip_unicode,
)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_whitespace_set_is_python_isspace():
    expected = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
    assert UNICODE_WHITESPACE == expected


def test_every_token_is_null_and_only_exact_matches(spark):
    values = list(NULL_TOKENS) + [" NA", "na ", "Null", "NONE", "x", None]
    out = _one(spark, values, null_if_token)
    assert out[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert out[len(NULL_TOKENS):] == [" NA", "na ", "Null", "NONE", "x", None]


def test_strip_removes_all_unicode_whitespace_but_keeps_inner(spark):
    pad = UNICODE_WHITESPACE
    out = _one(spark, [pad + "a b" + pad, " x\t", "   ", "", None], strip_unicode)
    assert out == ["a b", "x", "", "", None]


def test_strip_on_column_input(spark):
    df = spark.createDataFrame([("　a ",)], "v string")
    assert df.select(strip_unicode(F.col("v"))).first()[0] == "a"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12.5", Decimal("12.50")),
        ("12.345", Decimal("12.35")),
        ("-12.345", Decimal("-12.35")),
        ("0.005", Decimal("0.01")),
        (" 7\t", Decimal("7.00")),
        (" 45.00", Decimal("45.00")),
        ("-0", Decimal("0.00")),
        ("12,50", None),
        ("R$ 45.00", None),
        ("abc", None),
        ("1e5", None),
        ("+5", None),
        (".5", None),
        ("5.", None),
        ("1.2.3", None),
        ("--1", None),
        ("NaN", None),
        ("", None),
        ("99999999999999999999", None),
        (None, None),
    ],
)
def test_money_text(spark, text, expected):
    assert _one(spark, [text], money_text) == [expected]


def test_integer_text(spark):
    out = _one(spark, ["3", " -4 ", "0", "3.0", "x", "", None, "99999999999999999999"], integer_text)
    assert out == [3, -4, 0, None, None, None, None, None]


def test_malformed_excludes_null_tokens_and_money(spark):
    out = _one(spark, ["12,50", "#VALUE!", "NA", "", None, " 3.10 ", "N/A"], is_malformed_number)
    assert out == [True, True, False, False, False, False, False]


def test_timestamps_default_formats(spark):
    values = [
        "2022-01-02 03:04:05",
        "2022-01-02T03:04:05",
        " 2022-01-02\t",
        "2022-02-30 10:00:00",
        "2022-13-01",
        "0000-00-00 00:00:00",
        "2022-1-2",
        "2022-01-02 03:04",
        "2022-01-02 03:04:05.123",
        "2022-01-02 03:04:05+02:00",
        "02/01/2022 03:04",
        "not-a-date",
        None,
    ]
    out = _one(spark, values, parse_timestamp)
    assert out[:3] == [dt.datetime(2022, 1, 2, 3, 4, 5), dt.datetime(2022, 1, 2, 3, 4, 5), dt.datetime(2022, 1, 2)]
    assert out[3:] == [None] * (len(values) - 3)


def test_day_first_only_when_asked(spark):
    values = ["02/01/2022 03:04", "31/02/2022 10:00", "2022-01-02", "2/1/2022 03:04"]
    out = _one(spark, values, parse_timestamp_any)
    assert out == [dt.datetime(2022, 1, 2, 3, 4), None, dt.datetime(2022, 1, 2), None]
    assert _one(spark, values[:1], parse_timestamp) == [None]


def test_timestamps_keep_wall_clock_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert _one(spark, ["2022-03-01 00:30:00"], parse_timestamp) == [dt.datetime(2022, 3, 1, 0, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
