"""Column functions: null tokens, strip, phone, number, date and flag parsing."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar.functions import (
    apply_null_tokens,
    normalize_email,
    normalize_phone,
    parse_bool_locale,
    parse_bool_truthy,
    parse_decimal,
    parse_integer,
    parse_timestamp,
    parse_timestamp_mixed,
    strip_text,
)
from retailstar.functions.parse import format_regex


def values(spark, expr, inputs):
    df = spark.createDataFrame([(v,) for v in inputs], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_null_tokens_are_exact(spark):
    got = values(spark, apply_null_tokens, ["N/A", "n/a ", "nan", "NaN", "", " ", "x", None, "null", "Null"])
    assert got == [None, "n/a ", None, None, None, " ", "x", None, None, "Null"]


def test_strip_removes_unicode_space_and_separators(spark):
    got = values(spark, strip_text, ["  a b　", "\t\u001fc ", "​d", None])
    assert got == ["a b", "c", "​d", None]


def test_email(spark):
    assert values(spark, normalize_email, ["  A@Example.COM ", " ", None]) == ["a@example.com", "", None]


def test_phone_steps(spark):
    got = values(spark, normalize_phone,
                 ["+7 900 111 22 33", "UNKNOWN", " UNKNOWN ", "+7", "nan", "<NA>", "8 (900) 222-33-44", "+79001112233", None])
    assert got == ["9001112233", None, "UNKNOWN", None, None, None, "8(900)222-33-44", "9001112233", None]


def test_integer(spark):
    got = values(spark, parse_integer, ["12", "12.0", "12.5", "abc", " 7 ", "-3", "1e3", None, "99999999999999999999"])
    assert got == [12, 12, None, None, 7, -3, 1000, None, None]


def test_decimal(spark):
    got = values(spark, parse_decimal, ["1e3", "2.5E2", "12,50", "#ERR", "-5", "0", "inf", None])
    assert got == [Decimal("1000.0000"), Decimal("250.0000"), None, None, Decimal("-5.0000"),
                   Decimal("0.0000"), None, None]


def test_exact_timestamp(spark):
    fmt = "yyyy-MM-dd HH:mm:ss"
    got = values(spark, lambda c: parse_timestamp(c, fmt),
                 ["2024-01-05 10:11:12", "2024-1-5 10:11:12", " 2024-01-05 10:11:12", "2024-02-30 10:00:00",
                  "2024-01-05", "0000-00-00 00:00:00", None])
    assert got == [dt.datetime(2024, 1, 5, 10, 11, 12), None, None, None, None, None, None]


def test_mixed_timestamp_prefers_month_first(spark):
    got = values(spark, parse_timestamp_mixed,
                 ["02/03/2025", "13/02/2025", "2025-01-31T23:59:59", "31.01.2025", "01.02.2025", "2025/03/04",
                  "13/13/2024", "not a date", "2024-02-30 10:00:00"])
    assert got == [dt.datetime(2025, 2, 3), dt.datetime(2025, 2, 13), dt.datetime(2025, 1, 31, 23, 59, 59),
                   dt.datetime(2025, 1, 31), dt.datetime(2025, 1, 2), dt.datetime(2025, 3, 4), None, None, None]


def test_format_regex_rejects_bad_pattern():
    with pytest.raises(ValueError):
        format_regex("HH:mm")


def test_truthy_and_locale_flags(spark):
    inputs = ["TRUE", "FALSE", "true", "false", "1", "0", "0.0", "ИСТИНА", "ЛОЖЬ", None, "x"]
    assert values(spark, parse_bool_truthy, inputs) == [True, False, True, False, True, False, False, True, True, True, True]
    assert values(spark, parse_bool_locale, inputs) == [True, False, True, False, True, False, False, True, False, None, None]
