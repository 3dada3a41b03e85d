"""Column rules, checked on small hand-written values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import (ORDER_DATE_FORMATS, SIGNUP_DATE_FORMATS, clean_text,
                                  is_valid_email, missing_to_null,
                                  normalize_email, normalize_status, parse_amount,
                                  parse_mixed_date, strip_unicode)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens_are_exact(spark):
    got = one_col(spark, ["NA", "null", " ", " NA", "na", "", None, "x"], missing_to_null)
    assert got == [None, None, " ", " NA", "na", None, None, "x"]


def test_trim_removes_unicode_whitespace(spark):
    got = one_col(spark, ["\tAda ", "　Bo\n", "  ", "a b", None, " x "],
                  clean_text)
    assert got == ["Ada", "Bo", None, "a b", None, "x"]


def test_trim_equals_python_strip(spark):
    ends = ["", " ", "\t", "\x1f", "\x7f", "\x85", "\u00a0", "\u00e9", "\u3000", "\u200b", "!", "~"]
    values = [a + "b c" + z for a in ends for z in ends] + ends
    assert one_col(spark, values, strip_unicode) == [v.strip() for v in values]


def test_email_normalized_and_flagged(spark):
    values = [" A@B.C ", "a@@b.c", "@.", "a.b@c", "a@b.c@d", None, "", "nodomain"]
    emails = one_col(spark, values, normalize_email)
    assert emails == ["a@b.c", "a@@b.c", "@.", "a.b@c", "a@b.c@d", None, None, "nodomain"]
    flags = one_col(spark, values, lambda c: is_valid_email(normalize_email(c)))
    assert flags == [True, True, True, False, False, False, False, False]


def test_order_dates_slash_is_day_first_dash_is_month_first(spark):
    got = one_col(spark, ["4/7/2021", "7-4-2021", "2021-7-4", " 2021-07-04\t"],
                  lambda c: parse_mixed_date(c, ORDER_DATE_FORMATS))
    assert got == [dt.date(2021, 7, 4)] * 4


def test_year_first_slash_is_signup_only(spark):
    assert one_col(spark, ["2021/07/04"], lambda c: parse_mixed_date(c, SIGNUP_DATE_FORMATS)) \
        == [dt.date(2021, 7, 4)]
    assert one_col(spark, ["2021/07/04"], lambda c: parse_mixed_date(c, ORDER_DATE_FORMATS)) \
        == [None]


def test_bad_dates_are_null(spark):
    bad = ["31/02/2021", "13-01-2021", "4/7/21", "9999-12-31", "0001-01-01",
           "2021-07-04 10:00:00", "2021-007-04", "+12021-1-1", "soon", None, ""]
    assert one_col(spark, bad, lambda c: parse_mixed_date(c, SIGNUP_DATE_FORMATS)) \
        == [None] * len(bad)


def test_order_dates_in_each_field_order(spark):
    got = one_col(spark, ["2022-9-23", "23/9/2022", "9-23-2022", "09-23-2022"],
                  lambda c: parse_mixed_date(c, ORDER_DATE_FORMATS))
    assert got == [dt.date(2022, 9, 23)] * 4


def test_status_words_by_meaning(spark):
    spellings = {"completed": ["COMPLETED", "\tcomplete"], "cancelled": ["Cancelled "],
                 "refunded": ["refund", "Refunded"], "pending": ["PROCESSING", "returned", "?", "", None]}
    for meaning, words in spellings.items():
        assert one_col(spark, words, normalize_status) == [meaning] * len(words)


def test_amounts_strict(spark):
    got = one_col(spark, ["1e3", "-4", "1,200", "12d", "NaN", "inf", "0x1p3", "$5", " 7.5 ",
                          ".5", "5.", "1e309", "0", "12.34565"], parse_amount)
    assert got == [Decimal("1000"), Decimal("-4"), None, None, None, None, None, None,
                   Decimal("7.5"), Decimal("0.5"), Decimal("5"), None, Decimal("0"),
                   Decimal("12.3457")]
