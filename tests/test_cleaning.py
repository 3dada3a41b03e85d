"""Customer and order cleaning on small hand-built extracts, odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.plans import cleaning, quality

CUSTOMER_DDL = ("customer_id string, name string, email string, region string, "
                "signup_date string, line_no bigint")
ORDER_DDL = ("order_id string, customer_id string, product string, amount string, "
             "order_date string, status string, line_no bigint")


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_DDL)


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_DDL)


def by(rows, key):
    return {getattr(r, key): r for r in rows}


def test_newest_signup_is_kept_whole_with_clean_fields(spark):
    raw = customers(spark, [
        ("K7", "Ines Duarte", "INES@POST.TEST", "East", "5/9/2021", 1),
        ("K7", "\u00a0Ines D. ", "Ines@post.test ", "   ", "2022-2-14", 2),
        ("K8", "null", "no-at-sign.test", "South West", "31/31/2020", 3),
        ("K9", "Oleg", None, "nan", "1-2-2020", 4),
    ])
    clean = cleaning.clean_customers(raw)
    got = {r.customer_id: (r.name, r.email, r.region, r.signup_date, r.is_valid_email) for r in clean.collect()}
    assert got == {
        "K7": ("Ines D.", "ines@post.test", "Unknown", dt.date(2022, 2, 14), True),
        "K8": (None, "no-at-sign.test", "South West", None, False),
        "K9": ("Oleg", None, "Unknown", dt.date(2020, 1, 2), False)}
    report = {(r.metric, r.column_name): r.value for r in quality.customer_quality_report(raw, clean).collect()}
    assert [report[m, None] for m in ("rows_before", "rows_after", "duplicates_removed", "unparsed_dates")] \
        == [4, 3, 1, 1]
    assert report["nulls_after", "region"] == 0 and report["nulls_after", "name"] == 1


def test_dedup_ties_undated_and_null_ids(spark):
    raw = customers(spark, [
        ("A", "first", None, None, "2020-01-01", 1),
        ("A", "second", None, None, "2020-01-01", 2),   # same date: later line wins
        ("B", "dated", None, None, "2020-01-01", 3),
        ("B", "undated", None, None, "junk", 4),        # an unreadable date loses
        (None, "n1", None, None, "2020-01-01", 5),
        ("NA", "n2", None, None, "2019-01-01", 6),      # the token NA is a missing id
        (" A", "spaced", None, None, "2020-01-01", 7),  # a leading space is another key
    ])
    kept = by(cleaning.clean_customers(raw).collect(), "name")
    assert set(kept) == {"second", "dated", "n1", "spaced"}
    raw_kept = {r.line_no for r in cleaning.dedup_latest_customers(raw).collect()}
    assert raw_kept == {2, 3, 5, 7}


def test_missing_required_column_fails_clearly(spark):
    df = spark.createDataFrame([("C1", "x")], "customer_id string, name string")
    with pytest.raises(ValueError, match="email"):
        cleaning.clean_customers(df)


def test_lines_without_any_id_go_and_missing_amounts_are_filled(spark):
    raw = orders(spark, [
        ("T1", None, "Lamp", "8", "2023-11-5", "Refunded", 1),
        (None, "K7", "Lamp", "10", "5/11/2023", "DONE", 2),
        ("T3", "K7", " Lamp", "n/a", "11-5-2023", "on hold", 3),
        ("N/A", "NULL", "Lamp", "900", "2023-11-05", "done", 4),
    ])
    clean = cleaning.clean_orders(raw)
    assert {r.line_no: (r.amount, r.status, r.order_year_month) for r in clean.collect()} == {
        1: (8, "refunded", "2023-11"), 2: (10, "completed", "2023-11"), 3: (9, "pending", "2023-11")}
    report = {(r.metric, r.column_name): r.value for r in quality.order_quality_report(raw, clean).collect()}
    assert report["dropped_unrecoverable", None] == 1 and report["rows_after", None] == 3


def test_global_median_is_taken_after_product_fill(spark):
    # a: 10, 20, null, null -> 15 fills both; b: 100; c: null -> global median of
    # [10, 20, 15, 15, 100] = 15, not the median of the raw amounts (20).
    raw = orders(spark, [
        ("1", "c", "a", "10", None, None, 1), ("2", "c", "a", "20", None, None, 2),
        ("3", "c", "a", None, None, None, 3), ("4", "c", "a", None, None, None, 4),
        ("5", "c", "b", "100", None, None, 5), ("6", "c", "c", None, None, None, 6),
    ])
    amounts = {r.line_no: r.amount for r in cleaning.clean_orders(raw).collect()}
    assert amounts == {1: 10, 2: 20, 3: 15, 4: 15, 5: 100, 6: 15}
    sources = {r.line_no: r.amount_source for r in
               cleaning.impute_amounts(cleaning.order_fields(raw)).collect()}
    assert sources == {1: "given", 2: "given", 3: "product_median", 4: "product_median",
                       5: "given", 6: "global_median"}


def test_null_product_forms_no_group(spark):
    raw = orders(spark, [
        ("1", "c", None, "1000", None, None, 1), ("2", "c", None, None, None, None, 2),
        ("3", "c", "a", "10", None, None, 3), ("4", "c", "a", "20", None, None, 4),
    ])
    amounts = {r.line_no: r.amount for r in cleaning.clean_orders(raw).collect()}
    assert amounts[2] == Decimal("20")


def test_no_amount_anywhere_stays_null(spark):
    raw = orders(spark, [("1", "c", "a", None, None, None, 1), ("2", "c", None, "x", None, None, 2)])
    rows = cleaning.impute_amounts(cleaning.order_fields(raw)).collect()
    assert {r.amount for r in rows} == {None}
    assert {r.amount_source for r in rows} == {"none"}


def test_amounts_may_arrive_as_numbers(spark):
    raw = spark.createDataFrame(
        [("line-a", "buyer 9", "oak shelf", 36.25, "2023-7-14", "on hold", 1),
         ("line-b", "buyer 4", "oak shelf", None, None, None, 2)],
        "order_id string, customer_id string, product string, amount double, "
        "order_date string, status string, line_no bigint")
    assert {r.amount for r in cleaning.clean_orders(raw).collect()} == {Decimal("36.25")}


def test_repeated_lines_stay_and_ids_are_not_trimmed(spark):
    raw = orders(spark, [
        ("O1", "C1 ", "W", "5", "2025-01-01", "done", 1),
        ("O1", "C1 ", "W", "5", "2025-01-01", "done", 2),
        (" ", None, "W", "5", "2025-01-01", "done", 3),   # a blank id is not missing
        ("NULL", None, "W", "5", "2025-01-01", "done", 4),
    ])
    rows = cleaning.clean_orders(raw).collect()
    assert sorted(r.line_no for r in rows) == [1, 2, 3]
    assert {r.customer_id for r in rows} == {"C1 ", None}
