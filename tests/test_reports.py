"""Joins, churn and the four reports on small enriched tables, odd rows included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import enrich, reports

ORDERS = ("order_id string, customer_id string, product string, amount decimal(18,4), "
          "order_date date, status string, order_year_month string, line_no bigint")
CUSTOMERS = ("customer_id string, name string, email string, region string, signup_date date, "
             "is_valid_email boolean, line_no bigint")
CATALOG = "product_id string, product_name string, category string, unit_price string"
D = dt.date


def o(oid, cid, product, amount, date, status, line):
    return (oid, cid, product, None if amount is None else Decimal(str(amount)), date, status,
            None if date is None else date.strftime("%Y-%m"), line)


def c(cid, name, region, line):
    return (cid, name, None, region, None, False, line)


def tables(spark, orders, customers, catalog):
    return (spark.createDataFrame(orders, ORDERS), spark.createDataFrame(customers, CUSTOMERS),
            spark.createDataFrame(catalog, CATALOG))


def test_null_ids_join_and_duplicate_names_multiply(spark):
    orders, customers, catalog = tables(spark, [
        o("1", None, "w", 10, D(2024, 1, 1), "completed", 1),
        o("2", "C1", "dup", 5, D(2024, 1, 2), "completed", 2),
        o("3", "C9", "none", 7, D(2024, 1, 3), "completed", 3),
    ], [c(None, "nobody", "North", 1), c("C1", "Ann", "South", 2)],
       [("P1", "w", "Tools", "1"), ("P2", "dup", "A", "1"), ("P3", "dup", "B", "1")])
    enriched = enrich.enrich_orders(orders, customers, catalog)
    rows = enriched.collect()
    assert len(rows) == 4
    assert {r.name for r in rows if r.line_no == 1} == {"nobody"}
    assert sorted(r.product_id for r in rows if r.line_no == 2) == ["P2", "P3"]
    assert [r.product_id for r in rows if r.line_no == 3] == [None]
    cats = {r.category: r for r in reports.category_performance(enriched).collect()}
    assert cats["A"].total_revenue == 5.0 and cats["B"].total_revenue == 5.0
    assert cats["Unknown"].total_revenue == 7.0


def test_churn_boundaries(spark):
    ref = D(2024, 6, 30)
    orders, customers, catalog = tables(spark, [
        o("r", "REF", "w", 1, ref, "pending", 1),
        o("a", "A", "w", 1, ref - dt.timedelta(days=90), "completed", 2),
        o("b", "B", "w", 1, ref - dt.timedelta(days=91), "completed", 3),
        o("d", "D", "w", 1, None, "completed", 4),
        o("e", "E", "w", 1, ref, "refunded", 5),
    ], [c(x, x, "North", i) for i, x in enumerate(["A", "B", "C", "D", "E"])],
       [("P1", "w", "Tools", "1")])
    enriched = enrich.enrich_orders(orders, customers, catalog)
    flags = {r.customer_id: r.churned for r in reports.churn_flags(customers, enriched).collect()}
    assert flags == {"A": False, "B": True, "C": True, "D": True, "E": True}


def test_top_spender_without_customer_row_is_churned(spark):
    orders, customers, catalog = tables(spark, [
        o("1", "GHOST", "w", 1000, D(2024, 6, 1), "completed", 1),
        o("2", "A", "w", 10, D(2024, 6, 1), "completed", 2),
    ], [c("A", "Ann", None, 1)], [("P1", "w", "Tools", "1")])
    enriched = enrich.enrich_orders(orders, customers, catalog)
    top = reports.top_customers(enriched).collect()
    assert [r.customer_id for r in top] == ["GHOST", "A"]
    assert top[0].name is None and top[0].region == "Unknown" and top[0].churned is True
    assert top[1].churned is False


def test_ties_at_the_cut_keep_the_lower_id(spark):
    rows = [o(str(i), f"C{i:02d}", "w", 100 - i, D(2024, 1, 1), "completed", i) for i in range(9)]
    rows += [o("x", "C11", "w", 50, D(2024, 1, 1), "completed", 20),
             o("y", "C10", "w", 50, D(2024, 1, 1), "completed", 21)]
    orders, customers, catalog = tables(spark, rows, [], [("P1", "w", "Tools", "1")])
    top = reports.top_customers(enrich.enrich_orders(orders, customers, catalog))
    ids = [r.customer_id for r in top.collect()]
    assert len(ids) == 10 and ids[-1] == "C10"


def test_populations_differ_by_report(spark):
    orders, customers, catalog = tables(spark, [
        o(None, "A", "w", 10, D(2024, 1, 1), "completed", 1),     # in sums, not in counts
        o("2", "A", "w", 20, None, "completed", 2),               # undated: not monthly
        o("3", "ORPHAN", "w", 30, D(2024, 1, 2), "pending", 3),   # counted as an order only
        o("4", "ORPHAN", "w", 40, D(2024, 1, 2), "completed", 4),
    ], [c("A", "Ann", "North", 1), c("Z", "Zed", "East", 2)], [("P1", "w", "Tools", "1")])
    enriched = enrich.enrich_orders(orders, customers, catalog)
    monthly = {r.order_year_month: r.total_revenue for r in reports.monthly_revenue(enriched).collect()}
    assert monthly == {"2024-01": 50.0}
    [cat] = reports.category_performance(enriched).collect()
    assert (cat.total_revenue, cat.number_of_orders) == (70.0, 2)
    assert cat.average_order_value == 70.0 / 3
    regions = {r.region: r for r in reports.regional_analysis(enriched, customers).collect()}
    assert regions["North"].total_revenue == 30.0 and regions["North"].number_of_orders == 1
    assert regions["East"].number_of_orders == 0 and regions["East"].total_revenue == 0.0
    assert regions["Unknown"].number_of_customers == 0
    assert regions["Unknown"].average_revenue_per_customer == 0.0
    assert regions["Unknown"].number_of_orders == 2 and regions["Unknown"].total_revenue == 40.0
    assert [r.region for r in reports.regional_analysis(enriched, customers).collect()] \
        == sorted(regions)


def test_revenue_is_exact_and_partition_independent(spark):
    rows = [o(str(i), f"C{i % 7}", "w", Decimal("0.1") * (i % 13) + Decimal("0.01"),
              D(2024, 1 + i % 3, 1), "completed", i) for i in range(400)]
    orders, customers, catalog = tables(spark, rows, [], [("P1", "w", "Tools", "1")])
    a = reports.monthly_revenue(enrich.enrich_orders(orders, customers, catalog)).collect()
    b = reports.monthly_revenue(enrich.enrich_orders(orders.repartition(13), customers,
                                                     catalog)).collect()
    assert a == b
    total = sum((r[3] for r in rows), Decimal(0))
    assert Decimal(str(sum(r.total_revenue for r in a))).quantize(Decimal("0.01")) \
        == total.quantize(Decimal("0.01"))


def test_top_per_region(spark):
    rows = [o(str(i), f"C{i}", "w", i, D(2024, 1, 1), "completed", i) for i in range(30)]
    customers = [c(f"C{i}", f"n{i}", "North" if i % 2 else "South", i) for i in range(30)]
    orders, customers, catalog = tables(spark, rows, customers, [("P1", "w", "Tools", "1")])
    top = reports.top_customers_by_region(enrich.enrich_orders(orders, customers, catalog))
    got = top.where(F.col("region") == "North").orderBy("rank").collect()
    assert [r.customer_id for r in got] == [f"C{i}" for i in range(29, 9, -2)]
    assert [r.rank for r in got] == list(range(1, 11))


def test_monthly_spend_and_cohorts(spark):
    ref = D(2024, 6, 30)
    orders, customers, catalog = tables(spark, [
        o("1", "A", "w", 10, D(2024, 6, 1), "completed", 1),
        o("2", "A", "w", 5, D(2024, 6, 9), "completed", 2),
        o("3", "A", "w", 7, D(2024, 5, 9), "completed", 3),
        o("4", None, "w", 1, D(2024, 5, 9), "completed", 4),
        o("5", "B", "w", 3, ref, "pending", 5),
    ], [("A", "a", None, "North", D(2023, 1, 5), False, 1),
        ("B", "b", None, "North", D(2023, 1, 20), False, 2),
        ("C", "c", None, "South", None, False, 3)], [("P1", "w", "Tools", "1")])
    enriched = enrich.enrich_orders(orders, customers, catalog)
    spend = {(r.customer_id, r.order_year_month): (r.total_spend, r.order_rows)
             for r in reports.customer_monthly_spend(enriched).collect()}
    assert spend == {("A", "2024-06"): (15.0, 2), ("A", "2024-05"): (7.0, 1),
                     (None, "2024-05"): (1.0, 1)}
    cohorts = {r.signup_month: (r.customers, r.churned_customers, r.churn_rate)
               for r in reports.churn_by_signup_cohort(customers, enriched).collect()}
    assert cohorts == {"2023-01": (2, 1, 0.5), None: (1, 1, 1.0)}


def test_price_drift(spark):
    medians = spark.createDataFrame([("w", Decimal("12.5")), ("v", Decimal("3"))],
                                    "product string, median_amount decimal(18,4)")
    catalog = spark.createDataFrame(
        [("P1", "w", "Tools", "10"), ("P2", "v", "Bath", "call"), ("P3", "u", None, "4"),
         ("P4", "w", "Tools", "0")], CATALOG)
    got = {r.product_id: (r.median_amount, r.price_ratio)
           for r in enrich.product_price_drift(medians, catalog).collect()}
    assert got == {"P1": (Decimal("12.5"), 1.25), "P2": (Decimal("3"), None),
                   "P3": (None, None), "P4": (Decimal("12.5"), None)}


def test_order_columns_named_like_customer_ones_are_set_apart(spark):
    orders, customers, catalog = tables(
        spark, [o("1", "C1", "w", 10, D(2024, 1, 1), "completed", 1)], [c("C1", "Ann", "South", 1)],
        [("P1", "w", "Tools", "1")])
    orders = orders.withColumns({"region": F.lit("dock 4"), "category": F.lit("bulk")})
    enriched = enrich.enrich_orders(orders, customers, catalog)
    row = enriched.first()
    assert (row.region_customer, row.region_order) == ("South", "dock 4")
    assert enrich.report_columns(enriched).first().region == "South"
    assert (row.category, row.category_order) == ("Tools", "bulk")


def test_region_revenue_lists_only_regions_with_completed_orders(spark):
    orders, customers, catalog = tables(spark, [
        o("1", "A", "w", None, D(2024, 1, 1), "completed", 1), o("2", "B", "w", 20, D(2024, 1, 1), "refunded", 2),
        o("3", "GHOST", "w", 30, None, "completed", 3),
    ], [c("A", "Ann", "North", 1), c("B", "Bo", "East", 2), c("Z", "Zed", "West", 3)], [("P1", "w", "Tools", "1")])
    enriched = enrich.enrich_orders(orders, customers, catalog)
    assert {r.region: r.total_revenue for r in reports.region_revenue(enriched).collect()} == {"North": 0.0, "Unknown": 30.0}
    assert {r.region: r.number_of_orders for r in reports.region_order_count(enriched).collect()} == {
        "North": 1, "East": 1, "Unknown": 1}


def test_a_fault_in_one_report_shows_in_the_reconciliation(spark, monkeypatch):
    orders, customers, catalog = tables(spark, [o("1", "A", "w", 5, D(2024, 1, 1), "completed", 1)],
                                        [c("A", "Ann", "North", 1)], [("P1", "w", "Tools", "1")])
    enriched = enrich.enrich_orders(orders, customers, catalog)
    assert reports.revenue_reconciliation(enriched).first().consistent
    whole = reports._categories
    monkeypatch.setattr(reports, "_categories", lambda e: whole(e).where("category != 'Tools'"))
    assert not reports.revenue_reconciliation(enriched).first().consistent
