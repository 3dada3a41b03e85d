"""The staged run: clean tables are stored first, and a rerun restarts from them."""

import datetime as dt
import glob
import os

import pytest

from ledgerline.plans import batch
from ledgerline.sources import stored
from ledgerline.sources.csv import CUSTOMER_EXTRACT_SCHEMA, ORDER_EXTRACT_SCHEMA

T = dt.datetime(2024, 1, 1)
CATALOG = "product_id string, product_name string, category string, unit_price string"


def inputs(spark):
    customers = spark.createDataFrame(
        [("C1", "Ann", "a@x.io", "North", "2023-1-1", 1, T),
         ("C2", "Bo", "bo", None, "1/2/2023", 2, T),
         ("C1", "Ann B", "a@x.io", "South", "2023-2-1", 3, T)], CUSTOMER_EXTRACT_SCHEMA)
    orders = spark.createDataFrame(
        [("O1", "C1", "w", "10", "2024-1-5", "done", 1, T),
         ("O2", "C2", "w", None, "2024-2-5", "Complete", 2, T),
         ("O3", None, "v", "7", "5/3/2024", "refund", 3, T),
         (None, None, "w", "1", "2024-1-5", "done", 4, T)], ORDER_EXTRACT_SCHEMA)
    catalog = spark.createDataFrame([("P1", "w", "Tools", "1"), ("P2", "v", None, "2")], CATALOG)
    return customers, orders, catalog


def test_reports_from_stored_clean_tables_and_restart(spark, scratch):
    customers, orders, catalog = inputs(spark)
    layout = batch.Layout(scratch)
    first = batch.raw_to_reports(spark, customers, orders, catalog, layout).collect()
    for name in ("customers_clean", "orders_clean", "customer_quality_report",
                 "order_quality_report", "unmatched_audit", "reports/monthly_revenue",
                 "reports/top_customers", "reports/category_performance",
                 "reports/regional_analysis"):
        assert stored.is_complete(spark, f"{scratch}/{name}"), name
    version = stored.current_version(spark, f"{scratch}/orders_clean")
    # a rerun (as after a stop in the report stage) reuses the stored clean tables
    again = batch.raw_to_reports(spark, customers, orders, catalog, layout).collect()
    assert stored.current_version(spark, f"{scratch}/orders_clean") == version
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
    monthly = [(r.row_key, r.value) for r in first if r.report == "monthly_revenue"]
    assert sorted(monthly) == [("2024-01", 10.0), ("2024-02", 10.0)]
    values = {}
    for r in first:
        values.setdefault(r.report, 0.0)
        values[r.report] += r.value
    assert values["category_performance"] == values["regional_analysis"] == 20.0


def test_new_input_replaces_the_tables_of_an_earlier_run(spark, scratch):
    customers, orders, catalog = inputs(spark)
    layout = batch.Layout(scratch)
    revenue = lambda rows: sorted((r.row_key, r.value) for r in rows if r.report == "monthly_revenue")
    one = batch.raw_to_reports(spark, customers, orders.where("line_no = 1"), catalog, layout).collect()
    assert revenue(one) == [("2024-01", 10.0)]
    both = batch.raw_to_reports(spark, customers, orders, catalog, layout).collect()
    assert revenue(both) == [("2024-01", 10.0), ("2024-02", 10.0)]


def test_inputs_are_checked_and_named(spark, scratch):
    customers, orders, catalog = inputs(spark)
    with pytest.raises(ValueError, match="order extract"):
        batch.raw_to_reports(spark, customers, orders.limit(0), catalog, batch.Layout(scratch))
    with pytest.raises(ValueError, match="customer extract lacks required column"):
        batch.raw_to_reports(spark, customers.drop("email"), orders, catalog,
                             batch.Layout(scratch))


def test_a_value_in_another_column_is_another_input(spark):
    schema = "order_id string, customer_id string"
    rows = [[("5", None)], [(None, "5")], [("5", None), ("5", None)], [("5", "")]]
    digests = [batch.input_digest(spark.createDataFrame(r, schema)) for r in rows]
    assert len(set(digests)) == 4
    mixed = [("1", "a"), ("2", None), (None, "3")]
    assert batch.input_digest(spark.createDataFrame(mixed, schema)) == batch.input_digest(
        spark.createDataFrame(mixed[::-1], schema).repartition(3))


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def deliver(folder):
    """Made-up deliveries: two customer files, and extra columns that both tables share."""
    people = "customer_id,name,email,region,signup_date,note\n"
    write(f"{folder}/customers/1.csv", people + 'C1,Ann,a@x.io,North,2023-1-1,first\nC2," NA ",,South,,\n')
    write(f"{folder}/customers/2.csv", people + "C1,Ann,a@x.io,East,1/1/2023,last\n")
    write(f"{folder}/orders.csv", "order_id,customer_id,product,amount,order_date,status,note,region\n"
          "O1,C1,w,10,2024-1-5,done,gift,web\nO2,C2,w,,2024-2-5,Complete\nO3,\n,\n")
    write(f"{folder}/catalog.csv", 'product_id,product_name,category,unit_price\nP1,w,"Tools, small",1\nP2,w,Tools\n')
    return [f"{folder}/{n}" for n in ("customers", "orders.csv", "catalog.csv")]


def test_csv_deliveries_are_cleaned_stored_and_reported_as_csv(spark, scratch):
    found = {}
    for r in batch.csv_files_to_reports(spark, *deliver(f"{scratch}/in"), f"{scratch}/out").collect():
        found.setdefault(r.report, {})[r.row_key] = r.value
    assert found["monthly_revenue"] == {"2024-01": 20.0, "2024-02": 20.0}  # the name is listed twice
    assert found["regional_analysis"] == {"East": 20.0, "South": 20.0, "Unknown": 0.0}  # the later file won
    assert found["category_performance"] == {"Tools, small": 20.0, "Tools": 20.0}
    enriched = stored.read_table(spark, f"{scratch}/out/enriched").where("order_id = 'O1'").first()
    assert (enriched.note_order, enriched.note_customer) == ("gift", "last")
    assert (enriched.region_order, enriched.region_customer) == ("web", "East")
    for name in ("customers_clean", "orders_clean", "reports/top_customers"):
        [file] = glob.glob(f"{stored.current_version(spark, f'{scratch}/out/{name}')}/*.csv".removeprefix("file:"))[:1]
        with open(file, encoding="utf-8") as fh:
            assert "customer_id" in fh.readline()
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{scratch}/out/orders_clean/*/*.csv".removeprefix("file:")))
    assert "2024-01-05" in text
    # A second run takes the place of the first.
    write(f"{scratch}/in/orders.csv", "order_id,customer_id,product,amount,order_date,status\nO9,C2,v,3,2024-5-5,done\n")
    again = batch.csv_files_to_reports(spark, *[f"{scratch}/in/{n}" for n in ("customers", "orders.csv", "catalog.csv")],
                                       f"{scratch}/out").where("report = 'monthly_revenue'").collect()
    assert [(r.row_key, r.value) for r in again] == [("2024-05", 3.0)]
    assert stored.read_report(spark, f"{scratch}/out/reports", "monthly_revenue", csv=True).count() == 1


def test_changes_between_two_deliveries(spark, scratch):
    customers, orders, catalog = inputs(spark)
    layout = batch.Layout(scratch)
    first = batch.report_changes(spark, customers, orders.where("line_no != 2"), catalog, layout).collect()
    assert first and all(r.previous_value is None for r in first)  # nothing had been reported before
    changes = {(r.report, r.row_key): (r.previous_value, r.current_value)
               for r in batch.report_changes(spark, customers, orders, catalog, layout).collect()}
    assert changes == {
        ("monthly_revenue", "2024-02"): (None, 10.0), ("top_customers", "C2"): (None, 10.0),
        ("category_performance", "Tools"): (10.0, 20.0), ("regional_analysis", "Unknown"): (0.0, 10.0)}
    assert batch.report_changes(spark, customers, orders, catalog, layout).collect() == []
