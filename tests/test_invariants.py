"""Laws that tie the jobs together, checked over the odd table copy."""

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import cleaning


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_reports_reconcile(spark, odd):
    [row] = jobs.revenue_reconciliation(spark, odd).collect()
    assert row.consistent is True
    assert abs(row.monthly_total + row.undated_revenue - row.completed_revenue) < 1e-6


def test_row_accounting_law(spark, odd):
    for r in jobs.row_accounting(spark, odd).collect():
        assert r.rows_before - r.rows_removed == r.rows_after
    rows = {r.table_name: r for r in jobs.row_accounting(spark, odd).collect()}
    assert rows["customers"].rows_after == jobs.clean_customers(spark, odd).count()
    assert rows["orders"].rows_after == jobs.clean_orders(spark, odd).count()


def test_counts_by_source_and_status_add_up(spark, odd):
    n = cleaning.clean_orders(spark.read.parquet(f"{odd}/order_extract.parquet")).count()
    assert jobs.imputation_audit(spark, odd).agg(F.sum("order_rows")).first()[0] == n
    status = jobs.status_distribution(spark, odd)
    assert status.agg(F.sum("order_rows")).first()[0] == n
    assert {r.status for r in status.collect()} <= {"completed", "pending", "cancelled", "refunded"}


def test_load_accounting_matches_quality_report(spark, odd):
    days = jobs.load_batch_accounting(spark, odd).agg(
        F.sum("rows_received"), F.sum("unrecoverable_rows"), F.sum("unparsed_dates")).first()
    report = {r.metric: r.value for r in jobs.order_quality_report(spark, odd).collect()
              if r.column_name is None}
    assert tuple(days) == (report["rows_before"], report["dropped_unrecoverable"],
                           report["unparsed_dates"])
    assert report["rows_before"] - report["dropped_unrecoverable"] == report["rows_after"]


def test_unparsed_counts_agree(spark, odd):
    counts = {r.table_name: r.unparsed_dates for r in jobs.unparsed_date_count(spark, odd).collect()}
    cust = {r.metric: r.value for r in jobs.customer_quality_report(spark, odd).collect()
            if r.column_name is None}
    assert counts["customers"] == cust["unparsed_dates"]
    assert cust["rows_before"] - cust["duplicates_removed"] == cust["rows_after"]


def test_null_profile_covers_both_sides(spark, odd):
    prof = {(r.table_name, r.column_name): r for r in jobs.null_profile(spark, odd).collect()}
    assert prof[("customers", "is_valid_email")].nulls_before is None
    assert prof[("customers", "is_valid_email")].nulls_after == 0
    assert prof[("orders", "order_year_month")].nulls_before is None
    assert prof[("customers", "region")].nulls_after == 0
    raw = spark.read.parquet(f"{odd}/customer_extract.parquet")
    assert prof[("customers", "line_no")].nulls_before == 0
    assert prof[("customers", "name")].nulls_before >= raw.where("name is null").count()


def test_churn_summary_and_version_history(spark, odd):
    counts = {r.region: r.number_of_customers for r in
              jobs.region_customer_count(spark, odd).collect()}
    for r in jobs.regional_churn_summary(spark, odd).collect():
        assert r.customers == counts[r.region]
        assert 0 <= r.churned_customers <= r.customers
    hist = jobs.customer_version_history(spark, odd)
    raw_lines = spark.read.parquet(f"{odd}/customer_extract.parquet").select("line_no")
    assert hist.join(raw_lines, hist.kept_line_no == raw_lines.line_no, "left_anti").count() == 0
    assert hist.where("versions < 2").count() == 0


def test_churned_customers_are_the_churned_flags(spark, odd):
    flags = jobs.churn_flags(spark, odd).where("churned")
    listed = jobs.churned_customers(spark, odd)
    assert listed.count() == flags.count()
    assert listed.select("customer_id").distinct().count() == listed.count()


def test_monthly_breakdowns_sum_to_monthly_revenue(spark, odd):
    monthly = {r.order_year_month: r.total_revenue for r in jobs.monthly_revenue(spark, odd).collect()}
    for job in (jobs.monthly_revenue_by_category, jobs.monthly_revenue_by_region):
        sums = {}
        for r in job(spark, odd).collect():
            sums[r.order_year_month] = sums.get(r.order_year_month, 0.0) + r.total_revenue
        assert sums.keys() == monthly.keys()
        assert all(abs(sums[m] - monthly[m]) < 1e-6 for m in monthly)


def test_approximate_jobs_within_their_bounds(spark, odd):
    exact = {r.region: r.number_of_customers for r in jobs.region_customer_count(spark, odd).collect()}
    approx = {r.region: r.number_of_customers for r in
              jobs.approx_region_customer_count(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact_m = {r.product for r in jobs.product_median_amounts(spark, odd).collect()}
    approx_m = {r.product for r in jobs.approx_product_median_amounts(spark, odd).collect()}
    assert approx_m == exact_m


def test_orphans_and_unmatched_products(spark, odd):
    audit = jobs.unmatched_audit(spark, odd).first()
    enriched = jobs.enrich_orders(spark, odd)
    assert audit.unmatched_product_rows == enriched.where("product_id is null").count()
    names = jobs.unmatched_product_names(spark, odd)
    assert names.agg(F.sum("order_rows")).first()[0] == audit.unmatched_product_rows
    orphans = jobs.orphan_order_lines(spark, odd).count()
    joined = jobs.join_customers(spark, odd)
    assert orphans <= joined.where("name is null").count() == audit.unmatched_customer_rows
    dups = jobs.duplicate_product_names(spark, odd).collect()
    assert all(r.listings == len(r.product_ids) > 1 for r in dups)
    assert all(r.product_ids == sorted(r.product_ids) for r in dups)
