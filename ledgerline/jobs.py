"""One function per job, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` holds ``customer_extract.parquet``, ``order_extract.parquet`` and
``product_catalog.parquet``. Jobs that store tables write below a fresh folder
under ``spark.checkpoint.dir`` (see :func:`ledgerline.session.new_run_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import null_safe_left_join
from ledgerline.plans import (batch, cleaning, enrich, forecast, history, matching, quality, reports, retention,
                              views)
from ledgerline.session import new_run_dir
from ledgerline.sources import extracts, stored


def _customers_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.customer_extract(spark, data_dir)


def _orders_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.order_extract(spark, data_dir)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracts.product_catalog(spark, data_dir)


def _clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(_customers_raw(spark, data_dir))


def _order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed recoverable order lines, missing amounts not filled, for jobs that report no amount."""
    return cleaning.order_fields(_orders_raw(spark, data_dir))


def _stored_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed order lines stored once in a fresh run folder, for jobs that read them several times."""
    layout = batch.Layout(new_run_dir(spark, "order_lines"))
    return batch.order_lines_stage(spark, _orders_raw(spark, data_dir), layout)


def _imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with final amounts and their source; lines and medians stored first."""
    layout = batch.Layout(new_run_dir(spark, "orders"))
    return batch.imputed_lines(spark, _orders_raw(spark, data_dir), layout)


def _clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    imputed = _imputed(spark, data_dir)
    return imputed.select(*[c for c in cleaning.CLEAN_ORDER_COLUMNS if c in imputed.columns])


def _with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders with their catalog rows, for reports that use no customer column."""
    return enrich.join_products(_clean_orders(spark, data_dir), _catalog(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    customers = _clean_customers(spark, data_dir)
    orders = _clean_orders(spark, data_dir)
    return enrich.enrich_orders(orders, customers, _catalog(spark, data_dir)), customers


# ----------------------------------------------------------------------------- cleaning

def dedup_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_latest_customers(_customers_raw(spark, data_dir))


def customer_field_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.customer_field_normalization(_customers_raw(spark, data_dir))


def order_field_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.order_field_normalization(_orders_raw(spark, data_dir))


def drop_unrecoverable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_unrecoverable_orders(_orders_raw(spark, data_dir))


def product_median_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.product_median_amounts(_stored_order_fields(spark, data_dir))


def global_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = batch.Layout(new_run_dir(spark, "orders"))
    lines = batch.order_lines_stage(spark, _orders_raw(spark, data_dir), layout)
    return batch.median_stage(spark, lines, layout)[1]


def approx_product_median_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.approx_product_median_amounts(_order_fields(spark, data_dir))


def approx_global_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.approx_global_median_amount(_stored_order_fields(spark, data_dir))


def impute_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _imputed(spark, data_dir).select("line_no", "amount", "amount_source")


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.imputation_audit(_order_fields(spark, data_dir))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customers, stored (with the cleaning report) and read back."""
    layout = batch.Layout(new_run_dir(spark, "clean_customers"))
    return batch.clean_customers_stage(spark, _customers_raw(spark, data_dir), layout)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders, stored (with the cleaning report) and read back."""
    layout = batch.Layout(new_run_dir(spark, "clean_orders"))
    return batch.clean_orders_stage(spark, _orders_raw(spark, data_dir), layout)


# ----------------------------------------------------------------------------- quality

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    craw, oraw = _customers_raw(spark, data_dir), _orders_raw(spark, data_dir)
    return (quality.null_profile("customers", craw, cleaning.clean_customers(craw))
            .unionByName(quality.null_profile("orders", oraw, cleaning.with_any_amount(_order_fields(spark, data_dir)))))


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    craw, oraw = _customers_raw(spark, data_dir), _orders_raw(spark, data_dir)
    return quality.row_accounting(craw, cleaning.clean_customers(craw),
                                  oraw, cleaning.drop_unrecoverable_orders(oraw))


def unparsed_date_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparsed_date_count(
        cleaning.customer_fields(_customers_raw(spark, data_dir)),
        _order_fields(spark, data_dir))


def customer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _customers_raw(spark, data_dir)
    return quality.customer_quality_report(raw, cleaning.clean_customers(raw))


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.order_quality_report(_orders_raw(spark, data_dir),
                                        cleaning.with_any_amount(_order_fields(spark, data_dir)))


def load_batch_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.load_batch_accounting(_orders_raw(spark, data_dir))


def late_line_share(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    return quality.late_line_share(_order_fields(spark, data_dir), days)


def unread_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unread_values(_customers_raw(spark, data_dir), _orders_raw(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.status_distribution(_order_fields(spark, data_dir))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_order_summary(_clean_orders(spark, data_dir))


def customer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _customers_raw(spark, data_dir)
    return quality.customer_version_history(cleaning.customer_fields(raw),
                                            cleaning.dedup_latest_customers(raw))


def unmatched_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _order_fields(spark, data_dir)
    return quality.unmatched_audit(enrich.join_customers(orders, _clean_customers(spark, data_dir)),
                                   enrich.join_products(orders, _catalog(spark, data_dir)))


# ----------------------------------------------------------------------------- joins

def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.join_customers(_clean_orders(spark, data_dir), _clean_customers(spark, data_dir))


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.join_products(_clean_orders(spark, data_dir), _catalog(spark, data_dir))


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)[0]


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.orphan_order_lines(_clean_orders(spark, data_dir),
                                     _clean_customers(spark, data_dir))


def unmatched_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.unmatched_product_names(_order_fields(spark, data_dir),
                                          _catalog(spark, data_dir))


def product_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog list prices against the exact median order amount of each product."""
    layout = batch.Layout(new_run_dir(spark, "orders"))
    lines = batch.order_lines_stage(spark, _orders_raw(spark, data_dir), layout)
    medians = batch.median_stage(spark, lines, layout)[0]
    return enrich.product_price_drift(medians, _catalog(spark, data_dir))


def duplicate_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.duplicate_product_names(_catalog(spark, data_dir))


# ----------------------------------------------------------------------------- reports

def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(_with_products(spark, data_dir))


def monthly_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue_by(_with_products(spark, data_dir), "category")


def monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue_by(_enriched(spark, data_dir)[0], "region")


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    spend = reports.customer_spend(_enriched(spark, data_dir)[0])
    return spend.select("customer_id", "name", "region",
                        F.col("_spend").cast("double").alias("total_spend"))


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reference_date(_order_fields(spark, data_dir))


def last_completed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.last_completed_order(_order_fields(spark, data_dir))


def churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = reports.churn_flags(_clean_customers(spark, data_dir), _order_fields(spark, data_dir))
    return flags.select("customer_id", "churned")


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churned known customers with name, region and last completed order date."""
    customers = _clean_customers(spark, data_dir)
    flags = reports.churn_flags(customers, _order_fields(spark, data_dir)).where(F.col("churned"))
    people = customers.select("customer_id", "name", "region")
    out = null_safe_left_join(flags, people, "customer_id", "customer_id", ["name", "region"])
    return out.select("customer_id", "name", "region", "last_completed_date")


def regional_churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known customers and churned customers per clean region."""
    customers = _clean_customers(spark, data_dir)
    flags = reports.churn_flags(customers, _order_fields(spark, data_dir)).where(F.col("customer_id").isNotNull())
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id", "region")
    # clean customers hold one row per id, so plain counts are distinct counts
    # (and avoid the row expansion two distinct aggregates would need)
    joined = known.join(flags.select("customer_id", "churned"), "customer_id")
    return (joined.groupBy("region")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("churned")).alias("churned_customers"))
            .withColumn("churn_rate", F.col("churned_customers") / F.col("customers")))


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_monthly_spend(_with_products(spark, data_dir))


def churn_by_signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_by_signup_cohort(_clean_customers(spark, data_dir), _order_fields(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_retention(_clean_orders(spark, data_dir))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.repeat_purchase_rate(_clean_customers(spark, data_dir), _order_fields(spark, data_dir))


def _stored(spark: SparkSession, label: str, df: DataFrame) -> DataFrame:
    """``df`` computed once into a fresh run folder, for jobs that read it several times."""
    path = f"{new_run_dir(spark, label)}/{label}"
    stored.write_table(df, path)
    return stored.read_table(spark, path)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every buying customer."""
    buyers = retention.buying_customers(_clean_customers(spark, data_dir), _clean_orders(spark, data_dir))
    return retention.customer_value_scores(_stored(spark, "buyers", buyers))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk that each buyer stops buying, with a backtest on the last 90 days."""
    orders = _order_fields(spark, data_dir)
    history = _stored(spark, "purchase_history", retention.purchase_history(orders))
    flags = reports.churn_flags(_clean_customers(spark, data_dir), orders)
    return retention.churn_risk(flags, history)


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who appear under several ids, linked by trimmed ids and shared email addresses."""
    records = cleaning.customer_fields(_customers_raw(spark, data_dir))
    orders = cleaning.drop_unrecoverable_orders(_orders_raw(spark, data_dir))
    return matching.customer_identities(records, orders, lambda df: _stored(spark, "links", df))


def order_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.order_status_changes(_clean_orders(spark, data_dir))


def regional_revenue_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue by the region known when each line landed and by today's region."""
    return history.regional_revenue_shift(_clean_orders(spark, data_dir),
                                          cleaning.customer_fields(_customers_raw(spark, data_dir)),
                                          _clean_customers(spark, data_dir))


def product_name_repair(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    return matching.product_name_repair(_clean_orders(spark, data_dir), _catalog(spark, data_dir), max_distance)


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category for the next three months, with a backtest on the last three full ones."""
    return forecast.category_revenue_forecast(_stored_order_fields(spark, data_dir), _catalog(spark, data_dir),
                                              lambda df: _stored(spark, "monthly", df))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(_enriched(spark, data_dir)[0])


def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers_by_region(_enriched(spark, data_dir)[0])


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_performance(_with_products(spark, data_dir))


def category_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_cross_sell(enrich.join_products(_order_fields(spark, data_dir), _catalog(spark, data_dir)))


def region_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_customer_count(_clean_customers(spark, data_dir))


def approx_region_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_region_customer_count(_clean_customers(spark, data_dir))


def region_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_order_count(enrich.enrich_orders(
        _order_fields(spark, data_dir), _clean_customers(spark, data_dir), _catalog(spark, data_dir)))


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_revenue(_enriched(spark, data_dir)[0])


def regional_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched, customers = _enriched(spark, data_dir)
    return reports.regional_analysis(enriched, customers)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row checking that monthly, category and regional revenue agree exactly.

    The enriched table is stored once; each total is then the exact sum over
    that report's own grouping, read from the stored table.
    """
    enriched_dir = f"{new_run_dir(spark, 'reconciliation')}/enriched"
    stored.write_table(_enriched(spark, data_dir)[0], enriched_dir)
    enriched = stored.read_table(spark, enriched_dir)
    return reports.revenue_reconciliation(enriched)


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_overstatement(_clean_orders(spark, data_dir), enrich.catalog_table(_catalog(spark, data_dir)))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four reports from one enriched table, stored, in long format."""
    layout = batch.Layout(new_run_dir(spark, "report_suite"))
    customers = _clean_customers(spark, data_dir)
    orders = _clean_orders(spark, data_dir)
    return batch.report_stage(spark, customers, orders, _catalog(spark, data_dir), layout)


def raw_to_reports(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Clean, store, then report from the stored clean tables.

    A rerun with the same ``run_dir`` and input goes on from the tables that the
    stopped run finished. Without ``run_dir`` every run has a fresh folder.
    """
    layout = batch.Layout(run_dir or new_run_dir(spark, "raw_to_reports"))
    return batch.raw_to_reports(spark, _customers_raw(spark, data_dir),
                                _orders_raw(spark, data_dir), _catalog(spark, data_dir), layout,
                                resume=run_dir is not None)


def report_json_records(spark: SparkSession, data_dir: str,
                        report: str = "top_customers") -> DataFrame:
    """Build and store the reports, then serve one of them as JSON records."""
    if report not in reports.REPORTS:
        raise ValueError(f"unknown report {report!r}; expected one of {', '.join(reports.REPORTS)}")
    layout = batch.Layout(new_run_dir(spark, "report_json"))
    customers = _clean_customers(spark, data_dir)
    orders = _clean_orders(spark, data_dir)
    batch.report_stage(spark, customers, orders, _catalog(spark, data_dir), layout)
    return stored.report_json_records(spark, layout.reports, report)


# ----------------------------------------------------------------------------- views

def ranked_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ranked_top_customers(_enriched(spark, data_dir)[0])


def revenue_month_range(spark: SparkSession, data_dir: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    return views.revenue_month_range(monthly_revenue(spark, data_dir), start, end)


def search_customers(spark: SparkSession, data_dir: str, term: str = "") -> DataFrame:
    return views.search_customers(ranked_top_customers(spark, data_dir), term)


def sort_customers(spark: SparkSession, data_dir: str, key: str = "total_spend",
                   direction: str | None = None) -> DataFrame:
    return views.sort_customers(ranked_top_customers(spark, data_dir), key, direction)


def formatted_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.formatted_top_customers(ranked_top_customers(spark, data_dir))
