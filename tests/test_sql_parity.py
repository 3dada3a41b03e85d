"""The Spark jobs against the plain-SQL statement of the same rules, run in DuckDB,
over the shipped tables and over the odd copy (nulls, repeated rows and keys)."""

import datetime as dt
import decimal

import duckdb
import pytest

from ledgerline import jobs
from ledgerline.plans import sql_statements

TABLES = ("customer_extract", "order_extract", "product_catalog")
CHECKED = ("customer_field_normalization", "clean_customers", "dedup_latest_customers",
           "order_field_normalization", "product_median_amounts", "global_median_amount",
           "impute_amounts", "clean_orders", "enrich_orders", "monthly_revenue",
           "customer_spend", "churn_flags", "top_customers", "category_performance",
           "regional_analysis", "status_distribution", "customer_order_summary",
           "orphan_order_lines", "unmatched_product_names", "duplicate_product_names",
           "imputation_audit", "monthly_revenue_by_category", "monthly_revenue_by_region",
           "top_customers_by_region", "churned_customers", "regional_churn_summary",
           "customer_version_history", "load_batch_accounting", "row_accounting",
           "unparsed_date_count", "cohort_retention", "repeat_purchase_rate",
           "customer_value_scores", "category_cross_sell", "revenue_overstatement",
           "late_line_share", "unread_values", "region_revenue", "order_status_changes",
           "regional_revenue_shift", "product_name_repair")


def canon(value):
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(rows):
    out = [tuple(canon(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, duck, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    cur = duck.execute(sql_statements.statement(name))
    assert df.columns == [c[0] for c in cur.description]
    got, want = df.collect(), cur.fetchall()
    if name in ("monthly_revenue", "top_customers", "category_performance", "regional_analysis"):
        assert [tuple(canon(v) for v in r) for r in got] == [tuple(canon(v) for v in r) for r in want]
    else:
        assert rows_of(got) == rows_of(want)
