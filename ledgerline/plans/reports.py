"""The four sales reports and the aggregates they are built from.

Every report reads the enriched order table. Revenue counts completed orders
only; refunds are excluded, not subtracted. Sums are exact decimal sums cast to
double at the end, so totals do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import exact_sum_as_double
from ledgerline.operators.joins import null_safe_left_join
from ledgerline.operators.ranking import number_rows, top_n, top_n_per_group

REVENUE_STATUS = "completed"
CHURN_DAYS = 90
TOP_N = 10
UNKNOWN = "Unknown"
REPORTS = ("monthly_revenue", "top_customers", "category_performance", "regional_analysis")


def completed(enriched: DataFrame, status: str = REVENUE_STATUS) -> DataFrame:
    return enriched.where(F.col("status") == status)


def _label(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c)


# ----------------------------------------------------------------------------- monthly revenue

def _months(enriched: DataFrame) -> DataFrame:
    """Exact completed revenue per month, as ``_rev``."""
    return (completed(enriched).where(F.col("order_year_month").isNotNull())
            .groupBy("order_year_month").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("_rev")))


def monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Completed revenue per month, ascending; undated orders and empty months are absent."""
    return (_months(enriched).select("order_year_month", F.col("_rev").cast("double").alias("total_revenue"))
            .orderBy("order_year_month"))


def monthly_revenue_by(enriched: DataFrame, dimension: str) -> DataFrame:
    """Completed revenue and order count per (month, dimension); null dimension is Unknown."""
    return (completed(enriched).where(F.col("order_year_month").isNotNull())
            .groupBy("order_year_month", _label(dimension))
            .agg(exact_sum_as_double("amount").alias("total_revenue"),
                 F.count("order_id").alias("number_of_orders")))


# ----------------------------------------------------------------------------- customers and churn

def customer_spend(enriched: DataFrame) -> DataFrame:
    """Completed spend per (customer_id, name, region), null ids pooled into one row.

    Partial aggregation before the shuffle collapses the busiest accounts and
    the pooled null id to one row per task. Also tells the last completed order
    date and whether the id is that of a clean customer, whose region and email
    flag are never both null.
    """
    known = F.col("region").isNotNull() | F.col("is_valid_email").isNotNull()
    return (completed(enriched)
            .groupBy("customer_id", "name", _label("region"))
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("_spend"),
                 F.max("order_date").alias("_last"), F.max(known).alias("_known")))


def reference_date(enriched: DataFrame) -> DataFrame:
    """One row: the latest order date over all statuses (the 'today' of churn)."""
    return enriched.agg(F.max("order_date").alias("reference_date"))


def last_completed_order(enriched: DataFrame) -> DataFrame:
    """Latest completed order date per customer_id (null id is one group)."""
    return (completed(enriched).groupBy("customer_id")
            .agg(F.max("order_date").alias("last_completed_date")))


def churn_flags(customers: DataFrame, enriched: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Each distinct clean customer_id, churned unless it completed an order recently.

    Not churned only when the reference date and the customer's last completed
    order both exist and the order is at most ``days`` days old. The reference
    date is a scalar subquery, evaluated once.
    """
    ref = reference_date(enriched).select("reference_date").scalar()
    last = last_completed_order(enriched)
    ids = customers.select("customer_id").distinct()
    joined = null_safe_left_join(ids, last, "customer_id", "customer_id", ["last_completed_date"])
    active = F.col("last_completed_date") >= F.date_sub(ref, days)
    return joined.select("customer_id",
                         F.coalesce(~active, F.lit(True)).alias("churned"),
                         "last_completed_date")


def _spend_order() -> list[Column]:
    return [F.col("_spend").desc(), F.col("customer_id").asc_nulls_last()]


def ranked_top_customers(enriched: DataFrame, n: int = TOP_N, days: int = CHURN_DAYS) -> DataFrame:
    """The top-n spenders with churn flags and their 1-based ``position``.

    The spend aggregate already holds each customer's last completed order, so
    churn (see :func:`churn_flags`) is told for n rows without another join.
    Ids without a clean customer count as churned.
    """
    ref = reference_date(enriched).select("reference_date").scalar()
    active = F.col("_known") & (F.col("_last") >= F.date_sub(ref, days))
    top = top_n(customer_spend(enriched), _spend_order(), n)
    out = top.withColumn("churned", F.coalesce(~active, F.lit(True)))
    return number_rows(out, _spend_order()).select(
        "customer_id", "name", "region", F.col("_spend").cast("double").alias("total_spend"),
        "churned", "position")


def top_customers(enriched: DataFrame, n: int = TOP_N) -> DataFrame:
    """Report: the n highest completed spenders, spend descending, ties by id (null last)."""
    return ranked_top_customers(enriched, n).orderBy("position").drop("position")


def top_customers_by_region(enriched: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n highest spenders within each region, ranked 1..n."""
    ranked = top_n_per_group(customer_spend(enriched), ["region"], _spend_order(), n)
    return ranked.select("region", "rank", "customer_id", "name",
                         F.col("_spend").cast("double").alias("total_spend"))


def customer_monthly_spend(enriched: DataFrame) -> DataFrame:
    """Completed spend and order lines per (customer_id, month); null id is one customer.

    The grain of cohort and retention analysis. Partial aggregation before the
    shuffle keeps hot accounts to one row per task and month.
    """
    return (completed(enriched).where(F.col("order_year_month").isNotNull())
            .groupBy("customer_id", "order_year_month")
            .agg(exact_sum_as_double("amount").alias("total_spend"),
                 F.count(F.lit(1)).alias("order_rows")))


def churn_by_signup_cohort(customers: DataFrame, enriched: DataFrame,
                           days: int = CHURN_DAYS) -> DataFrame:
    """Per signup month of known customers: customers, churned customers and churn rate.

    Customers without a readable signup date form the cohort with a null month.
    """
    flags = churn_flags(customers, enriched, days).where(F.col("customer_id").isNotNull())
    cohort = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.date_format("signup_date", "yyyy-MM").alias("signup_month"))
    joined = cohort.join(flags.select("customer_id", "churned"), "customer_id")
    return (joined.groupBy("signup_month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("churned")).alias("churned_customers"))
            .withColumn("churn_rate", F.col("churned_customers") / F.col("customers")))


# ----------------------------------------------------------------------------- categories

def _categories(enriched: DataFrame) -> DataFrame:
    """Exact completed revenue per category, as ``_rev``, with what the means and counts need."""
    return (completed(enriched).groupBy(_label("category"))
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("_rev"),
                 F.count("amount").alias("_n_amounts"),
                 F.count("order_id").alias("number_of_orders")))


def category_performance(enriched: DataFrame) -> DataFrame:
    """Report: completed revenue, mean order value and order count per category."""
    return (_categories(enriched).select("category", F.col("_rev").cast("double").alias("total_revenue"),
                       F.when(F.col("_n_amounts") > 0,
                              F.col("_rev").cast("double") / F.col("_n_amounts"))
                        .alias("average_order_value"),
                       "number_of_orders", "_rev")
            .orderBy(F.col("_rev").desc(), F.col("category").asc())
            .drop("_rev"))


def category_cross_sell(orders_with_products: DataFrame) -> DataFrame:
    """Per pair of categories: customers who buy each, both, and how far that exceeds chance.

    Each customer is reduced to the set of categories bought, and customers with
    the same set are counted together before pairs are formed. So order lines are never
    joined to each other, and a pair costs one row per distinct set.
    """
    bought = completed(orders_with_products).where("customer_id is not null and category is not null")
    baskets = (bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
               .groupBy("categories").agg(F.count("*").alias("n")))
    later = lambda a, i: F.transform(F.slice("categories", i + 2, F.size("categories")), lambda b: F.struct(
        a.alias("category_a"), b.alias("category_b")))
    # A category paired with itself counts its customers.
    own = F.transform("categories", lambda a: F.struct(a.alias("category_a"), a.alias("category_b")))
    pairs = F.concat(own, F.flatten(F.transform("categories", later)))
    counts = baskets.select(F.explode(pairs).alias("p"), "n").groupBy("p.category_a", "p.category_b").agg(
        F.sum("n").alias("customers_both"))
    each = counts.where("category_a = category_b")
    a = each.select("category_a", F.col("customers_both").alias("customers_a"))
    b = each.select("category_b", F.col("customers_both").alias("customers_b"))
    everyone = baskets.agg(F.sum("n")).scalar()
    return (counts.where("category_a != category_b").join(a, "category_a").join(b, "category_b")
            .select("category_a", "category_b", "customers_a", "customers_b", "customers_both",
                    (F.col("customers_both") * everyone / (F.col("customers_a") * F.col("customers_b"))).alias("lift")))


# ----------------------------------------------------------------------------- regions

def region_customer_count(customers: DataFrame) -> DataFrame:
    """Exact distinct non-null customer ids per clean region."""
    return (customers.groupBy(_label("region"))
            .agg(F.count_distinct("customer_id").alias("number_of_customers")))


def approx_region_customer_count(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer ids per region (relative std. dev. ``rsd``)."""
    return (customers.groupBy(_label("region"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("number_of_customers")))


def _region_orders_and_revenue(enriched: DataFrame) -> DataFrame:
    """Orders over all statuses and completed revenue per region, in one pass."""
    done = F.col("status") == REVENUE_STATUS
    return (enriched.groupBy(_label("region"))
            .agg(F.count("order_id").alias("number_of_orders"),
                 F.coalesce(F.sum(F.when(done, F.col("amount"))), F.lit(0)).alias("_rev"),
                 F.count_if(done).alias("_completed_rows")))


def region_order_count(enriched: DataFrame) -> DataFrame:
    """Orders (non-null order_id, all statuses) per region; unmatched orders are Unknown."""
    return _region_orders_and_revenue(enriched).select("region", "number_of_orders")


def region_revenue(enriched: DataFrame) -> DataFrame:
    """Completed revenue per region present among completed orders."""
    return (_region_orders_and_revenue(enriched).where(F.col("_completed_rows") > 0)
            .select("region", F.col("_rev").cast("double").alias("total_revenue")))


def regional_analysis(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Report: customers, orders, completed revenue and revenue per customer per region.

    Both inputs are reduced to one row per region before the (tiny) full join.
    'Unknown' mixes customers without a region with unmatched orders, and its
    average divides all of that revenue by the real customers only.
    """
    counts = region_customer_count(customers)
    orders = _region_orders_and_revenue(enriched)
    joined = counts.join(orders, "region", "full")
    n_cust = F.coalesce(F.col("number_of_customers"), F.lit(0)).cast("bigint")
    rev = F.coalesce(F.col("_rev"), F.lit(0)).cast("double")
    return (joined.select(
                "region",
                n_cust.alias("number_of_customers"),
                F.coalesce(F.col("number_of_orders"), F.lit(0)).cast("bigint")
                 .alias("number_of_orders"),
                rev.alias("total_revenue"),
                F.when(n_cust > 0, rev / n_cust).otherwise(F.lit(0.0))
                 .alias("average_revenue_per_customer"))
            .orderBy("region"))


# ----------------------------------------------------------------------------- checks

def revenue_reconciliation(enriched: DataFrame) -> DataFrame:
    """One row: completed revenue against the monthly, category and regional totals.

    Each total sums the exact values that the report itself gives out, so the check fails if
    a report drops or double-counts a group. Totals enter as scalar subqueries.
    """
    done = completed(enriched)
    exact = F.coalesce(F.sum("amount"), F.lit(0))
    monthly, category, region = (report(enriched).agg(F.sum("_rev")).scalar()
                                 for report in (_months, _categories, _region_orders_and_revenue))
    totals = done.agg(exact.alias("completed"),
                      F.coalesce(F.sum(F.when(F.col("order_year_month").isNull(),
                                              F.col("amount"))), F.lit(0)).alias("undated"))
    m, c, r = (F.coalesce(x, F.lit(0)) for x in (monthly, category, region))
    return totals.select(
        F.col("completed").cast("double").alias("completed_revenue"),
        F.col("undated").cast("double").alias("undated_revenue"),
        m.cast("double").alias("monthly_total"), c.cast("double").alias("category_total"),
        r.cast("double").alias("region_total"),
        ((m + F.col("undated") == F.col("completed")) & (c == F.col("completed"))
         & (r == F.col("completed"))).alias("consistent"))


def revenue_overstatement(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly reported revenue split into net revenue, superseded lines and catalog repeats.

    A line is superseded by any later line of the same order id. A product name
    listed k times makes the monthly report count its lines k times.
    ``catalog`` has the missing-value tokens as null (see ``enrich.catalog_table``).
    """
    last = orders.where("order_id is not null").groupBy("order_id").agg(F.max("line_no").alias("last_line"))
    listed = catalog.groupBy("product_name").agg(F.count("*").cast("decimal(10,0)").alias("listings")).where("listings > 1")
    lines = completed(orders).where("order_year_month is not null").select(
        "order_id", "product", "order_year_month", "line_no", "amount")
    lines = null_safe_left_join(lines.join(last, "order_id", "left"), listed, "product", "product_name", ["listings"])
    superseded = F.coalesce(F.col("line_no") < F.col("last_line"), F.lit(False))
    listings = F.coalesce("listings", F.lit(1).cast("decimal(10,0)"))
    return lines.groupBy("order_year_month").agg(
        exact_sum_as_double(F.col("amount") * listings).alias("reported_revenue"),
        exact_sum_as_double(F.when(~superseded, F.col("amount"))).alias("net_revenue"),
        exact_sum_as_double(F.when(superseded, F.col("amount"))).alias("superseded_revenue"),
        exact_sum_as_double(F.col("amount") * (listings - 1)).alias("catalog_repeats"))


# ----------------------------------------------------------------------------- suite

def report_rows(enriched: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The four reports, each with its 1-based ``position`` in report order."""
    monthly = number_rows(monthly_revenue(enriched), [F.col("order_year_month")])
    cats = category_performance(enriched)
    cats = number_rows(cats, [F.col("total_revenue").desc(), F.col("category")])
    regions = number_rows(regional_analysis(enriched, customers), [F.col("region")])
    top = ranked_top_customers(enriched)
    return {"monthly_revenue": monthly, "top_customers": top,
            "category_performance": cats, "regional_analysis": regions}


def report_long(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports in one long table: report, position, row_key, value."""
    keys = {"monthly_revenue": ("order_year_month", "total_revenue"),
            "top_customers": ("customer_id", "total_spend"),
            "category_performance": ("category", "total_revenue"),
            "regional_analysis": ("region", "total_revenue")}
    parts = [reports[name].select(F.lit(name).alias("report"), "position",
                                  F.col(key).alias("row_key"),
                                  F.col(value).cast("double").alias("value"))
             for name, (key, value) in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changed_rows(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of two long report tables that only one of them has, or whose value differs."""
    pair = [t.select(F.struct("report", "row_key").alias("key"), F.struct("value").alias(name))
            for t, name in ((previous, "old"), (current, "new"))]
    both = pair[0].join(pair[1].withColumnRenamed("key", "new_key"), F.col("key").eqNullSafe(F.col("new_key")), "full")
    key = F.coalesce("key", "new_key")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        key["report"].alias("report"), key["row_key"].alias("row_key"),
        F.col("old.value").alias("previous_value"), F.col("new.value").alias("current_value"))
