"""Joining clean orders to clean customers and to the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.amounts import parse_amount
from ledgerline.functions.text import quoted
from ledgerline.operators.joins import null_safe_anti_join, null_safe_left_join
from ledgerline.plans.cleaning import CLEAN_ORDER_COLUMNS, with_missing_as_null

CUSTOMER_ATTRIBUTES = ["name", "email", "region", "signup_date", "is_valid_email"]
CATALOG_ATTRIBUTES = ["product_id", "product_name", "category", "unit_price"]


def catalog_table(catalog: DataFrame) -> DataFrame:
    """The catalog as given, missing-value tokens as null, nothing trimmed or deduplicated."""
    return with_missing_as_null(catalog).select(*CATALOG_ATTRIBUTES)


def _numbered_listings(catalog: DataFrame) -> DataFrame:
    """The catalog with ``listing``: 1 for one row of each product name, more for its repeats."""
    return catalog_table(catalog).withColumn("listing", F.row_number().over(
        Window.partitionBy("product_name").orderBy("product_id")))


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each clean order with its customer's columns (null when unmatched).

    Ids match exactly, null matching null. Clean customers are unique per id,
    so the row count is unchanged. The record's own ``line_no`` and ``loaded_at``
    are the order's. Of other names that both sides share, each side's column
    gets a suffix, ``_order`` or ``_customer``. Both sides grow with the data, so this is a
    shuffle join; the null id and the busiest accounts are hot keys that
    adaptive skew-join handling splits.
    """
    attributes = CUSTOMER_ATTRIBUTES + [c for c in customers.columns if c not in (
        "customer_id", "line_no", "loaded_at", *CUSTOMER_ATTRIBUTES)]
    shared = [c for c in attributes if c in orders.columns]
    left = orders.withColumnsRenamed({c: f"{c}_order" for c in shared})
    right = customers.select("customer_id", *[quoted(c) for c in attributes]).withColumnsRenamed(
        {c: f"{c}_customer" for c in shared})
    return null_safe_left_join(left, right, "customer_id", "customer_id", right.columns[1:])


def report_columns(enriched: DataFrame) -> DataFrame:
    """Columns that reports read, under their plain names where the customer join gave a suffix."""
    back = {f"{c}_order": c for c in CLEAN_ORDER_COLUMNS} | {f"{c}_customer": c for c in CUSTOMER_ATTRIBUTES}
    return enriched.withColumnsRenamed({old: new for old, new in back.items()
                                        if old in enriched.columns and new not in enriched.columns})


def join_products(orders: DataFrame, catalog: DataFrame, numbered: bool = False) -> DataFrame:
    """Each order with every catalog row of exactly its product name.

    A name listed k times yields k rows; an unmatched order keeps one row with
    null catalog columns. With ``numbered``, ``listing`` counts an order's rows
    from 1 (null when unmatched). Order columns named like a catalog column get the
    suffix ``_order``. Spark broadcasts a catalog below its size threshold;
    in a shuffle join adaptive execution splits the busiest product.
    """
    key = "product" if "product" in orders.columns else "product_order"
    right = _numbered_listings(catalog) if numbered else catalog_table(catalog)
    left = orders.withColumnsRenamed({c: f"{c}_order" for c in orders.columns if c in right.columns})
    return null_safe_left_join(left, right, key, "product_name", right.columns)


def enrich_orders(orders: DataFrame, customers: DataFrame, catalog: DataFrame, numbered: bool = False) -> DataFrame:
    """Clean orders joined to clean customers, then to the catalog."""
    return join_products(join_customers(orders, customers), catalog, numbered)


def orphan_order_lines(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean order lines whose customer_id (null matching null) has no clean customer."""
    orphans = null_safe_anti_join(orders, customers.select("customer_id"), "customer_id",
                                  "customer_id")
    return orphans.select("line_no", "order_id", "customer_id", "status", "amount", "order_date")


def unmatched_product_names(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct order products (null is one value) equal to no catalog name, with line counts.

    Aggregating first shrinks the orders to one row per product name before the
    anti join, so the busiest product costs one row.
    """
    per_product = orders.groupBy("product").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(F.col("status") == "completed").alias("completed_rows"))
    names = catalog_table(catalog).select("product_name").distinct()
    return null_safe_anti_join(per_product, names, "product", "product_name")


def product_price_drift(product_medians: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog row: its list price against the exact median amount ordered.

    ``product_medians`` has one row per product name (see
    ``cleaning.product_median_amounts``). The catalog price is read with the
    same strict amount rule as order amounts, so junk prices are null.
    ``price_ratio`` is median / list price, null when either is missing or the
    price is not positive. Catalog rows whose name was never ordered keep a
    null median.
    """
    cat = catalog_table(catalog).withColumn("list_price", parse_amount("unit_price"))
    med = product_medians.select(F.col("product").alias("product_name"), "median_amount")
    joined = cat.join(med, "product_name", "left")
    ratio = F.when(F.col("list_price") > 0,
                   (F.col("median_amount") / F.col("list_price")).cast("double"))
    return joined.select("product_id", "product_name", "category", "list_price",
                         "median_amount", ratio.alias("price_ratio"))


def duplicate_product_names(catalog: DataFrame) -> DataFrame:
    """Catalog names listed more than once, with their product ids in ascending order."""
    cat = catalog_table(catalog).where(F.col("product_name").isNotNull())
    return (cat.groupBy("product_name")
               .agg(F.count(F.lit(1)).alias("listings"),
                    F.sort_array(F.collect_list("product_id")).alias("product_ids"))
               .where(F.col("listings") > 1))
