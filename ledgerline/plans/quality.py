"""Data-quality metrics of cleaning, joins and loads, returned as tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.amounts import parse_amount
from ledgerline.functions.dates import ORDER_DATE_FORMATS, SIGNUP_DATE_FORMATS, parse_mixed_date
from ledgerline.functions.status import STATUS_SPELLINGS
from ledgerline.functions.text import MISSING_TOKENS, quoted, strip_unicode
from ledgerline.plans.cleaning import (CUSTOMER_REQUIRED, ORDER_REQUIRED, drop_unrecoverable_orders,
                                       require_columns, unrecoverable, with_missing_as_null)


def _missing(df: DataFrame, c: str, tokens: tuple[str, ...]) -> Column:
    """True when a raw value is missing: null, or (for text) one of ``tokens``."""
    col = F.col(quoted(c))
    if isinstance(df.schema[c].dataType, StringType):
        return col.isNull() | col.isin(*tokens)
    return col.isNull()


def _null_counts(df: DataFrame, prefix: str, raw: bool,
                 tokens: tuple[str, ...] = MISSING_TOKENS) -> list[Column]:
    return [F.count_if(_missing(df, c, tokens) if raw else F.col(quoted(c)).isNull()).alias(prefix + c)
            for c in df.columns]


def null_profile(table_name: str, raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per column of either side: missing raw values before, nulls after.

    Each side is profiled in a single aggregation pass; a column that exists
    on one side only has a null count on the other.
    """
    before = raw.agg(*_null_counts(raw, "b_", True))
    after = clean.agg(*_null_counts(clean, "a_", False))
    cols = list(dict.fromkeys(raw.columns + clean.columns))
    b = before.unpivot([], [quoted(f"b_{c}") for c in raw.columns], "k", "nulls_before")
    a = after.unpivot([], [quoted(f"a_{c}") for c in clean.columns], "k", "nulls_after")
    b = b.select(F.expr("substring(k, 3)").alias("column_name"), "nulls_before")
    a = a.select(F.expr("substring(k, 3)").alias("column_name"), "nulls_after")
    out = b.join(a, "column_name", "full")
    order = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return (out.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("nulls_before").cast("bigint"), F.col("nulls_after").cast("bigint"))
               .orderBy(order))


def cleaning_report(raw: DataFrame, clean: DataFrame, removed_metric: str,
                    unparsed_dates: Column, removed: Column | None = None) -> DataFrame:
    """Long-format cleaning metrics: metric, column_name, value.

    Counters (``rows_before``, ``rows_after``, the removal counter and
    ``unparsed_dates``) have a null column_name; ``nulls_before`` and
    ``nulls_after`` have one row per column. The raw side is one aggregation;
    the clean side's counters enter as scalar subqueries.
    """
    clean_stats = clean.agg(F.count(F.lit(1)).alias("rows_after"),
                            *_null_counts(clean, "a_", False))
    raw_stats = raw.agg(F.count(F.lit(1)).alias("rows_before"),
                        unparsed_dates.alias("unparsed_dates"),
                        *([removed.alias("removed")] if removed is not None else []),
                        *_null_counts(raw, "b_", True))
    clean_row = clean_stats.select(F.struct("*")).scalar()
    combined = raw_stats.withColumn("_clean", clean_row).select(
        "*", *[F.col("_clean").getField(c).alias(c) for c in clean_stats.columns])
    if removed is None:
        combined = combined.withColumn("removed", F.col("rows_before") - F.col("rows_after"))
    entries = [("rows_before", None, "rows_before"), ("rows_after", None, "rows_after"),
               (removed_metric, None, "removed"), ("unparsed_dates", None, "unparsed_dates")]
    entries += [("nulls_before", c, f"b_{c}") for c in raw.columns]
    entries += [("nulls_after", c, f"a_{c}") for c in clean.columns]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(c).cast("string").alias("column_name"),
                 F.col(quoted(src)).cast("bigint").alias("value")) for m, c, src in entries]))
    return combined.select(stacked.alias("e")).select("e.*")


def customer_quality_report(raw: DataFrame, clean: DataFrame,
                            formats: tuple[str, ...] | None = None) -> DataFrame:
    """Cleaning metrics for customers; unparsed dates are counted before deduplication."""
    require_columns(raw, CUSTOMER_REQUIRED, "customer extract")
    date = parse_mixed_date(
        F.when(~F.col("signup_date").isin(*MISSING_TOKENS), F.col("signup_date")),
        formats or SIGNUP_DATE_FORMATS)
    return cleaning_report(raw, clean, "duplicates_removed", F.count_if(date.isNull()))


def order_quality_report(raw: DataFrame, clean: DataFrame,
                         formats: tuple[str, ...] = ORDER_DATE_FORMATS) -> DataFrame:
    """Cleaning metrics for orders; unparsed dates are counted on kept lines only."""
    require_columns(raw, ORDER_REQUIRED, "order extract")
    ids_missing = (_missing(raw, "order_id", MISSING_TOKENS)
                   & _missing(raw, "customer_id", MISSING_TOKENS))
    date = parse_mixed_date(
        F.when(~F.col("order_date").isin(*MISSING_TOKENS), F.col("order_date")), formats)
    return cleaning_report(raw, clean, "dropped_unrecoverable",
                           F.count_if(~ids_missing & date.isNull()), F.count_if(ids_missing))


def row_accounting(customers_raw: DataFrame, customers_clean: DataFrame,
                   orders_raw: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Rows before, after and removed, for customers and orders."""
    def one(name: str, raw: DataFrame, clean: DataFrame) -> DataFrame:
        after = clean.agg(F.count(F.lit(1))).scalar()
        return raw.agg(F.count(F.lit(1)).alias("rows_before")).select(
            F.lit(name).alias("table_name"), "rows_before", after.alias("rows_after"),
            (F.col("rows_before") - after).alias("rows_removed"))
    return one("customers", customers_raw, customers_clean).unionByName(
        one("orders", orders_raw, orders_clean))


def unparsed_date_count(customer_fields: DataFrame, order_fields: DataFrame) -> DataFrame:
    """Null signup dates before dedup, and null order dates after dropping unrecoverable lines."""
    c = customer_fields.agg(F.count_if(F.col("signup_date").isNull()).alias("unparsed_dates"))
    o = order_fields.agg(F.count_if(F.col("order_date").isNull()).alias("unparsed_dates"))
    return (c.select(F.lit("customers").alias("table_name"), "unparsed_dates")
             .unionByName(o.select(F.lit("orders").alias("table_name"), "unparsed_dates")))


def unmatched_audit(orders_with_customers: DataFrame, enriched: DataFrame) -> DataFrame:
    """Rows with no customer name after the customer join, and rows with no catalog product."""
    prod = enriched.agg(F.count_if(F.col("product_id").isNull())).scalar()
    return orders_with_customers.agg(
        F.count_if(F.col("name").isNull()).alias("unmatched_customer_rows")).select(
        "unmatched_customer_rows", prod.alias("unmatched_product_rows"))


def unmatched_counts(enriched: DataFrame) -> DataFrame:
    """:func:`unmatched_audit` from one pass over enriched orders with numbered listings.

    A line that matches several catalog rows counts once for its customer.
    """
    name = "name_customer" if "name_customer" in enriched.columns else "name"
    first = F.coalesce(F.col("listing"), F.lit(1)) == 1
    return enriched.agg(F.count_if(first & F.col(name).isNull()).alias("unmatched_customer_rows"),
                        F.count_if(F.col("product_id").isNull()).alias("unmatched_product_rows"))


def landing_day(c: str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(c)) / 86_400_000_000).cast("int"))


def load_batch_accounting(raw_orders: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS,
                          formats: tuple[str, ...] = ORDER_DATE_FORMATS) -> DataFrame:
    """Per UTC landing day: lines received, unrecoverable lines, unreadable dates, missing amounts."""
    require_columns(raw_orders, ORDER_REQUIRED + ("loaded_at",), "order extract")
    df = with_missing_as_null(raw_orders, tokens)
    lost = unrecoverable(df)
    return (df.groupBy(landing_day("loaded_at").alias("load_date"))
              .agg(F.count(F.lit(1)).alias("rows_received"),
                   F.count_if(lost).alias("unrecoverable_rows"),
                   F.count_if(~lost & parse_mixed_date("order_date", formats).isNull())
                    .alias("unparsed_dates"),
                   F.count_if(~lost & parse_amount("amount").isNull()).alias("missing_amounts")))


def imputation_audit(fields: DataFrame) -> DataFrame:
    """Parsed order lines per rule that supplies their final amount.

    Which rule applies depends on where amounts are missing, not on any median:
    a product with an amount has a median, and so has a table with one.
    """
    given, missing = F.count("amount"), F.count_if(F.col("amount").isNull())
    products = fields.groupBy("product").agg(given.alias("given"), missing.alias("missing"))
    any_amount = F.max(F.col("given") > 0).over(Window.partitionBy())  # over two rows
    counts = F.explode(F.array(F.struct(F.lit("given").alias("amount_source"), F.col("given").alias("n")),
                               F.struct(F.col("rule").alias("amount_source"), F.col("missing").alias("n"))))
    return (products.groupBy((F.col("product").isNotNull() & (F.col("given") > 0)).alias("has_median"))
            .agg(F.sum("given").alias("given"), F.sum("missing").alias("missing"))
            .withColumn("rule", F.when(F.col("has_median"), "product_median").when(any_amount, "global_median")
                        .otherwise("none"))
            .select(counts.alias("c")).where("c.n > 0")
            .groupBy("c.amount_source").agg(F.sum("c.n").alias("order_rows")))


def status_distribution(orders: DataFrame) -> DataFrame:
    """Lines and distinct order ids per normalized status."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_rows"),
                                        F.count_distinct("order_id").alias("orders"))


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Per customer_id of clean orders (null is one value): counts, completed spend, date span."""
    done = F.col("status") == "completed"
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(done).alias("completed_rows"),
        F.coalesce(F.sum(F.when(done, F.col("amount"))), F.lit(0)).cast("double")
         .alias("completed_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))


def customer_version_history(customer_fields: DataFrame, kept: DataFrame) -> DataFrame:
    """Customers with several raw records: version count, line span and the kept line."""
    versions = (customer_fields.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("versions"),
                     F.min("line_no").alias("first_line_no"),
                     F.max("line_no").alias("last_line_no"))
                .where(F.col("versions") > 1))
    winners = kept.select("customer_id", F.col("line_no").alias("kept_line_no"))
    return (versions.join(winners, "customer_id", "left")
            .withColumn("kept_is_last", F.col("kept_line_no") == F.col("last_line_no")))


def late_line_share(orders: DataFrame, days: int = 30) -> DataFrame:
    """Per order month: dated lines, and those that landed more than ``days`` days after their order date."""
    late = F.datediff(landing_day("loaded_at"), "order_date") > days
    return (orders.where("order_date is not null").groupBy("order_year_month")
            .agg(F.count("*").alias("order_rows"), F.count_if(late).alias("late_rows"))
            .withColumn("late_share", F.col("late_rows") / F.col("order_rows")))


def _unread(table: str, rows: DataFrame, texts: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Count the texts of ``rows`` that are neither blank nor read, per column and spelling."""
    found = F.filter(F.array(*[F.struct(F.lit(name).alias("column_name"), F.when(~read, text).alias("value"))
                               for name, (text, read) in texts.items()]),
                     lambda t: F.coalesce(t["value"] != "", F.lit(False)))
    return (rows.select("line_no", F.explode(found).alias("t")).groupBy("t.column_name", "t.value")
            .agg(F.count("*").alias("rows_affected"), F.min("line_no").alias("first_line_no"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "rows_affected", "first_line_no"))


def unread_values(customers_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Dates, amounts and status words that cleaning could not interpret, by trimmed spelling.

    Statuses compare in lower case. Order lines that cleaning drops are left out.
    """
    people, lines = with_missing_as_null(customers_raw), drop_unrecoverable_orders(orders_raw)
    text = {c: strip_unicode(c) for c in ("signup_date", "order_date", "amount", "status")}
    read_date = lambda c, formats: parse_mixed_date(text[c], formats, trimmed=True).isNotNull()
    status = F.lower(text["status"])
    return _unread("customer_extract", people, {
        "signup_date": (text["signup_date"], read_date("signup_date", SIGNUP_DATE_FORMATS))}).unionByName(
        _unread("order_extract", lines, {
            "order_date": (text["order_date"], read_date("order_date", ORDER_DATE_FORMATS)),
            "amount": (text["amount"], parse_amount(text["amount"], trimmed=True).isNotNull()),
            "status": (status, status.isin(*STATUS_SPELLINGS))}))
