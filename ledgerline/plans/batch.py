"""The batch run: clean the extracts, store the clean tables, then build and store reports.

Stages hand over through stored tables, never through lineage: the report
stage reads the stored clean tables, so a rerun after a failure in the report
stage with the same input restarts from them instead of cleaning again, and a lost executor only
recomputes tasks of the current stage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import quoted
from ledgerline.plans import cleaning, enrich, quality, reports
from ledgerline.sources import stored
from ledgerline.sources.csv import (CATALOG_SCHEMA, CUSTOMER_EXTRACT_SCHEMA, ORDER_EXTRACT_SCHEMA,
                                    read_extract_csv)
from ledgerline.sources.extracts import require_rows


@dataclass(frozen=True)
class Layout:
    """Where one run stores its tables, and whether clean tables and reports are CSV files."""
    root: str
    csv: bool = False

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def customers_clean(self) -> str:
        return self.path("customers_clean")

    @property
    def orders_clean(self) -> str:
        return self.path("orders_clean")

    @property
    def reports(self) -> str:
        return self.path("reports")


def input_digest(*tables: DataFrame) -> str:
    """Identifies the rows of the input tables, in any order: one pass over each.

    The hash of a row skips its nulls, so which columns are null is hashed too:
    a value that moves to another column changes the digest.
    """
    def row_hash(df: DataFrame) -> Column:
        cols = [F.col(quoted(c)) for c in df.columns]
        return F.xxhash64(*cols, *[c.isNull() for c in cols]).cast("decimal(38,0)")

    found = [df.agg(F.count("*"), F.sum(row_hash(df))).first() for df in tables]
    return ";".join(f"{df.schema.simpleString()}:{rows}:{total}" for df, (rows, total) in zip(tables, found))


def keep_stage(spark: SparkSession, path: str, digest: str | None,
               build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built again unless it was made from the input of this digest.

    Each stored version carries the digest of its own input, so neither a stop
    nor a new input leaves a stale table in use. Without a digest the table is
    always built.
    """
    if digest is None or not stored.is_made_from(spark, path, digest):
        stored.write_table(build(), path, made_from=digest)
    return stored.read_table(spark, path)


def keep_clean(spark: SparkSession, path: str, digest: str | None, csv: bool,
               build: Callable[[], DataFrame]) -> DataFrame:
    """A clean table by :func:`keep_stage`, or stored as headered CSV and read back with its types."""
    if not csv:
        return keep_stage(spark, path, digest, build)
    table = build()
    stored.write_csv_table(table, path)
    return stored.read_csv_table(spark, path, table.schema)


def clean_customers_stage(spark: SparkSession, raw: DataFrame, layout: Layout,
                          digest: str | None = None) -> DataFrame:
    """Store the clean customer table and its cleaning report; return the stored table."""
    clean = keep_clean(spark, layout.customers_clean, digest, layout.csv, lambda: cleaning.clean_customers(raw))
    keep_stage(spark, layout.path("customer_quality_report"), digest,
               lambda: quality.customer_quality_report(raw, clean).coalesce(1))
    return clean


def order_lines_stage(spark: SparkSession, raw: DataFrame, layout: Layout,
                      digest: str | None = None) -> DataFrame:
    """Store the parsed, recoverable order lines once; return the stored table.

    Median fills read the lines several times (counts, sketches, histograms);
    reading them from a stored columnar table parses the extract once and
    reads only the product and amount columns, and a lost executor never
    re-parses the raw text.
    """
    return keep_stage(spark, layout.path("order_lines"), digest, lambda: cleaning.order_fields(raw))


def median_stage(spark: SparkSession, lines: DataFrame, layout: Layout,
                 digest: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store the exact product medians, then the global median after the product fill.

    Both come from one stored count of lines per product and amount. They feed
    the fill as a join and a constant; storing them means a retry never
    recomputes a median.
    """
    counts = keep_stage(spark, layout.path("amount_counts"), digest, lambda: cleaning.amount_counts(lines))
    return medians_of_counts(spark, counts, layout, digest)


def medians_of_counts(spark: SparkSession, counts: DataFrame, layout: Layout,
                      digest: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Store and return the product medians and the global median of counted amounts."""
    pm = keep_stage(spark, layout.path("product_medians"), digest, lambda: cleaning.product_medians_of(counts))
    gm = keep_stage(spark, layout.path("global_median"), digest,
                    lambda: cleaning.global_median_of(counts, pm).coalesce(1))
    return pm, gm


def imputed_lines(spark: SparkSession, raw: DataFrame, layout: Layout,
                  digest: str | None = None) -> DataFrame:
    """Recoverable lines with final amounts and their source, from stored stages."""
    lines = order_lines_stage(spark, raw, layout, digest)
    pm, gm = median_stage(spark, lines, layout, digest)
    return cleaning.impute_amounts(lines, product_medians=pm, global_median=gm)


def clean_orders_stage(spark: SparkSession, raw: DataFrame, layout: Layout,
                       digest: str | None = None) -> DataFrame:
    """Store the clean order table and its cleaning report; return the stored table."""
    def build() -> DataFrame:
        lines = order_lines_stage(spark, raw, layout, digest)
        pm, gm = median_stage(spark, lines, layout, digest)
        return cleaning.clean_order_lines(lines, product_medians=pm, global_median=gm)

    clean = keep_clean(spark, layout.orders_clean, digest, layout.csv, build)
    keep_stage(spark, layout.path("order_quality_report"), digest,
               lambda: quality.order_quality_report(raw, clean).coalesce(1))
    return clean


def report_stage(spark: SparkSession, customers: DataFrame, orders: DataFrame,
                 catalog: DataFrame, layout: Layout) -> DataFrame:
    """Build the four reports from one enriched table, store them, return them long.

    The enriched table is written once and read back, so all four reports and
    the unmatched audit share one join instead of repeating it.
    """
    stored.write_table(enrich.enrich_orders(orders, customers, catalog, numbered=True), layout.path("enriched"))
    enriched = stored.read_table(spark, layout.path("enriched"))
    stored.write_table(quality.unmatched_counts(enriched).coalesce(1), layout.path("unmatched_audit"))
    rows = reports.report_rows(enrich.report_columns(enriched), customers)
    return reports.report_long(stored.write_reports(rows, layout.reports, layout.csv))


def _check_inputs(customers_raw: DataFrame, orders_raw: DataFrame, catalog: DataFrame) -> None:
    """Fail on an empty input or an absent column, naming the input."""
    for name, df, required in (("customer extract", customers_raw, cleaning.CUSTOMER_REQUIRED),
                               ("order extract", orders_raw, cleaning.ORDER_REQUIRED),
                               ("product catalog", catalog, tuple(enrich.CATALOG_ATTRIBUTES))):
        require_rows(df, name)
        cleaning.require_columns(df, required, name)


def raw_to_reports(spark: SparkSession, customers_raw: DataFrame, orders_raw: DataFrame,
                   catalog: DataFrame, layout: Layout, resume: bool = True) -> DataFrame:
    """Clean both extracts, store them, then build and store the four reports.

    With ``resume``, clean tables that an earlier run left in the same place for
    the same input are taken as they are; this reads each extract once more.
    """
    _check_inputs(customers_raw, orders_raw, catalog)
    digest = (lambda raw: input_digest(raw)) if resume and not layout.csv else (lambda raw: None)
    customers = clean_customers_stage(spark, customers_raw, layout, digest(customers_raw))
    orders = clean_orders_stage(spark, orders_raw, layout, digest(orders_raw))
    return report_stage(spark, customers, orders, catalog, layout)


def report_changes(spark: SparkSession, customers_raw: DataFrame, orders_raw: DataFrame,
                   catalog: DataFrame, layout: Layout) -> DataFrame:
    """Run a new delivery over an earlier one's place and tell which report figures changed.

    The earlier reports are set aside first (there may be none), as the run replaces them.
    """
    before = layout.path("previous_reports")
    names = [n for n in reports.REPORTS if stored.is_complete(spark, f"{layout.reports}/{n}")]
    earlier = {n: stored.read_report(spark, layout.reports, n) for n in names}
    if earlier:
        stored.write_table(reports.report_long(earlier).coalesce(1), before)
    current = raw_to_reports(spark, customers_raw, orders_raw, catalog, layout, resume=False)
    return reports.changed_rows(stored.read_table(spark, before) if earlier else current.limit(0), current)


def csv_files_to_reports(spark: SparkSession, customers: str, orders: str, catalog: str, out_dir: str) -> DataFrame:
    """The whole run over plain CSV deliveries: each argument names a file or a folder of files.

    Rows without ``line_no`` are taken in file order, which decides between
    customer records of one signup date. Clean tables and reports are stored as
    headered CSV below ``out_dir``, where each run's tables replace the earlier ones.
    """
    return raw_to_reports(spark, read_extract_csv(spark, customers, CUSTOMER_EXTRACT_SCHEMA),
                          read_extract_csv(spark, orders, ORDER_EXTRACT_SCHEMA),
                          read_extract_csv(spark, catalog, CATALOG_SCHEMA), Layout(out_dir, csv=True))
