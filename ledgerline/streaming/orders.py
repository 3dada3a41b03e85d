"""Cleaning order lines as they land, and keeping revenue tables current.

Each micro-batch is parsed by the cleaning rules and stored under its batch id,
with its counters (lines received, dropped, unparsed dates). A replayed batch
replaces the tables stored under its own id, so with the stream checkpoint every line counts exactly once after any
restart.

A line's clean values are final when it lands, except for a missing amount:
its fill is a median over every line received so far, so a later line can
change it. Batches therefore store only what stays true, and medians are applied when a
table is read:

* ``lines/batch_id=N``: the parsed lines, missing amounts not filled;
* ``amount_counts/batch_id=N``: lines per product and amount, of which both medians are made;
* ``parts/batch_id=N/<report>``: exact partial sums per report row, with the lines
  that lack an amount counted per product, so that a median fills them all at once.

So a batch costs what its own lines cost, however many came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans import enrich
from ledgerline.plans.batch import Layout, medians_of_counts
from ledgerline.plans.cleaning import CLEAN_ORDER_COLUMNS, amount_counts, impute_amounts, order_fields
from ledgerline.plans.reports import REVENUE_STATUS, UNKNOWN
from ledgerline.sources.stored import read_batches, read_table, write_table

REVENUE_TABLES = ("monthly_revenue", "category_performance")


def _counters(received: int, lines: DataFrame, batch_id: int) -> DataFrame:
    """A batch's lines received, dropped and without a readable date; ``lines`` are its stored ones."""
    total = F.lit(received).cast("long")
    return lines.agg(F.lit(batch_id).alias("batch_id"),
                     total.alias("rows_received"),
                     (total - F.count("*")).alias("rows_dropped"),
                     F.count_if(F.col("order_date").isNull()).alias("dates_unparsed"))


def _parts(batch: DataFrame, key: str) -> DataFrame:
    """Sums per ``key`` of the given amounts, and per product the number of lines without one."""
    unfilled = F.col("amount").isNull()
    return (batch.groupBy(key, unfilled.alias("unfilled"), F.when(unfilled, F.col("product")).alias("product"))
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines"), F.count("order_id").alias("orders")))


def _monthly_parts(enriched: DataFrame) -> DataFrame:
    return _parts(enriched.where(F.col("order_year_month").isNotNull()), "order_year_month")


def _category_parts(enriched: DataFrame) -> DataFrame:
    return _parts(enriched.withColumn("category", F.coalesce(F.col("category"), F.lit(UNKNOWN))), "category")


_PARTS = {"monthly_revenue": _monthly_parts, "category_performance": _category_parts}


def _with_fills(spark: SparkSession, out_dir: str, df: DataFrame) -> DataFrame:
    """``df`` with its missing amounts filled by the medians of all lines received so far."""
    counts = read_batches(spark, f"{out_dir}/amount_counts")
    pm, gm = medians_of_counts(spark, counts, Layout(f"{out_dir}/medians"))
    return impute_amounts(df, product_medians=pm, global_median=gm)


def _totals(spark: SparkSession, out_dir: str, name: str, key: str) -> DataFrame:
    """Per ``key``: exact revenue, lines with an amount and orders, over all batches."""
    parts = _with_fills(spark, out_dir, read_batches(spark, f"{out_dir}/parts", name))
    times = F.when(F.col("unfilled"), F.col("lines")).otherwise(F.lit(1))
    return parts.groupBy(key).agg(F.coalesce(F.sum(F.col("amount") * times), F.lit(0)).alias("_rev"),
                                  F.sum(F.when(F.col("amount").isNotNull(), F.col("lines"))).alias("_n"),
                                  F.sum("orders").alias("number_of_orders"))


def start(spark: SparkSession, stream: DataFrame, out_dir: str, checkpoint_dir: str,
          outputs: tuple[str, ...] = ("clean_orders",), catalog: DataFrame | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start cleaning the order stream into ``out_dir``.

    ``catalog`` is a static table, needed when ``outputs`` includes the revenue tables.
    """
    revenue = tuple(o for o in outputs if o in REVENUE_TABLES)
    if revenue and catalog is None:
        raise ValueError("revenue tables need the catalog")

    def sink(batch: DataFrame, batch_id: int) -> None:
        landed = Observation()  # counts while the lines are parsed: a second look would read the batch again
        write_table(order_fields(batch.observe(landed, F.count("*").alias("rows"))), f"{out_dir}/lines/batch_id={batch_id}")
        lines = read_table(spark, f"{out_dir}/lines/batch_id={batch_id}")
        write_table(amount_counts(lines), f"{out_dir}/amount_counts/batch_id={batch_id}")
        write_table(_counters(landed.get["rows"], lines, batch_id), f"{out_dir}/counters/batch_id={batch_id}")
        if revenue:
            done = lines.where(F.col("status") == REVENUE_STATUS)
            enriched = enrich.join_products(done, catalog)
            for name in revenue:
                write_table(_PARTS[name](enriched), f"{out_dir}/parts/batch_id={batch_id}/{name}")

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def clean_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current clean order table: all lines received, missing amounts filled by today's medians."""
    return _with_fills(spark, out_dir, read_batches(spark, f"{out_dir}/lines")).select(*CLEAN_ORDER_COLUMNS)


def running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Totals so far: lines received, dropped as unrecoverable, and with unparsed dates."""
    counters = read_batches(spark, f"{out_dir}/counters")
    return counters.agg(*[F.sum(c).alias(c) for c in
                          ("rows_received", "rows_dropped", "dates_unparsed")])


def monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = _totals(spark, out_dir, "monthly_revenue", "order_year_month")
    return (totals.select("order_year_month", F.col("_rev").cast("double").alias("total_revenue"))
            .orderBy("order_year_month"))


def category_performance(spark: SparkSession, out_dir: str) -> DataFrame:
    revenue = F.col("_rev").cast("double")
    return (_totals(spark, out_dir, "category_performance", "category")
            .orderBy(F.col("_rev").desc(), F.col("category").asc())
            .select("category", revenue.alias("total_revenue"),
                    F.when(F.col("_n") > 0, revenue / F.col("_n")).alias("average_order_value"), "number_of_orders"))
