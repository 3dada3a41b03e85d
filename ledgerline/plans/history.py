"""What changed between deliveries: orders re-sent with another status, customers moved to another region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.amounts import exact_sum_as_double
from ledgerline.operators.joins import null_safe_left_join
from ledgerline.operators.running import greatest_so_far
from ledgerline.plans.quality import landing_day
from ledgerline.plans.reports import UNKNOWN, completed

#: Lines of one order that are sorted together.
LINES_PER_BLOCK = 1 << 20


def order_status_changes(orders: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Per pair of statuses: how often re-sent orders went from one to the other, how fast, for how much.

    Each line is compared with the line before it of the same order id. Lines without an order
    id and lines that repeat the status are no change. Days run from landing to landing and are
    negative if the later line landed first. Amounts are those of the later lines.
    """
    line = F.struct("line_no", "status", landing_day("loaded_at").alias("day"))
    lines = orders.where("order_id is not null").select(
        "order_id", "line_no", "status", "amount", landing_day("loaded_at").alias("day"), line.alias("before"))
    block = F.floor(F.col("line_no") / lines_per_block)
    changes = greatest_so_far(lines, "order_id", "line_no", block, "before", peers=False).where("before.status != status")
    # Once per order first, so that orders are counted without a distinct count.
    per_order = changes.groupBy(F.col("before.status").alias("from_status"), F.col("status").alias("to_status"), "order_id").agg(
        F.count("*").alias("n"), F.sum(F.datediff("day", "before.day")).alias("days"), F.sum("amount").alias("amount"))
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("changes"), F.count("*").alias("orders"),
        (F.sum("days") / F.sum("n")).alias("average_days"), exact_sum_as_double("amount").alias("total_amount"))


def regional_revenue_shift(orders: DataFrame, records: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed lines and revenue by the customer's region when the line landed and by the region now.

    ``records`` are all customer records with cleaned fields, ``customers`` the clean customers.
    The region then is that of the record which cleaning would have kept had it run when the line
    landed: among the records landed by then, the one with the latest signup date, then the later record.
    Customers unknown then or now count under 'Unknown'.
    """
    winner = F.struct("signup_date", "line_no", "region")  # a missing date is below all others
    known = records.where("loaded_at is not null").select("customer_id", "loaded_at", winner.alias("kept"))
    lines = completed(orders).select("customer_id", "loaded_at", "amount", F.lit(True).alias("is_line"))
    both = lines.unionByName(known, allowMissingColumns=True)
    landed = greatest_so_far(both, "customer_id", "loaded_at", F.date_trunc("hour", "loaded_at"), "kept", peers=True)
    # One row per customer and region before customers are joined, so a busy account costs one row.
    then = landed.where("is_line").groupBy("customer_id", F.coalesce("kept.region", F.lit(UNKNOWN)).alias("region_then")).agg(
        F.count("*").alias("n"), F.sum("amount").alias("amount"))
    now = null_safe_left_join(then, customers, "customer_id", "customer_id", ["region"])
    return now.groupBy("region_then", F.coalesce("region", F.lit(UNKNOWN)).alias("region_now")).agg(
        F.sum("n").alias("order_rows"), exact_sum_as_double("amount").alias("total_revenue"))
