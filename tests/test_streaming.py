"""Streams over landing folders: restarts neither lose nor repeat lines, and the final
tables equal the batch jobs over the same rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.plans import cleaning, enrich, reports
from ledgerline.sources.csv import CUSTOMER_EXTRACT_SCHEMA, ORDER_EXTRACT_SCHEMA
from ledgerline.sources.stored import read_table
from ledgerline.streaming import customers as customer_stream
from ledgerline.streaming import orders as order_stream
from ledgerline.streaming.sources import customer_stream as customer_source
from ledgerline.streaming.sources import order_stream as order_source

T = dt.datetime(2024, 1, 1)


def order_rows():
    rows = []
    for i in range(60):
        amount = None if i % 4 == 0 else f"{10 + i % 7}.5"
        rows.append((f"O{i % 50}", None if i % 11 == 0 else f"C{i % 6}", f"P{i % 3}", amount,
                     f"2024-{1 + i % 5}-{1 + i % 27}", ["done", "pending", "refund"][i % 3],
                     i, T + dt.timedelta(hours=i)))
    rows.append((None, None, "P1", "5", "2024-1-1", "done", 100, T))      # unrecoverable
    rows.append(("O99", "C1", "P9", None, "soon", "Complete", 101, T))    # late, undated
    return rows


def customer_rows():
    rows = []
    for i in range(40):
        date = "junk" if i % 9 == 0 else f"2023-{1 + i % 12}-{1 + (i * 7) % 28}"
        rows.append((None if i % 13 == 0 else f"C{i % 15}", f" name{i} ", f"U{i}@X.COM",
                     ["North", " ", None][i % 3], date, i, T + dt.timedelta(hours=i)))
    return rows


def land(spark, rows, schema, folder, pieces):
    size = -(-len(rows) // pieces)
    for k in range(pieces):
        part = rows[k * size:(k + 1) * size]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/piece_{k:03d}")


def stored_rows(spark, folder, batch_id):
    """Rows that one micro-batch wrote below ``folder``."""
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    return files.parquet(f"{folder}/batch_id={batch_id}").count()


def canon(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_order_stream_restarts_and_matches_batch(spark, scratch):
    rows = order_rows()
    landing, out, chk = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/chk"
    land(spark, rows[:40], ORDER_EXTRACT_SCHEMA, landing, 2)
    catalog = spark.createDataFrame([("X1", "P0", "Tools", "1"), ("X2", "P1", None, "2"),
                                     ("X3", "P1", "Bath", "3")],
                                    "product_id string, product_name string, category string, "
                                    "unit_price string")
    customers = cleaning.clean_customers(spark.createDataFrame(customer_rows(),
                                                               CUSTOMER_EXTRACT_SCHEMA))
    outputs = ("clean_orders", "monthly_revenue", "category_performance")
    q = order_stream.start(spark, order_source(spark, landing, 1), out, chk, outputs,
                           catalog)
    q.awaitTermination()
    first = order_stream.running_counts(spark, out).collect()[0]
    assert first.rows_received == 40
    # more lines land, including a late one that changes a median; restart on the same checkpoint
    land(spark, rows[40:], ORDER_EXTRACT_SCHEMA, f"{landing}/later", 2)
    q = order_stream.start(spark, order_source(spark, landing, 1), out, chk, outputs,
                           catalog)
    q.awaitTermination()
    raw = spark.createDataFrame(rows, ORDER_EXTRACT_SCHEMA)
    batch_clean = cleaning.clean_orders(raw)
    assert canon(order_stream.clean_orders(spark, out).collect()) == canon(batch_clean.collect())
    counts = order_stream.running_counts(spark, out).collect()[0]
    assert (counts.rows_received, counts.rows_dropped) == (len(rows), 1)
    enriched = enrich.enrich_orders(batch_clean, customers, catalog)
    late = [f"{out}/{d}" for d in sorted(os.listdir(out)) if d not in ("medians", "parts")]
    assert [stored_rows(spark, d, 3) <= 11 for d in late] == [True] * 3  # no batch stores earlier lines again
    for name in outputs[1:]:  # sums of the last batch cover its own lines, twice those of the product listed twice
        parts = read_table(spark, f"{out}/parts/batch_id=3/{name}")
        assert 0 < parts.agg(F.sum("lines")).first()[0] <= 22
    assert order_stream.monthly_revenue(spark, out).collect() \
        == reports.monthly_revenue(enriched).collect()
    assert order_stream.category_performance(spark, out).collect() \
        == reports.category_performance(enriched).collect()


def test_order_dates_are_read_once_per_landed_line(spark, scratch):
    rows = order_rows()
    land(spark, rows, ORDER_EXTRACT_SCHEMA, f"{scratch}/landing", 2)
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    lines = order_source(spark, f"{scratch}/landing", 1).withColumn("order_date", counted("order_date"))
    order_stream.start(spark, lines, f"{scratch}/out", f"{scratch}/chk").awaitTermination()
    assert reads.value == len(rows)
    counts = order_stream.running_counts(spark, f"{scratch}/out").first()
    assert tuple(counts) == (len(rows), 1, 1)


def test_customer_upserts_restart_and_match_batch(spark, scratch):
    rows = customer_rows()
    landing, table, chk = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/chk"
    land(spark, rows[:25], CUSTOMER_EXTRACT_SCHEMA, landing, 3)
    customer_stream.start(spark, customer_source(spark, landing, 1), table, chk).awaitTermination()
    land(spark, rows[25:], CUSTOMER_EXTRACT_SCHEMA, f"{landing}/later", 2)
    customer_stream.start(spark, customer_source(spark, landing, 1), table, chk).awaitTermination()
    assert stored_rows(spark, table, 4) <= 8  # the last batch stores its own records only
    batch = cleaning.clean_customers(spark.createDataFrame(rows, CUSTOMER_EXTRACT_SCHEMA))
    assert canon(customer_stream.current_table(spark, table).collect()) == canon(batch.collect())
