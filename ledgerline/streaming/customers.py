"""Upserting arriving customer records into the clean customer table.

Each micro-batch stores the winning record of every customer_id that it holds,
under its own batch id. The current table takes the winner among the batches,
which is exactly the cleaning rule's winner over all records received. So a
batch costs what its own records cost, however large the table has grown. A
replayed batch replaces the winners stored under its id, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.dedup import latest_per_key
from ledgerline.plans.cleaning import CLEAN_CUSTOMER_COLUMNS, clean_customers
from ledgerline.sources.stored import read_batches, write_table


def start(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint_dir: str,
          available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream; the clean customer table is kept at ``table_dir``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_table(clean_customers(batch).select(*CLEAN_CUSTOMER_COLUMNS), f"{table_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean customer table as of the last committed batch."""
    return latest_per_key(read_batches(spark, table_dir), "customer_id",
                          [F.col("signup_date").desc_nulls_last(), F.col("line_no").desc()])
