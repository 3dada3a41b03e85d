"""Landing-zone streams: extracts arriving as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.sources.csv import CUSTOMER_EXTRACT_SCHEMA, ORDER_EXTRACT_SCHEMA


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                   files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files landing in ``landing_dir`` (and its sub-folders),
    oldest file first.

    ``files_per_batch`` bounds each micro-batch; the stream's checkpoint
    records which files were taken, so a restart neither loses nor repeats one.
    """
    reader = (spark.readStream.schema(schema).option("latestFirst", False)
              .option("recursiveFileLookup", True))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def order_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
                 ) -> DataFrame:
    return landing_stream(spark, landing_dir, ORDER_EXTRACT_SCHEMA, files_per_batch)


def customer_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
                    ) -> DataFrame:
    return landing_stream(spark, landing_dir, CUSTOMER_EXTRACT_SCHEMA, files_per_batch)
