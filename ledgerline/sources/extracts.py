"""Reading the raw extracts and the product catalog from a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CUSTOMER_EXTRACT = "customer_extract"
ORDER_EXTRACT = "order_extract"
PRODUCT_CATALOG = "product_catalog"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``; an absent table is an error naming it."""
    path = table_path(data_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"input table {name} not found at {path}") from exc


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Fail when an input has no rows (reads at most one row)."""
    if df.isEmpty():
        raise ValueError(f"input {name} is empty")
    return df


def customer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMER_EXTRACT)


def order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDER_EXTRACT)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_CATALOG)
