"""The greatest value seen so far in each group, without sorting a busy group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_so_far(df: DataFrame, key: str, order: str, block: Column, value: str, peers: bool) -> DataFrame:
    """``df`` with ``value`` replaced by its greatest one among the rows of ``key`` up to this row.

    Rows are taken by ``order``. With ``peers`` the row itself and all rows equal in order
    count too, without it only the rows before. Null keys form one group; null values are passed over.

    ``block`` must grow with ``order``. A group is sorted block by block, in separate tasks:
    each block begins with one added row that holds the greatest value of all earlier blocks.
    """
    rows = df.withColumn("_block", block)
    ends = rows.groupBy(key, "_block").agg(F.max(value).alias(value))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn(value, F.max(value).over(earlier)).where(F.col(value).isNotNull())
    # The added rows have no order and so come first.
    both = rows.withColumn("_own", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    seen = Window.partitionBy(key, "_block").orderBy(F.col(order).asc_nulls_first())
    seen = (seen.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers
            else seen.rowsBetween(Window.unboundedPreceding, -1))
    return both.withColumn(value, F.max(value).over(seen)).where("_own").drop("_own", "_block")
