"""Exact and approximate medians per group, without holding a hot group in one task.

Spark's built-in ``median`` keeps every distinct value of a group in one
aggregation buffer, and the final merge of a group runs in one task. A product
with a tenth of all order lines (or the single group of a global median) would
then load all of its distinct values into one task.

Exact medians here start from counts of equal values (:func:`value_counts`),
which are shuffled by group and value, so a hot group spreads over all tasks.
Counts of several tables add up, and a median of them reads no row again. Each
group's values are cut into bands of about one percent of their size. Counts per band tell
which band holds the middle ranks, and only its values are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Bands per doubling of a value.
BANDS = 64
#: Sketch accuracy of approximate medians: rank error at most n/10,000.
DEFAULT_ACCURACY = 10_000


def value_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rows per group and value (null is a value), as column ``rows``."""
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("rows"))


def _band(value: Column) -> Column:
    """A whole number that never falls as the value rises; a few thousand cover all decimals."""
    size = F.floor(F.log2(1 + F.abs(value).cast("double")) * BANDS)
    return F.when(value < 0, -size).otherwise(size)


def median_of_counts(counts: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median",
                     out_type: DecimalType = DecimalType(18, 4)) -> DataFrame:
    """Exact median per group (mean of the two middle values when even) from ``rows`` per value.

    A value may have several rows of counts. Null values are ignored; a group
    with no value has no row. A null group key forms no group. With ``group_cols=[]`` the
    result is one row holding the median of the whole column (no row when it is
    empty). The mean of the two middle values is rounded half away from zero to
    ``out_type``'s scale.
    """
    g = list(group_cols) or ["_all"]
    counts = counts if group_cols else counts.withColumn("_all", F.lit(0))
    counts = counts.select(*g, F.col(value_col).alias("_v"), "rows").dropna(subset=[*g, "_v"])
    counts = counts.withColumn("_band", _band(F.col("_v")))
    bands = counts.groupBy(*g, "_band").agg(F.sum("rows").alias("_n"))
    group = Window.partitionBy(*g)
    bands = bands.withColumns({"_before": F.sum("_n").over(group.orderBy("_band")) - F.col("_n"),
                               "_total": F.sum("_n").over(group)})
    low, high = F.expr("(_total + 1) div 2"), F.expr("_total div 2 + 1")  # the middle ranks
    middle = bands.where((F.col("_before") < high) & (F.col("_before") + F.col("_n") >= low))
    in_band = Window.partitionBy(*g, "_band").orderBy("_v")
    ranked = (counts.join(middle.drop("_n"), [*g, "_band"])
              .withColumn("_rank", F.col("_before") + F.sum("rows").over(in_band)))
    picked = ranked.groupBy(*g).agg(F.min(F.when(F.col("_rank") >= low, F.col("_v"))).alias("_low"),
                                    F.min(F.when(F.col("_rank") >= high, F.col("_v"))).alias("_high"))
    median = F.round((F.col("_low") + F.col("_high")) / F.lit(2), out_type.scale).cast(out_type)
    return picked.select(*group_cols, median.alias(out_col))


def exact_group_median(df: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median",
                       out_type: DecimalType = DecimalType(18, 4)) -> DataFrame:
    """:func:`median_of_counts` of a table's own rows."""
    return median_of_counts(value_counts(df, group_cols, value_col), group_cols, value_col, out_col, out_type)


def approx_group_median(df: DataFrame, group_cols: list[str], value_col: str,
                        out_col: str = "approx_median", accuracy: int = DEFAULT_ACCURACY
                        ) -> DataFrame:
    """Approximate median per group: one of the group's values, rank error <= n/accuracy.

    A single mergeable sketch per group and task; the cheapest option for very
    large groups when an exact fill is not required.
    """
    g = list(group_cols)
    vals = df.select(*g, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    for c in g:
        vals = vals.where(F.col(c).isNotNull())
    return vals.groupBy(*g).agg(F.percentile_approx("_v", 0.5, accuracy).alias(out_col))
