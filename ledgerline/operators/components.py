"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, root) for every node of the links (a, b): the least node that it is connected to.

    Each pass hangs the neighbours of a node on the least of them, first those above the node,
    then those below it, until every node hangs on its root. A chain shrinks by a
    constant factor per pass. ``store`` writes a pass's links and reads them back, so that
    lineage stays short and lost executors cost one pass at most.
    """
    links = store(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .where("high > low").distinct())
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = now
        seen = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = seen.groupBy("high").agg(F.least(F.min("low"), "high").alias("least"))
        above = (seen.where("low > high").join(least, "high")
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        least = above.groupBy("high").agg(F.min("low").alias("least"))
        below = above.join(least, "high").where("low > least").select(
            F.col("low").alias("high"), F.col("least").alias("low"))
        links = store(below.unionByName(least.withColumnRenamed("least", "low")).distinct())
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return nodes.unionByName(links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
