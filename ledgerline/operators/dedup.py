"""Keep one whole row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """The first row of each key group under ``order`` (whole rows, never merged).

    Null keys form one group, as ``partitionBy`` groups nulls together.
    A ``row_number() == 1`` filter lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so every map task sends at most one
    row per key: a key that holds a third of all rows costs one row per task,
    not a third of the data in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(w))
              .where(F.col("_pick") == 1)
              .drop("_pick"))
