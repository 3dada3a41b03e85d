"""Labelled training rows and the fold that is held out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled rows that a model is fitted on.
SAMPLE_ROWS = 12_000


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of ids whose labels are never learned from; false for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def training_labels(labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, y): at most ``rows`` labelled ids outside the held-out fold, chosen by hash."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("y")))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
