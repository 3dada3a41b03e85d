"""Shards laid out along a Hilbert curve, so files can be pruned on several columns at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

#: Bits per dimension of the curve.
BITS = 8


def curve_index(coords: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Hilbert index of integer points (rows) in ``[0, 2**bits)`` per dimension."""
    x = coords.astype(np.int64).T.copy()
    dims = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(dims):
            hit = (x[i] & q) != 0
            swap = np.where(hit, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(hit, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> bit) & 1)
    return index


def _curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
    return pd.Series(curve_index(np.stack([a, b, c], axis=1)))


def text_cell(col: Column) -> Column:
    """A text value's cell: equal values share one; null has cell 0."""
    return F.coalesce(F.pmod(F.crc32(col.cast("binary")), F.lit(1 << BITS)), F.lit(0)).cast("long")


def hilbert_shards(docs: DataFrame, shards: int = 16, carry: Column | None = None) -> DataFrame:
    """Cut documents into ``shards`` runs of the curve over language, source and text size.

    Reads doc_id, text, lang and source; other columns are ignored. Shard row
    counts differ by one at most. Rows are ordered by curve index, then id, so
    a cell that holds much of the table is cut like any other. Null texts have
    size 1 and checksum 0; null ids sort first; an empty table gives no rows.
    ``carry`` is a further column that stays with its row, as ``carried``.
    """
    carried = [] if carry is None else [carry.alias("carried")]
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    step = F.least(F.lit((1 << BITS) - 1), F.floor(F.log2(size) * 10)).cast("long")
    curve = F.pandas_udf(_curve, "long")
    rows = docs.select(
        "doc_id", size.alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        curve(text_cell(F.col("lang")), text_cell(F.col("source")), step).alias("curve"), *carried)
    order = ["curve", "doc_id", "text_crc32", "size"]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()))
    run = F.shiftright("at", 33)
    # One row per partition of the sorted table.
    runs = placed.groupBy(run.alias("run")).agg(F.count("*").alias("n"))
    before = runs.select(
        "run", F.coalesce(F.sum("n").over(Window.orderBy("run").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"))
    rank = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    shard = F.expr(f"int((rank * {shards}) div total)")
    return (placed.withColumn("run", run).join(before, "run")
            .withColumn("rank", rank).withColumn("shard", shard)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    F.expr(f"rank - ((shard * total + {shards - 1}) div {shards})").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "curve", *(["carried"] if carried else [])))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Store whole documents as Parquet below ``path``, a folder per shard, in curve order.

    Each file covers a short run of the curve, so its languages, sources and sizes lie close
    together and readers that filter on any of them skip most files. All columns
    stay; one named ``shard`` is replaced. ``path`` must not exist yet.
    """
    placed = hilbert_shards(docs, shards, F.struct(*[c for c in docs.columns if c != "shard"]))
    (placed.select("carried", "shard", "slot").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .select("carried.*", "shard").write.partitionBy("shard").parquet(path))
