"""Near duplicates by SimHash, searched through Golay-code keys."""

from __future__ import annotations

import functools
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

#: Generator polynomial of the binary Golay code [23, 12, 7].
GENERATOR = 0b101011100011
#: (first bit, bits) of the three fingerprint segments, each read as a 23-bit word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACE = str.maketrans(dict.fromkeys("\t\n\x0b\x0c\r", " "))


def fingerprint(text: str | None, width: int = 3) -> int:
    """64-bit majority of the XXH64 hashes of a text's word shingles; 0 without words."""
    tokens = [w for w in (text or "").translate(UPPER).translate(SPACE).split(" ") if w]
    if not tokens:
        return 0
    raw = " ".join(tokens).encode("utf-8", "surrogatepass")
    at = np.flatnonzero(np.frombuffer(raw, np.uint8) == 32)
    starts = np.concatenate(([0], at + 1))
    ends = np.concatenate((at, [len(raw)]))
    if len(tokens) > width:
        starts, ends = starts[:len(tokens) - width + 1], ends[width - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones, n = np.zeros(64, np.int64), len(starts)
    for k in range(0, n, 65536):
        pieces = map(raw.__getitem__, map(slice, starts[k:k + 65536].tolist(), ends[k:k + 65536].tolist()))
        h = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(42)), np.uint64)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


@functools.cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the high 12 bits, and per syndrome the errors that lead to near codewords.

    Column 0 of the errors leads to the nearest codeword; the others, present
    when it is three bits away, to the codewords four bits away (-1: none).
    """
    unit = np.zeros(23, np.int64)
    for i in range(23):
        v = 1 << i
        for b in range(22, 10, -1):
            if v >> b & 1:
                v ^= GENERATOR << (b - 11)
        unit[i] = v
    high = np.zeros(4096, np.int64)
    for i in range(12):
        high ^= np.where(np.arange(4096) >> i & 1, unit[11 + i], 0)
    errors = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, int)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            s = int(np.bitwise_xor.reduce(unit[list(bits)])) if bits else 0
            if weight < 4 or filled[s] < 6:
                errors[s, filled[s]] = sum(1 << b for b in bits)
                filled[s] += 1
    return high, errors


def near_codewords(segment: np.ndarray) -> np.ndarray:
    """Indices of the codewords within four bits of 23-bit words, nearest first, -1 for none.

    Two words that differ in one bit: the codeword nearest to one is within
    four bits of the other, so it is in the other's list.
    """
    high, errors = golay_tables()
    e = errors[high[segment >> 11] ^ (segment & 2047)]
    return np.where(e < 0, -1, (segment[:, None] ^ e) >> 11)


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, side) such that fingerprints within three bits share a key between sides 0 and 1.

    Three errors over three segments leave two segments with one error at most.
    For each pair of segments, side 0 lists the codewords near the first and the
    one nearest to the second; side 1 the other way round.
    """
    prints = prints.astype(np.uint64)
    near = [near_codewords(((prints >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64))
            for a, n in SEGMENTS]
    rows, keys, sides = [], [], []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        for side, (many, one) in enumerate(((i, j), (j, i))):
            r, k = np.nonzero(near[many] >= 0)
            several, single = near[many][r, k], near[one][r, 0]
            first, second = (several, single) if side == 0 else (single, several)
            rows.append(r)
            keys.append((pair << 24) | (first << 12) | second)
            sides.append(np.full(len(r), side))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(sides)


def _keys(batches):
    for pdf in batches:
        prints = pdf["fp"].to_numpy(np.int64)
        row, key, side = search_keys(prints.view(np.uint64))
        yield pd.DataFrame({"key": key, "fp": prints[row], "side": side.astype(np.int32)})


def links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in ``bits`` bits or fewer (3 at most)."""
    if bits > 3:
        raise ValueError("the keys find fingerprints that differ in three bits at most")
    keys = prints.mapInPandas(_keys, "key long, fp long, side int")
    a = keys.where("side = 0").select("key", F.col("fp").alias("a"))
    b = keys.where("side = 1").select("key", F.col("fp").alias("b"))
    return (a.join(b, "key").where((F.col("a") < F.col("b")) & (
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits)).select("a", "b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the least node connected to each node of edges (a, b).

    Alternates between linking larger and smaller neighbours of each node to the
    least one until nothing changes; rounds grow with the logarithm of a chain.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).where("u > v").distinct())
        edges = stored(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def signed(text: str, width: int) -> Column:
    """The fingerprint of a text column, as a signed number."""
    sign = F.pandas_udf(lambda t: pd.Series([fingerprint(x, width) for x in t], dtype="uint64").astype(
        "int64"), "long")
    return sign(text)


def with_roots(prints: DataFrame, bits: int) -> DataFrame:
    """Rows of distinct fingerprints ``fp`` with ``root``, the least fingerprint of their component."""
    roots = components(links(prints.select("fp"), bits))
    return prints.join(roots, prints.fp == roots.node, "left").select(
        *prints.columns, F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, width: int = 3, bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of (doc_id, text).

    Equal fingerprints are searched once, so copies cost one row each. Texts
    without words share fingerprint zero. Null ids take part and get the least
    id of their component (null if it has none). Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", signed("text", width).alias("fp")))
    grouped = with_roots(rows.groupBy("fp").agg(F.min("doc_id").alias("least")), bits)
    ids = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(ids, "root").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def distinct_documents(docs: DataFrame, width: int = 3, bits: int = 3) -> DataFrame:
    """One row of ``docs`` per group of near copies, with all columns.

    It is the row with the least id, null last; rows of one id are told apart by
    a hash of all columns. Ids may be null or repeat without costing a text.
    """
    # Hashes skip nulls, so which columns are null counts as well.
    key = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    rows = stored(docs.select("doc_id", key.alias("row_key"), signed("text", width).alias("fp")))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    least = with_roots(rows.groupBy("fp").agg(F.min(place).alias("least")), bits)
    kept = least.groupBy("root").agg(F.min("least").alias("least")).select(F.col("least.row_key").alias("row_key"))
    # A row that repeats in full shares its key with its copies.
    first = Window.partitionBy("row_key").orderBy("doc_id")
    return (docs.withColumn("row_key", key).join(kept, "row_key", "left_semi")
            .withColumn("nth", F.row_number().over(first)).where("nth = 1").select(*docs.columns))
