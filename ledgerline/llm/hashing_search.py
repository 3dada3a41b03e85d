"""Nearest neighbours by inner product through learned binary codes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

#: Rows that the codes are learned from, at most.
SAMPLE_ROWS = 10_000
#: Rotations that are learned; each gives one bit per dimension.
ROTATIONS = 4
#: Bits of a substring of a code.
SUBSTRING = 16
#: Substrings that differ from 0 in up to 0, 1, 2 and so on bits.
FLIPS = [np.array([v for v in range(1 << SUBSTRING) if v.bit_count() <= k]) for k in range(4)]
#: Rows per block of the index, and queries per block.
BLOCK_ROWS = 8192
#: Codes that a query takes from each block, at least, before their vectors are compared.
NEAR_CODES = 512


def learn_rotations(sample: np.ndarray, rotations: int = ROTATIONS, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """(centre, axes) that turn vectors into bits: the sign of each rotated coordinate.

    Every rotation starts at random and is then turned, round by round, to where the
    signs of the sample lose the least (iterative quantisation).
    """
    rng = np.random.default_rng(1)
    centre, dims = sample.mean(0), sample.shape[1]
    x, axes = sample - centre, []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(x.T @ np.where(x @ turn > 0, 1.0, -1.0))
            turn = u @ v
        axes.append(turn)
    return centre, np.hstack(axes)


def codes_of(vectors: np.ndarray, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Codes as rows of unsigned 16-bit substrings."""
    bits = (vectors - centre) @ axes > 0
    bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(bits, axis=1).view("<u2")


class CodeIndex:
    """The codes of one block, with an index on each of their substrings."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.ascontiguousarray(codes).view("<u8")
        self.rows = np.argsort(codes, axis=0, kind="stable").T
        # Where the rows of each value start, per substring.
        self.starts = np.array([np.searchsorted(codes[rows, i], np.arange((1 << SUBSTRING) + 1))
                                for i, rows in enumerate(self.rows)])

    def _distance(self, code: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        return np.bitwise_count(self.codes[rows] ^ code.view("<u8")).sum(1, dtype=np.int32)

    def _lookup(self, code: np.ndarray, flips: np.ndarray) -> np.ndarray:
        """Rows with a substring that equals the code's after one of ``flips``."""
        values, part = code[:, None].astype(np.int64) ^ flips, np.arange(len(code))[:, None]
        starts, ends = self.starts[part, values], self.starts[part, values + 1]
        sizes, part = (ends - starts).ravel(), np.repeat(part, len(flips))
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.unique(self.rows[np.repeat(part, sizes), np.repeat(starts.ravel(), sizes) + within])

    def nearest(self, code: np.ndarray, wanted: int) -> np.ndarray:
        """All rows within the least Hamming radius that holds ``wanted`` codes (all rows, if fewer).

        Two codes of m substrings that differ in fewer than m * (k + 1) bits agree in some substring up to
        k bits (pigeonhole). So the rows with such a substring hold every code within that radius, and k
        grows until enough are found. Once the values to look up outnumber the rows, comparing
        all codes finds the same rows with less work.
        """
        wanted = min(wanted, len(self.codes))
        for k, flips in enumerate(FLIPS):
            if len(code) * len(flips) > len(self.codes):
                break
            rows = self._lookup(code, flips)
            far = self._distance(code, rows)
            rows, far = rows[far < len(code) * (k + 1)], far[far < len(code) * (k + 1)]
            if len(rows) >= wanted:
                return rows[far <= np.partition(far, wanted - 1)[wanted - 1]]
        far = self._distance(code, slice(None))
        return np.flatnonzero(far <= np.partition(far, wanted - 1)[wanted - 1])


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id."""
    first = np.lexsort((ids, -scores))[:k]
    return ids[first], scores[first]


def _usable(vector: Column) -> Column:
    """Neither null nor zero, with finite components only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pack(rows: DataFrame, n: int, model) -> DataFrame:
    """Rows in blocks of at most ``BLOCK_ROWS``: ids, vectors and codes as packed numbers."""
    def run(batches):
        held = []

        def block(pdf):
            vectors = np.array(list(pdf["vector"]), "<f8")
            return pd.DataFrame({"ids": [pdf["vec_id"].to_numpy("<i8").tobytes()], "vectors": [vectors.tobytes()],
                                 "codes": [codes_of(vectors, *model.value).tobytes()]})

        for pdf in batches:
            held.append(pdf)
            while sum(map(len, held)) >= BLOCK_ROWS:
                rows = pd.concat(held)
                yield block(rows[:BLOCK_ROWS])
                held = [rows[BLOCK_ROWS:]]
        if sum(map(len, held)):
            yield block(pd.concat(held))

    even = rows.repartition(max(1, -(-n // BLOCK_ROWS)))
    return stored(even.mapInPandas(run, "ids binary, vectors binary, codes binary")).withColumn(
        "block", F.monotonically_increasing_id())


def _unpack(ids: bytes, vectors: bytes, codes: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, "<i8")
    return found, np.frombuffer(vectors, "<f8").reshape(len(found), -1), np.frombuffer(codes, "<u2").reshape(len(found), -1)


def _search(k: int):
    """Each query's best k of one block, for rows that hold a block of queries and one of the index."""
    def run(batches):
        last, index = None, None
        for pdf in batches:
            for r in pdf.itertuples():
                if r.block != last:
                    ids, vectors, codes = _unpack(r.ids, r.vectors, r.codes)
                    last, index = r.block, CodeIndex(codes)
                found = []
                for query, vector, code in zip(*_unpack(r.query_ids, r.query_vectors, r.query_codes)):
                    near = index.nearest(code, NEAR_CODES)
                    near = near[ids[near] != query]
                    found.append(best(ids[near], (vectors[near] * vector).sum(1), k))
                yield pd.DataFrame({"queries": [r.queries], "query_ids": [r.query_ids], "counts": [[len(i) for i, _ in found]],
                                    "ids": [np.concatenate([i for i, _ in found]).tobytes()],
                                    "scores": [np.concatenate([s for _, s in found]).tobytes()]})
    return run


def _merge(k: int):
    """Each query's best k over all blocks, from rows sorted by block of queries."""
    def run(batches):
        last, kept = None, {}

        def ranked():
            for query, (ids, scores) in kept.items():
                yield pd.DataFrame({"query_id": query, "rank": np.arange(1, len(ids) + 1), "vec_id": ids, "score": scores})

        for pdf in batches:
            for r in pdf.itertuples():
                if r.queries != last and kept:
                    yield pd.concat(list(ranked()))
                    kept = {}
                last, ends = r.queries, np.cumsum(r.counts)[:-1]
                ids, scores = np.split(np.frombuffer(r.ids, "<i8"), ends), np.split(np.frombuffer(r.scores, "<f8"), ends)
                for query, i, s in zip(np.frombuffer(r.query_ids, "<i8"), ids, scores):
                    if query in kept:
                        i, s = np.concatenate([kept[query][0], i]), np.concatenate([kept[query][1], s])
                    kept[query] = best(i, s, k)
        if kept:
            yield pd.concat(list(ranked()))
    return run


def nearest_neighbours(embeddings: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The k nearest found by inner product, for each row whose id ``every`` divides, against all other rows.

    Reads vec_id and embedding. Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without an id or with another length than most. Gives query_id, rank (from 1), vec_id and
    score, ties to the smaller id; rows that repeat a query's id are not its neighbours.

    Codes are learned from at most ``SAMPLE_ROWS`` vectors. Queries meet the index block by block; in each
    block a query takes all codes within the radius that holds ``NEAR_CODES`` of them and compares
    their vectors. Only its best k leave the block, and merging keeps k at a time.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    is_query = F.col("vec_id") % every == 0
    sizes = rows.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n"), F.count_if(is_query).alias("queries"))
    most = sizes.orderBy(F.desc("n"), "dims").first()
    if most is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == most.dims)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()["vector"]
    model = embeddings.sparkSession.sparkContext.broadcast(learn_rotations(np.array(list(sample))))
    index = _pack(rows, most.n, model)
    queries = _pack(rows.where(is_query), most.queries, model).select(
        F.col("block").alias("queries"), *[F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "codes")])
    blocks = index.agg(F.collect_list("block")).scalar()  # one number per block
    met = queries.withColumn("all", blocks).withColumn("block", F.explode("all")).drop("all").join(index, "block")
    found = met.mapInPandas(_search(k), "queries long, query_ids binary, counts array<int>, ids binary, scores binary")
    return (found.repartition("queries").sortWithinPartitions("queries")
            .mapInPandas(_merge(k), "query_id long, rank int, vec_id long, score double"))
