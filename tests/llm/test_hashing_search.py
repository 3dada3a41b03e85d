"""Neighbour search against brute force: recall, exact scores, ties and unusable vectors."""

import numpy as np

from ledgerline.llm import hashing_search
from ledgerline.llm.hashing_search import CodeIndex

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_lookup_finds_every_code_within_the_radius():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 1 << 16, (6000, 4), dtype=np.uint16)
    for i in range(3000):  # close families
        codes[i] = codes[i % 7]
        codes[i, rng.integers(4)] ^= np.uint16(1 << int(rng.integers(16)))
    index = CodeIndex(codes)
    for code in codes[::500]:
        far = np.bitwise_count(codes ^ code).sum(1)
        for wanted in (1, 50, 400, 9999):
            radius = np.sort(far)[min(wanted, 6000) - 1]
            assert np.array_equal(np.sort(index.nearest(code, wanted)), np.flatnonzero(far <= radius))


def test_search_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hashing_search, "BLOCK_ROWS", 1000)
    rng = np.random.default_rng(4)
    x = rng.standard_normal((4000, 32)).astype(np.float32)
    x[100:140] = x[100]  # copies: ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0], []]
    rows += [(20 * (1000 + i), v, 0) for i, v in enumerate(odd)] + [(None, x[0].tolist(), 0)]
    got = hashing_search.nearest_neighbours(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert set(got["query_id"]) == set(range(0, 4000, 20))
    x, hits = x.astype(float), 0
    for query, found in got.groupby("query_id"):
        score = (x * x[query]).sum(1)
        score[query] = -np.inf
        want = np.lexsort((np.arange(4000), -score))[:20]
        found = found.sort_values("rank")
        assert list(found["rank"]) == list(range(1, 21))
        assert np.allclose(found["score"], score[found["vec_id"]], rtol=1e-12)
        assert list(found["vec_id"]) == [i for _, i in sorted(zip(-found["score"], found["vec_id"]))]
        hits += len(set(want) & set(found["vec_id"]))
        if 100 <= query < 140:
            assert list(found["vec_id"]) == [i for i in range(100, 140) if i != query][:20]
    assert hits / (20 * 200) >= 0.9


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 1), (7, [2.0, 0.0], 1), (9, [1.0, 2.0], 1)], SCHEMA)
    assert [tuple(r) for r in hashing_search.nearest_neighbours(few).collect()] == [(0, 1, 9, 5.0), (0, 2, 7, 2.0)]
    assert hashing_search.nearest_neighbours(few.where("vec_id > 0")).count() == 0
    assert hashing_search.nearest_neighbours(few.limit(0)).count() == 0
