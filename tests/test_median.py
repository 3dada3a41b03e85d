"""Exact and approximate group medians against a brute-force median."""

import random
from decimal import ROUND_HALF_UP, Decimal

from ledgerline.operators.median import (approx_group_median, exact_group_median, median_of_counts,
                                         value_counts)


def brute_median(values):
    s = sorted(values)
    n = len(s)
    mid = (s[(n - 1) // 2] + s[n // 2]) / 2
    return Decimal(mid).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def make_rows(seed):
    rng = random.Random(seed)
    rows = []
    # one hot group with most rows, several small ones, even and odd sizes,
    # heavy duplicates, negatives, a group of nulls only and a null group key
    for _ in range(3000):
        rows.append(("hot", Decimal(rng.randint(-500, 500)) / 4))
    for g in range(12):
        for _ in range(rng.randint(1, 9)):
            rows.append((f"g{g}", Decimal(rng.randint(0, 20))))
    rows += [("nulls", None), ("nulls", None), (None, Decimal(5)), ("one", Decimal("2.5"))]
    rows += [("pair", Decimal("0.0001")), ("pair", Decimal("0.0002"))]
    return rows


def expected(rows):
    groups = {}
    for g, v in rows:
        if g is not None and v is not None:
            groups.setdefault(g, []).append(v)
    return {g: brute_median(v) for g, v in groups.items()}


def test_exact_group_median_matches_brute_force(spark):
    for seed in (1, 2):
        rows = make_rows(seed)
        df = spark.createDataFrame(rows, "g string, v decimal(18,4)").repartition(7)
        got = {r.g: r.m for r in exact_group_median(df, ["g"], "v", "m").collect()}
        assert got == expected(rows)


def test_middle_values_far_apart_and_counts_of_several_tables(spark):
    rows = [("wide", Decimal(v)) for v in (-10 ** 9, -3, 0, 10 ** 9, 10 ** 10, 7)] + make_rows(3)
    df = spark.createDataFrame(rows, "g string, v decimal(18,4)")
    assert {r.g: r.m for r in exact_group_median(df, ["g"], "v", "m").collect()} == expected(rows)
    halves = value_counts(df, ["g"], "v").unionByName(value_counts(df.where("g != 'hot'"), ["g"], "v"))
    twice = rows + [r for r in rows if r[0] not in ("hot", None)]
    assert {r.g: r.m for r in median_of_counts(halves, ["g"], "v", "m").collect()} == expected(twice)


def test_global_median_and_empty_input(spark):
    rows = make_rows(4)
    df = spark.createDataFrame(rows, "g string, v decimal(18,4)")
    [row] = exact_group_median(df, [], "v", "m").collect()
    assert row.m == brute_median([v for _, v in rows if v is not None])
    pair = spark.createDataFrame([(Decimal(1),), (Decimal(2),)], "v decimal(18,4)")
    assert exact_group_median(pair, [], "v", "m").collect()[0].m == Decimal("1.5")
    empty = df.where("v is null")
    assert exact_group_median(empty, [], "v", "m").collect() == []


def test_approx_median_within_rank_bound(spark):
    rows = make_rows(5)
    df = spark.createDataFrame(rows, "g string, v decimal(18,4)")
    got = {r.g: r.m for r in approx_group_median(df, ["g"], "v", "m").collect()}
    groups = {}
    for g, v in rows:
        if g is not None and v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        s = sorted(vals)
        n = len(s)
        ranks = [i + 1 for i, x in enumerate(s) if x == got[g]]
        assert ranks, g
        assert min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1, g
