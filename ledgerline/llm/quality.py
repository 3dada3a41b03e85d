"""Text quality by a generalised additive model with pairwise interactions."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACES, let, stored, words
from ledgerline.llm.labelled import SAMPLE_ROWS, held_out, training_labels

BINS, PAIR_BINS, CYCLES, RATE, PAIRS = 32, 8, 150, 0.1, 6


def features(text: Column) -> Column:
    """Figures of a text's form: size, word lengths, repetition and kinds of characters."""
    value = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(value), F.lit(1))
    share = lambda chars: (F.length(value) - F.length(F.translate(value, chars, ""))) / n
    capitals = F.length(F.regexp_replace(value, r"[^\p{Lu}]+", "")) / n
    lines = F.filter(F.split(value, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    distinct = lambda a: F.size(F.array_distinct(a)) / F.greatest(F.size(a), F.lit(1))
    counts = let(words(value), lambda w: F.array(F.log1p(F.size(w)), distinct(w), F.size(w) / n))
    return F.concat(counts, F.array(
        let(lines, distinct), let(lines, lambda a: F.size(a) / n), share("#*$%&"), share("|<>"),
        share("!?"), share(".,;:"), share("0123456789"), capitals))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Leaf values per bin of a tree with up to three leaves fitted to gradient sums."""
    def split(a, b):
        left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
        if not len(left_g):
            return 0.0, a
        all_g, all_h = g[a:b].sum(), h[a:b].sum()
        gain = (left_g ** 2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1)
                - all_g ** 2 / (all_h + 1))
        return float(gain.max()), a + 1 + int(gain.argmax())

    cuts = [0, len(g)]
    for _ in range(2):
        gain, at = max(split(a, b) for a, b in zip(cuts, cuts[1:]))
        if gain > 1e-9:
            cuts = sorted({*cuts, at})
    out = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return out


def fit(x: np.ndarray, y: np.ndarray) -> dict:
    """Lookup tables per feature and for the strongest pairs, boosted in turn, feature by feature."""
    rate = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    model = {"base": float(np.log(rate / (1 - rate))), "terms": []}
    if len(np.unique(y)) < 2:
        return model
    score = np.full(len(y), model["base"])

    def boost(terms):
        for _ in range(CYCLES):
            for bins, table in terms:
                p = 1 / (1 + np.exp(-score))
                step = RATE * _tree(np.bincount(bins, y - p, len(table)),
                                    np.bincount(bins, p * (1 - p), len(table)))
                table += step
                score[:] += step[bins]

    single = []
    for f in range(x.shape[1]):
        edges = _edges(x[:, f], BINS)
        table = np.zeros(len(edges) + 1)
        single.append((np.searchsorted(edges, x[:, f], "right"), table))
        model["terms"].append(((f,), (edges,), table))
    boost(single)
    p = 1 / (1 + np.exp(-score))
    pairs = []
    for a, b in combinations(range(x.shape[1]), 2):
        ea, eb = _edges(x[:, a], PAIR_BINS), _edges(x[:, b], PAIR_BINS)
        bins = np.searchsorted(ea, x[:, a], "right") * (len(eb) + 1) + np.searchsorted(eb, x[:, b], "right")
        size = (len(ea) + 1) * (len(eb) + 1)
        gain = (np.bincount(bins, y - p, size) ** 2 / (np.bincount(bins, p * (1 - p), size) + 1)).sum()
        pairs.append((gain, (a, b), (ea, eb), bins, np.zeros(size)))
    pairs.sort(key=lambda t: -t[0])
    boost([(bins, table) for *_, bins, table in pairs[:PAIRS]])
    model["terms"] += [(ab, edges, table) for _, ab, edges, _, table in pairs[:PAIRS]]
    return model


def score(model: dict, x: np.ndarray) -> np.ndarray:
    total = np.full(len(x), model["base"])
    for columns, edges, table in model["terms"]:
        bins = 0
        for f, e in zip(columns, edges):
            bins = bins * (len(e) + 1) + np.searchsorted(e, x[:, f], "right")
        total += table[bins]
    return 1 / (1 + np.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted quality of every row of (doc_id, text).

    The model is fitted on at most ``rows`` labelled documents. Null and empty
    texts are scored alike; without labels of both kinds every score is the same.
    """
    facts = stored(docs.select("doc_id", features(F.col("text")).alias("x")))
    train = facts.join(F.broadcast(training_labels(labels, "quality", rows)), "doc_id").groupBy(
        "doc_id").agg(F.any_value("x").alias("x"), F.any_value("y").alias("y")).orderBy("doc_id").toPandas()
    model = fit(np.array(train["x"].tolist()), train["y"].to_numpy(float))
    scored = F.pandas_udf(lambda x: pd.Series(score(model, np.stack(x)) if len(x) else [], dtype=float), "double")
    return (facts.select("doc_id", held_out().alias("held_out"), scored("x").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
