"""Audit how sources of one language differ in the words they use."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

#: Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
#: Terms that one merge task holds of a group, at most about; the vocabulary is dealt into blocks by hash.
BLOCK_TERMS = 50_000
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000

#: Upper-case letters to lower case, every other ASCII character but letters to a space.
_LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if i > 127 or 97 <= i <= 122 else 32 for i in range(256))


def _count(batches):
    """(lang, source, term, count, docs) of a task's documents, summed as far as memory allows."""
    counts, docs = {}, {}

    def flush():
        for (lang, source), words in counts.items():
            found = docs[lang, source]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(lang, len(words)), "source": pa.repeat(source, len(words)),
                "term": pa.array(words.keys(), pa.binary()).cast(pa.string()),
                "count": pa.array(words.values(), pa.int64()), "docs": pa.array(map(found.get, words), pa.int64())})
        counts.clear()
        docs.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            words = text.encode().translate(_LETTERS).split()
            group = counts.setdefault((lang, source), Counter())
            held -= len(group)
            group.update(words)
            held += len(group)
            docs.setdefault((lang, source), Counter()).update(set(words))
            if held > HELD_WORDS:
                yield from flush()
                held = 0
    yield from flush()


def term_counts(docs: DataFrame, least_docs: int = 3) -> DataFrame:
    """(lang, source, term, count) for terms in at least ``least_docs`` documents of their language.

    A term is a run of letters, A-Z taken as a-z; every character beyond ASCII counts as a letter.
    """
    counts = (docs.select("lang", "source", "text").mapInArrow(
        _count, "lang string, source string, term string, count long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    # A term has one row per source here, so a frequent term is no larger than a rare one.
    known = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return counts.withColumn("known", known).where(F.col("known") >= least_docs).drop("docs", "known")


def shares(counts: np.ndarray | int, total: int, terms: int) -> np.ndarray:
    """``1 + floor(PARTS * (count + 1) / (total + terms))``, exact for up to 10**14 words: divided in two steps."""
    whole, rest = np.divmod((np.asarray(counts, np.int64) + 1) * 32_000, total + terms)
    return 1 + whole * (PARTS // 32_000) + rest * (PARTS // 32_000) // (total + terms)


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far shares ``p`` are from ``q``: the whole part of (p - q)^2 / q."""
    return (p - q) * (p - q) // q


def overlap(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two sorted id lists where both hold the same id.

    The shorter list is looked up in the longer one in leaps: each run of ids starts where the last one ended.
    """
    if len(a) > len(b):
        at_b, at_a = overlap(b, a)
        return at_a, at_b
    found, start, leap = [], 0, 1024
    for i in range(0, len(a), leap):
        ids = a[i:i + leap]
        step, end = leap, start
        while end < len(b) and b[end] < ids[-1]:  # gallop past the last id of the run
            end, step = end + step, 2 * step
        end = min(len(b), end + 1)
        at = start + np.searchsorted(b[start:end], ids)
        hit = (at < len(b)) & (b[np.minimum(at, len(b) - 1)] == ids)
        found.append((i + np.flatnonzero(hit), at[hit]))
        start = int(at[-1])
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def pair_excess(a: tuple, b: tuple, terms: int, block_terms: int) -> tuple[int, int]:
    """Summed :func:`excess` of group a over b, and of b over a, over one block of the vocabulary.

    Each group is (ids, counts, total). Terms of both, of one and of neither are priced
    apart; a term that a group lacks has that group's least share, so absent ones cost nothing to list.
    """
    (ids_a, counts_a, total_a), (ids_b, counts_b, total_b) = a, b
    p, q = shares(counts_a, total_a, terms), shares(counts_b, total_b, terms)
    no_p, no_q = int(shares(0, total_a, terms)), int(shares(0, total_b, terms))
    at_a, at_b = overlap(ids_a, ids_b)
    only_a, only_b = np.delete(p, at_a), np.delete(q, at_b)
    neither = block_terms - len(ids_a) - len(ids_b) + len(at_a)
    both_ways = []
    for x, y, only_x, only_y, no_x, no_y in ((p[at_a], q[at_b], only_a, only_b, no_p, no_q),
                                             (q[at_b], p[at_a], only_b, only_a, no_q, no_p)):
        both_ways.append(int(excess(x, y).sum()) + int(excess(only_x, no_y).sum())
                         + int(excess(no_x, only_y).sum()) + neither * int(excess(no_x, no_y)))
    return both_ways[0], both_ways[1]


def _merge(batches):
    """One row per pair of groups and block, with both groups' arrays, to what each way adds."""
    for pdf in batches:
        out = []
        for r in pdf.itertuples():
            sides = [(np.asarray(ids, np.int64), np.asarray(counts, np.int64), int(total)) for ids, counts, total in (
                (r.ids, r.counts, r.total), (r.other_ids, r.other_counts, r.other_total))]
            out.append(pair_excess(*sides, int(r.terms), int(r.block_terms)))
        yield pd.DataFrame({"lang": pdf["lang"], "source": pdf["source"], "item": pdf["other"],
                            "value": [v for v, _ in out], "back": [v for _, v in out]})


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    found = rows.withColumn("rank", rank)
    return (found if most is None else found.where(F.col("rank") <= most)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Per source of a language: its distance from each other source, and the words it overuses.

    Part ``pair`` sums over the language's vocabulary how far the source's word
    shares are from the other's. Part ``term`` lists up to ``top`` words whose share is
    above the language's own. Reads text, lang and source; null counts as ''. Sources
    without a known word take part with even shares; a language without any has
    distances of 0. Repeated rows count each time.

    A source's words are kept as sorted arrays of term numbers and counts, in
    blocks of the vocabulary. Both arrays of a pair of sources meet in one row
    per block, so a task never holds more than two blocks, and a busy source
    is no larger than the vocabulary.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    docs = docs.select(*map(blank, ("lang", "source", "text")))
    groups = docs.select("lang", "source").distinct()
    counts = stored(term_counts(docs, least_docs))
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    blocks = F.ceil(F.col("terms") / BLOCK_TERMS)
    number = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term"))
    vocabulary = (vocabulary.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks).cast("int"))
                  .withColumn("id", number))
    totals = (groups.join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    totals = stored(totals)  # one row per source

    known = counts.join(vocabulary.select("lang", "term", "block", "id", "lang_count"), ["lang", "term"])
    arrays = (known.groupBy("lang", "source", "block")
              .agg(F.array_sort(F.collect_list(F.struct("id", "count"))).alias("rows"))
              .select("lang", "source", "block", F.col("rows.id").alias("ids"), F.col("rows.count").alias("counts")))
    sizes = vocabulary.groupBy("lang", "block").agg(F.count("*").alias("block_terms"))
    none = F.array().cast("array<int>"), F.array().cast("array<long>")
    sides = (totals.join(sizes, "lang").join(arrays, ["lang", "source", "block"], "left")
             .select("lang", "block", "source", "terms", "block_terms", "total",
                     F.coalesce("ids", none[0]).alias("ids"), F.coalesce("counts", none[1]).alias("counts")))
    others = sides.select("lang", "block", F.col("source").alias("other"), F.col("total").alias("other_total"),
                          F.col("ids").alias("other_ids"), F.col("counts").alias("other_counts"))
    merged = (sides.join(others, ["lang", "block"]).where("source < other")
              .mapInPandas(_merge, "lang string, source string, item string, value long, back long"))
    way = lambda source, item, value: F.struct(F.col(source).alias("source"), F.col(item).alias("item"), F.col(value).alias("value"))
    priced = merged.select("lang", F.explode(F.array(way("source", "item", "value"), way("item", "source", "back"))).alias("w"))
    priced = priced.groupBy("lang", "w.source", "w.item").agg(F.sum("w.value").alias("value"))
    silent = totals.where("terms = 0").select("lang", "source")  # languages without a known word
    silent = silent.join(silent.withColumnRenamed("source", "item"), "lang").where("source != item").withColumn(
        "value", F.lit(0).cast("long"))

    exact = lambda count, total: 1 + F.expr(
        f"cast(({PARTS} * cast({count} + 1 as decimal(20, 0))) div ({total} + terms) as bigint)")
    used = (known.join(totals, ["lang", "source"])
            .withColumns({"p": exact("count", "total"), "q": exact("lang_count", "lang_total")}).where("p > q")
            .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))
    return _ranked(priced.unionByName(silent), "pair").unionByName(_ranked(used, "term", top))
