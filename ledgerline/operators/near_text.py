"""Pairs of short texts within a few typing errors of each other, without comparing all of them."""

from __future__ import annotations

from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that a text may have when it is looked up by its shortened forms.
MOST_FORMS = 1000


def _shortened(text: Column, errors: int) -> Column:
    """The text and every form of it that lacks up to ``errors`` characters.

    Two texts that differ by so many errors have one such form in common.
    """
    without = lambda t, i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))
    forms = F.array(text)
    for _ in range(errors):
        forms = F.array_distinct(F.flatten(F.transform(forms, lambda t: F.array_append(F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda i: without(t, i)), t))))
    return F.transform(forms, lambda t: F.xxhash64(t))


def _pieces(text: Column, errors: int, moves: range) -> Column:
    """Pieces of a text cut into one more than ``errors``, of which the errors leave one whole.

    For a text of the other side the cuts are those of every length it may have had, moved
    by as many characters as errors before the piece can move it.
    """
    size = F.length(text)
    places = F.array(*[F.struct(F.lit(d).alias("longer"), F.lit(i).alias("nth"), F.lit(s).alias("move"))
                       for d in moves for i in range(errors + 1) for s in moves])

    def piece(p):
        whole = size + p["longer"]
        start = F.floor(whole * p["nth"] / (errors + 1)).cast("int")
        end = F.floor(whole * (p["nth"] + 1) / (errors + 1)).cast("int")
        at = start + p["move"]
        key = F.xxhash64(whole, p["nth"], F.substring(text, at + 1, end - start))
        return F.when((at >= 0) & (at + end - start <= size), key)

    return F.array_distinct(F.array_compact(F.transform(places, piece)))


def near_pairs(left: DataFrame, right: DataFrame, errors: int) -> DataFrame:
    """(a, b, distance) of the distinct texts of ``left`` (a) and ``right`` (b) within ``errors`` edits.

    An edit inserts, deletes or replaces one character. Texts up to a length that depends on
    ``errors`` are looked up by their shortened forms, which few unlike texts share; longer ones
    by a piece that the errors left whole. No pair is missed, and both sides are joined by key.

    A text has up to :data:`MOST_FORMS` keys or so, which Spark does not foresee when it sizes the tables.
    The hint keeps it from sending all keys of one side to the driver for a broadcast.
    """
    short = round((MOST_FORMS * factorial(errors)) ** (1 / max(errors, 1)))
    none = F.array().cast("array<bigint>")
    size_a, size_b = F.length("a"), F.length("b")
    keys_a = F.concat(F.when(size_a <= short + errors, _shortened(F.col("a"), errors)).otherwise(none),
                      F.when(size_a + errors > short, _pieces(F.col("a"), errors, range(-errors, errors + 1))).otherwise(none))
    keys_b = F.when(size_b <= short, _shortened(F.col("b"), errors)).otherwise(_pieces(F.col("b"), errors, range(1)))
    a = left.toDF("a").where("a is not null").distinct().select("a", F.explode(keys_a).alias("key"))
    b = right.toDF("b").where("b is not null").distinct().select("b", F.explode(keys_b).alias("key"))
    pairs = a.hint("merge").join(b, "key").select("a", "b").distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b", errors).cast("bigint")).where("distance >= 0")
