"""I-Match fingerprints: hashes of the mid-frequency terms of a text."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import let, stored, words

#: Shares of documents between which a term's document frequency must lie. The lower
#: one bounds the lexicon: distinct terms per document, on average, over this share.
BAND = (0.002, 0.05)
#: A subset keeps one lexicon term in so many. Short texts need dense subsets, long ones sparse
#: subsets of which an edit leaves some whole.
RATES = (16, 32, 64, 128, 256)
#: Subsets per rate. All of them fit the bits of one long.
SUBSETS = 12


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): the text of the next lower id; the lowest id is followed by the highest.

    Rows without an id come last; equal ids follow each other by a hash of their texts. This
    order is cut into ranges at approximate quantiles, four per shuffle partition, so the
    driver's list of ranges depends on the session and not on the table, and many texts
    under one id are spread as well. The first row of each range is also sent to the range
    before it, so that each range is complete in itself.
    """
    digest = F.xxhash64("text")
    # The id, then the top 16 bits of the hash; a missing id is below all others.
    place = (F.coalesce(F.col("doc_id").cast("decimal(20,0)"), F.lit(str(-(1 << 63) - 1)).cast("decimal(20,0)"))
             * F.lit(1 << 16).cast("decimal(6,0)") + F.shiftright(digest, 48)).cast("decimal(30,0)")
    docs = docs.select("doc_id", "text", place.alias("place"), digest.alias("digest"))
    wanted = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("place", [i / wanted for i in range(1, wanted)],
                                        10 * wanted + 1000)).first()[0] or []
    cuts = sorted({int(c) for c in cuts}) or [0]
    bounds = F.from_json(F.lit(str(cuts)), "array<decimal(30,0)>")
    # Binary search: the number of cuts below the row's place.
    steps = [1 << k for k in range(len(cuts).bit_length() - 1, -1, -1)]
    at = F.aggregate(F.array(*[F.lit(k) for k in steps]), F.lit(0), lambda a, k: F.when(
        F.coalesce(F.get(bounds, a + k - 1) < F.col("place"), F.lit(False)), a + k).otherwise(a))
    rows = docs.withColumn("range", F.coalesce(at, F.lit(0)))
    heads = {r.range: r.head for r in rows.groupBy("range").agg(
        F.max(F.struct("place", "digest")).alias("head")).collect()}
    order = sorted(heads, reverse=True)
    before = {r: order[i - 1] for i, r in enumerate(order)}  # the first range follows the last
    every = range(len(cuts) + 1)
    of_range = lambda values, kind: F.get(F.from_json(F.lit(json.dumps(values)), f"array<{kind}>"), F.col("range"))
    head_places = [int(heads[r].place) if r in heads else None for r in every]
    head_digests = [heads[r].digest if r in heads else None for r in every]
    is_head = ((F.col("place") == of_range(head_places, "decimal(30,0)"))
               & (F.col("digest") == of_range(head_digests, "bigint")))
    to_before = F.when(is_head, of_range([before.get(r) for r in every], "int"))
    copies = F.array(F.struct(F.col("range").alias("group"), F.lit(False).alias("guest")),
                     F.struct(to_before.alias("group"), F.lit(True).alias("guest")))
    copies = F.filter(copies, lambda c: c["group"].isNotNull())
    in_order = Window.partitionBy("group").orderBy("guest", F.desc("place"), F.desc("digest"))
    return (rows.select("doc_id", "text", "place", "digest", F.explode(copies).alias("c"))
            .select("doc_id", "text", "place", "digest", "c.*")
            .withColumn("next_text", F.lead("text").over(in_order))
            .withColumn("row", F.row_number().over(in_order)).where(~F.col("guest"))
            .drop("guest", "place", "digest"))


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """(term, mask): terms within the band, each with the randomised subsets that hold it."""
    terms = docs.select(F.explode(F.array_distinct(words(F.lower("text")))).alias("term"))
    n = docs.count()
    rate = lambda i: F.get(F.array(*[F.lit(r) for r in RATES]), (i / SUBSETS).cast("int"))
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)
    mask = F.aggregate(F.sequence(F.lit(0), F.lit(len(RATES) * SUBSETS - 1)), F.lit(0).cast("long"), lambda m, i: F.when(
        F.pmod(F.xxhash64("term", i), rate(i)) == 0, m + bit(i)).otherwise(m))
    return (terms.groupBy("term").agg(F.count("*").alias("df"))
            .where(F.col("df").between(max(2, band[0] * n), max(2, band[1] * n))).select("term", mask.alias("mask")))


def _subset_hashes(terms: Column) -> Column:
    """One hash of the sorted terms per subset; null where a subset holds none of them."""
    numbers = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    subset = lambda part, i: F.hash(F.filter(part, lambda t: F.getbit(t["mask"], i) == 1))
    # Few terms are in any subset of a rate, so each subset looks through those alone.
    of_rate = lambda r: F.filter(terms, lambda t: F.call_function("shiftright", t["mask"], r * SUBSETS).bitwiseAND(
        F.lit((1 << SUBSETS) - 1)) != 0)
    hashes = F.flatten(F.transform(numbers(len(RATES)), lambda r: let(of_rate(r), lambda part: F.transform(
        numbers(SUBSETS), lambda k: subset(part, r * SUBSETS + k)))))
    nothing = F.hash(F.array().cast("array<int>"))
    return F.transform(hashes, lambda h: F.when(h != nothing, h))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among those present in either fingerprint; 1 for equal fingerprints."""
    same = F.array_compact(F.zip_with(a["subsets"], b["subsets"], lambda x, y: F.when(
        x.isNotNull() | y.isNotNull(), x.eqNullSafe(y))))
    return let(F.array_append(same, a["terms"] == b["terms"]),
               lambda s: F.size(F.filter(s, lambda x: x)) / F.size(s))


def as_text(fingerprint: Column) -> Column:
    """The hash of all terms and those of the subsets in hexadecimal, with ``-`` for empty subsets."""
    parts = F.transform(fingerprint["subsets"], lambda h: F.hex(h.cast("long").bitwiseAND(F.lit((1 << 32) - 1))))
    return F.lower(F.concat_ws(".", F.hex(fingerprint["terms"]), F.array_join(parts, ".", "-")))


def compare_edited(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Fingerprints of each text and of its edit, and how like they are.

    The edit replaces the last half of a text by the start of the next document,
    by descending id. Texts without a term in the band are known by the hash of
    the whole text. Null texts count as empty; repeated ids follow each other, and
    missing ids come last. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    pairs = with_next(docs).select(
        "group", "row", "doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        F.posexplode(F.array("text", edited)).alias("side", "body"))
    known = F.broadcast(lexicon(docs, band))  # bounded by the band, whatever the corpus
    # The empty term stands for the text itself and alone carries its columns.
    about = F.struct("doc_id", "n_chars", "edited_sha256", F.xxhash64("body").alias("whole"))
    terms = pairs.select("group", "row", "side", about.alias("about"), F.explode(
        F.array_append(F.array_distinct(words(F.lower("body"))), F.lit(""))).alias("term"))
    terms = terms.withColumn("about", F.when(F.col("term") == "", F.col("about")))
    terms = terms.join(known, "term", "left").where(F.col("mask").isNotNull() | (F.col("term") == ""))
    found = F.sort_array(F.collect_set(F.when(F.col("mask").isNotNull(), F.struct("term", "mask"))))
    prints = terms.groupBy("group", "row", "side").agg(
        F.any_value("about", F.lit(True)).alias("about"), found.alias("terms"))
    everything = F.when(F.size("terms") == 0, F.col("about.whole")).otherwise(F.xxhash64("terms"))
    prints = prints.withColumn("print", F.struct(everything.alias("terms"),
                                                 _subset_hashes(F.col("terms")).alias("subsets")))
    both = prints.groupBy("group", "row").agg(
        F.any_value("about", F.lit(True)).alias("about"),
        F.any_value(F.when(F.col("side") == 0, F.col("print")), F.lit(True)).alias("own"),
        F.any_value(F.when(F.col("side") == 1, F.col("print")), F.lit(True)).alias("edit"))
    both = stored(both.select("group", "row", "about.doc_id", "about.n_chars", "about.edited_sha256", "own", "edit"))
    return with_following(both).select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edit")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edit")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def with_following(prints: DataFrame) -> DataFrame:
    """Add next_own, the fingerprint of the next document: the next row, or the next range's first."""
    ends = prints.groupBy("group").agg(F.max("row").alias("last")).orderBy(F.desc("group")).collect()
    after = {r.group: ends[(i + 1) % len(ends)].group for i, r in enumerate(ends)}
    table = prints.sparkSession.createDataFrame(
        [(r.group, r.last, after[r.group]) for r in ends] or [(0, 0, 0)], "group int, last int, after int")
    is_last = F.col("row") == F.col("last")
    here = prints.join(F.broadcast(table), "group").withColumns({
        "to_group": F.when(is_last, F.col("after")).otherwise(F.col("group")),
        "to_row": F.when(is_last, F.lit(1)).otherwise(F.col("row") + 1)}).drop("last", "after")
    there = prints.select(F.col("group").alias("to_group"), F.col("row").alias("to_row"),
                          F.col("own").alias("next_own"))
    return here.join(there, ["to_group", "to_row"])
