"""Text rules per document, and verdicts on whole hosts from how often their documents fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACES, let, stored, words

#: Words in a window that counts as repeated.
WINDOW = 8


def repeated_words(tokens: Column, width: int = WINDOW) -> Column:
    """Words covered by ``width``-word windows that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(rows: Column) -> Column:
            n = F.size(rows)
            same = lambda i, j: F.coalesce(F.get(rows, j)["h"] == F.get(rows, i)["h"], F.lit(False))
            kept = F.filter(F.sequence(F.lit(0), n - 1), lambda i: same(i, i - 1) | same(i, i + 1))
            return F.sort_array(F.transform(kept, lambda i: F.get(rows, i)["i"]))

        def union(at: Column) -> Column:
            gaps = F.transform(at, lambda p, i: F.least(
                F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

        return let(let(ordered, starts), union)

    windows = let(tokens, lambda t: F.when(F.size(t) >= width, F.transform(
        F.sequence(F.lit(1), F.size(t) - (width - 1)),
        lambda i: F.xxhash64(F.slice(t, i, width)))).otherwise(F.array().cast("array<bigint>")))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
               .otherwise(covered(w)))


def line_figures(lines: Column) -> Column:
    """Lines that repeat an earlier one, their characters, and the characters of all lines."""
    chars = lambda x: F.length(F.array_join(x, "")).cast("long")
    return let(F.array_distinct(lines), lambda once: F.struct(
        (F.size(lines) - F.size(once)).cast("long").alias("repeats"),
        (chars(lines) - chars(once)).alias("repeat_chars"), chars(lines).alias("chars")))


def judge_hosts(docs: DataFrame, most: float = 0.5) -> DataFrame:
    """Rule figures per document and whether it is kept.

    A document fails the base rules when it has under 20 words, or over 30% of its words in
    repeated windows. It is junk when it has more than one symbol per ten words, or over 20% of its
    characters in lines that repeat an earlier one. Either counts as a failure. Per host (``source``) the failure rate is shrunk towards
    the mean of all hosts by a beta prior fitted to the hosts' rates; documents
    of hosts whose shrunk rate exceeds ``most`` go too. Reads doc_id, text and
    source. Null texts have no words and fail; documents without a host are
    judged on their own; repeated rows count each time.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda line: F.length(F.translate(line, SPACES, "")) > 0
    lines = F.filter(F.split(text, "\n"), has_word)
    rows = docs.select(
        "doc_id", "source", words(text).alias("tokens"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, line_figures).alias("lines"))
    rows = rows.select("doc_id", "source", F.size("tokens").cast("long").alias("n_words"), "word_chars",
                       "n_symbols", F.col("lines.repeats").alias("n_dup_lines"), "lines",
                       repeated_words(F.col("tokens")).alias("n_repeat_words"))
    rows = stored(rows.withColumns({
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        "junk": (10 * F.col("n_symbols") > F.col("n_words"))
                | (100 * F.col("lines.repeat_chars") > 20 * F.col("lines.chars"))}).drop("lines"))
    failed = F.col("base_failed") | F.col("junk")
    hosts = (rows.where(F.col("source").isNotNull()).groupBy(F.col("source").alias("host"))
             .agg(F.count("*").alias("n"), F.count_if(failed).alias("failed")))
    rate = F.col("failed") / F.col("n")
    prior = hosts.agg(F.avg(rate).alias("m"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("v"),
                      F.avg(1 / F.col("n")).alias("inv"))
    spread = F.col("m") * (1 - F.col("m"))
    # Variance between hosts beyond what their sizes explain; at least one document's weight.
    beyond = F.greatest(F.col("v") - spread * F.col("inv"), F.lit(1e-6))
    mass = F.greatest(F.lit(1.0), F.least(F.lit(1000.0), spread / beyond - 1))
    prior = prior.select(F.struct(F.col("m").alias("mean"), mass.alias("mass")).alias("p"))
    shrunk = (F.col("failed") + F.col("p.mean") * F.col("p.mass")) / (F.col("n") + F.col("p.mass"))
    verdicts = hosts.withColumn("p", prior.scalar()).select("host", shrunk.alias("host_rate"))
    return (rows.join(verdicts, F.col("source") == F.col("host"), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~failed & (F.coalesce("host_rate", F.lit(0.0)) <= most)).alias("kept"),
        "junk", "host_rate"))
