"""Fill-in-the-middle training texts: cut a document in three and move its middle to the end."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks that start the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Links of one lane that a link of the next lane up spans.
SPAN = 16


class LineLanes:
    """An indexable skip list over the lines of a text.

    Every link of the lowest lane is one line, ended by its line feed. A link of
    a higher lane spans ``SPAN`` links of the lane below. Each lane tells the lines and
    the characters that its links span, so the place of any line is found by a few steps per lane.
    """

    def __init__(self, text: str):
        widths = [len(line) + 1 for line in text.split("\n")]
        widths[-1] -= 1  # the last line has no line feed
        if not widths[-1]:
            widths.pop()
        self.size = len(widths)
        self.lanes = [([1] * len(widths), widths)]
        while len(self.lanes[-1][0]) > SPAN:
            lines, chars = self.lanes[-1]
            cuts = range(0, len(lines), SPAN)
            self.lanes.append(([sum(lines[i:i + SPAN]) for i in cuts], [sum(chars[i:i + SPAN]) for i in cuts]))

    def chars_before(self, rank: int) -> int:
        """Characters of the first ``rank`` lines: walk each lane while its next link does not pass the rank."""
        at = lines_done = chars_done = 0
        for lines, chars in reversed(self.lanes):
            at *= SPAN
            while at < len(lines) and lines_done + lines[at] <= rank:
                lines_done += lines[at]
                chars_done += chars[at]
                at += 1
        return chars_done


def _cuts(text: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
    out = []
    for t, a, b in zip(text, one, two):
        lanes = LineLanes(t or "")
        ranks = sorted((int(a) % (lanes.size + 1), int(b) % (lanes.size + 1)))
        out.append((lanes.size, *map(lanes.chars_before, ranks)))
    return pd.DataFrame(out, columns=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """``docs`` with ``infilled``, a struct: the text rewritten for infilling, its form and its parts' sizes.

    ``percent`` of the texts are cut after two lines drawn by a hash of seed and
    id. Of these, ``suffix_first`` percent start with the suffix (form ``spm``), the
    others with the prefix (``psm``). Empty texts and those that hold a mark
    stay as they are (``plain``). Fields: n (lines), form, prefix_chars, middle_chars
    (null if plain) and output. Null texts count as empty, a null id as an
    empty one; repeated rows are cut alike; other columns stay.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cut = F.pandas_udf(_cuts, "n long, first long, second long")(text, draw[0], draw[1])
    plain = (text == "") | (draw[2] % 100 >= percent)
    for mark in MARKS:
        plain = plain | text.contains(mark)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")

    out = docs.withColumn("infilled", F.struct(cut.alias("cut"), form.alias("form")))
    form, first, second = (F.col(f"infilled.{f}") for f in ("form", "cut.first", "cut.second"))
    part = lambda start, size: F.substring(text, (start + 1).cast("int"), size.cast("int"))
    prefix, middle, suffix = part(F.lit(0), first), part(first, second - first), part(second, F.length(text) - second)
    p, s, m = map(F.lit, MARKS)
    output = (F.when(form == "plain", text).when(form == "psm", F.concat(p, prefix, s, suffix, m, middle))
              .otherwise(F.concat(s, suffix, p, prefix, m, middle)))
    if_cut = lambda c: F.when(form != "plain", c)
    return out.withColumn("infilled", F.struct(
        F.col("infilled.cut.n").alias("n"), form.alias("form"), if_cut(first).alias("prefix_chars"),
        if_cut(second - first).alias("middle_chars"), output.alias("output")))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rewrote, from its output and form alone."""
    parts = F.split(output, "|".join(MARKS), -1)  # nothing stands before the first mark
    part = lambda i: F.get(parts, F.lit(i))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part(1), part(3), part(2)))
            .otherwise(F.concat(part(2), part(3), part(1))))


def infilling_digests(docs: DataFrame) -> DataFrame:
    """Per document: how it was cut, and digests of the rewritten text and of the text restored from it."""
    i = F.col("infilled")
    return fill_in_middle(docs.select("doc_id", "text")).select(
        "doc_id", i["n"].alias("n"), i["form"].alias("form"), i["prefix_chars"].alias("prefix_chars"),
        i["middle_chars"].alias("middle_chars"), F.sha2(i["output"], 256).alias("output_sha256"),
        F.sha2(restored(i["output"], i["form"]), 256).alias("restored_sha256"))
