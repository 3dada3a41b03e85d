"""Reading large CSV files in pieces, though quoted fields may hold line breaks.

A line of such a file may lie within a quoted field, which only the text before
it tells. So a first pass finds for each piece whether it would end within
a quoted field, if it began outside of one and if it began within one. Put in a row, these
answers tell how each piece begins. Then every task joins the lines of its piece to records, and Spark
parses them. A record that runs on into the next piece belongs to the piece where it begins.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_QUOTED = r'[^"]*+(?:""[^"]*+)*+'  # text within quotes; a doubled quote stands for one
_OPEN_END = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+"{_QUOTED}'
#: Lines that end within a quoted field, by whether they begin within one.
_ENDS_OPEN = {False: re.compile(_OPEN_END), True: re.compile(rf'{_QUOTED}(?:"[^,]*+,{_OPEN_END})?+')}


def ends_open(line: str, is_open: bool) -> bool:
    """Whether ``line`` ends within a quoted field, if it begins within one (``is_open``) or not."""
    return _ENDS_OPEN[is_open].fullmatch(line) is not None if '"' in line else is_open


def _by_piece(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[int, int], pd.DataFrame]]:
    """Each batch cut where a new piece begins; a task may read several pieces, one after the other."""
    for batch in batches:
        for piece, rows in batch.groupby(["file", "start"], sort=False):
            yield piece, rows


def _piece_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per piece: whether it ends within a quoted field, by how it begins, and whether its first line ends in CR."""
    found: dict[tuple[int, int], list[bool]] = {}
    for piece, rows in _by_piece(batches):
        ends = found.setdefault(piece, [False, True, bool(rows["cr"].iloc[0])])
        for line in rows["value"].dropna():
            ends[0], ends[1] = ends_open(line, ends[0]), ends_open(line, ends[1])
    yield pd.DataFrame([(*piece, *ends) for piece, ends in found.items()],
                       columns=["file", "start", "from_closed", "from_open", "cr"])


def _heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of pieces that begin within a quoted field: the lines up to the end of that record."""
    heads: dict[tuple[int, int], list[str]] = {}
    done = set()
    for piece, rows in _by_piece(batches):
        if piece not in done:
            for line in rows["value"]:
                heads.setdefault(piece, []).append(line)
                if not ends_open(line, True):
                    done.add(piece)
                    break
    yield pd.DataFrame([(*piece, "\n".join(lines), piece in done) for piece, lines in heads.items()],
                       columns=["file", "start", "head", "closed"])


def read_in_pieces(spark: SparkSession, path: str, schema: StructType, odd: str, number_col: str | None) -> DataFrame:
    """The rows of headered CSV files as ``schema``, all text, each file read by many tasks.

    ``odd`` is the last column of ``schema`` and takes the text of rows with more or fewer fields
    than the header. ``number_col``, if given, is added and rises by file name, then by place in the file.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    names = spark.createDataFrame([(name,) for name in text.inputFiles()], "name string")
    names = {r.file: r.name for r in names.select("name", F.xxhash64("name").alias("file")).collect()}
    lines = text.select(F.xxhash64(F.input_file_name()).alias("file"), F.input_file_block_start().alias("start"),
                        F.make_valid_utf8("value").alias("value"))
    has_quote = F.contains("value", F.lit('"'))
    marks = lines.select("file", "start", F.when(has_quote, F.col("value")).alias("value"),
                         F.endswith("value", F.lit("\r")).alias("cr"))
    ends = marks.mapInPandas(_piece_ends, "file long, start long, from_closed boolean, from_open boolean, cr boolean")
    begins_open, cr_files, is_open = {}, set(), False
    for row in sorted(ends.collect(), key=lambda r: (names[r.file], r.start)):
        is_open = is_open and row.start > 0
        begins_open[row.file, row.start] = is_open
        is_open = row.from_open if is_open else row.from_closed
        if row.start == 0 and row.cr:
            cr_files.add(row.file)

    heads = {}
    starts = [piece for piece, is_open in begins_open.items() if is_open]
    if starts:
        wanted = F.struct("file", "start").isin([F.struct(F.lit(f), F.lit(s).cast("long")) for f, s in starts])
        found = lines.where(wanted).mapInPandas(_heads, "file long, start long, head string, closed boolean")
        heads = {(r.file, r.start): (r.head, r.closed) for r in found.collect()}
    pieces = list(begins_open)
    nth = {piece: i for i, piece in enumerate(pieces)}
    header = schema.fieldNames()[:-1]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Whole records with their numbers; headers and empty lines are left out."""
        current, held, is_open, skip, count = None, [], False, False, 0

        def rest() -> list[str]:
            """The lines in later pieces that complete the record held at the end of this one."""
            found = []
            for piece in pieces[nth[current] + 1:]:
                if piece[0] != current[0] or piece not in heads:
                    break
                found.append(heads[piece][0])
                if heads[piece][1]:
                    break
            return found

        def finished(record: str) -> list[tuple[str, int]]:
            nonlocal count
            count += 1
            if current[0] in cr_files:
                record = record.removesuffix("\r")
            if current[1] == 0 and count == 1:
                found = next(csv.reader([record]), [])
                if [c.lower() for c in found] != [c.lower() for c in header]:
                    raise ValueError(f"{names[current[0]]} has another header: {', '.join(found)}")
                return []
            return [(record, (nth[current] << 33) + count)] if record else []

        for piece, rows in _by_piece(batches):
            out = []
            if piece != current:
                if held:
                    out += finished("\n".join(held + rest()))
                current, held, count = piece, [], 0
                is_open = skip = begins_open[piece]
            for line in rows["value"]:
                is_open = ends_open(line, is_open)
                if skip:  # the end of a record of the piece before
                    skip = is_open
                elif is_open:
                    held.append(line)
                elif held:
                    out += finished("\n".join([*held, line]))
                    held = []
                else:
                    out += finished(line)
            yield pd.DataFrame(out, columns=["record", "number"])
        if held:
            yield pd.DataFrame(finished("\n".join(held + rest())), columns=["record", "number"])

    parsed = F.from_csv("record", F.lit(", ".join(f"`{c.replace('`', '``')}` string" for c in schema.fieldNames())),
                        {"escape": '"', "multiLine": "true", "lineSep": "\n", "mode": "PERMISSIVE",
                         "columnNameOfCorruptRecord": odd})
    rows = lines.mapInPandas(records, "record string, number long").select(parsed.alias("row"), "number")
    return rows.select("row.*", *([F.col("number").alias(number_col)] if number_col else []))
