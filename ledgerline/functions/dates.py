"""Mixed-format date parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_unicode

#: Signup date spellings, tried in order. Slashes after the year are year-first,
#: slashes before it day-first; dashes before the year are month-first.
SIGNUP_DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "M-d-yyyy", "yyyy/M/d")
#: Order date spellings, tried in order (no year-first slash form).
ORDER_DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "M-d-yyyy")

#: Dates outside this range are treated as unreadable (the span of a
#: nanosecond timestamp, which downstream pandas consumers can hold).
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"


def _shape(fmt: str) -> str:
    """Whole-text regex for a pattern: four-digit year, one- or two-digit M and d."""
    out = []
    for token in re.findall(r"y+|M+|d+|[^yMd]", fmt):
        if token.startswith("y"):
            out.append("[0-9]{4}")
        elif token[0] in "Md":
            out.append("[0-9]{1,2}")
        else:
            out.append(re.escape(token))
    return "^" + "".join(out) + "$"


def read_date_formats(c: Column | str, formats: tuple[str, ...] = ORDER_DATE_FORMATS,
                      trimmed: bool = False) -> Column:
    """Date read by the first format that matches the whole trimmed text, else null.

    Each format is guarded by a shape regex, because Spark's lenient ``M`` and
    ``d`` also accept three digits and ``yyyy`` accepts signed five-digit years.
    ``try_to_date`` then rejects impossible dates such as 31/02. The result is
    not yet limited to :data:`MIN_DATE`..:data:`MAX_DATE` (see :func:`in_date_range`).
    """
    text = F.col(c) if isinstance(c, str) else c
    if not trimmed:
        text = strip_unicode(text)
    return F.coalesce(*[
        F.when(text.rlike(_shape(fmt)), F.try_to_date(text, fmt)) for fmt in formats
    ])


def in_date_range(c: Column | str) -> Column:
    """The date when within :data:`MIN_DATE`..:data:`MAX_DATE`, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.between(F.lit(MIN_DATE).cast("date"), F.lit(MAX_DATE).cast("date")), c)


def parse_mixed_date(c: Column | str, formats: tuple[str, ...] = ORDER_DATE_FORMATS,
                     trimmed: bool = False) -> Column:
    """Date read by the first accepted format, within the supported range, else null.

    For wide tables prefer staging :func:`read_date_formats` in its own column
    and applying :func:`in_date_range` to it, so the parse runs once per row.
    """
    return in_date_range(read_date_formats(c, formats, trimmed))


def year_month(c: Column | str) -> Column:
    """'yyyy-MM' of a date; null stays null."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM")
