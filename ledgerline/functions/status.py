"""Order status vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import strip_unicode

#: Accepted spellings (trimmed, lower-cased) and the status each one means.
#: Anything else, and null, means 'pending'.
STATUS_SPELLINGS = {
    "complete": "completed",
    "completed": "completed",
    "done": "completed",
    "cancelled": "cancelled",
    "canceled": "cancelled",
    "refund": "refunded",
    "refunded": "refunded",
    "pending": "pending",
    "in progress": "pending",
    "processing": "pending",
    "on hold": "pending",
}
DEFAULT_STATUS = "pending"
STATUSES = ("completed", "pending", "cancelled", "refunded")


def normalize_status(c: Column | str, spellings: dict[str, str] = STATUS_SPELLINGS,
                     default: str = DEFAULT_STATUS, trimmed: bool = False) -> Column:
    """One of the four statuses, from a free-text status."""
    text = F.col(c) if isinstance(c, str) else c
    key = F.lower(text if trimmed else strip_unicode(text))
    by_status: dict[str, list[str]] = {}
    for spelling, status in spellings.items():
        by_status.setdefault(status, []).append(spelling)
    expr = None
    for status, words in by_status.items():
        cond = key.isin(*words)
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr.otherwise(F.lit(default))
