"""Money amounts: strict parsing into decimals and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.text import strip_unicode

#: Plain decimal text: optional sign, digits with an optional point, optional
#: exponent. Thousands separators, currency signs, hex floats, 'NaN' and 'inf'
#: do not match.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

AMOUNT_TYPE = DecimalType(18, 4)


def parse_amount(c: Column | str, dtype: DecimalType = AMOUNT_TYPE, trimmed: bool = False
                 ) -> Column:
    """Decimal amount from text; junk, non-finite and overflowing values become null."""
    text = F.col(c) if isinstance(c, str) else c
    if not trimmed:
        text = strip_unicode(text)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(dtype))


def exact_sum_as_double(c: Column | str) -> Column:
    """Aggregate: exact decimal sum, 0 when empty or all null, returned as a double.

    Summing decimals keeps totals independent of partitioning and addition order.
    """
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")
