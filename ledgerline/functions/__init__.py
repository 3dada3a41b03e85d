"""Column rules: each function takes and returns a ``Column``; none runs Python per row."""

from ledgerline.functions.text import (
    MISSING_TOKENS, clean_text, missing_to_null, strip_unicode, blank_to_null,
    normalize_email, is_valid_email, fill_unknown,
)
from ledgerline.functions.dates import (
    SIGNUP_DATE_FORMATS, ORDER_DATE_FORMATS, parse_mixed_date, read_date_formats, in_date_range,
    year_month,
)
from ledgerline.functions.status import STATUS_SPELLINGS, normalize_status
from ledgerline.functions.amounts import AMOUNT_PATTERN, parse_amount, exact_sum_as_double
