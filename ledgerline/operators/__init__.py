"""Table operators shared by the jobs."""

from ledgerline.operators.dedup import latest_per_key
from ledgerline.operators.median import exact_group_median, approx_group_median
from ledgerline.operators.joins import null_safe_left_join, null_safe_anti_join

__all__ = [
    "latest_per_key", "exact_group_median", "approx_group_median", "null_safe_left_join",
    "null_safe_anti_join",
]
