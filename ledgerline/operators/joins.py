"""Joins where null keys match each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import quoted


def null_safe_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                        right_cols: list[str] | None = None) -> DataFrame:
    """Left join on ``left_key <=> right_key`` (null matches null).

    ``<=>`` is still planned as an equi-join (hash or sort-merge), so a hot key,
    including the null key, is split by adaptive skew-join handling rather than
    landing whole in one task.
    """
    r = right.alias("_r")
    cols = right_cols if right_cols is not None else [c for c in right.columns]
    joined = left.alias("_l").join(
        r, F.col(f"_l.{left_key}").eqNullSafe(F.col(f"_r.{right_key}")), "left")
    return joined.select(*[F.col(f"_l.{quoted(c)}") for c in left.columns],
                         *[F.col(f"_r.{quoted(c)}") for c in cols])


def null_safe_anti_join(left: DataFrame, right: DataFrame, left_key: str,
                        right_key: str) -> DataFrame:
    """Rows of ``left`` with no ``right`` row of an equal key (null equals null)."""
    return left.alias("_l").join(
        right.alias("_r"), F.col(f"_l.{left_key}").eqNullSafe(F.col(f"_r.{right_key}")),
        "left_anti")
