"""Revenue expected per product category in the coming months."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.cleaning import clean_order_lines
from ledgerline.plans.enrich import join_products
from ledgerline.plans.reports import monthly_revenue_by

#: Months forecast at a time, and full months that the backtest covers.
AHEAD = 3
#: Numbers of past months whose mean may serve as the forecast; the first wins ties.
WINDOWS = (12, 24, 6, 3)
#: Earlier forecasts by which the window is chosen.
TRIALS = 4


def _months_later(month: dt.date, n: int) -> dt.date:
    number = month.year * 12 + month.month - 1 + n
    return dt.date(number // 12, number % 12 + 1, 1)


def _past(monthly: DataFrame, start: dt.date) -> DataFrame:
    """(category, past): revenue of the months before ``start``, the latest first, 0 for empty months."""
    age = F.months_between(F.lit(start), F.to_date(F.concat("order_year_month", F.lit("-01")))).cast("int")
    months = max(WINDOWS) + AHEAD * TRIALS
    entry = F.when(age.between(1, months), F.struct(age, "total_revenue"))
    revenue = F.map_from_entries(F.collect_list(entry))
    return (monthly.groupBy("category").agg(revenue.alias("revenue"))
            .select("category", F.transform(F.sequence(F.lit(1), F.lit(months)), lambda i: F.coalesce(
                F.try_element_at("revenue", i), F.lit(0.0))).alias("past")))


def _mean(past: Column, skip: int, months: int) -> Column:
    return F.aggregate(F.slice(past, skip + 1, months), F.lit(0.0), lambda a, x: a + x) / months


def expected_revenue(past: DataFrame) -> Column:
    """Mean monthly revenue over as many months as would have forecast the last year best.

    The choice is made once for all categories: single ones have too few months to tell a trend from chance.
    """
    def error(months: int) -> Column:
        misses = [F.abs(F.get("past", F.lit(AHEAD * t - i)) - _mean(F.col("past"), AHEAD * t, months))
                  for t in range(1, TRIALS + 1) for i in range(1, AHEAD + 1)]
        return F.sum(sum(misses, F.lit(0.0)).cast("decimal(38,4)"))  # exact, so reruns choose alike

    errors = past.agg(*[error(w) for w in WINDOWS]).first()
    best = min(range(len(WINDOWS)), key=lambda i: errors[i] or 0)
    return _mean(F.col("past"), 0, WINDOWS[best])


def category_revenue_forecast(fields: DataFrame, catalog: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Per category: actual and forecast revenue of the last three full months, forecasts of the next three.

    ``fields`` are parsed order lines without filled amounts; store them first. The backtest is
    made from the lines dated before its months alone. These are cleaned by themselves, since a
    missing amount filled by a median over all lines would let later prices in. ``store`` writes
    a table and reads it back. Without any dated line there are no rows.
    """
    today = fields.agg(F.max("order_date")).first()[0]
    after = (today or dt.date(2000, 1, 1)) + dt.timedelta(days=1)
    after = after.replace(day=1)  # the month after the last full one
    start = _months_later(after, -AHEAD)
    monthly = lambda lines: store(monthly_revenue_by(join_products(clean_order_lines(lines), catalog), "category"))

    now = _past(monthly(fields), after)
    then = _past(monthly(fields.where(F.col("order_date") < F.lit(start))), start)
    then = then.select("category", expected_revenue(then).alias("backtest"))
    row = lambda n, actual, forecast: F.struct(
        F.lit(_months_later(after, n).isoformat()[:7]).alias("order_year_month"),
        actual.cast("double").alias("actual_revenue"), forecast.alias("forecast_revenue"))
    rows = [row(-n, F.get("past", F.lit(n - 1)), F.coalesce("backtest", F.lit(0.0))) for n in range(AHEAD, 0, -1)]
    rows += [row(n, F.lit(None), expected_revenue(now)) for n in range(AHEAD)]
    return now.join(then, "category", "left").select("category", F.inline(F.array(*rows)))
