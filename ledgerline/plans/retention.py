"""How customers come back: cohorts, repeat purchases, value scores and churn risk.

All of it counts completed orders. Customers are known by their id alone, and a
busy account is reduced to one row per task before any shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import score_bounds, score_from_bounds
from ledgerline.plans.reports import CHURN_DAYS, completed

#: Scores run from 1 to this.
SCORES = 5
#: Steps per doubling of the number of orders, or of their age, that the churn model tells apart.
STEPS = 4


def _months(c: str) -> Column:
    """Months since year 0 of a 'yyyy-MM' text."""
    return (F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")).cast("bigint")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: customers who bought, and for how much.

    Lines are first summed per customer and month, so each customer's first
    month is found among a few rows. All of a cohort bought in month 0, which
    therefore gives its size.
    """
    monthly = (completed(orders).where("order_year_month is not null and customer_id is not null")
               .groupBy("customer_id", "order_year_month").agg(F.sum("amount").alias("amount")))
    first = F.min("order_year_month").over(Window.partitionBy("customer_id"))
    cells = (monthly.withColumn("cohort_month", first)
             .groupBy("cohort_month", (_months("order_year_month") - _months("cohort_month")).alias("months_after"))
             .agg(F.count("*").alias("active_customers"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue")))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_after", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        F.col("revenue").cast("double").alias("total_revenue"))


def repeat_purchase_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per region: known customers, those who bought, and those who bought in several months."""
    months = (completed(orders).where("order_year_month is not null and customer_id is not null")
              .groupBy("customer_id").agg(F.min("order_year_month").alias("first"), F.max("order_year_month").alias("last")))
    known = customers.where("customer_id is not null").select("customer_id", "region")
    return (known.join(months, "customer_id", "left").groupBy("region")
            .agg(F.count("*").alias("customers"), F.count("first").alias("buyers"),
                 F.count_if(F.col("first") < F.col("last")).alias("repeat_buyers"))
            .withColumn("repeat_purchase_rate", F.col("repeat_buyers") / F.col("customers")))


def buying_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per known customer with a dated completed line: days since the last, completed lines and exact spend."""
    today = orders.agg(F.max("order_date")).scalar()
    bought = (completed(orders).where("customer_id is not null").groupBy("customer_id")
              .agg(F.max("order_date").alias("last"), F.count("*").alias("completed_rows"),
                   F.coalesce(F.sum("amount"), F.lit(0)).alias("spend")).where("last is not null"))
    return (bought.join(customers.select("customer_id"), "customer_id")
            .select("customer_id", F.datediff(today, "last").cast("bigint").alias("recency_days"),
                    "completed_rows", "spend"))


def customer_value_scores(buyers: DataFrame, scores: int = SCORES) -> DataFrame:
    """Scores for recency, frequency and spend by the share of buyers who do worse.

    ``buyers`` comes from :func:`buying_customers` and is read once per measure,
    so store it first. Equal values get equal scores.
    """
    measures = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("completed_rows"),
                "spend_score": F.col("spend")}
    found = {name: score_from_bounds(value, score_bounds(buyers, value, scores).scalar(), scores)
             for name, value in measures.items()}
    return buyers.select("customer_id", "recency_days", "completed_rows",
                         F.col("spend").cast("double").alias("completed_spend"),
                         *[c.alias(name) for name, c in found.items()])


# ----------------------------------------------------------------------------- churn risk

def purchase_history(orders: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Per customer id: completed lines and the last of them, as known on three days.

    Day 2 is the day after the latest order of any status, so nothing is left
    out; day 1 is the first day of the ``days`` up to that order, and day 0 as
    long before day 1. ``n0`` to ``n2`` count the lines dated before each day,
    ``age0`` to ``age2`` are the days from the last of them.
    """
    today = orders.agg(F.max("order_date")).scalar()
    day = [F.date_sub(today, 2 * days + 1), F.date_sub(today, days), F.date_add(today, 1)]
    before = [F.col("order_date") < d for d in day]
    found = (completed(orders).where("customer_id is not null and order_date is not null").groupBy("customer_id")
             .agg(*[F.count_if(b).alias(f"n{i}") for i, b in enumerate(before)],
                  *[F.max(F.when(b, F.col("order_date"))).alias(f"last{i}") for i, b in enumerate(before)]))
    return found.select("customer_id", "n0", "n1", "n2",
                        *[F.datediff(day[i], f"last{i}").alias(f"age{i}") for i in range(3)])


def _traits(at: int) -> tuple[Column, Column]:
    """How much and how recently a customer bought before day ``at``, on logarithmic scales."""
    return F.log2(F.col(f"n{at}").cast("double")), F.log2(1 + F.col(f"age{at}") / 30)


def fit_lapse(history: DataFrame, at: int) -> np.ndarray:
    """Weights (constant, frequency, age) of the chance to buy nothing between day ``at`` and the next.

    A logistic regression on whole counts per cell of the two traits. The table
    of cells is small whatever the number of customers, and counts make the fit
    independent of how rows are spread over tasks.
    """
    cell = [F.round(t * STEPS).cast("int").alias(name) for t, name in zip(_traits(at), ("often", "old"))]
    rows = (history.where(F.col(f"n{at}") > 0).groupBy(*cell)
            .agg(F.count("*").alias("n"), F.count_if(F.col(f"n{at + 1}") == F.col(f"n{at}")).alias("lapsed"))
            .orderBy("often", "old").collect())
    cells = np.array([tuple(r) for r in rows], float).reshape(-1, 4)
    x = np.column_stack([np.ones(len(cells)), cells[:, :2] / STEPS])
    n, lapsed = cells[:, 2], cells[:, 3]
    w, hold = np.zeros(3), np.diag([0.1, 1.0, 1.0])  # a weak pull towards "no effect"
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (lapsed - n * p) - hold @ w
        w = w + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + hold, gradient)
    return w


def _lapse_chance(weights: np.ndarray, at: int) -> Column:
    often, old = _traits(at)
    z = F.lit(float(weights[0])) + float(weights[1]) * often + float(weights[2]) * old
    return F.when(F.col(f"n{at}") > 0, 1 / (1 + F.exp(-z)))


def churn_risk(flags: DataFrame, history: DataFrame) -> DataFrame:
    """Chance that a buyer completes no order in the coming days, and the same told one period ago.

    ``history`` comes from :func:`purchase_history` (store it first), ``flags``
    from ``reports.churn_flags``. Today's risk is learned from who lapsed in the
    last period. The backtest is learned from the period before and applied to what was known
    when the last one began, so nothing dated later, and no amount, can reach it.
    """
    scored = history.select("customer_id", _lapse_chance(fit_lapse(history, 1), 2).alias("churn_risk"),
                            _lapse_chance(fit_lapse(history, 0), 1).alias("backtest_risk"))
    return scored.join(flags.select("customer_id", "churned"), "customer_id")
