"""Value scores and churn risk: ranks, ties, learning, and no leak from later lines."""

import datetime as dt
import random
from decimal import Decimal
from ledgerline.plans import retention

LINES = "customer_id string, order_date date, status string, amount decimal(18,4)"
TODAY = dt.date(2024, 6, 30)


def lines_of(seed=5, customers=400):
    """Made-up history: each customer buys at a steady rate of their own."""
    random.seed(seed)
    out = []
    for c in range(customers):
        day, gap = TODAY, random.choice([20, 60, 300, 900])
        while (day := day - dt.timedelta(days=1 + int(random.expovariate(1 / gap)))) > dt.date(2021, 1, 1):
            out.append((f"C{c}", day, random.choice(["completed"] * 4 + ["refunded"]), Decimal(5)))
    return out + [("C0", TODAY, "pending", None), (None, TODAY, "completed", None)]


def risks(spark, lines):
    orders = spark.createDataFrame(lines, LINES)
    history = retention.purchase_history(orders)
    flags = spark.createDataFrame([(f"C{c}", c % 2 == 0) for c in range(400)] + [(None, True)],
                                  "customer_id string, churned boolean")
    return {r.customer_id: r for r in retention.churn_risk(flags, history).collect()}


def test_backtest_ranks_lapsed_customers_higher(spark):
    lines = lines_of()
    cut = TODAY - dt.timedelta(days=90)
    found = risks(spark, lines)
    bought = {c for c, day, status, _ in lines if status == "completed" and day >= cut}
    before = {c for c, day, status, _ in lines if status == "completed" and day < cut and c}
    assert {c for c, r in found.items() if r.backtest_risk is not None} == before
    assert all(0 < r.churn_risk < 1 for r in found.values())
    lapsed = [found[c].backtest_risk for c in before - bought]
    stayed = [found[c].backtest_risk for c in before & bought]
    wins = sum((a > b) + (a == b) / 2 for a in lapsed for b in stayed)
    assert wins / (len(lapsed) * len(stayed)) > 0.8


def test_later_and_undated_lines_never_reach_the_backtest(spark):
    lines = lines_of()
    cut = TODAY - dt.timedelta(days=90)
    changed = [x for x in lines if x[1] < cut or x[1] == TODAY]
    changed += [(f"C{c}", cut + dt.timedelta(days=c % 80), "completed", Decimal(10 ** 6)) for c in range(0, 400, 3)]
    changed += [(f"C{c}", None, "completed", Decimal(1)) for c in range(0, 400, 7)]
    random.shuffle(changed)
    one, two = risks(spark, lines), risks(spark, changed)
    told = lambda found: {c: r.backtest_risk for c, r in found.items() if r.backtest_risk is not None}
    assert told(one) == told(two)
    assert any(one[c].churn_risk != two[c].churn_risk for c in one if c in two)


def test_no_dated_order_means_no_scores(spark):
    assert risks(spark, [("C1", None, "completed", Decimal(1))]) == {}
