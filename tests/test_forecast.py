"""Category forecasts: which months they cover, no leak from later lines, and accuracy on the extracts."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerline import jobs
from ledgerline.plans import forecast

LINES = ("line_no long, order_id string, customer_id string, product string, amount decimal(18,4), order_date date, "
         "status string, order_year_month string, loaded_at timestamp")


@pytest.fixture()
def run(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    catalog = spark.createDataFrame([("1", "Mug", "Kitchen", "1"), ("2", "Bed", "Sleep", "1")],
                                    "product_id string, product_name string, category string, unit_price string")

    def forecasts(lines):
        rows = [(i, "o", "c", product, amount, day, "completed", day and day.isoformat()[:7], None)
                for i, (product, amount, day) in enumerate(lines)]
        found = forecast.category_revenue_forecast(spark.createDataFrame(rows, LINES), catalog, lambda df: df.checkpoint())
        return {(r.category, r.order_year_month): (r.actual_revenue, r.forecast_revenue) for r in found.collect()}
    return forecasts


def history(last):
    rng = random.Random(1)
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range((last - dt.date(2021, 1, 1)).days + 1)]
    return [("Mug", rng.choice([None, Decimal(rng.randrange(5, 15))]), d) for d in days]


def test_later_and_undated_lines_never_reach_the_backtest(run):
    lines = history(dt.date(2024, 5, 31))
    one = run(lines)
    months = ["2024-03", "2024-04", "2024-05", "2024-06", "2024-07", "2024-08"]
    assert sorted(one) == [("Kitchen", m) for m in months]
    assert [one["Kitchen", m][0] is None for m in months] == [False] * 3 + [True] * 3
    # Prices of the last months and of undated lines would move every median.
    early = [x for x in lines if x[2] < dt.date(2024, 3, 1)]
    later = [("Mug", Decimal(10 ** 6), dt.date(2024, 3, 1))] * 2000 + [("Mug", Decimal(10 ** 6), None)] * 2000
    two = run(early + later + [("Bed", Decimal(5), dt.date(2024, 5, 31))])
    assert [one["Kitchen", m][1] for m in months[:3]] == [two["Kitchen", m][1] for m in months[:3]]
    assert two["Kitchen", "2024-04"][0] == 0
    assert [two["Sleep", m] for m in months[:3]] == [(0, 0), (0, 0), (5, 0)]


def test_a_month_counts_once_it_has_ended(run):
    assert min(run(history(dt.date(2024, 2, 28)))) == ("Kitchen", "2023-11")
    assert min(run(history(dt.date(2024, 2, 29)))) == ("Kitchen", "2023-12")
    assert run([("Mug", Decimal(1), None)]) == {}


def test_about_as_good_as_the_mean_of_a_year(spark, data_root):
    d = f"{data_root}/sf0.1"
    rows = [r for r in jobs.category_revenue_forecast(spark, d).collect() if r.actual_revenue is not None]
    first = min(r.order_year_month for r in rows)
    year = [f"{int(first[:4]) - (m > int(first[5:]) - 1)}-{m:02}" for m in range(1, 13)]
    past = {}
    for r in jobs.monthly_revenue_by_category(spark, d).collect():
        if r.order_year_month in year:
            past[r.category] = past.get(r.category, 0) + r.total_revenue / 12
    missed = sum(abs(r.actual_revenue - r.forecast_revenue) for r in rows)
    assert missed <= 1.1 * sum(abs(r.actual_revenue - past.get(r.category, 0)) for r in rows)
