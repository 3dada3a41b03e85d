"""Status changes and regional shifts on small histories, also when a busy group is split into blocks."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.running import greatest_so_far
from ledgerline.plans import history

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
LINES = "order_id string, customer_id string, line_no long, status string, amount decimal(18,4), loaded_at timestamp"


@pytest.mark.parametrize("width", [1, 7, 1000])
@pytest.mark.parametrize("peers", [True, False])
def test_greatest_so_far_does_not_depend_on_blocks(spark, width, peers):
    rng = random.Random(4)
    # Orders are distinct unless peers count, since rows before an equal one are not defined.
    at = [rng.randrange(60) for _ in range(200)] if peers else rng.sample(range(400), 200)
    rows = [(i, rng.choice(["a", "a", None, "b"]), t, rng.choice([None, rng.randrange(1000)])) for i, t in enumerate(at)]
    df = spark.createDataFrame(rows, "i int, k string, t int, v int")
    got = greatest_so_far(df, "k", "t", F.floor(F.col("t") / width), "v", peers).collect()
    before = lambda s, t: s <= t if peers else s < t
    want = {i: max((w for _, j, s, w in rows if j == k and before(s, t) and w is not None), default=None)
            for i, k, t, _ in rows}
    assert len(got) == len(rows) and {r.i: r.v for r in got} == want


@pytest.mark.parametrize("block", [1, 2, 1 << 20])
def test_status_changes_follow_line_order(spark, block):
    day = lambda n: NOON + dt.timedelta(days=n)
    orders = spark.createDataFrame([
        ("A", "c", 1, "pending", Decimal(1), day(0)), ("A", "c", 3, "completed", Decimal(2), day(4)),
        ("A", "c", 4, "completed", Decimal(3), day(5)), ("A", "c", 7, "pending", None, day(3)),
        ("A", "c", 9, "completed", Decimal(5), day(3)), ("B", "c", 2, "pending", Decimal(7), day(0)),
        ("B", None, 8, "completed", None, day(1)), ("a", "c", 5, "refunded", Decimal(1), day(1)),
        (None, "c", 6, "pending", Decimal(1), day(1)), (None, "c", 10, "completed", Decimal(1), day(1))], LINES)
    got = {tuple(r) for r in history.order_status_changes(orders, block).collect()}
    assert got == {("pending", "completed", 3, 2, 5 / 3, 7.0), ("completed", "pending", 1, 1, -2.0, 0.0)}
    assert history.order_status_changes(orders.limit(0)).count() == 0


def test_regions_as_known_when_lines_landed(spark):
    hour = lambda n: NOON + dt.timedelta(hours=n)
    records = spark.createDataFrame([
        ("c", 1, "North", dt.date(2020, 1, 1), hour(0)), ("c", 2, "South", dt.date(2021, 1, 1), hour(5)),
        ("c", 3, "East", None, hour(6)), (None, 4, "West", None, hour(1))],
        "customer_id string, line_no long, region string, signup_date date, loaded_at timestamp")
    customers = records.where("line_no in (2, 4)")
    line = lambda c, n, status="completed": ("o", c, n, status, Decimal(n), hour(n))
    orders = spark.createDataFrame([line("c", -1), line("c", 0), line("c", 4), line("c", 5), line("c", 9), line("c", 9),
                                    line("c", 3, "pending"), line(None, 0), line(None, 1), line("x", 8)], LINES)
    got = {tuple(r) for r in history.regional_revenue_shift(orders, records, customers).collect()}
    assert got == {("Unknown", "South", 1, -1.0), ("North", "South", 2, 4.0), ("South", "South", 3, 23.0),
                   ("Unknown", "West", 1, 0.0), ("West", "West", 1, 1.0), ("Unknown", "Unknown", 1, 8.0)}
    assert history.regional_revenue_shift(orders, records.limit(0), customers.limit(0)).collect()[0][:2] == ("Unknown", "Unknown")
