"""Several ids of one customer, misspelled products, and the searches behind them, against plain Python."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.components import connected
from ledgerline.operators.near_text import near_pairs
from ledgerline.plans import cleaning, matching
from ledgerline.sources import extracts


def keep(df):
    return df.checkpoint()


@pytest.fixture(autouse=True)
def checkpoints(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


def groups(links):
    """Least member of each node's group, by merging sets."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_components_of_chains_stars_and_chance_links(spark):
    rng = random.Random(2)
    chain = [f"c{i:03}" for i in range(60)]
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [("hub", f"s{i}") for i in range(40)]
    links += [(f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(60)]
    links = [(a, b) for a, b in links if a != b] * 2
    got = connected(spark.createDataFrame(links, "a string, b string"), keep).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == groups(links)
    assert connected(spark.createDataFrame([], "a string, b string"), keep).count() == 0


@pytest.mark.parametrize("errors", [0, 1, 2, 3])
def test_no_near_pair_is_missed(spark, errors):
    rng = random.Random(errors)
    word = lambda n: "".join(rng.choice("abé") for _ in range(n))

    def misspelled(t):
        for _ in range(rng.randrange(errors + 2)):
            i = rng.randrange(len(t) + 1)
            t = rng.choice([t[:i] + "x" + t[i:], t[:i] + t[i + 1:], t[:i] + "\U0001f600" + t[i + 1:]])
        return t

    right = ["", "a", "ab"] + [word(n) for n in (3, 4, 5, 8, 16, 17, 18, 19, 20, 43, 44, 45, 46, 47, 90) for _ in range(4)]
    left = [misspelled(t) for t in right for _ in range(3)] + ["", None]
    as_table = lambda texts: spark.createDataFrame([(t,) for t in texts], "t string")
    got = near_pairs(as_table(left), as_table(right + [None]), errors).collect()
    want = {(a, b, d) for a in set(left) - {None} for b in set(right) if (d := edits(a, b)) <= errors}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_keys_of_near_texts_are_never_broadcast(spark):
    table = spark.range(50).selectExpr("concat('some name ', id) t")
    plan = near_pairs(table, table, 2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def persons(records, orders):
    """By hand: ids linked by their trimmed form and by valid addresses."""
    ids = {i for i in [r[0] for r in records] + orders if i is not None and i.strip()}
    links = [(("id", i.strip()), ("id", i.strip())) for i in ids]
    links += [(("id", i.strip()), ("mail", mail)) for i, mail, valid in records if valid and i is not None and i.strip()]
    root = groups(links)
    person = {i: root["id", i.strip()][1] for i in ids}
    size = lambda p: sum(q == p for q in person.values())
    return {(i, p, size(p)) for i, p in person.items() if size(p) > 1}


def test_identities_chain_over_ids_and_addresses(spark):
    # Made-up customers: blank ids, an address without an @, one that many share.
    records = [("A1", "x@shop.test", True), ("B2 ", "x@shop.test", True), ("B2", "y@shop.test", True),
               ("C3", "y@shop.test", True), ("c3", "none", False), ("D4", "none", False), (" ", "x@shop.test", True),
               (None, "y@shop.test", True), ("E5", None, False)] + [(f"M{i}", "all@shop.test", True) for i in range(30)]
    orders = ["\tC3", "E5", "E5 ", None, "", "F6"]
    table = spark.createDataFrame(records * 2, "customer_id string, email string, is_valid_email boolean")
    lines = spark.createDataFrame([(i,) for i in orders], "customer_id string")
    got = matching.customer_identities(table, lines, keep).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == persons(records, orders)
    assert ("\tC3", "A1", 5) in {tuple(r) for r in got}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identities_of_the_extracts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    records = cleaning.customer_fields(extracts.customer_extract(spark, d))
    orders = cleaning.drop_unrecoverable_orders(extracts.order_extract(spark, d))
    want = persons([tuple(r) for r in records.select("customer_id", "email", "is_valid_email").collect()],
                   [r[0] for r in orders.select("customer_id").distinct().collect()])
    assert want and {tuple(r) for r in jobs.customer_identities(spark, d).collect()} == want


def test_products_take_their_nearest_names(spark):
    orders = spark.createDataFrame([
        ("red mug", "completed", Decimal(2)), ("red mug", "pending", Decimal(4)), ("red mug", "completed", None),
        ("Rad Mug", "pending", Decimal(1)), ("Bed", "completed", Decimal(3)), ("Red Mug", "completed", Decimal(9)),
        ("Sofa", "completed", Decimal(1)), (None, "completed", Decimal(1))],
        "product string, status string, amount decimal(18,4)")
    catalog = spark.createDataFrame([("1", n, "c", "1") for n in ("Red Mug", "Red Mug", "Rod Mug ", "Bad", "Bid", " ", None)],
                                    "product_id string, product_name string, category string, unit_price string")
    got = {tuple(r) for r in matching.product_name_repair(orders, catalog).collect()}
    assert got == {("red mug", "Red Mug", 0, 3, 2.0), ("Rad Mug", "Red Mug", 1, 1, 0.0), ("Rad Mug", "Rod Mug ", 1, 1, 0.0),
                   ("Bed", "Bad", 1, 1, 3.0), ("Bed", "Bid", 1, 1, 3.0)}
    assert matching.product_name_repair(orders, catalog.limit(0)).count() == 0
    exact = matching.product_name_repair(orders, catalog, 0).select(F.col("product")).collect()
    assert [r.product for r in exact] == ["red mug"]
