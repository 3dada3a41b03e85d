"""Records that mean the same thing under different spellings: customers with several ids, misspelled products."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.amounts import exact_sum_as_double
from ledgerline.functions.text import strip_unicode
from ledgerline.operators.components import connected
from ledgerline.operators.joins import null_safe_anti_join
from ledgerline.operators.near_text import near_pairs
from ledgerline.plans.enrich import catalog_table


def customer_identities(records: DataFrame, orders: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every id of each customer who appears under several: the id, the person and the person's number of ids.

    ``records`` are all customer records with cleaned fields, ``orders`` the order lines. Ids belong to
    one person if they differ in outer whitespace only or if their records share a valid email address, also
    over several steps. Blank ids are left out. A person is named by the least trimmed id.

    An address links each of its ids to the least of them, so one that many ids share costs a link
    per id. ``store`` writes a table and reads it back (see :func:`~ledgerline.operators.components.connected`).
    """
    trimmed = strip_unicode("customer_id")
    ids = (records.select("customer_id").unionByName(orders.select("customer_id")).distinct()
           .withColumn("trimmed", trimmed).where("trimmed != ''"))
    emails = (records.where("is_valid_email").select(trimmed.alias("trimmed"), "email")
              .where("trimmed != ''").distinct())
    shared = (emails.groupBy("email").agg(F.min("trimmed").alias("least"), F.max("trimmed").alias("greatest"))
              .where("least < greatest"))
    links = emails.join(shared, "email").where("trimmed != least").select(F.col("trimmed").alias("a"), F.col("least").alias("b"))
    roots = connected(links, store)
    people = ids.join(roots, ids.trimmed == roots.node, "left").select(
        "customer_id", F.coalesce("root", "trimmed").alias("person_id"))
    several = people.groupBy("person_id").agg(F.count("*").alias("ids")).where("ids > 1")
    return people.join(several, "person_id").select("customer_id", "person_id", "ids")


def product_name_repair(orders: DataFrame, catalog: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each order product that no catalog row has: the nearest catalog names and the revenue at stake.

    Names are compared without outer whitespace and case. Products further than ``max_distance``
    edits from every name are absent; names equally near give a row each. Only products that
    equal no name in this plain form are searched for by their edits.
    """
    listed = catalog_table(catalog).select("product_name").distinct()
    lines = orders.where("product is not null").groupBy("product").agg(
        F.count("*").alias("order_rows"),
        exact_sum_as_double(F.when(F.col("status") == "completed", F.col("amount"))).alias("completed_revenue"))
    plain = lambda c: F.lower(strip_unicode(c))
    lost = null_safe_anti_join(lines, listed, "product", "product_name").withColumn("a", plain("product"))
    names = listed.withColumn("b", plain("product_name")).where("b != ''")
    same = F.col("a") == F.col("b")
    pairs = near_pairs(lost.join(names, same, "left_anti").select("a"), names.select("b"), max_distance)
    nearest = (pairs.withColumn("nth", F.rank().over(Window.partitionBy("a").orderBy("distance")))
               .where("nth = 1").drop("nth"))
    found = lost.join(names, same).withColumn("distance", F.lit(0).cast("bigint"))
    return found.unionByName(lost.join(nearest, "a").join(names, "b")).select(
        "product", "product_name", "distance", "order_rows", "completed_revenue")
