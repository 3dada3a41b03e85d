"""Resolve not-modified captures of a web archive to the full response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

#: Headers that describe the stored body or one connection; a 304 never changes them.
FIXED_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "transfer-encoding",
                 "connection", "keep-alive", "te", "trailer", "upgrade", "proxy-authenticate")


def canonical_url(url: Column) -> Column:
    """Host in lower case without scheme, www, default port or fragment; query parameters sorted."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^https?://(www\.)?|#.*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*", 0), r":(80|443)$", ""))
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def latest_earlier(captures: DataFrame) -> DataFrame:
    """(url_key, at, refers_to): for each URL and moment, the record of the latest full response before it.

    Captures of one moment are first merged. The moments are then cut into even ranges by URL and
    time, each of which is searched in one task and hands its last full response on to the next
    ranges of the URL. So a busy URL takes as many tasks as its share of the captures.
    """
    moments = (captures.where("url_key is not null and at is not null").groupBy("url_key", "at")
               .agg(F.max(F.when(F.col("status") == 200, F.col("record_id"))).alias("full")))
    moments = stored(moments.repartitionByRange("url_key", "at").withColumn("range", F.spark_partition_id()))
    so_far = lambda by, order: Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = moments.groupBy("url_key", "range").agg(
        F.max_by("full", F.when(F.col("full").isNotNull(), F.col("at"))).alias("full"))
    carried = ranges.select("url_key", "range", F.last("full", True).over(so_far(["url_key"], "range")).alias("carried"))
    own = F.last("full", True).over(so_far(["url_key", "range"], "at"))
    return (moments.withColumn("own", own).join(carried, ["url_key", "range"])
            .select("url_key", "at", F.coalesce("own", "carried").alias("refers_to")).where("refers_to is not null"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per capture with the full response that answers it and the headers in force.

    Reads record_id, url, at, status, headers (a map with lower-case names) and body. A 304 takes the
    latest earlier 200 of its canonical URL, if their ETag, or failing that Last-Modified, agree; without
    a validator on both sides it is taken on trust. ``outcome`` tells full, resolved, changed
    (validators differ), unresolved or other. A null URL or time resolves nothing, nor does a response
    without a record_id. Responses of the same moment count as not earlier; of several at one earlier
    moment the largest record_id answers. Repeated rows stay, and one copy of a repeated response answers.

    Only 304 captures are looked up; all others pass through with their bodies in place.
    """
    captures = captures.withColumn("url_key", canonical_url(F.col("url")))
    answers = latest_earlier(captures.select("record_id", "url_key", "at", "status").where("status in (200, 304)"))
    full = captures.where("status = 200 and record_id is not null").select(
        F.col("record_id").alias("refers_to"), F.col("headers").alias("full_headers"), F.col("body").alias("full_body"))
    if not full.groupBy("refers_to").count().where("count > 1").isEmpty():
        full = full.dropDuplicates(["refers_to"])
    rows = (captures.where("status = 304").select("record_id", "url_key", "at", "status", "headers")
            .join(answers, ["url_key", "at"], "left").join(full, "refers_to", "left"))
    has = lambda name: F.col("headers")[name].isNotNull() & F.col("full_headers")[name].isNotNull()
    agree = F.when(has("etag"), F.regexp_replace(F.col("headers")["etag"], "^W/", "")
                   == F.regexp_replace(F.col("full_headers")["etag"], "^W/", "")).when(
        has("last-modified"), F.col("headers")["last-modified"] == F.col("full_headers")["last-modified"]).otherwise(True)
    outcome = F.when(F.col("refers_to").isNull(), "unresolved").when(agree, "resolved").otherwise("changed")
    changes = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")),
                           lambda k, v: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter(F.coalesce("full_headers", F.create_map().cast("map<string,string>")),
                        lambda k, v: ~F.map_contains_key(changes, k))
    resolved = F.col("outcome") == "resolved"
    revisits = rows.withColumn("outcome", outcome).select(
        "record_id", "url_key", "at", "status", "outcome", F.when(resolved, F.col("refers_to")).alias("refers_to"),
        F.when(resolved, F.map_concat(kept, changes)).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("full_body")).alias("body"))
    others = captures.where("status != 304 or status is null").select(
        "record_id", "url_key", "at", "status", F.when(F.col("status") == 200, "full").otherwise("other").alias("outcome"),
        F.lit(None).cast(captures.schema["record_id"].dataType).alias("refers_to"), "headers", "body")
    return others.unionByName(revisits)
