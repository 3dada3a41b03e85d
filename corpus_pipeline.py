"""Prepare a corpus for training: filter, deduplicate, redact, mix and encode it.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before kept and, but for the last, returns the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, credentials, mixing, simhash, toxicity
from ledgerline.llm.jobs import labels
from ledgerline.session import new_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below 0.7."""
    score = toxicity.toxic_score(docs, labels(spark, data_dir))
    return docs.where(score("text") < 0.7).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, whether or not ids are null or repeat."""
    return simhash.distinct_documents(docs.select(*COLUMNS), width=3, bits=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; every document stays."""
    found = docs.select(*COLUMNS).withColumn("found", credentials.secret_spans("text"))
    return (found.withColumn("text", credentials.redacted(F.col("text"), F.col("found")))
            .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target."""
    return (mixing.mix_sources(docs, carry=("text", "lang", "n_chars")).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and the text they decode to, per document of the mix."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over documents; each result is stored as Parquet in a new folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
