"""One function per corpus job: (spark, data_dir) -> DataFrame over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import (bpe, credentials, divergence, hashing_search, hilbert, host_rules, imatch, infilling,
                            mixing, quality, simhash, toxicity)
from ledgerline.llm.common import documents


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.score_quality(documents(spark, data_dir), labels(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixing.mix_sources(documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return simhash.near_duplicates(documents(spark, data_dir))


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return host_rules.judge_hosts(documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return credentials.scan_secrets(documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return toxicity.score_toxicity(documents(spark, data_dir), labels(spark, data_dir))


def term_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return imatch.compare_edited(documents(spark, data_dir))


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return hilbert.hilbert_shards(documents(spark, data_dir))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return bpe.token_digests(documents(spark, data_dir))


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return infilling.infilling_digests(documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashing_search.nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return divergence.source_divergence(documents(spark, data_dir))
