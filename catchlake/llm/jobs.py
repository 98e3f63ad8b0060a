"""Runnable corpus jobs, each ``(spark, tables_dir) -> DataFrame`` over the tables' whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlake.datasets import read_table
from catchlake.llm import (divergence, mixing, packing, phrases, quality_model, quality_rules, simhash, substring_dedup, topk,
                           url_filter)
from catchlake.llm.common import tidy_session


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measurements, failure bits and the keep verdict of every document."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def held_out():
    """True for the third of the documents that the quality model never learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of two thirds of them."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score_documents(read_table(spark, tables_dir, "documents"), labels, ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with target weights per source takes of every document."""
    return mixing.mix(read_table(spark, tables_dir, "documents"))


#: Rules on host and path prefix: ``(host, path, verdict)``.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block verdict of every page's URL, with the rule that decided."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return topk.top_k(read_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0)


def vocabulary() -> str:
    """Rank file of the byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary())


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of fifty words or more that documents share with earlier ones."""
    return substring_dedup.shared_passages(read_table(spark, tables_dir, "documents"))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's use of words is from the others of its language, and the terms it over-uses."""
    return divergence.compare_sources(read_table(spark, tables_dir, "documents"))


def find_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases of two or three words that belong together."""
    return phrases.collocations(read_table(tidy_session(spark), tables_dir, "documents"))
