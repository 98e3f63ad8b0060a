"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is written as Parquet
and read back as the next stage's documents.  All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlake.datasets import read_table
from catchlake.llm import common, jobs, mixing, packing, quality_model, simhash, substring_dedup


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the trained quality model accepts."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = quality_model.score_documents(docs, labels, F.lit(True))
    return common.keep_ids(docs, scores.where("score >= 0.5").select("doc_id"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document, by id, of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs)
    return common.keep_ids(docs, groups.where("doc_id = component_id").select("doc_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return substring_dedup.without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or cut to their source's target weight."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the tokenised documents with their place in the training sequences."""
    return packing.pack_documents(docs, jobs.vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result of the last."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = common.staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
