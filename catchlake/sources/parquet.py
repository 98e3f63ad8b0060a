"""The processed zone: year-partitioned Parquet with every column stored as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catchlake.datasets import DatasetSpec
from catchlake.sources.csv import string_schema


#: Stands for an empty text in the name of a partition folder, which cannot hold one.
EMPTY_TEXT = "__EMPTY__"
#: Rows of a partition that one task makes distinct and writes to one file.
SHARE_ROWS = 500_000


def partition_text(value: Column) -> Column:
    """A text as a partition folder can hold it."""
    return F.when(value == "", EMPTY_TEXT).otherwise(value)


def stored_text(value: Column) -> Column:
    """The text that a partition folder's name stands for."""
    return F.replace(value, F.lit(EMPTY_TEXT), F.lit(""))  # unlike a condition, this leaves filters on NULL simple


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that later steps do not compute it again."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace the files at ``path`` with Parquet partitioned by text columns.

    Static overwrite replaces the whole folder, so partitions absent from ``df``
    disappear.  ``rebalance`` on the partition columns groups each partition's rows into
    few files, and adaptive execution splits a hot one over several tasks instead
    of sending it to one.  NULL partition values go to the default partition, empty
    texts to one named ``EMPTY_TEXT``, which :func:`read_partitioned` turns back.
    """
    named = {c: partition_text(F.col(c)) for c in partition_by}
    (df.withColumns(named).hint("rebalance", *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path))


def distinct_rows(df: DataFrame, partition_by: str, share_rows: int = SHARE_ROWS) -> DataFrame:
    """The distinct rows of ``df`` (NULL equals NULL), with those of a partition together in few tasks.

    Rows are dealt out once, by partition and share, which brings equal rows together as well as
    each partition's.  A partition of more than ``share_rows`` rows has several shares.
    """
    sizes = df.groupBy(F.col(partition_by).alias("__of")).agg(F.ceil(F.count(F.lit(1)) / share_rows).alias("__shares"))
    dealt = df.join(F.broadcast(sizes), F.col(partition_by).eqNullSafe(F.col("__of"))).withColumn(
        "__share", F.pmod(F.xxhash64(*df.columns), "__shares")).select(*df.columns, "__share")
    return dealt.repartition(partition_by, "__share").dropDuplicates().drop("__share")


def write_distinct(df: DataFrame, path: str, partition_by: str = "year") -> None:
    """Replace the dataset at ``path`` with the distinct rows of ``df``, partitioned by ``partition_by``."""
    rows = distinct_rows(df.withColumn(partition_by, partition_text(F.col(partition_by))), partition_by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType | str, *partition_by: str) -> DataFrame:
    """Read what :func:`write_partitioned` wrote."""
    return spark.read.schema(schema).parquet(path).withColumns({c: stored_text(F.col(c)) for c in partition_by})


def write_processed(df: DataFrame, path: str, partition_by: str = "year") -> None:
    """Replace the dataset at ``path`` with Parquet partitioned by ``partition_by``."""
    write_partitioned(df, path, partition_by)


def read_processed(spark: SparkSession, path: str, spec: DatasetSpec) -> DataFrame:
    """Read a processed dataset with its declared all-text schema (partition column last, as text)."""
    return read_partitioned(spark, path, string_schema(spec.processed_columns), spec.partition_by)
