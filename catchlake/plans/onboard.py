"""Brings datasets nobody described into the processed zone, with columns from their files' own headers."""

from __future__ import annotations

import re
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchlake.sources import catalog, csv
from catchlake.sources.parquet import written


def read_headers(lines: DataFrame) -> DataFrame:
    """Per landed file: dataset, column names in order, and why it gives nothing, if so."""
    first = lines.where("line_number = 1").select("file_path", csv.strip_cr(F.regexp_replace("line", r"^\ufeff", "")).alias("header"))
    names = F.transform(csv.raw_fields(F.col("header")), lambda f: F.coalesce(F.lower(csv.unquote(f)), F.lit("")))
    files = lines.select("file_path").distinct().join(first, "file_path", "left").select(
        "file_path", csv.dataset_of(F.col("file_path")).alias("dataset"), "header", names.alias("names"))
    return files.select("file_path", "dataset", "names", F.when(F.col("dataset") == "", "no dataset folder").when(
        F.col("header").isNull(), "no first line").when(csv.unclosed_quote(F.col("header")), "header ends inside quotes").when(
        F.array_contains("names", ""), "empty column name").when(
        F.size(F.array_distinct("names")) < F.size("names"), "repeated column name").alias("problem"))


def read_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines of usable files, each with its values by column name."""
    text = csv.strip_cr(F.col("line"))
    data = lines.where("line_number > 1").select("file_path", "line_number", text.alias("text")).where("text != ''")
    parsed = data.join(headers.where("problem is null").select("file_path", "dataset", "names"), "file_path").withColumn(
        "fields", csv.raw_fields(F.col("text"))).where(~csv.unclosed_quote(F.col("text")) & (F.size("fields") <= F.size("names")))
    values = F.transform("names", lambda _, i: csv.unquote(F.get("fields", i)))
    return parsed.select("dataset", "file_path", "line_number", F.map_from_arrays("names", values).alias("values"))


def table_name(dataset: str) -> str:
    """A catalog name for a dataset folder; folders that only differ in special characters get different ones."""
    plain = re.sub(r"[^0-9a-z_]", "_", dataset.lower())
    return plain if plain == dataset else f"{plain}_{crc32(dataset.encode()):08x}"


def onboard(lines: DataFrame, root: str, database: str) -> DataFrame:
    """Write each dataset found in landed lines to ``<root>/processed/<dataset>`` and register it as a table of texts.

    A dataset has every column that any of its files names, NULL for files without it.  All landed
    copies and repeated lines count.  Files that give nothing are listed in ``<root>/rejected``
    with the reason.  Returns files, records and non-NULL values per dataset and column.
    """
    spark = lines.sparkSession
    headers = written(read_headers(lines), f"{root}/headers")
    headers.where("problem is not null").write.mode("overwrite").parquet(f"{root}/rejected")
    records = read_records(lines, headers)
    records.hint("rebalance", "dataset").write.mode("overwrite").partitionBy("dataset").parquet(f"{root}/staged")
    records = spark.read.schema(records.schema).parquet(f"{root}/staged")

    columns = headers.where("problem is null").select("dataset", F.explode("names").alias("column_name")).groupBy("dataset", "column_name").agg(
        F.count(F.lit(1)).alias("n_files"))
    catalog.ensure_database(spark, database)
    layouts = columns.groupBy("dataset").agg(F.sort_array(F.collect_list("column_name")).alias("names")).collect()  # one row per dataset
    for dataset, names in layouts:
        path = f"{root}/processed/{table_name(dataset)}"
        own = records.where(F.col("dataset") == dataset).select(*(F.col("values")[F.lit(n)].alias(n) for n in names))
        own.write.mode("overwrite").parquet(path)
        name = f"{database}.{table_name(dataset)}"
        catalog.drop_table(spark, name)
        catalog.register_files(spark, name, path)
    held = records.select("dataset", F.explode("values").alias("column_name", "value")).groupBy("dataset", "column_name").agg(
        F.count(F.lit(1)).alias("n_records"), F.count("value").alias("n_values"))
    none = F.lit(0).cast("bigint")
    return columns.join(held, ["dataset", "column_name"], "left").select(
        "dataset", "column_name", "n_files", F.coalesce("n_records", none).alias("n_records"), F.coalesce("n_values", none).alias("n_values"))
