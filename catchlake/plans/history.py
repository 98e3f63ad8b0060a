"""Past versions of the catch records, one for each day on which deliveries landed.

Every accepted copy of a file is stored once and never changed.  A version is the list of copies
that count at the end of its day, and follows from when each copy came in:

* ``<root>/records/<n>`` holds the records of the copies that publication ``n`` added,
* ``<root>/copies/<n>`` lists these copies; it is committed last, so a publication counts whole or not at all.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchlake.datasets import ALL_CATCH_COLUMNS
from catchlake.functions import measure
from catchlake.sources import csv
from catchlake.sources.commits import commit, committed, next_number

COPIES_DDL = ("file_path string, name string, dataset string, landed_at timestamp, version_date date, "
              "n_records bigint, n_numeric bigint, sum_tonnes double")
RECORDS_DDL = ", ".join(["file_path string", "line_number bigint", *(f"{c} string" for c in ALL_CATCH_COLUMNS),
                         "version_date date", "dataset string"])


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def published_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every published copy and the version that it came with."""
    paths = committed(spark, f"{root}/copies")
    return spark.read.schema(COPIES_DDL).parquet(*paths) if paths else spark.createDataFrame([], COPIES_DDL)


def publish(lines: DataFrame, root: str) -> None:
    """Add a version for each day on which accepted copies landed since the last publication.

    A copy lands with its latest line.  Copies published before are left as they are, so running
    this again adds nothing.  A copy that is first seen after its day was published joins the
    version after the last one, since published versions do not change.
    """
    spark = lines.sparkSession
    known = published_copies(spark, root)
    last = known.agg(F.max("version_date")).first()[0]
    landed = lines.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
    day = utc_day(F.col("landed_at"))
    new = csv.file_headers(lines).where("header_ok").select("file_path", "dataset").distinct().join(landed, "file_path").join(
        known, "file_path", "left_anti").select(
        "file_path", csv.file_name_of(F.col("file_path")).alias("name"), "dataset", "landed_at",
        (F.greatest(day, F.date_add(F.lit(last), 1)) if last else day).alias("version_date"))
    if new.isEmpty():
        return
    path = f"{root}/records/{next_number(spark, f'{root}/copies')}"
    (csv.parse_lines(lines).join(new.select("file_path", "version_date"), "file_path").hint("rebalance", "version_date", "dataset")
     .write.mode("overwrite").partitionBy("version_date", "dataset").parquet(path))
    held = spark.read.schema(RECORDS_DDL).parquet(path).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_records"), F.count(measure("tonnes")).alias("n_numeric"), F.sum(measure("tonnes")).alias("sum_tonnes"))
    none = F.lit(0).cast("bigint")
    commit(new.join(held, "file_path", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("n_records", "n_numeric")}), f"{root}/copies")


def read_version(spark: SparkSession, root: str, day: date) -> DataFrame:
    """The records as they were at the end of ``day``: those of the last copy of each file name until then."""
    copies = published_copies(spark, root).where(F.col("version_date") <= F.lit(day))
    counting = copies.groupBy("name").agg(F.max(F.struct("landed_at", "file_path")).alias("last")).select("last.file_path")
    paths = [p.replace("/copies/", "/records/") for p in committed(spark, f"{root}/copies")]
    if not paths:
        records = spark.createDataFrame([], RECORDS_DDL)
    else:
        records = spark.read.schema(RECORDS_DDL).parquet(paths[0])
        for p in paths[1:]:
            records = records.unionByName(spark.read.schema(RECORDS_DDL).parquet(p))
    return records.where(F.col("version_date") <= F.lit(day)).join(counting, "file_path", "left_semi").select(
        "file_path", "line_number", "dataset", *ALL_CATCH_COLUMNS)


def history(spark: SparkSession, root: str) -> DataFrame:
    """What each version held of each dataset: counting copies, those that came with it, records and summed tonnes."""
    copies = published_copies(spark, root)
    # A copy counts until a later one of its name comes in.
    later = Window.partitionBy("name").orderBy("landed_at", "file_path").rowsBetween(1, Window.unboundedFollowing)
    spans = copies.withColumn("until", F.min("version_date").over(later)).where("until is null or until > version_date")
    added = spans.groupBy("dataset", "version_date", "until").agg(
        F.count(F.lit(1)).alias("n_files"), *(F.sum(c).alias(c) for c in ("n_records", "n_numeric", "sum_tonnes")))
    last = copies.agg(F.max("version_date")).first()[0]
    end = F.coalesce(F.date_sub("until", 1), F.lit(last).cast("date"))
    daily = added.withColumn("day", F.explode(F.sequence("version_date", end))).join(
        copies.select(F.col("version_date").alias("day")).distinct(), "day")
    return daily.groupBy("day", "dataset").agg(
        F.sum("n_files").alias("n_files"), F.sum(F.when(F.col("version_date") == F.col("day"), F.col("n_files")).otherwise(0)).alias("n_landed"),
        F.sum("n_records").alias("n_records"), F.when(F.sum("n_numeric") > 0, F.sum("sum_tonnes")).alias("total_tonnes")).withColumnRenamed(
        "day", "version_date")
