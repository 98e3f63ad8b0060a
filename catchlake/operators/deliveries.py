"""Monitoring of landed deliveries: quality per batch folder and what corrected re-deliveries change.

Both work from landed lines.  Per-file facts (header verdict, malformed lines,
record and violation counts) are aggregated to one row per file first, so the
joins that follow are between small per-file tables; the comparison of a file's
copies joins their records on (file name, line number), a key that is unique
within a copy, so even a very large file spreads evenly over the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchlake.functions import measure
from catchlake.operators.quality.suite import VIOLATION_COLUMNS, layout_violation_counts
from catchlake.sources import csv

# Row rules reported per delivery.
DELIVERY_RULES = ("DQ-01", "DQ-02", "DQ-03", "DQ-04", "DQ-05", "DQ-06", "DQ-07", "DQ-08")


def batch_of(file_path):
    """The batch folder of a landed file: ``raw/<dataset>/batch=<stamp>/<name>`` → ``<stamp>``."""
    return F.regexp_extract(file_path, r"/batch=([^/]+)/", 1)


def quality_by_batch(lines: DataFrame) -> DataFrame:
    """Per dataset and batch folder: files, rejected files, records, malformed lines and rule violations."""
    files = csv.header_check(lines).withColumn("batch", batch_of(F.col("file_path")))
    malformed = csv.malformed_lines(lines).groupBy("file_path").agg(F.count(F.lit(1)).alias("n_malformed"))
    records = csv.parse_lines(lines)
    per_file_records = records.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_records"), *layout_violation_counts(DELIVERY_RULES))
    per_file = files.join(malformed, "file_path", "left").join(per_file_records, "file_path", "left")
    measures = ["n_records", "n_malformed", *[VIOLATION_COLUMNS[r] for r in DELIVERY_RULES]]
    return per_file.groupBy("dataset", "batch").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(~F.col("header_ok")).alias("n_rejected_files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in measures])


def redelivery_changes(lines: DataFrame) -> DataFrame:
    """For each superseded copy of a file: how the last landed copy differs, line by line.

    One row per earlier accepted copy of a file name that has a later copy:
    lines in each copy, lines present in both (same line number), lines whose
    tonnes text changed, and the summed change of numeric tonnes.
    """
    copies = (csv.file_headers(lines).where(F.col("header_ok"))
              .withColumn("name", csv.file_name_of(F.col("file_path"))))
    latest = copies.groupBy("name").agg(F.max(F.struct("landed_at", "file_path")).alias("w"),
                                          F.count_distinct("file_path").alias("n_copies")) \
        .where("n_copies > 1").select("name", F.col("w.file_path").alias("latest_path"))
    older = (copies.join(latest, "name").where(F.col("file_path") != F.col("latest_path"))
             .select("name", "dataset", F.col("file_path").alias("older_path"), "latest_path"))
    records = (csv.parse_lines(lines).select("file_path", "line_number", "tonnes")
               .withColumn("name", csv.file_name_of(F.col("file_path"))))
    old_rec = records.join(older.select("older_path"), records["file_path"] == older["older_path"], "left_semi") \
        .select("name", "line_number", F.col("file_path").alias("older_path"), F.col("tonnes").alias("old_t"))
    new_rec = records.join(latest, records["file_path"] == latest["latest_path"], "left_semi") \
        .select("name", "line_number", F.col("tonnes").alias("new_t"))
    both = old_rec.join(new_rec, ["name", "line_number"], "inner")
    diffs = both.groupBy("older_path").agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.count_if(~F.col("old_t").eqNullSafe(F.col("new_t"))).alias("n_tonnes_changed"),
        F.sum(measure("new_t") - measure("old_t")).alias("tonnes_delta"))
    old_n = old_rec.groupBy("older_path").agg(F.count(F.lit(1)).alias("n_lines_older"))
    new_n = new_rec.groupBy("name").agg(F.count(F.lit(1)).alias("n_lines_latest"))
    return (older.join(old_n, "older_path", "left").join(new_n, "name", "left").join(diffs, "older_path", "left")
            .select(F.col("name").alias("file_name"), "dataset", "older_path", "latest_path",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_lines_older", "n_lines_latest", "n_matched", "n_tonnes_changed")],
                    "tonnes_delta"))
