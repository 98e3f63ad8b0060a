"""Alerts for landed files with a wrong header or too many dirty lines.

The stream keeps one row of counts per file, so a file may land in any number of parts
and in any order.  Each micro-batch writes the new standing of the files it touched into a
folder of its own; a batch that runs again after a failure replaces it.  A file's
last standing decides whether it has an alert now, and the whole log tells when alerts were
raised and withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchlake.operators.quality.suite import layout_violations
from catchlake.sources import csv
from catchlake.streaming.landing import landed_lines, path_in, read_written

BAD_HEADER, DIRTY_LINES = "bad_header", "dirty_lines"
#: A file whose share of clean lines is lower has an alert.
LEAST_CLEAN_PERCENT = 80
#: A record that breaks one of these is not clean.
ALERT_RULES = ("DQ-01", "DQ-02", "DQ-03", "DQ-04", "DQ-05", "DQ-06", "DQ-07")
STANDINGS_DDL = ("file_path string, dataset string, reason string, landed_at timestamp, n_lines bigint, n_clean bigint, "
                 "batch_id bigint")


def _clean(rules: tuple[str, ...]) -> Column:
    broken = F.lit(False)
    for violation in layout_violations(rules).values():
        broken = broken | violation
    return ~broken


def file_standings(lines: DataFrame, rules: tuple[str, ...] = ALERT_RULES,
                   least_clean: int = LEAST_CLEAN_PERCENT) -> DataFrame:
    """Each file's data lines, clean ones, and the reason for an alert (NULL: none).

    Works on a table or a stream of raw lines.  Lines are split by the layout of their folder's
    dataset, whether or not the header has landed yet; without it a file has a bad header.
    """
    text = csv.strip_cr(F.col("line"))
    is_data = (F.col("line_number") > 1) & (text != "")
    split = lines.select("file_path", "landed_at", "line_number", "line", text.alias("text"), is_data.alias("is_data"),
                         csv.dataset_of(F.col("file_path")).alias("dataset"),
                         F.when(is_data, F.transform(csv.raw_fields(text), csv.unquote)).alias("fields"))
    records = split.select("file_path", "landed_at", "dataset", "is_data",
                           F.when(F.col("line_number") == 1, csv.header_ok(F.col("dataset"), F.col("line"))).alias("header_ok"),
                           csv.well_formed(F.col("text"), F.col("fields"), F.col("dataset")).alias("well_formed"),
                           *csv.record_columns())
    counts = records.groupBy("file_path", "dataset").agg(
        F.max("header_ok").alias("header_ok"), F.max("landed_at").alias("landed_at"), F.count_if("is_data").alias("n_lines"),
        F.count_if(F.col("is_data") & F.col("well_formed") & _clean(rules)).alias("n_clean"))
    accepted = F.coalesce("header_ok", F.lit(False))
    return counts.select(
        "file_path", "dataset",
        F.when(~accepted, BAD_HEADER).when(F.col("n_clean") * 100 < F.col("n_lines") * least_clean, DIRTY_LINES).alias("reason"),
        "landed_at", "n_lines", F.when(accepted, F.col("n_clean")).otherwise(0).alias("n_clean"))


def alert_stream(spark: SparkSession, landing_path: str, root: str, checkpoint: str | None = None,
                 max_files_per_trigger: int | None = None) -> None:
    """Bring the alerts below ``root`` up to date with every landed file available now."""
    lines = landed_lines(spark, landing_path, max_files_per_trigger)

    def write(standings: DataFrame, batch_id: int) -> None:
        standings.write.mode("overwrite").parquet(path_in(root, "standings", f"batch_id={batch_id}"))

    query = (file_standings(lines).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint or path_in(root, "checkpoints", "alerts"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The files that have an alert now."""
    standings = read_written(spark, path_in(root, "standings"), STANDINGS_DDL)
    columns = [c for c in standings.columns if c not in ("file_path", "batch_id")]
    last = standings.groupBy("file_path").agg(F.max_by(F.struct(*columns), "batch_id").alias("last"))
    return last.select("file_path", "last.*").where(F.col("reason").isNotNull())


def read_alert_changes(spark: SparkSession, root: str) -> DataFrame:
    """When each file's alert was raised, changed its reason (``reason``) or was withdrawn (NULL), by micro-batch."""
    before = F.lag("reason").over(Window.partitionBy("file_path").orderBy("batch_id"))
    standings = read_written(spark, path_in(root, "standings"), STANDINGS_DDL).withColumn("before", before)
    return standings.where(~F.col("before").eqNullSafe(F.col("reason"))).select("file_path", "batch_id", "before", "reason")
