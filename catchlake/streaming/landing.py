"""Structured Streaming jobs over landed raw lines.

Landed lines (``file_path, line_number, line, landed_at``) arrive as files in a
landing folder; the file source picks them up in micro-batches and the
streaming checkpoint records which files are done, so a restart resumes where
it stopped.

``ingest_stream`` applies each micro-batch by ``foreachBatch``.  A batch only ever
writes folders of its own, so running it again after a failure replaces them:

* the header verdict of every file whose first line arrived,
* the records of its lines, partitioned by dataset and year,
* lines that cannot be parsed, and the batch's share of the running counts,
* lines of files whose first line has not arrived yet; the next batch takes them up.

A file may therefore arrive in any number of parts and in any order.  Which copy of a
re-delivered file counts is decided when records are read, by a join with the small
table of files: the last landed one.  Nothing written is ever rewritten, so a batch costs
what its own lines cost.

``landing_volume_stream`` is a windowed streaming aggregation of arrival volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlake.datasets import ALL_CATCH_COLUMNS
from catchlake.functions import measure, year_int
from catchlake.operators.quality.suite import layout_violation_counts
from catchlake.sources import csv
from catchlake.sources.parquet import stored_text, write_partitioned, written

RAW_LINES_SCHEMA = "file_path string, line_number bigint, line string, landed_at timestamp"
STREAM_RULES = ("DQ-01", "DQ-02", "DQ-03", "DQ-05", "DQ-06", "DQ-07", "DQ-08")
HEADERS_DDL = "file_path string, dataset string, landed_at timestamp, header_ok boolean"
RECORDS_DDL = ", ".join(["file_path string", "line_number bigint", *(f"{c} string" for c in ALL_CATCH_COLUMNS if c != "year"),
                         "batch_id bigint", "dataset string", "year string"])


#: Size of the landed files that one micro-batch takes up.
BATCH_BYTES = 128 << 20


def landed_lines(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the raw lines below ``landing_path``.

    A micro-batch takes up files of ``BATCH_BYTES`` in all, so that a backlog of many small files
    costs by its size and not by their number.  ``max_files_per_trigger`` limits their number instead.
    """
    reader = spark.readStream.schema(RAW_LINES_SCHEMA)
    if max_files_per_trigger is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(landing_path)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_path)


def path_in(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_written(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet files below ``path``, or no rows where nothing was written yet."""
    return spark.read.schema(ddl).parquet(path) if _exists(spark, path) else spark.createDataFrame([], ddl)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current records: those of the last landed copy of every file name, in csv_scan's column order."""
    records = read_written(spark, path_in(root, "records"), RECORDS_DDL).withColumn("year", stored_text(F.col("year")))
    return records.join(winners(spark, root), "file_path", "left_semi").select(
        "file_path", "line_number", "dataset", *ALL_CATCH_COLUMNS)


_FILE_TOTALS_DDL = ("file_path string, dataset string, year string, n_records bigint, n_numeric bigint, "
                    "sum_tonnes double")


def winners(spark: SparkSession, root: str) -> DataFrame:
    """The counting copy of every file name seen so far: the accepted copy landed last."""
    accepted = read_written(spark, path_in(root, "state", "headers"), HEADERS_DDL).where("header_ok").withColumn(
        "name", csv.file_name_of(F.col("file_path")))
    return (accepted.groupBy("name").agg(F.max(F.struct("landed_at", "file_path")).alias("w"))
            .select("name", F.col("w.file_path").alias("file_path")))


def read_yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Records and unrounded tonnes per dataset and integer year of the current records.

    Each accepted file's contribution per stored year text is written once, when
    the file lands; the totals add up the contributions of the counting copies.
    A correction therefore never rewrites a total, and the sums stay exact.
    """
    contributions = read_written(spark, path_in(root, "results", "file_totals"), _FILE_TOTALS_DDL)
    counting = contributions.join(winners(spark, root).select("file_path"), "file_path", "left_semi")
    agg = (counting.select("dataset", year_int("year").alias("year"), "n_records", "n_numeric", "sum_tonnes")
           .where(F.col("year").isNotNull())
           .groupBy("dataset", "year")
           .agg(F.sum("n_records").alias("n_records"), F.sum("n_numeric").alias("n_numeric"),
                F.sum("sum_tonnes").alias("t")))
    return agg.select("dataset", "year", F.col("n_records").cast("bigint").alias("n_records"),
                      F.when(F.col("n_numeric") > 0, F.col("t")).alias("total_tonnes"))


def read_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running rule-violation counts over every landed copy: the sum of the per-batch counts."""
    log = spark.read.parquet(path_in(root, "results", "quality_counts"))
    measures = [c for c in log.columns if c.startswith("n_")]
    return log.groupBy("dataset").agg(*[F.sum(c).cast("bigint").alias(c) for c in measures])


def _apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    # The landed files are read again for the headers, which takes less time than to keep their lines.
    lines, headers = _with_headers(batch, batch_id, root)
    parsed = csv.sort_out_lines(lines, headers=headers).persist()
    try:
        malformed = parsed.where(F.col("reason").isNotNull())
        malformed.select("file_path", "line_number", F.col("malformed").alias("line"), "reason").write.mode("overwrite").parquet(
            path_in(root, "quarantine", "malformed", f"batch_id={batch_id}"))
        _write_records(parsed.where(F.col("reason").isNull()).drop("malformed", "reason"), batch_id, root)
    finally:
        parsed.unpersist()


def _with_headers(batch: DataFrame, batch_id: int, root: str) -> tuple[DataFrame, DataFrame]:
    """The lines to process now, with earlier ones that waited, and the verdicts on their files' headers.

    The table of all files is read only if some line's header is not in this batch.  The verdicts
    are read back from their files, whose size tells Spark that lines need no shuffle to meet them.
    """
    spark = batch.sparkSession
    verdicts = written(csv.file_headers(batch), path_in(root, "state", "headers", f"batch_id={batch_id}"))
    verdicts.where(~F.col("header_ok")).write.mode("overwrite").parquet(
        path_in(root, "quarantine", "headers", f"batch_id={batch_id}"))
    lines = batch.unionByName(read_written(spark, path_in(root, "state", "waiting", f"batch_id={batch_id - 1}"), RAW_LINES_SCHEMA))
    late = lines.join(verdicts, "file_path", "left_anti")
    if late.isEmpty():
        return lines, verdicts
    known = read_written(spark, path_in(root, "state", "headers"), HEADERS_DDL)
    late.join(known, "file_path", "left_anti").select(*batch.columns).write.mode("overwrite").parquet(
        path_in(root, "state", "waiting", f"batch_id={batch_id}"))
    return lines, known


def _write_records(records: DataFrame, batch_id: int, root: str) -> None:
    tag = f"batch_id={batch_id}"
    # Per-file contributions to the yearly totals, and with them the quality counts of every landed copy.
    quality = layout_violation_counts(STREAM_RULES)
    per_file = written(records.groupBy("file_path", "dataset", "year")
                       .agg(F.count(F.lit(1)).alias("n_records"), F.count(measure("tonnes")).alias("n_numeric"),
                            F.sum(measure("tonnes")).alias("sum_tonnes"), *quality), path_in(root, "results", "file_totals", tag))
    counts = ["n_records", *per_file.columns[-len(quality):]]
    (per_file.groupBy("dataset").agg(*[F.sum(c).alias(c) for c in counts])
     .write.mode("overwrite").parquet(path_in(root, "results", "quality_counts", tag)))
    write_partitioned(records, path_in(root, "records", tag), "dataset", "year")


def ingest_stream(spark: SparkSession, landing_path: str, root: str, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = None) -> None:
    """Process every landed file available now into ``<root>/records`` and the result tables.

    Restartable: the streaming checkpoint records finished micro-batches, and each
    batch's writes are idempotent, so a batch re-run after a failure changes nothing.
    """
    lines = landed_lines(spark, landing_path, max_files_per_trigger)
    query = (lines.writeStream
             .foreachBatch(lambda df, batch_id: _apply_batch(df, batch_id, root))
             .option("checkpointLocation", checkpoint or path_in(root, "checkpoints", "ingest"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Records and contributing files per dataset and stored year text in the current records."""
    return (read_current(spark, root).groupBy("dataset", "year")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_path").alias("n_files")))


def landing_volume_stream(spark: SparkSession, landing_path: str, root: str, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Files and non-empty data lines landed per dataset and UTC hour of arrival.

    The stream counts lines per file and one-hour tumbling window of ``landed_at``, so a
    file that arrives in parts, or without its first line, counts once in each hour it
    lands in.  The result is rewritten each micro-batch (complete mode); the state holds
    one row per file and hour.
    """
    lines = landed_lines(spark, landing_path, max_files_per_trigger)
    per_file = lines.groupBy("file_path", F.window("landed_at", "1 hour").alias("w")).agg(
        F.count_if((F.col("line_number") > 1) & (csv.strip_cr(F.col("line")) != "")).alias("n_lines"))
    out_path = path_in(root, "results", "landing_volume")

    def write(df: DataFrame, batch_id: int) -> None:
        (df.groupBy(csv.dataset_of(F.col("file_path")).alias("dataset"), F.col("w.start").alias("window_start"))
         .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("n_lines"))
         .write.mode("overwrite").parquet(out_path))

    query = (per_file.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint or path_in(root, "checkpoints", "landing_volume"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out_path)
