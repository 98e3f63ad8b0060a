"""Where every landed data line ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchlake.sources import csv
from catchlake.sources.parquet import written


def write_lineage(lines: DataFrame, path: str) -> DataFrame:
    """Store one row per data line: file, line number, dataset, outcome and, for current records, the year partition.

    File and line number are those of the processed record, so the table leads from each record to
    its line and from each line to what became of it.
    """
    return written(csv.trace_lines(lines), path)


def summarize(lineage: DataFrame) -> DataFrame:
    """Lines per file, outcome and year, with the first and last of them."""
    return lineage.groupBy("file_path", "outcome", "year", "dataset").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_number").alias("first_line"), F.max("line_number").alias("last_line"))
