"""How deliveries change character from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlake.datasets import SPECS
from catchlake.sources import csv

#: Measures differ in every record, so their mix of values tells nothing.
MEASURES = ("tonnes", "landed_value")


def delivery_drift(lines: DataFrame) -> DataFrame:
    """Per dataset, month of landing and column: missing values, values never seen before, and the shift of the value mix.

    ``drift`` is half the summed change of the values' shares since the dataset's last month with
    records: 0 for the same mix, 1 for nothing in common.  One aggregate over (column, month,
    value) serves all figures; a frequent value is summed up in every task before it is shuffled.
    """
    records = csv.parse_lines(lines, also=("landed_at",)).withColumn(
        "month", F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int")), "month"))
    columns = None
    for s in SPECS:
        own = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in s.columns if c not in MEASURES))
        columns = F.when(F.col("dataset") == s.name, own) if columns is None else columns.when(F.col("dataset") == s.name, own)
    counts = records.select("dataset", "month", F.inline(columns)).groupBy("dataset", "column_name", "month", "value").agg(F.count(F.lit(1)).alias("n"))
    sizes = records.groupBy("dataset", "month").agg(F.count(F.lit(1)).alias("n_records"))
    order = Window.partitionBy("dataset").orderBy("month")
    months = sizes.select("dataset", "month", "n_records", F.lag("month").over(order).alias("previous"), F.lead("month").over(order).alias("following"))

    # Each count stands in its own month and, as the one before, in the next; first sightings need no other month.
    seen = Window.partitionBy("dataset", "column_name", "value")
    shares = counts.withColumn("first", F.min("month").over(seen)).join(months, ["dataset", "month"]).withColumn("share", F.col("n") / F.col("n_records"))
    now = shares.select("dataset", "column_name", "month", "value", "share", F.col("n").alias("own"),
                        (F.col("first") == F.col("month")).alias("new"))
    before = shares.where("following is not null").select(
        "dataset", "column_name", F.col("following").alias("month"), "value", (-F.col("share")).alias("share"), F.lit(0).cast("bigint").alias("own"),
        F.lit(False).alias("new"))
    changes = now.unionByName(before).groupBy("dataset", "month", "column_name", "value").agg(
        F.sum("share").alias("change"), F.sum("own").alias("own"), F.max("new").alias("new"))
    per_column = changes.groupBy("dataset", "month", "column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("own")).otherwise(0)).alias("n_null"),
        F.count_if(F.col("new") & F.col("value").isNotNull()).alias("n_new"), (F.sum(F.abs("change")) / 2).alias("moved"))
    later = F.col("previous").isNotNull()
    return per_column.join(months, ["dataset", "month"]).select(
        "dataset", "month", "column_name", "n_records", (F.col("n_null") * 100 / F.col("n_records")).alias("null_pct"),
        F.when(later, F.col("n_new")).alias("n_new_values"), F.when(later, F.col("moved")).alias("drift"))
