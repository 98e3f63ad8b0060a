"""Exact order statistics per group without holding a group in one task.

The median and the median absolute deviation need the k-th smallest value of a
group.  Rows are first reduced to one per (group, value) with its count, so a very
frequent value is one row; running counts over those rows then tell which value
holds rank k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchlake.functions import measure
from catchlake.operators.running import join_null_safe, running_sums


def lower_medians(counts: DataFrame, value: str) -> DataFrame:
    """Per group ``g``: ``n`` and ``median``, the ceil(n/2)-th smallest ``value``.

    ``counts`` has one row per group and value, with ``copies``, how often it occurs.
    """
    sizes = counts.groupBy("g").agg(F.sum("copies").alias("n"))
    ranked = running_sums(counts, ["g"], [F.col(value)], {"last_rank": F.col("copies")})
    middle = F.ceil(F.col("n") / 2)
    holds = (F.col("last_rank") >= middle) & (F.col("last_rank") - F.col("copies") < middle)
    return join_null_safe(ranked, sizes, ["g"]).where(holds).select("g", "n", F.col(value).alias("median"))


def median_mad_outliers(df: DataFrame, group: str, value_expr: Column, factor: float = 10.0) -> DataFrame:
    """Per group: rows with a number, median, median absolute deviation and rows above median + factor × MAD.

    median = the ceil(n/2)-th smallest value; mad = the ceil(n/2)-th smallest
    |value - median|; a row is an outlier when mad > 0 and value > median + factor × mad.
    """
    rows = df.select(F.col(group).alias("g"), value_expr.alias("t")).where(F.col("t").isNotNull())
    values = rows.groupBy("g", "t").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    medians = lower_medians(values, "t").withColumnRenamed("median", "median_tonnes")
    apart = (join_null_safe(values, medians, ["g"])
             .groupBy("g", F.abs(F.col("t") - F.col("median_tonnes")).alias("d"))
             .agg(F.sum("copies").alias("copies")))
    mads = lower_medians(apart, "d").select("g", F.col("median").alias("mad_tonnes"))
    stats = join_null_safe(medians, mads, ["g"])
    is_out = (F.col("mad_tonnes") > 0) & (F.col("t") > F.col("median_tonnes") + factor * F.col("mad_tonnes"))
    return (join_null_safe(values, stats, ["g"]).groupBy("g", "n", "median_tonnes", "mad_tonnes")
            .agg(F.sum(F.when(is_out, F.col("copies")).otherwise(0)).alias("n_outliers"))
            .select(F.col("g").alias(group), F.col("n").alias("n_records"), "median_tonnes", "mad_tonnes",
                    "n_outliers"))


def tonnes_outliers(eez_df: DataFrame, factor: float = 10.0) -> DataFrame:
    """Implausibly large catch records per functional group by median and MAD."""
    return median_mad_outliers(eez_df, "functional_group", measure("tonnes"), factor)


TONNES_OUTLIERS_SQL = r"""
WITH r AS (SELECT functional_group AS g,
                  CASE WHEN regexp_full_match(trim(tonnes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN CAST(trim(tonnes) AS DOUBLE) END AS t FROM catch_eez),
v AS (SELECT * FROM r WHERE t IS NOT NULL),
s AS (SELECT g, t, row_number() OVER (PARTITION BY g ORDER BY t) AS rk, count(*) OVER (PARTITION BY g) AS n FROM v),
med AS (SELECT g, n, t AS median_tonnes FROM s WHERE rk = CAST(ceil(n / 2.0) AS BIGINT)),
d AS (SELECT v.g, v.t, abs(v.t - med.median_tonnes) AS dv FROM v JOIN med ON v.g IS NOT DISTINCT FROM med.g),
ds AS (SELECT g, dv, row_number() OVER (PARTITION BY g ORDER BY dv) AS rk, count(*) OVER (PARTITION BY g) AS n FROM d),
mad AS (SELECT g, dv AS mad_tonnes FROM ds WHERE rk = CAST(ceil(n / 2.0) AS BIGINT))
SELECT med.g AS functional_group, med.n AS n_records, median_tonnes, mad_tonnes,
       (SELECT count(*) FROM v WHERE v.g IS NOT DISTINCT FROM med.g AND mad_tonnes > 0
          AND v.t > median_tonnes + 10 * mad_tonnes) AS n_outliers
FROM med JOIN mad ON med.g IS NOT DISTINCT FROM mad.g
"""
