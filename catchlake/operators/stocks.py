"""Fish stocks: their status over the years, and catch of unnamed taxa spread over the named ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlake.functions import measure, year_int
from catchlake.functions.sqltext import T, Y

FIRST_YEAR, LAST_YEAR = 1950, 2018
#: Common name under which catch of unknown species is booked.
UNIDENTIFIED = "Marine fishes nei"


def stock_status_by_year(entity_df: DataFrame) -> DataFrame:
    """Number and tonnes of stocks that are developing, exploited, overexploited or collapsed, per year.

    A stock is a species in an area.  Its catch of a year is compared with its peak: above half
    is exploited, lower is developing before the peak year, and after it overexploited down to a
    tenth and collapsed below.  Years without catch after the first count as zero.  A stock's
    history is one row with at most one entry a year, so the gaps are filled without a join.
    """
    rows = (entity_df.where(F.col("area_name").isNotNull() & F.col("scientific_name").isNotNull()
                            & (F.col("common_name") != UNIDENTIFIED))
            .select("area_name", "scientific_name", year_int("year").alias("year"), measure("tonnes").alias("t"))
            .where(F.col("year").between(FIRST_YEAR, LAST_YEAR) & F.col("t").isNotNull()))
    yearly = rows.groupBy("area_name", "scientific_name", "year").agg(F.sum("t").alias("y"))
    stocks = (yearly.groupBy("area_name", "scientific_name")
              .agg(F.map_from_entries(F.collect_list(F.struct("year", "y"))).alias("catches"),
                   F.min("year").alias("first_year"), F.max(F.struct("y", (-F.col("year")).alias("earliest"))).alias("top"))
              .select("catches", "first_year", F.col("top.y").alias("peak"), (-F.col("top.earliest")).alias("peak_year"))
              .where("peak > 0"))
    years = stocks.select("*", F.explode(F.sequence("first_year", F.lit(LAST_YEAR))).alias("year"))
    years = years.withColumn("y", F.coalesce(F.col("catches")[F.col("year")], F.lit(0.0)))
    status = (F.when(F.col("y") > 0.5 * F.col("peak"), "exploited")
              .when(F.col("year") < F.col("peak_year"), "developing")
              .when(F.col("y") >= 0.1 * F.col("peak"), "overexploited")
              .otherwise("collapsed"))
    return years.groupBy("year", status.alias("status")).agg(
        F.count(F.lit(1)).alias("n_stocks"), F.sum("y").alias("total_tonnes"))


STOCK_STATUS_BY_YEAR_SQL = f"""
WITH r AS (SELECT area_name AS a, scientific_name AS s, {Y} AS year, {T} AS t FROM catch_entity
           WHERE area_name IS NOT NULL AND scientific_name IS NOT NULL AND common_name <> '{UNIDENTIFIED}'),
g AS (SELECT a, s, year, sum(t) AS y FROM r
      WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND t IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT a, s, min(year) AS first_year, max(y) AS peak FROM g GROUP BY 1, 2 HAVING max(y) > 0),
k AS (SELECT p.a, p.s, first_year, peak, min(year) AS peak_year
      FROM p JOIN g ON p.a = g.a AND p.s = g.s AND g.y = p.peak GROUP BY 1, 2, 3, 4),
f AS (SELECT a, s, peak, peak_year, c.year::INTEGER AS year
      FROM k JOIN range({FIRST_YEAR}, {LAST_YEAR} + 1) c(year) ON c.year >= first_year),
h AS (SELECT f.*, coalesce(g.y, 0) AS y FROM f LEFT JOIN g ON f.a = g.a AND f.s = g.s AND f.year = g.year)
SELECT year, CASE WHEN y > 0.5 * peak THEN 'exploited' WHEN year < peak_year THEN 'developing'
                  WHEN y >= 0.1 * peak THEN 'overexploited' ELSE 'collapsed' END AS status,
       count(*) AS n_stocks, sum(y) AS total_tonnes
FROM h GROUP BY 1, 2
"""


def unidentified_catch_allocation(eez_df: DataFrame, high_seas_df: DataFrame) -> DataFrame:
    """Tonnes per area, year and taxon, with the taxon's share of the catch that names no taxon.

    The share follows the recorded tonnes of the same area and year.  Where nothing is identified,
    one row with a null taxon holds the catch, so no tonnes are lost.  Shares are worked out on
    the summed rows, of which an area and year has one per taxon.
    """
    columns = ["area_name", "year", "scientific_name", "common_name", "tonnes"]
    named = F.when(~F.col("common_name").eqNullSafe(F.lit(UNIDENTIFIED)), F.col("scientific_name"))
    rows = (eez_df.select(columns).unionByName(high_seas_df.select(columns))
            .select("area_name", year_int("year").alias("year"), named.alias("scientific_name"), measure("tonnes").alias("t"))
            .where(F.col("area_name").isNotNull() & F.col("year").isNotNull() & (F.col("t") > 0)))
    sums = rows.groupBy("area_name", "year", "scientific_name").agg(F.sum("t").alias("recorded_tonnes"))
    there = Window.partitionBy("area_name", "year")
    is_named = F.col("scientific_name").isNotNull()
    shared = (sums.withColumn("named", F.sum(F.when(is_named, F.col("recorded_tonnes"))).over(there))
              .withColumn("unnamed", F.sum(F.when(~is_named, F.col("recorded_tonnes"))).over(there)))
    share = F.when(is_named, F.col("unnamed") * F.col("recorded_tonnes") / F.col("named"))
    return shared.where(is_named | F.col("named").isNull()).select(
        "area_name", "year", "scientific_name", "recorded_tonnes", F.coalesce(share, F.lit(0.0)).alias("allocated_tonnes"))


UNIDENTIFIED_CATCH_ALLOCATION_SQL = f"""
WITH u AS (SELECT area_name, year, scientific_name, common_name, tonnes FROM catch_eez
           UNION ALL SELECT area_name, year, scientific_name, common_name, tonnes FROM catch_high_seas),
r AS (SELECT area_name AS a, {Y} AS y, {T} AS t, scientific_name AS s,
             scientific_name IS NOT NULL AND common_name IS DISTINCT FROM '{UNIDENTIFIED}' AS known FROM u),
v AS (SELECT * FROM r WHERE a IS NOT NULL AND y IS NOT NULL AND t > 0),
k AS (SELECT a, y, s, sum(t) AS t FROM v WHERE known GROUP BY 1, 2, 3),
n AS (SELECT a, y, sum(t) AS t FROM v WHERE NOT known GROUP BY 1, 2),
a AS (SELECT a, y, sum(t) AS t FROM k GROUP BY 1, 2)
SELECT k.a AS area_name, k.y AS year, k.s AS scientific_name, k.t AS recorded_tonnes,
       coalesce(n.t * k.t / a.t, 0) AS allocated_tonnes
FROM k JOIN a ON k.a = a.a AND k.y = a.y LEFT JOIN n ON k.a = n.a AND k.y = n.y
UNION ALL
SELECT n.a, n.y, NULL, n.t, 0 FROM n WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.a = n.a AND a.y = n.y)
"""
