"""Time-series and ranking questions over yearly catch.

All of them first aggregate the fact rows to one row per (key, year) or
(key, decade) with a partially aggregated shuffle, so the windows that follow
work on small aggregated rows: a hot entity contributes at most one row per year.
Per-group top-k uses ``row_number() <= k``, which Spark turns into a local group
limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlake.functions import decade, measure, pct, year_int
from catchlake.functions.sqltext import T, Y, decade_sql
from catchlake.operators.running import running_sums


def _entity_year_totals(global_df: DataFrame, lo: int | None = None, hi: int | None = None,
                        numbers_only: bool = False) -> DataFrame:
    rows = (global_df.select("fishing_entity", year_int("year").alias("year"), measure("tonnes").alias("t"))
            .where(F.col("fishing_entity").isNotNull() & F.col("year").isNotNull()))
    if lo is not None:
        rows = rows.where(F.col("year").between(lo, hi))
    if numbers_only:
        rows = rows.where(F.col("t").isNotNull())
    return rows.groupBy("fishing_entity", "year").agg(F.sum("t").alias("total_tonnes"))


def entity_yoy_change(global_df: DataFrame) -> DataFrame:
    """Each entity's yearly tonnes, the previous year's tonnes and the percent change."""
    per_year = _entity_year_totals(global_df)
    w = Window.partitionBy("fishing_entity").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.lag("total_tonnes").over(w)
    out = per_year.select("fishing_entity", "year", "total_tonnes",
                          F.when(prev_year == F.col("year") - 1, prev_total).alias("prev_tonnes"))
    change = F.try_divide((F.col("total_tonnes") - F.col("prev_tonnes")) * 100.0,
                          F.when(F.col("prev_tonnes") != 0, F.col("prev_tonnes")))
    return out.withColumn("change_pct", change)


ENTITY_YOY_CHANGE_SQL = f"""
WITH g AS (SELECT fishing_entity, {Y} AS year, sum({T}) AS total_tonnes FROM catch_global
           WHERE fishing_entity IS NOT NULL AND {Y} IS NOT NULL GROUP BY 1, 2)
SELECT a.fishing_entity, a.year, a.total_tonnes, b.total_tonnes AS prev_tonnes,
       (a.total_tonnes - b.total_tonnes) * 100.0 / NULLIF(b.total_tonnes, 0) AS change_pct
FROM g a LEFT JOIN g b ON a.fishing_entity = b.fishing_entity AND b.year = a.year - 1
"""


def top_countries_by_decade(global_df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` entities with the most tonnes in each decade."""
    rows = (global_df.select("fishing_entity", decade(year_int("year")).alias("decade"),
                             measure("tonnes").alias("t"))
            .where(F.col("fishing_entity").isNotNull() & F.col("decade").isNotNull()))
    agg = (rows.groupBy("decade", "fishing_entity").agg(F.sum("t").alias("total_tonnes"))
           .where(F.col("total_tonnes").isNotNull()))
    w = Window.partitionBy("decade").orderBy(F.desc("total_tonnes"), F.asc("fishing_entity"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("decade", "rank", "fishing_entity", "total_tonnes")


TOP_COUNTRIES_BY_DECADE_SQL = f"""
WITH g AS (SELECT {decade_sql(Y)} AS decade, fishing_entity, sum({T}) AS total_tonnes FROM catch_global
           WHERE fishing_entity IS NOT NULL AND {Y} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY total_tonnes DESC, fishing_entity)
                     AS INTEGER) AS rank
      FROM g WHERE total_tonnes IS NOT NULL)
SELECT decade, rank, fishing_entity, total_tonnes FROM r WHERE rank <= 5
"""


def catch_trend_rolling(global_df: DataFrame, lo: int = 1950, hi: int = 2018, span: int = 5) -> DataFrame:
    """World tonnes per valid year and the mean over the ``span`` years ending there."""
    per_year = (global_df.select(year_int("year").alias("year"), measure("tonnes").alias("t"))
                .where(F.col("year").between(lo, hi))
                .groupBy("year").agg(F.sum("t").alias("total_tonnes")))
    # One row per year: the window runs over at most (hi - lo + 1) rows.
    w = Window.orderBy("year").rangeBetween(-(span - 1), 0)
    return per_year.withColumn("rolling_5y_avg", F.avg("total_tonnes").over(w))


CATCH_TREND_ROLLING_SQL = f"""
WITH g AS (SELECT {Y} AS year, sum({T}) AS total_tonnes FROM catch_global
           WHERE {Y} BETWEEN 1950 AND 2018 GROUP BY 1)
SELECT year, total_tonnes,
       avg(total_tonnes) OVER (ORDER BY year RANGE BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_5y_avg
FROM g
"""


def entity_pareto(global_df: DataFrame) -> DataFrame:
    """Entities ranked by all-time tonnes with the cumulative share of the total."""
    agg = (global_df.where(F.col("fishing_entity").isNotNull()).groupBy("fishing_entity")
           .agg(F.sum(measure("tonnes")).alias("total_tonnes"))
           .where(F.col("total_tonnes").isNotNull()))
    ranked = running_sums(agg, [], [F.desc("total_tonnes"), F.asc("fishing_entity")],
                          {"rank": F.lit(1), "running": F.col("total_tonnes")})
    grand = ranked.agg(F.sum("total_tonnes").alias("grand"))
    return ranked.crossJoin(F.broadcast(grand)).select(
        "fishing_entity", F.col("rank").cast("int").alias("rank"), "total_tonnes",
        pct(F.col("running"), F.col("grand")).alias("cumulative_pct"))


ENTITY_PARETO_SQL = f"""
WITH g AS (SELECT fishing_entity, sum({T}) AS total_tonnes FROM catch_global
           WHERE fishing_entity IS NOT NULL GROUP BY 1 HAVING sum({T}) IS NOT NULL)
SELECT fishing_entity,
       CAST(row_number() OVER (ORDER BY total_tonnes DESC, fishing_entity) AS INTEGER) AS rank,
       total_tonnes,
       sum(total_tonnes) OVER (ORDER BY total_tonnes DESC, fishing_entity
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100.0
         / NULLIF(sum(total_tonnes) OVER (), 0) AS cumulative_pct
FROM g
"""


def entity_area_top(entity_df: DataFrame, k: int = 3) -> DataFrame:
    """For the fishing-entity dataset, the ``k`` areas with the most tonnes in each decade."""
    rows = (entity_df.select("area_name", "area_type", decade(year_int("year")).alias("decade"),
                             measure("tonnes").alias("t"))
            .where(F.col("decade").isNotNull() & F.col("area_name").isNotNull()))
    agg = (rows.groupBy("decade", "area_name")
           .agg(F.sum("t").alias("total_tonnes"), F.min("area_type").alias("area_type"))
           .where(F.col("total_tonnes").isNotNull()))
    w = Window.partitionBy("decade").orderBy(F.desc("total_tonnes"), F.asc("area_name"))
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("decade", "rank", "area_name", "area_type", "total_tonnes")


ENTITY_AREA_TOP_SQL = f"""
WITH g AS (SELECT {decade_sql(Y)} AS decade, area_name, sum({T}) AS total_tonnes, min(area_type) AS area_type
           FROM catch_entity WHERE {Y} IS NOT NULL AND area_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY total_tonnes DESC, area_name)
                     AS INTEGER) AS rank
      FROM g WHERE total_tonnes IS NOT NULL)
SELECT decade, rank, area_name, area_type, total_tonnes FROM r WHERE rank <= 3
"""


def entity_trend_slope(global_df: DataFrame, lo: int = 1950, hi: int = 2018) -> DataFrame:
    """Least-squares slope of each entity's yearly tonnes against year (tonnes per year)."""
    per_year = _entity_year_totals(global_df, lo, hi, numbers_only=True)
    agg = (per_year.groupBy("fishing_entity")
           .agg(F.count(F.lit(1)).alias("n_years"),
                F.regr_slope(F.col("total_tonnes"), F.col("year").cast("double")).alias("slope"),
                F.avg("total_tonnes").alias("mean_tonnes")))
    return agg.where(F.col("n_years") >= 2)


ENTITY_TREND_SLOPE_SQL = f"""
WITH g AS (SELECT fishing_entity, {Y} AS year, sum({T}) AS y FROM catch_global
           WHERE fishing_entity IS NOT NULL AND {Y} BETWEEN 1950 AND 2018 AND {T} IS NOT NULL GROUP BY 1, 2)
SELECT fishing_entity, count(*) AS n_years, regr_slope(y, year) AS slope, avg(y) AS mean_tonnes
FROM g GROUP BY 1 HAVING count(*) >= 2
"""


def taxon_peak_decline(high_seas_df: DataFrame, lo: int = 1950, hi: int = 2018) -> DataFrame:
    """Each high-seas taxon's peak year and how far its latest year's tonnes fell from the peak."""
    per_year = (high_seas_df.select("scientific_name", year_int("year").alias("year"), measure("tonnes").alias("t"))
                .where(F.col("scientific_name").isNotNull() & F.col("year").between(lo, hi))
                .groupBy("scientific_name", "year").agg(F.sum("t").alias("y"))
                .where(F.col("y").isNotNull()))
    # The largest (y, -year) struct is the peak, earliest year on ties; the largest
    # (year, y) struct is the latest year.  Both in one aggregate.
    agg = per_year.groupBy("scientific_name").agg(
        F.max(F.struct("y", (-F.col("year")).alias("neg_year"))).alias("peak"),
        F.max(F.struct("year", "y")).alias("last"))
    out = agg.select("scientific_name",
                     (-F.col("peak.neg_year")).alias("peak_year"), F.col("peak.y").alias("peak_tonnes"),
                     F.col("last.year").alias("last_year"), F.col("last.y").alias("last_tonnes"))
    return out.withColumn("pct_of_peak", F.try_divide(F.col("last_tonnes") * 100.0,
                                                      F.when(F.col("peak_tonnes") > 0, F.col("peak_tonnes"))))


TAXON_PEAK_DECLINE_SQL = f"""
WITH g AS (SELECT scientific_name, {Y} AS year, sum({T}) AS y FROM catch_high_seas
           WHERE scientific_name IS NOT NULL AND {Y} BETWEEN 1950 AND 2018 GROUP BY 1, 2),
h AS (SELECT * FROM g WHERE y IS NOT NULL),
p AS (SELECT scientific_name, year AS peak_year, y AS peak_tonnes,
             row_number() OVER (PARTITION BY scientific_name ORDER BY y DESC, year) AS rn FROM h),
l AS (SELECT scientific_name, year AS last_year, y AS last_tonnes,
             row_number() OVER (PARTITION BY scientific_name ORDER BY year DESC) AS rn FROM h)
SELECT p.scientific_name, peak_year, peak_tonnes, last_year, last_tonnes,
       CASE WHEN peak_tonnes > 0 THEN last_tonnes * 100.0 / peak_tonnes END AS pct_of_peak
FROM p JOIN l ON p.scientific_name = l.scientific_name AND l.rn = 1 WHERE p.rn = 1
"""


def catch_forecast(global_df: DataFrame, horizon: int = 5, lo: int = 1950, hi: int = 2018) -> DataFrame:
    """Linear-trend forecast of each entity's yearly tonnes for the ``horizon`` years after the table's last.

    The trend is the least-squares line through the entity's yearly totals
    (``regr_slope`` / ``regr_intercept``, one aggregate per entity).  Forecasts are
    floored at 0 because catch cannot be negative; an entity with a single year
    carries that year's total forward.
    """
    per_year = _entity_year_totals(global_df, lo, hi, numbers_only=True)
    x = F.col("year").cast("double")
    fit = (per_year.groupBy("fishing_entity")
           .agg(F.count(F.lit(1)).alias("n_years"), F.max("year").alias("last_year"),
                F.avg("total_tonnes").alias("mean_tonnes"),
                F.regr_slope(F.col("total_tonnes"), x).alias("slope"),
                F.regr_intercept(F.col("total_tonnes"), x).alias("intercept")))
    # All entities are forecast for the same years, which start after the last one with any catch.
    last = F.max("last_year").over(Window.partitionBy())
    steps = fit.withColumn("last", last).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.col("last") + F.col("step")
    line = F.coalesce(F.col("intercept") + F.col("slope") * target.cast("double"), F.col("mean_tonnes"))
    return steps.select("fishing_entity", target.alias("year"),
                        F.greatest(line, F.lit(0.0)).alias("forecast_tonnes"),
                        "slope", "n_years")
