"""Tables behind the dashboard charts, derived from the analytic views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlake.functions import measure, round_half_up, share_of_total
from catchlake.functions.sqltext import T
from catchlake.operators import analytics

# Decade columns of the zone × decade heat map, in chart order.
DECADES = ("1950s", "1960s", "1970s", "1980s", "1990s", "2000s", "2010s")


def trend_series(global_df: DataFrame) -> DataFrame:
    """Line chart: rounded world tonnes per integer year (the year and tonnes of ``catch_trend``)."""
    return analytics.catch_trend(global_df).select("year", "total_tonnes").orderBy("year")


def country_bars(global_df: DataFrame, k: int = 10) -> DataFrame:
    """Bar chart: the ``top_countries`` rows with their bar position, 1 for the largest."""
    top = analytics.top_countries(global_df, k).select("country", "total_tonnes")
    order = Window.orderBy(F.desc_nulls_last("total_tonnes"), F.asc_nulls_last("country"))
    return top.withColumn("bar_rank", F.row_number().over(order)).orderBy("bar_rank")


def sector_share(eez_df: DataFrame) -> DataFrame:
    """Pie chart: EEZ tonnes per fishing sector and its share, from unrounded sums."""
    agg = eez_df.groupBy(F.col("fishing_sector").alias("sector")).agg(
        F.sum(measure("tonnes")).alias("total_tonnes"))
    return (agg.withColumn("pct_of_total", round_half_up(share_of_total(F.col("total_tonnes")), 2))
            .orderBy(F.desc_nulls_last("total_tonnes"), F.asc_nulls_last("sector")))


def zone_decade_matrix(eez_df: DataFrame, decades: tuple[str, ...] = DECADES) -> DataFrame:
    """Heat map: one row per zone of ``zone_by_decade``, one column of rounded tonnes per decade."""
    top = analytics.zone_by_decade(eez_df)
    return top.groupBy("zone").pivot("decade", list(decades)).agg(F.first("total_tonnes"))


TREND_SERIES_SQL = f"""
SELECT {analytics.Y} AS year, round(sum({T}), 2) AS total_tonnes FROM catch_global
WHERE {analytics.Y} IS NOT NULL GROUP BY 1 ORDER BY 1
"""

COUNTRY_BARS_SQL = f"""
WITH t AS ({analytics.TOP_COUNTRIES_SQL})
SELECT country, total_tonnes,
       CAST(row_number() OVER (ORDER BY total_tonnes DESC NULLS LAST, country NULLS LAST) AS INTEGER) AS bar_rank
FROM t ORDER BY bar_rank
"""

SECTOR_SHARE_SQL = f"""
WITH g AS (SELECT fishing_sector AS sector, sum({T}) AS total_tonnes FROM catch_eez GROUP BY 1)
SELECT sector, total_tonnes, round(total_tonnes * 100.0 / NULLIF(sum(total_tonnes) OVER (), 0), 2) AS pct_of_total
FROM g ORDER BY total_tonnes DESC NULLS LAST
"""

ZONE_DECADE_MATRIX_SQL = f"""
WITH t AS ({analytics.ZONE_BY_DECADE_SQL})
SELECT zone,
""" + ",\n".join(f"  max(CASE WHEN decade = '{d}' THEN total_tonnes END) AS \"{d}\"" for d in DECADES) + """
FROM t GROUP BY zone
"""
