"""Analytic views and the layout benchmark queries.

Each function takes the catch DataFrame(s) and returns a lazy DataFrame.  The
plans are plain aggregations: Spark reads only the referenced columns, applies
year filters to the partition column of processed tables (so only matching
``year=`` folders are opened), aggregates partially before the shuffle and
answers top-k questions with a bounded ``TakeOrderedAndProject`` instead of a
full sort.  Measures and years are parsed from text with the lenient rules of
:mod:`catchlake.functions.parsing`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchlake.functions import decade, measure, pct, round_half_up, share_of_total, year_int
from catchlake.functions.sqltext import T, V, Y, decade_sql

# Placeholder label of unidentified catch, excluded from the species ranking.
UNIDENTIFIED_TAXON = "Marine fishes nei"


def _pre_aggregate(rows: DataFrame, keys: list[str], distinct_cols: list[str], sums: list[str]) -> DataFrame:
    """Collapse rows to one per (keys, distinct columns) with partial sums.

    Two or more distinct counts make Spark replicate every input row once per
    distinct column (``Expand``) before the first shuffle.  Grouping first on the
    keys plus the distinct columns — a small set for bounded vocabularies — lets
    the expansion run on the collapsed rows instead of the raw ones.
    """
    return rows.groupBy(*keys, *distinct_cols).agg(*[F.sum(c).alias(c) for c in sums]) if sums \
        else rows.select(*keys, *distinct_cols).distinct()


def top_countries(global_df: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` fishing entities of all time by rounded total tonnes, with value and record count."""
    agg = (global_df.where(F.col("year").isNotNull())
           .groupBy(F.col("fishing_entity").alias("country"))
           .agg(F.sum(measure("tonnes")).alias("t"),
                F.sum(measure("landed_value")).alias("v"),
                F.count(F.lit(1)).alias("n_records")))
    out = agg.select("country",
                     round_half_up(F.col("t"), 2).alias("total_tonnes"),
                     round_half_up(F.col("v"), 2).alias("total_value_usd"),
                     "n_records")
    return out.orderBy(F.desc_nulls_last("total_tonnes"), F.asc_nulls_last("country")).limit(k)


TOP_COUNTRIES_SQL = f"""
SELECT fishing_entity AS country, round(sum({T}), 2) AS total_tonnes,
       round(sum({V}), 2) AS total_value_usd, count(*) AS n_records
FROM catch_global WHERE year IS NOT NULL
GROUP BY fishing_entity
ORDER BY total_tonnes DESC NULLS LAST, country ASC NULLS LAST LIMIT 10
"""


def catch_trend(global_df: DataFrame) -> DataFrame:
    """World catch per integer year: tonnes, value, active entities and mean tonnes per record."""
    rows = global_df.select(year_int("year").alias("year"), "fishing_entity",
                            measure("tonnes").alias("t"), measure("landed_value").alias("v"))
    agg = (rows.where(F.col("year").isNotNull()).groupBy("year")
           .agg(round_half_up(F.sum("t"), 2).alias("total_tonnes"),
                round_half_up(F.sum("v"), 2).alias("total_value_usd"),
                F.count_distinct("fishing_entity").alias("n_countries"),
                round_half_up(F.avg("t"), 4).alias("avg_tonnes")))
    return agg.orderBy("year")


CATCH_TREND_SQL = f"""
SELECT {Y} AS year, round(sum({T}), 2) AS total_tonnes, round(sum({V}), 2) AS total_value_usd,
       count(DISTINCT fishing_entity) AS n_countries, round(avg({T}), 4) AS avg_tonnes
FROM catch_global WHERE {Y} IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def sector_reporting(eez_df: DataFrame) -> DataFrame:
    """EEZ catch by sector, reporting status and catch type with each group's share of all tonnes."""
    agg = (eez_df.groupBy(F.col("fishing_sector").alias("sector"), "reporting_status", "catch_type")
           .agg(F.count(F.lit(1)).alias("n_records"), F.sum(measure("tonnes")).alias("t")))
    out = agg.select("sector", "reporting_status", "catch_type", "n_records",
                     round_half_up(F.col("t"), 2).alias("total_tonnes"),
                     round_half_up(share_of_total(F.col("t")), 2).alias("pct_of_total"))
    return out.orderBy(F.desc_nulls_last("total_tonnes"), F.asc_nulls_last("sector"),
                       F.asc_nulls_last("reporting_status"), F.asc_nulls_last("catch_type"))


SECTOR_REPORTING_SQL = f"""
WITH g AS (
  SELECT fishing_sector AS sector, reporting_status, catch_type, count(*) AS n_records, sum({T}) AS t
  FROM catch_eez GROUP BY 1, 2, 3)
SELECT sector, reporting_status, catch_type, n_records, round(t, 2) AS total_tonnes,
       round(t * 100.0 / NULLIF(sum(t) OVER (), 0), 2) AS pct_of_total
FROM g ORDER BY total_tonnes DESC NULLS LAST
"""


def top_species(high_seas_df: DataFrame, k: int = 15, exclude: str = UNIDENTIFIED_TAXON) -> DataFrame:
    """Top ``k`` identified taxa of the high seas by rounded tonnes, with entity and year counts."""
    keys = ["common_name", "scientific_name", "commercial_group", "functional_group"]
    rows = (high_seas_df.where(F.col("common_name").isNotNull() & (F.col("common_name") != exclude))
            .select(*keys, "fishing_entity", "year", measure("tonnes").alias("t")))
    agg = (_pre_aggregate(rows, keys, ["fishing_entity", "year"], ["t"])
           .groupBy(*keys)
           .agg(round_half_up(F.sum("t"), 2).alias("total_tonnes"),
                F.count_distinct("fishing_entity").alias("n_countries"),
                F.count_distinct("year").alias("n_years")))
    return agg.orderBy(F.desc_nulls_last("total_tonnes"), *[F.asc_nulls_last(c) for c in keys]).limit(k)


TOP_SPECIES_SQL = f"""
SELECT common_name, scientific_name, commercial_group, functional_group,
       round(sum({T}), 2) AS total_tonnes, count(DISTINCT fishing_entity) AS n_countries,
       count(DISTINCT year) AS n_years
FROM catch_high_seas
WHERE common_name IS NOT NULL AND common_name <> 'Marine fishes nei'
GROUP BY 1, 2, 3, 4
ORDER BY total_tonnes DESC NULLS LAST, common_name NULLS LAST, scientific_name NULLS LAST,
         commercial_group NULLS LAST, functional_group NULLS LAST
LIMIT 15
"""


def zone_by_decade(eez_df: DataFrame, min_tonnes: float = 1000.0, k: int = 50) -> DataFrame:
    """EEZ zone-decades above ``min_tonnes`` (unrounded); the ``k`` largest over all decades."""
    rows = eez_df.select(F.col("area_name").alias("zone"), decade(year_int("year")).alias("decade"),
                         measure("tonnes").alias("t"), measure("landed_value").alias("v"),
                         "scientific_name", "fishing_entity")
    agg = (_pre_aggregate(rows, ["zone", "decade"], ["scientific_name", "fishing_entity"], ["t", "v"])
           .groupBy("zone", "decade")
           .agg(F.sum("t").alias("t"), F.sum("v").alias("v"),
                F.count_distinct("scientific_name").alias("n_species"),
                F.count_distinct("fishing_entity").alias("n_countries"))
           .where(F.col("t") > min_tonnes))
    out = agg.select("zone", "decade", round_half_up(F.col("t"), 2).alias("total_tonnes"),
                     round_half_up(F.col("v"), 2).alias("total_value_usd"), "n_species", "n_countries")
    return out.orderBy(F.desc_nulls_last("total_tonnes"), F.asc_nulls_last("zone"),
                       F.asc_nulls_last("decade")).limit(k)


ZONE_BY_DECADE_SQL = f"""
SELECT area_name AS zone, {decade_sql(Y)} AS decade, round(sum({T}), 2) AS total_tonnes,
       round(sum({V}), 2) AS total_value_usd, count(DISTINCT scientific_name) AS n_species,
       count(DISTINCT fishing_entity) AS n_countries
FROM catch_eez GROUP BY 1, 2 HAVING sum({T}) > 1000
ORDER BY total_tonnes DESC NULLS LAST, zone NULLS LAST, decade NULLS LAST LIMIT 50
"""


def yearly_total(global_df: DataFrame) -> DataFrame:
    """Benchmark query 1: unrounded tonnes per stored year text, ascending."""
    return (global_df.where(F.col("year").isNotNull()).groupBy("year")
            .agg(F.sum(measure("tonnes")).alias("total_tonnes")).orderBy("year"))


YEARLY_TOTAL_SQL = f"""
SELECT year, sum({T}) AS total_tonnes FROM catch_global WHERE year IS NOT NULL
GROUP BY year ORDER BY year
"""


def top_countries_in_year(global_df: DataFrame, year: str = "2010", k: int = 5) -> DataFrame:
    """Benchmark query 2: the ``k`` entities with the most tonnes in one stored year text.

    The equality is on the partition column, so a processed table opens one folder.
    """
    agg = (global_df.where(F.col("year") == year).groupBy("fishing_entity")
           .agg(F.sum(measure("tonnes")).alias("total_tonnes")))
    return agg.orderBy(F.desc_nulls_last("total_tonnes"), F.asc_nulls_last("fishing_entity")).limit(k)


TOP_COUNTRIES_IN_YEAR_SQL = f"""
SELECT fishing_entity, sum({T}) AS total_tonnes FROM catch_global WHERE year = '2010'
GROUP BY 1 ORDER BY total_tonnes DESC NULLS LAST, fishing_entity NULLS LAST LIMIT 5
"""


def sector_breakdown(eez_df: DataFrame, lo: int = 2000, hi: int = 2018) -> DataFrame:
    """Benchmark query 3: EEZ records and tonnes by sector, catch type and status for years lo–hi.

    The range test reads only the partition column, so a processed table opens only
    the folders in range.
    """
    keys = ["fishing_sector", "catch_type", "reporting_status"]
    agg = (eez_df.where(year_int("year").between(lo, hi)).groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n_records"), F.sum(measure("tonnes")).alias("total_tonnes")))
    return agg.orderBy(F.desc_nulls_last("total_tonnes"), *[F.asc_nulls_last(c) for c in keys])


SECTOR_BREAKDOWN_SQL = f"""
SELECT fishing_sector, catch_type, reporting_status, count(*) AS n_records, sum({T}) AS total_tonnes
FROM catch_eez WHERE {Y} BETWEEN 2000 AND 2018
GROUP BY 1, 2, 3 ORDER BY total_tonnes DESC NULLS LAST
"""


def catch_by_end_use(global_df: DataFrame) -> DataFrame:
    """Records, tonnes and value by end use and catch type."""
    return (global_df.groupBy("end_use_type", "catch_type")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum(measure("tonnes")).alias("total_tonnes"),
                 F.sum(measure("landed_value")).alias("total_value")))


CATCH_BY_END_USE_SQL = f"""
SELECT end_use_type, catch_type, count(*) AS n_records, sum({T}) AS total_tonnes, sum({V}) AS total_value
FROM catch_global GROUP BY 1, 2
"""


def discard_rate_by_gear(global_df: DataFrame) -> DataFrame:
    """Share of tonnes discarded per gear type (catch types other than Landings/Discards ignored)."""
    t = measure("tonnes")
    ct = F.col("catch_type")
    agg = (global_df.where(ct.isin("Landings", "Discards")).groupBy("gear_type")
           .agg(F.coalesce(F.sum(F.when(ct == "Landings", t)), F.lit(0.0)).alias("landed_tonnes"),
                F.coalesce(F.sum(F.when(ct == "Discards", t)), F.lit(0.0)).alias("discarded_tonnes")))
    return agg.withColumn("discard_pct", pct(F.col("discarded_tonnes"),
                                             F.col("landed_tonnes") + F.col("discarded_tonnes")))


DISCARD_RATE_BY_GEAR_SQL = f"""
WITH g AS (
  SELECT gear_type,
         coalesce(sum(CASE WHEN catch_type = 'Landings' THEN {T} END), 0) AS landed_tonnes,
         coalesce(sum(CASE WHEN catch_type = 'Discards' THEN {T} END), 0) AS discarded_tonnes
  FROM catch_global WHERE catch_type IN ('Landings', 'Discards') GROUP BY 1)
SELECT *, discarded_tonnes * 100.0 / NULLIF(landed_tonnes + discarded_tonnes, 0) AS discard_pct FROM g
"""


def unreported_share_by_entity(global_df: DataFrame) -> DataFrame:
    """Reported and unreported tonnes per entity and the unreported share."""
    t = measure("tonnes")
    rs = F.col("reporting_status")
    agg = (global_df.where(F.col("fishing_entity").isNotNull() & rs.isin("Reported", "Unreported"))
           .groupBy("fishing_entity")
           .agg(F.coalesce(F.sum(F.when(rs == "Reported", t)), F.lit(0.0)).alias("reported_tonnes"),
                F.coalesce(F.sum(F.when(rs == "Unreported", t)), F.lit(0.0)).alias("unreported_tonnes")))
    return agg.withColumn("unreported_pct", pct(F.col("unreported_tonnes"),
                                                F.col("reported_tonnes") + F.col("unreported_tonnes")))


UNREPORTED_SHARE_BY_ENTITY_SQL = f"""
WITH g AS (
  SELECT fishing_entity,
         coalesce(sum(CASE WHEN reporting_status = 'Reported' THEN {T} END), 0) AS reported_tonnes,
         coalesce(sum(CASE WHEN reporting_status = 'Unreported' THEN {T} END), 0) AS unreported_tonnes
  FROM catch_global
  WHERE fishing_entity IS NOT NULL AND reporting_status IN ('Reported', 'Unreported') GROUP BY 1)
SELECT *, unreported_tonnes * 100.0 / NULLIF(reported_tonnes + unreported_tonnes, 0) AS unreported_pct FROM g
"""


def gear_mix_by_entity(global_df: DataFrame) -> DataFrame:
    """Each entity's tonnes per gear type, as a share of the entity's total.

    The entity total is a window over the aggregated (entity, gear) rows, so a hot
    entity never brings its raw rows to one task.
    """
    from pyspark.sql import Window
    agg = (global_df.where(F.col("fishing_entity").isNotNull())
           .groupBy("fishing_entity", "gear_type")
           .agg(F.sum(measure("tonnes")).alias("total_tonnes")))
    entity_total = F.sum("total_tonnes").over(Window.partitionBy("fishing_entity"))
    return agg.withColumn("pct_of_entity", pct(F.col("total_tonnes"), entity_total))


GEAR_MIX_BY_ENTITY_SQL = f"""
WITH g AS (SELECT fishing_entity, gear_type, sum({T}) AS total_tonnes
           FROM catch_global WHERE fishing_entity IS NOT NULL GROUP BY 1, 2)
SELECT *, total_tonnes * 100.0 / NULLIF(sum(total_tonnes) OVER (PARTITION BY fishing_entity), 0)
       AS pct_of_entity FROM g
"""


def uncertainty_profile(eez_df: DataFrame) -> DataFrame:
    """Zone catch per uncertainty score within each data layer, with the share of the layer."""
    from pyspark.sql import Window
    agg = (eez_df.groupBy("data_layer", "uncertainty_score")
           .agg(F.count(F.lit(1)).alias("n_records"), F.sum(measure("tonnes")).alias("total_tonnes")))
    layer_total = F.sum("total_tonnes").over(Window.partitionBy("data_layer"))
    return agg.withColumn("pct_of_layer", pct(F.col("total_tonnes"), layer_total))


UNCERTAINTY_PROFILE_SQL = f"""
WITH g AS (SELECT data_layer, uncertainty_score, count(*) AS n_records, sum({T}) AS total_tonnes
           FROM catch_eez GROUP BY 1, 2)
SELECT *, total_tonnes * 100.0 / NULLIF(sum(total_tonnes) OVER (PARTITION BY data_layer), 0)
       AS pct_of_layer FROM g
"""


def _zone_rows(eez_df: DataFrame, high_seas_df: DataFrame, *columns: str) -> DataFrame:
    """The rows of the two area-level datasets that carry ``fishing_entity``, stacked."""
    cols = list(columns)
    return (eez_df.select(*cols, F.lit("eez").alias("source"))
            .unionByName(high_seas_df.select(*cols, F.lit("high_seas").alias("source"))))


def unit_value_by_group(eez_df: DataFrame, high_seas_df: DataFrame) -> DataFrame:
    """Landed value per tonne by commercial group and decade over zones and high seas."""
    rows = (_zone_rows(eez_df, high_seas_df, "commercial_group", "catch_type", "year", "tonnes", "landed_value")
            .select("commercial_group", "catch_type", decade(year_int("year")).alias("decade"),
                    measure("tonnes").alias("t"), measure("landed_value").alias("v")))
    agg = (rows.where((F.col("catch_type") == "Landings") & F.col("decade").isNotNull()
                      & F.col("t").isNotNull() & F.col("v").isNotNull())
           .groupBy("commercial_group", "decade")
           .agg(F.count(F.lit(1)).alias("n_records"), F.sum("t").alias("total_tonnes"),
                F.sum("v").alias("total_value")))
    return agg.withColumn("value_per_tonne",
                          F.try_divide(F.col("total_value"),
                                       F.when(F.col("total_tonnes") != 0, F.col("total_tonnes"))))


UNIT_VALUE_BY_GROUP_SQL = f"""
WITH r AS (
  SELECT commercial_group, catch_type, year, tonnes, landed_value FROM catch_eez
  UNION ALL
  SELECT commercial_group, catch_type, year, tonnes, landed_value FROM catch_high_seas),
f AS (SELECT commercial_group, {decade_sql(Y)} AS decade, {T} AS t, {V} AS v FROM r
      WHERE catch_type = 'Landings')
SELECT commercial_group, decade, count(*) AS n_records, sum(t) AS total_tonnes, sum(v) AS total_value,
       sum(v) / NULLIF(sum(t), 0) AS value_per_tonne
FROM f WHERE decade IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL GROUP BY 1, 2
"""


def eez_high_seas_split(eez_df: DataFrame, high_seas_df: DataFrame) -> DataFrame:
    """Each entity's tonnes inside zones and on the high seas; one shuffle over both tables."""
    rows = _zone_rows(eez_df, high_seas_df, "fishing_entity", "tonnes").where(F.col("fishing_entity").isNotNull())
    t = measure("tonnes")
    agg = (rows.groupBy("fishing_entity")
           .agg(F.coalesce(F.sum(F.when(F.col("source") == "eez", t)), F.lit(0.0)).alias("eez_tonnes"),
                F.coalesce(F.sum(F.when(F.col("source") == "high_seas", t)), F.lit(0.0)).alias("high_seas_tonnes")))
    return agg.withColumn("high_seas_pct", pct(F.col("high_seas_tonnes"),
                                               F.col("eez_tonnes") + F.col("high_seas_tonnes")))


EEZ_HIGH_SEAS_SPLIT_SQL = f"""
WITH r AS (
  SELECT fishing_entity, tonnes, 'eez' AS source FROM catch_eez
  UNION ALL SELECT fishing_entity, tonnes, 'high_seas' FROM catch_high_seas),
g AS (SELECT fishing_entity,
             coalesce(sum(CASE WHEN source = 'eez' THEN {T} END), 0) AS eez_tonnes,
             coalesce(sum(CASE WHEN source = 'high_seas' THEN {T} END), 0) AS high_seas_tonnes
      FROM r WHERE fishing_entity IS NOT NULL GROUP BY 1)
SELECT *, high_seas_tonnes * 100.0 / NULLIF(eez_tonnes + high_seas_tonnes, 0) AS high_seas_pct FROM g
"""


def dataset_reconciliation(global_df: DataFrame, eez_df: DataFrame, high_seas_df: DataFrame) -> DataFrame:
    """Entity-year tonnes in ``global`` against the zone and high-seas datasets together.

    The three tables are stacked with a side tag and aggregated once, instead of a
    full outer join of two aggregates.
    """
    cols = ["fishing_entity", "year", "tonnes"]
    rows = (global_df.select(*cols, F.lit(True).alias("is_global"))
            .unionByName(eez_df.select(*cols, F.lit(False).alias("is_global")))
            .unionByName(high_seas_df.select(*cols, F.lit(False).alias("is_global")))
            .select("fishing_entity", year_int("year").alias("year"), measure("tonnes").alias("t"), "is_global")
            .where(F.col("fishing_entity").isNotNull() & F.col("year").isNotNull()))
    agg = (rows.groupBy("fishing_entity", "year")
           .agg(F.sum(F.when(F.col("is_global"), F.col("t"))).alias("global_tonnes"),
                F.sum(F.when(~F.col("is_global"), F.col("t"))).alias("zone_tonnes")))
    return agg.withColumn("diff_tonnes", F.col("global_tonnes") - F.col("zone_tonnes"))


DATASET_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT fishing_entity, year, tonnes, true AS is_global FROM catch_global
  UNION ALL SELECT fishing_entity, year, tonnes, false FROM catch_eez
  UNION ALL SELECT fishing_entity, year, tonnes, false FROM catch_high_seas),
g AS (SELECT fishing_entity, {Y} AS year,
             sum(CASE WHEN is_global THEN {T} END) AS global_tonnes,
             sum(CASE WHEN NOT is_global THEN {T} END) AS zone_tonnes
      FROM r WHERE fishing_entity IS NOT NULL AND {Y} IS NOT NULL GROUP BY 1, 2)
SELECT *, global_tonnes - zone_tonnes AS diff_tonnes FROM g
"""


def taxon_year_span(eez_df: DataFrame, high_seas_df: DataFrame, lo: int = 1950, hi: int = 2018) -> DataFrame:
    """First and last valid year, years active and areas fished per scientific name."""
    cols = ["scientific_name", "year", "area_name"]
    rows = (eez_df.select(*cols).unionByName(high_seas_df.select(*cols))
            .select("scientific_name", year_int("year").alias("y"), "area_name")
            .where(F.col("scientific_name").isNotNull() & F.col("y").between(lo, hi)))
    return (_pre_aggregate(rows, ["scientific_name"], ["y", "area_name"], [])
            .groupBy("scientific_name")
            .agg(F.min("y").alias("first_year"), F.max("y").alias("last_year"),
                 F.count_distinct("y").alias("n_years"), F.count_distinct("area_name").alias("n_areas")))


TAXON_YEAR_SPAN_SQL = f"""
WITH r AS (SELECT scientific_name, year, area_name FROM catch_eez
           UNION ALL SELECT scientific_name, year, area_name FROM catch_high_seas),
f AS (SELECT scientific_name, {Y} AS y, area_name FROM r)
SELECT scientific_name, min(y) AS first_year, max(y) AS last_year, count(DISTINCT y) AS n_years,
       count(DISTINCT area_name) AS n_areas
FROM f WHERE scientific_name IS NOT NULL AND y BETWEEN 1950 AND 2018 GROUP BY 1
"""
