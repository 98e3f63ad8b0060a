"""Each query's DataFrame plan against its plain-SQL statement, on the test tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from catchlake import jobs
from catchlake.datasets import load_datasets
from catchlake.operators import analytics, dashboard, outliers, profile, stocks, trends
from catchlake.plans import lake
from catchlake.sources import csv

from helpers import assert_same, duck



CASES = {
    "top_countries": (lambda d: analytics.top_countries(d["global"]), analytics.TOP_COUNTRIES_SQL, True),
    "catch_trend": (lambda d: analytics.catch_trend(d["global"]), analytics.CATCH_TREND_SQL, True),
    "sector_reporting": (lambda d: analytics.sector_reporting(d["eez"]), analytics.SECTOR_REPORTING_SQL, False),
    "top_species": (lambda d: analytics.top_species(d["high_seas"]), analytics.TOP_SPECIES_SQL, True),
    "zone_by_decade": (lambda d: analytics.zone_by_decade(d["eez"]), analytics.ZONE_BY_DECADE_SQL, True),
    "yearly_total": (lambda d: analytics.yearly_total(d["global"]), analytics.YEARLY_TOTAL_SQL, True),
    "top_countries_in_year": (lambda d: analytics.top_countries_in_year(d["global"]),
                              analytics.TOP_COUNTRIES_IN_YEAR_SQL, True),
    "sector_breakdown": (lambda d: analytics.sector_breakdown(d["eez"]), analytics.SECTOR_BREAKDOWN_SQL, False),
    "dash_trend_series": (lambda d: dashboard.trend_series(d["global"]), dashboard.TREND_SERIES_SQL, True),
    "dash_country_bars": (lambda d: dashboard.country_bars(d["global"]), dashboard.COUNTRY_BARS_SQL, True),
    "dash_sector_share": (lambda d: dashboard.sector_share(d["eez"]), dashboard.SECTOR_SHARE_SQL, False),
    "dash_zone_decade_pivot": (lambda d: dashboard.zone_decade_matrix(d["eez"]),
                               dashboard.ZONE_DECADE_MATRIX_SQL, False),
    "entity_yoy_change": (lambda d: trends.entity_yoy_change(d["global"]), trends.ENTITY_YOY_CHANGE_SQL, False),
    "top_countries_by_decade": (lambda d: trends.top_countries_by_decade(d["global"]),
                                trends.TOP_COUNTRIES_BY_DECADE_SQL, False),
    "catch_trend_rolling": (lambda d: trends.catch_trend_rolling(d["global"]), trends.CATCH_TREND_ROLLING_SQL, False),
    "entity_pareto": (lambda d: trends.entity_pareto(d["global"]), trends.ENTITY_PARETO_SQL, False),
    "discard_rate_by_gear": (lambda d: analytics.discard_rate_by_gear(d["global"]),
                             analytics.DISCARD_RATE_BY_GEAR_SQL, False),
    "unreported_share_by_entity": (lambda d: analytics.unreported_share_by_entity(d["global"]),
                                   analytics.UNREPORTED_SHARE_BY_ENTITY_SQL, False),
    "unit_value_by_group": (lambda d: analytics.unit_value_by_group(d["eez"], d["high_seas"]),
                            analytics.UNIT_VALUE_BY_GROUP_SQL, False),
    "eez_high_seas_split": (lambda d: analytics.eez_high_seas_split(d["eez"], d["high_seas"]),
                            analytics.EEZ_HIGH_SEAS_SPLIT_SQL, False),
    "dataset_reconciliation": (lambda d: analytics.dataset_reconciliation(d["global"], d["eez"], d["high_seas"]),
                               analytics.DATASET_RECONCILIATION_SQL, False),
    "entity_area_top": (lambda d: trends.entity_area_top(d["fishing_entity"]), trends.ENTITY_AREA_TOP_SQL, False),
    "taxon_year_span": (lambda d: analytics.taxon_year_span(d["eez"], d["high_seas"]),
                        analytics.TAXON_YEAR_SPAN_SQL, False),
    "catch_by_end_use": (lambda d: analytics.catch_by_end_use(d["global"]), analytics.CATCH_BY_END_USE_SQL, False),
    "uncertainty_profile": (lambda d: analytics.uncertainty_profile(d["eez"]), analytics.UNCERTAINTY_PROFILE_SQL, False),
    "entity_trend_slope": (lambda d: trends.entity_trend_slope(d["global"]), trends.ENTITY_TREND_SLOPE_SQL, False),
    "tonnes_outliers": (lambda d: outliers.tonnes_outliers(d["eez"]), outliers.TONNES_OUTLIERS_SQL, False),
    "entity_name_resolution": (lambda d: profile.entity_name_resolution([d["global"], d["eez"], d["high_seas"]]),
                               profile.ENTITY_NAME_RESOLUTION_SQL, False),
    "entity_variant_impact": (lambda d: profile.variant_impact([d["global"], d["eez"], d["high_seas"]]),
                              profile.VARIANT_IMPACT_SQL, False),
    "taxon_peak_decline": (lambda d: trends.taxon_peak_decline(d["high_seas"]), trends.TAXON_PEAK_DECLINE_SQL, False),
    "gear_mix_by_entity": (lambda d: analytics.gear_mix_by_entity(d["global"]), analytics.GEAR_MIX_BY_ENTITY_SQL, False),
    "stock_status_by_year": (lambda d: stocks.stock_status_by_year(d["fishing_entity"]),
                             stocks.STOCK_STATUS_BY_YEAR_SQL, False),
    "unidentified_catch_allocation": (lambda d: stocks.unidentified_catch_allocation(d["eez"], d["high_seas"]),
                                      stocks.UNIDENTIFIED_CATCH_ALLOCATION_SQL, False),
    "orphan_entities": (lambda d: profile.orphan_entities(d), profile.ORPHAN_ENTITIES_SQL, False),
    "dataset_profile": (lambda d: profile.dataset_profile(d), profile.DATASET_PROFILE_SQL, False),
    "label_standardize": (lambda d: profile.label_standardize(d), profile.LABEL_STANDARDIZE_SQL, False),
    "dq_invalid_samples": (lambda d: profile.invalid_samples(d), profile.INVALID_SAMPLES_SQL, False),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return load_datasets(spark, folder), duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(tables, name):
    datasets, con = tables
    build, sql, ordered = CASES[name]
    assert_same(build(datasets), sql, con, ordered=ordered)


# Jobs that read a folder of tables (some write and read back their output).
JOB_CASES = {
    "column_profile": (jobs.column_profile, profile.COLUMN_PROFILE_SQL),
    "csv_scan_inferred": (jobs.csv_scan_inferred, profile.INFER_TYPES_SQL),
    "csv_header_check": (jobs.csv_header_check, csv.HEADER_CHECK_SQL),
    "lake_ingest": (jobs.lake_ingest, lake.LAKE_INGEST_SQL),
    "partition_inventory": (jobs.partition_inventory, lake.PARTITION_INVENTORY_SQL),
    "dedupe_catch": (jobs.dedupe_catch, lake.DEDUPE_CATCH_SQL),
    "quality_gated_ingest": (jobs.quality_gated_ingest, lake.QUALITY_GATED_INGEST_SQL),
    "view_register": (jobs.view_register, lake.VIEW_REGISTER_SQL),
    "curated_materialize": (jobs.curated_materialize, lake.CURATED_MATERIALIZE_SQL),
    "catalog_discover": (jobs.catalog_discover, lake.CATALOG_DISCOVER_SQL),
}


@pytest.mark.parametrize("name", sorted(JOB_CASES))
def test_job_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.01")
    job, sql = JOB_CASES[name]
    assert_same(job(spark, folder), sql, duck(folder))
