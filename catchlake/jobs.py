"""Runnable jobs: one function per report, each taking a session and the folder of catch tables.

Every job reads the Parquet tables it needs from ``tables_dir`` (``catch_global``,
``catch_eez``, ``catch_high_seas``, ``catch_entity``, ``raw_lines``) and returns a
lazy DataFrame.  Jobs that write (ingest, quarantine, exports) write below a
fresh folder inside the session's shared folder (see :mod:`catchlake.session`)
and return what they wrote, read back.

Run one from the command line::

    python -m catchlake.jobs top_countries /data/tables --show 20
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from catchlake.datasets import load_datasets, read_table
from catchlake.operators import analytics, approx, cluster_stability, clustering, dashboard, deliveries, drift, outliers, profile, stocks, trends
from catchlake.operators import quality
from catchlake.operators.quality import suite as quality_suite
from catchlake.plans import compaction, history, lake, lineage, onboard, star_schema
from catchlake.session import new_run_dir
from catchlake.sources import catalog, csv


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return load_datasets(spark, tables_dir, names or None)


def _global(spark, tables_dir):
    return _tables(spark, tables_dir, "global")["global"]


def _eez(spark, tables_dir):
    return _tables(spark, tables_dir, "eez")["eez"]


def _high_seas(spark, tables_dir):
    return _tables(spark, tables_dir, "high_seas")["high_seas"]


def _raw_lines(spark, tables_dir):
    return read_table(spark, tables_dir, "raw_lines")


# --- analytic views and layout benchmark queries --------------------------------

def top_countries(spark, tables_dir):
    """Top 10 fishing entities of all time by rounded tonnes, with value and record count."""
    return analytics.top_countries(_global(spark, tables_dir))


def catch_trend(spark, tables_dir):
    """World catch per integer year: tonnes, value, active entities and mean tonnes per record."""
    return analytics.catch_trend(_global(spark, tables_dir))


def sector_reporting(spark, tables_dir):
    """EEZ catch by sector, reporting status and catch type, with each group's share of all tonnes."""
    return analytics.sector_reporting(_eez(spark, tables_dir))


def top_species(spark, tables_dir):
    """Top 15 identified high-seas taxa by tonnes, with entity and year counts."""
    return analytics.top_species(_high_seas(spark, tables_dir))


def zone_by_decade(spark, tables_dir):
    """The 50 largest EEZ zone-decades above 1000 tonnes, with value, species and entity counts."""
    return analytics.zone_by_decade(_eez(spark, tables_dir))


def yearly_total(spark, tables_dir):
    """Layout query 1: unrounded tonnes per stored year text of the global dataset."""
    return analytics.yearly_total(_global(spark, tables_dir))


def top_countries_in_year(spark, tables_dir):
    """Layout query 2: the five entities with the most tonnes in year 2010."""
    return analytics.top_countries_in_year(_global(spark, tables_dir))


def sector_breakdown(spark, tables_dir):
    """Layout query 3: EEZ records and tonnes by sector, catch type and status for 2000-2018."""
    return analytics.sector_breakdown(_eez(spark, tables_dir))


# --- dashboard -------------------------------------------------------------------

def dash_trend_series(spark, tables_dir):
    """Line chart table: rounded world tonnes per year."""
    return dashboard.trend_series(_global(spark, tables_dir))


def dash_country_bars(spark, tables_dir):
    """Bar chart table: the top 10 entities by tonnes with their bar position."""
    return dashboard.country_bars(_global(spark, tables_dir))


def dash_sector_share(spark, tables_dir):
    """Pie chart table: share of EEZ tonnes per fishing sector."""
    return dashboard.sector_share(_eez(spark, tables_dir))


def dash_zone_decade_pivot(spark, tables_dir):
    """Heat map table: zone by decade matrix of tonnes from the top 50 zone-decades."""
    return dashboard.zone_decade_matrix(_eez(spark, tables_dir))


# --- further catch analyses ---------------------------------------------------------

def entity_yoy_change(spark, tables_dir):
    """Each entity's yearly tonnes with the previous year's and the percent change."""
    return trends.entity_yoy_change(_global(spark, tables_dir))


def top_countries_by_decade(spark, tables_dir):
    """The five entities with the most tonnes in each decade."""
    return trends.top_countries_by_decade(_global(spark, tables_dir))


def catch_trend_rolling(spark, tables_dir):
    """World tonnes per valid year with the mean over the five years ending there."""
    return trends.catch_trend_rolling(_global(spark, tables_dir))


def entity_pareto(spark, tables_dir):
    """Entities ranked by all-time tonnes with the cumulative share of the total."""
    return trends.entity_pareto(_global(spark, tables_dir))


def discard_rate_by_gear(spark, tables_dir):
    """Landed and discarded tonnes per gear type and the discarded share."""
    return analytics.discard_rate_by_gear(_global(spark, tables_dir))


def unreported_share_by_entity(spark, tables_dir):
    """Reported and unreported tonnes per entity and the unreported share."""
    return analytics.unreported_share_by_entity(_global(spark, tables_dir))


def unit_value_by_group(spark, tables_dir):
    """Landed value per tonne by commercial group and decade over zones and high seas."""
    t = _tables(spark, tables_dir, "eez", "high_seas")
    return analytics.unit_value_by_group(t["eez"], t["high_seas"])


def eez_high_seas_split(spark, tables_dir):
    """Each entity's tonnes inside zones versus on the high seas."""
    t = _tables(spark, tables_dir, "eez", "high_seas")
    return analytics.eez_high_seas_split(t["eez"], t["high_seas"])


def dataset_reconciliation(spark, tables_dir):
    """Entity-year tonnes in the global dataset against the zone and high-seas datasets."""
    t = _tables(spark, tables_dir, "global", "eez", "high_seas")
    return analytics.dataset_reconciliation(t["global"], t["eez"], t["high_seas"])


def entity_area_top(spark, tables_dir):
    """For the fishing-entity dataset, the three areas with the most tonnes in each decade."""
    return trends.entity_area_top(_tables(spark, tables_dir, "fishing_entity")["fishing_entity"])


def taxon_year_span(spark, tables_dir):
    """First and last valid year, years active and areas fished per scientific name."""
    t = _tables(spark, tables_dir, "eez", "high_seas")
    return analytics.taxon_year_span(t["eez"], t["high_seas"])


def catch_by_end_use(spark, tables_dir):
    """Records, tonnes and value by end use and catch type."""
    return analytics.catch_by_end_use(_global(spark, tables_dir))


def uncertainty_profile(spark, tables_dir):
    """Zone catch per uncertainty score within each data layer, with the layer share."""
    return analytics.uncertainty_profile(_eez(spark, tables_dir))


def entity_trend_slope(spark, tables_dir):
    """Least-squares slope of each entity's yearly tonnes against year."""
    return trends.entity_trend_slope(_global(spark, tables_dir))


def tonnes_outliers(spark, tables_dir):
    """Implausibly large EEZ records per functional group by median and median absolute deviation."""
    return outliers.tonnes_outliers(_eez(spark, tables_dir))


def entity_name_resolution(spark, tables_dir):
    """Each raw entity name with its canonical spelling variant."""
    t = _tables(spark, tables_dir, "global", "eez", "high_seas")
    return profile.entity_name_resolution([t["global"], t["eez"], t["high_seas"]])


def entity_variant_impact(spark, tables_dir):
    """Tonnes recorded under non-canonical spellings of each entity that has variants."""
    t = _tables(spark, tables_dir, "global", "eez", "high_seas")
    return profile.variant_impact([t["global"], t["eez"], t["high_seas"]])


def taxon_peak_decline(spark, tables_dir):
    """Each high-seas taxon's peak year and how far its latest tonnes fell from the peak."""
    return trends.taxon_peak_decline(_high_seas(spark, tables_dir))


def gear_mix_by_entity(spark, tables_dir):
    """Each entity's tonnes per gear type as a share of the entity's total."""
    return analytics.gear_mix_by_entity(_global(spark, tables_dir))


def stock_status_by_year(spark, tables_dir):
    """How many fish stocks are developing, exploited, overexploited or collapsed in each year."""
    return stocks.stock_status_by_year(_tables(spark, tables_dir, "fishing_entity")["fishing_entity"])


def unidentified_catch_allocation(spark, tables_dir):
    """Catch that names no taxon, spread over the taxa caught in the same area and year."""
    return stocks.unidentified_catch_allocation(_eez(spark, tables_dir), _high_seas(spark, tables_dir))


def approx_entities_by_year(spark, tables_dir):
    """Estimated number of active entities per year (HyperLogLog)."""
    return approx.approx_entities_by_year(_global(spark, tables_dir))


def tonnes_quantiles(spark, tables_dir):
    """Approximate p50, p90 and p99 of record tonnes per dataset and sector."""
    return approx.tonnes_quantiles(_tables(spark, tables_dir))


def heavy_hitter_species(spark, tables_dir):
    """Taxa holding at least one percent of all area-level catch records."""
    t = _tables(spark, tables_dir, "eez", "high_seas", "fishing_entity")
    return approx.heavy_hitter_species([t["eez"], t["high_seas"], t["fishing_entity"]])


def sampled_dq_estimate(spark, tables_dir):
    """Row-rule failure rates estimated from a one percent Bernoulli sample."""
    return approx.sampled_rule_rates(_tables(spark, tables_dir))


def zone_clustering(spark, tables_dir):
    """EEZ zones grouped by k-means on the mix of taxa in their tonnes."""
    return clustering.zone_clusters(_eez(spark, tables_dir))


def zone_clusters_stability(spark, tables_dir):
    """Each zone's cluster in the 1950s and the 2000s, and the agreement of the two clusterings."""
    return cluster_stability.zone_clusters_stability(_eez(spark, tables_dir))


def catch_forecast(spark, tables_dir):
    """Linear-trend forecast of each entity's tonnes for the five years after its last year."""
    return trends.catch_forecast(_global(spark, tables_dir))


# --- data quality ----------------------------------------------------------------

def dq_suite(spark, tables_dir):
    """Every quality rule on every dataset: one scored row per rule and dataset."""
    return quality.validate(_tables(spark, tables_dir))


def dq_score(spark, tables_dir):
    """Overall score of the quality run: checks by status and the percentage passed."""
    return quality.score(dq_suite(spark, tables_dir))


def dq_report(spark, tables_dir):
    """The quality report table (rows, score, run time), saved as headered CSV."""
    return lake.save_report(dq_suite(spark, tables_dir), new_run_dir(spark, "dq-report"))


def dq_rule_summary(spark, tables_dir):
    """One row per rule: datasets checked, failing and warning, and the worst status."""
    return quality.by_rule(dq_suite(spark, tables_dir))


def _one_rule(spark, tables_dir, rule_id):
    return quality.validate(_tables(spark, tables_dir), (quality.rule_by_id(rule_id),))


def dq_completeness(spark, tables_dir):
    """Rule DQ-01: rows missing a critical field."""
    return _one_rule(spark, tables_dir, "DQ-01")


def dq_year_range(spark, tables_dir):
    """Rule DQ-02: rows whose year lies outside 1950-2018."""
    return _one_rule(spark, tables_dir, "DQ-02")


def dq_tonnes_non_negative(spark, tables_dir):
    """Rule DQ-03: rows with negative tonnes."""
    return _one_rule(spark, tables_dir, "DQ-03")


def dq_value_non_negative(spark, tables_dir):
    """Rule DQ-04: negative landed values among the numeric ones."""
    return _one_rule(spark, tables_dir, "DQ-04")


def dq_sector_domain(spark, tables_dir):
    """Rule DQ-05: fishing sectors outside the four allowed values."""
    return _one_rule(spark, tables_dir, "DQ-05")


def dq_catch_type_domain(spark, tables_dir):
    """Rule DQ-06: catch types other than Landings and Discards."""
    return _one_rule(spark, tables_dir, "DQ-06")


def dq_reporting_domain(spark, tables_dir):
    """Rule DQ-07: reporting statuses other than Reported and Unreported."""
    return _one_rule(spark, tables_dir, "DQ-07")


def dq_discard_consistency(spark, tables_dir):
    """Rule DQ-08 (warning): discards recorded as used for direct human consumption."""
    return _one_rule(spark, tables_dir, "DQ-08")


def dq_duplicates(spark, tables_dir):
    """Rule DQ-09: surplus copies of whole rows."""
    return _one_rule(spark, tables_dir, "DQ-09")


def dq_referential(spark, tables_dir):
    """Rule DQ-10: share of zone datasets' entities known in the global dataset."""
    return _one_rule(spark, tables_dir, "DQ-10")


def dq_invalid_samples(spark, tables_dir):
    """Out-of-domain category values per dataset and column, with the five smallest."""
    return profile.invalid_samples(_tables(spark, tables_dir))


def dq_by_year(spark, tables_dir):
    """Row-rule violations per dataset and stored year, to find dirty partitions."""
    return quality_suite.violations_by_year(_tables(spark, tables_dir))


def quality_gated_ingest(spark, tables_dir):
    """Ingest that writes only rule-abiding rows and quarantines the rest with rule ids."""
    return lake.gated_ingest(_tables(spark, tables_dir), new_run_dir(spark, "gated"))


def orphan_entities(spark, tables_dir):
    """Entities of the zone datasets never seen in the global dataset."""
    return profile.orphan_entities(_tables(spark, tables_dir, "global", "eez", "high_seas"))


def dataset_profile(spark, tables_dir):
    """Row and column count of each catch dataset."""
    return profile.dataset_profile(_tables(spark, tables_dir))


def column_profile(spark, tables_dir):
    """Per column: NULLs, distinct values, smallest and largest text and longest length."""
    return profile.column_profile(_tables(spark, tables_dir))


def label_standardize(spark, tables_dir):
    """Each raw category label with its canonical domain value, or NULL."""
    return profile.label_standardize(_tables(spark, tables_dir))


def dedupe_catch(spark, tables_dir):
    """Distinct rows of each dataset written partitioned by year, with the count removed."""
    return lake.dedupe(_tables(spark, tables_dir), new_run_dir(spark, "dedupe"))


def result_export(spark, tables_dir):
    """The quality results written as headered CSV and read back."""
    return lake.export_results(dq_suite(spark, tables_dir), new_run_dir(spark, "results"))


# --- landed raw lines ------------------------------------------------------------

def csv_scan(spark, tables_dir):
    """Catch records parsed from the landed raw lines of accepted files."""
    return csv.parse_lines(_raw_lines(spark, tables_dir))


def csv_header_check(spark, tables_dir):
    """Header verdict and data-line count of every landed file."""
    return csv.header_check(_raw_lines(spark, tables_dir))


def csv_malformed_rows(spark, tables_dir):
    """Unparseable lines of accepted files (unclosed quote, too many fields), quarantined."""
    path = new_run_dir(spark, "malformed")
    csv.malformed_lines(_raw_lines(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def delivery_quality_by_batch(spark, tables_dir):
    """Files, rejects, records, malformed lines and violations per landed batch folder."""
    return deliveries.quality_by_batch(_raw_lines(spark, tables_dir))


def redelivery_changes(spark, tables_dir):
    """What each corrected re-delivery changed against the copy it replaces."""
    return deliveries.redelivery_changes(_raw_lines(spark, tables_dir))


def csv_scan_inferred(spark, tables_dir):
    """Type a typed load would infer for each column after mapping null tokens."""
    return profile.infer_types(_tables(spark, tables_dir))


def delivery_merge(spark, tables_dir):
    """Current catch records: the last landed copy of every file, written per dataset and year."""
    records = csv.merge_deliveries(_raw_lines(spark, tables_dir))
    return lake.write_merged_records(records, new_run_dir(spark, "current"))


def lake_version_history(spark, tables_dir):
    """A version of the catch records for each day of deliveries, and what each one held."""
    root = new_run_dir(spark, "history")
    history.publish(_raw_lines(spark, tables_dir), root)
    return history.history(spark, root)


def processed_compact(spark, tables_dir):
    """Current records, stored as single deliveries leave them, merged into few files per year."""
    root = new_run_dir(spark, "zone")
    compaction.add_deliveries(csv.merge_deliveries(_raw_lines(spark, tables_dir)), root)
    return compaction.compact(spark, root)


def dataset_onboard(spark, tables_dir):
    """Every dataset among the landed files brought into the processed zone, with its files' own columns."""
    root = new_run_dir(spark, "onboard")
    return onboard.onboard(_raw_lines(spark, tables_dir), root, catalog.run_database(root))


def ingest_lineage(spark, tables_dir):
    """Where every landed data line ended: a year partition, a superseded copy, quarantine or a rejected file."""
    return lineage.summarize(lineage.write_lineage(_raw_lines(spark, tables_dir), new_run_dir(spark, "lineage")))


def delivery_drift(spark, tables_dir):
    """New values, missing values and shifted value mix per column and month of delivery."""
    return drift.delivery_drift(_raw_lines(spark, tables_dir))


# --- lake ------------------------------------------------------------------------

def _ingested(spark, tables_dir) -> str:
    root = new_run_dir(spark, "lake")
    lake.ingest(_tables(spark, tables_dir), root).collect()
    return root


def lake_ingest(spark, tables_dir):
    """Each dataset converted to year-partitioned Parquet in a fresh processed zone."""
    return lake.ingest(_tables(spark, tables_dir), new_run_dir(spark, "lake"))


def partition_inventory(spark, tables_dir):
    """Rows per stored year partition of each processed dataset after ingest."""
    return lake.partition_inventory(spark, _ingested(spark, tables_dir))


def catalog_discover(spark, tables_dir):
    """Processed datasets discovered from their files and registered; columns listed."""
    return lake.discover_processed(spark, _ingested(spark, tables_dir))


def view_register(spark, tables_dir):
    """The five analytic views registered over the processed tables, with row counts."""
    return lake.publish_views(spark, _ingested(spark, tables_dir))


def curated_materialize(spark, tables_dir):
    """Each analytic view's answer stored as a curated table, with row counts."""
    return lake.materialize_views(spark, _ingested(spark, tables_dir))


def curated_star_schema(spark, tables_dir):
    """Dimension tables with lasting keys and a fact table per dataset, in the curated zone."""
    root = new_run_dir(spark, "curated")
    return star_schema.build(_tables(spark, tables_dir), root, catalog.run_database(root))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. top_countries")
    parser.add_argument("tables_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="also write the result as Parquet to this folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"catchlake-{args.job}").getOrCreate()
    job = globals().get(args.job)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job!r}")
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
