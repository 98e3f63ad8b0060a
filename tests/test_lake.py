"""Lake jobs: ingest round trips, overwrite semantics, catalog tables and layout comparison."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from catchlake.datasets import EEZ_COLUMNS, GLOBAL_COLUMNS, GLOBAL, SPECS, load_datasets, read_table
from catchlake.plans import lake
from catchlake.sources import catalog
from catchlake.sources.csv import write_csv
from catchlake.sources.parquet import read_processed, write_processed


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="run-lake-")


def frame(spark, rows, columns):
    """Catch rows given as dicts (absent columns NULL); the values are made up for the test."""
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows],
                                 ", ".join(f"{c} string" for c in columns))


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_drops_null_year_in_global_only(spark):
    root = fresh_root()
    g = frame(spark, [{"year": None, "tonnes": "1"}, {"year": "2000", "tonnes": "2"},
                      {"year": "2000", "tonnes": "2"}], GLOBAL_COLUMNS)
    e = frame(spark, [{"year": None, "tonnes": "1"}, {"year": " 1987", "tonnes": "2"}], EEZ_COLUMNS)
    counts = {r.dataset: r for r in lake.ingest({"global": g, "eez": e}, root).collect()}
    assert (counts["global"].rows_in, counts["global"].rows_out) == (3, 2)
    assert (counts["eez"].rows_in, counts["eez"].rows_out) == (2, 2)
    back = lake.read_processed_zone(spark, root, ("eez",))["eez"]
    assert back.columns[-1] == "year"
    assert sorted(r.year or "<null>" for r in back.collect()) == [" 1987", "<null>"]


def test_overwrite_removes_absent_years(spark):
    path = os.path.join(fresh_root(), "processed", "global")
    write_processed(frame(spark, [{"year": "2000"}, {"year": "2001"}], GLOBAL_COLUMNS), path)
    write_processed(frame(spark, [{"year": "2001"}], GLOBAL_COLUMNS), path)
    assert [r.year for r in read_processed(spark, path, GLOBAL).collect()] == ["2001"]
    assert not glob.glob(os.path.join(path, "year=2000"))


def test_round_trip_of_real_tables(spark, sf001):
    root = fresh_root()
    datasets = load_datasets(spark, sf001)
    lake.ingest(datasets, root).collect()
    processed = lake.read_processed_zone(spark, root)
    for spec in SPECS:
        src = datasets[spec.name].select(*spec.processed_columns)
        if spec.required:
            src = src.dropna(subset=list(spec.required))
        assert multiset(src) == multiset(processed[spec.name])


def test_raw_zone_refresh_and_catalog(spark, sf0001):
    root = fresh_root()
    for spec in SPECS:
        write_csv(read_table(spark, sf0001, spec.table).select(*spec.columns), lake.zone_path(root, "raw", spec.name))
    counts = {r.table_name: r.n_rows for r in lake.refresh(spark, root, "lake_test").collect()}
    raw = load_datasets(spark, sf0001)
    assert counts["global_raw"] == raw["global"].count()
    assert counts["global_processed"] == raw["global"].where(F.col("year").isNotNull()).count()
    assert counts["eez_processed"] == counts["eez_raw"] == raw["eez"].count()
    # The raw CSV reads back exactly the delivered rows.
    assert multiset(spark.table("lake_test.eez_raw")) == multiset(raw["eez"].select(*EEZ_COLUMNS))
    summary = {r.table_name: r for r in lake.catalog_summary(
        spark, [f"lake_test.{s.name}_{k}" for s in SPECS for k in ("raw", "processed")]).collect()}
    n_years = raw["eez"].select("year").distinct().count()
    assert summary["eez_processed"].n_partitions == n_years and summary["eez_raw"].n_partitions == 0
    assert summary["high_seas_raw"].n_columns == 15
    # A second refresh gives the same counts.
    again = {r.table_name: r.n_rows for r in lake.refresh(spark, root, "lake_test").collect()}
    assert again == counts
    parity = {r.query_id: r for r in lake.compare_layouts(spark, root).collect()}
    assert all(r.matched and r.raw_rows == r.processed_rows for r in parity.values())
    scans = {(r.query_id, r.layout): r for r in lake.scan_report(spark, root).collect()}
    assert scans[("Q2", "parquet")].partitions_read == 1
    assert scans[("Q3", "parquet")].partitions_read == \
        raw["eez"].where(F.expr("try_cast(trim(year) AS INT) BETWEEN 2000 AND 2018 AND trim(year) RLIKE '^[0-9]+$'")) \
        .select("year").distinct().count()
    assert scans[("Q1", "csv")].pct_saved == 0.0 and scans[("Q2", "parquet")].pct_saved > 50


def test_drop_table_keeps_files(spark):
    root = fresh_root()
    path = os.path.join(root, "processed", "global")
    write_processed(frame(spark, [{"year": "2000"}], GLOBAL_COLUMNS), path)
    catalog.ensure_database(spark, "drop_test")
    catalog.register_processed(spark, "drop_test.g", path, GLOBAL.processed_columns)
    assert spark.table("drop_test.g").count() == 1
    catalog.drop_table(spark, "drop_test.g")
    assert glob.glob(os.path.join(path, "year=2000", "*.parquet"))


def test_discover_declares_year_as_text(spark, sf0001):
    root = fresh_root()
    lake.ingest(load_datasets(spark, sf0001), root).collect()
    cols = lake.discover_processed(spark, root, "discover_test").collect()
    assert len(cols) == 9 + 17 + 15 + 14
    assert {r.data_type for r in cols} == {"string"}
    assert {(r.table_name, r.column_name) for r in cols if r.is_partition} == \
        {(f"{s.name}_processed", "year") for s in SPECS}
    assert all(r.position == 9 for r in cols if r.table_name == "global_processed" and r.column_name == "year")


def test_gated_ingest_and_dedupe(spark, sf001):
    datasets = load_datasets(spark, sf001, ("global",))
    root = fresh_root()
    gated = lake.gated_ingest(datasets, root).collect()[0]
    clean = lake.read_processed_zone(spark, root, ("global",))["global"]
    assert gated.rows_clean == clean.count() == clean.distinct().count()
    quarantined = spark.read.parquet(lake.zone_path(root, "quarantine", "global"))
    assert quarantined.where(F.size("violations") == 0).count() == 0
    assert gated.rows_in == gated.rows_clean + gated.rows_quarantined + gated.duplicates_dropped
    # Rerun replaces both outputs.
    assert lake.gated_ingest(datasets, root).collect()[0] == gated
    dd = lake.dedupe(datasets, root).collect()[0]
    assert dd.rows_out == datasets["global"].distinct().count()


@pytest.mark.parametrize("query_id", ["Q1", "Q2", "Q3"])
def test_partition_filters_reach_the_scan(spark, sf0001, query_id):
    root = fresh_root()
    lake.ingest(load_datasets(spark, sf0001, ("global", "eez")), root).collect()
    ds, fn, _ = lake.BENCHMARK_QUERIES[query_id]
    plan = fn(lake.read_processed_zone(spark, root, (ds,))[ds])._jdf.queryExecution().executedPlan().toString()
    if query_id == "Q1":
        assert "PartitionFilters: [isnotnull(year" in plan
    else:
        assert "PartitionFilters: []" not in plan and "year" in plan.split("PartitionFilters:")[1].split("]")[0]


def test_export_round_trip(spark, sf0001):
    from catchlake.operators import quality
    res = quality.validate(load_datasets(spark, sf0001))
    back = lake.export_results(res, os.path.join(fresh_root(), "results"))
    assert multiset(back) == multiset(res)


def test_file_listing_decodes_partition_values(spark):
    path = os.path.join(fresh_root(), "processed", "global")
    years = ["n/a", " 1987", "2010", None, "a+b", "100%", "19:88"]
    write_processed(frame(spark, [{"year": y} for y in years], GLOBAL_COLUMNS), path)
    listed = {r.year for r in lake.file_listing(spark, path, "year").collect()}
    assert listed == set(years)
    assert {r.year for r in read_processed(spark, path, GLOBAL).collect()} == set(years)


def test_views_answer_sql_like_their_functions(spark, sf0001):
    from catchlake.operators import analytics
    root = fresh_root()
    datasets = load_datasets(spark, sf0001)
    lake.ingest(datasets, root).collect()
    counts = {r.view_name: r.n_rows for r in lake.publish_views(spark, root, "views_test").collect()}
    assert set(counts) == set(lake.VIEW_NAMES)
    other = spark.newSession()
    for view, (dataset, function) in lake.VIEW_NAMES.items():
        via_sql = other.sql(f"SELECT * FROM views_test.{view}")
        direct = function(datasets[dataset])
        assert via_sql.columns == direct.columns
        assert [r[:3] for r in via_sql.collect()] == [r[:3] for r in direct.collect()]
        assert counts[view] == direct.count()
    assert spark.table("views_test.global_processed").columns[-1] == "year"


def test_saved_report_is_headered_csv(spark, sf0001):
    from catchlake.operators import quality
    out = os.path.join(fresh_root(), "report")
    back = lake.save_report(quality.validate(load_datasets(spark, sf0001)), out)
    rows = back.collect()
    assert len(rows) == 38 and len({r.run_at for r in rows}) == 1 and len({r.score for r in rows}) == 1
    header = open(sorted(glob.glob(os.path.join(out, "part-*.csv")))[0]).readline().strip()
    assert header.split(",")[:3] == ["id", "name", "severity"] and header.split(",")[-1] == "run_at"
