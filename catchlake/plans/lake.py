"""Lake jobs over the zone layout ``<root>/<zone>/<dataset>/``.

``raw/`` holds CSV as delivered, ``processed/`` year-partitioned Parquet,
``curated/`` materialized view answers and ``quarantine/`` rejected rows.
Every job writes with overwrite semantics, so a rerun after a failure gives the
same files, and every count it reports is read back from what was written.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from catchlake.datasets import SPEC_BY_NAME, SPECS, DatasetSpec
from catchlake.functions import year_int
from catchlake.functions.sqltext import spark_sql
from catchlake.operators import analytics
from catchlake.operators.quality import suite as quality_suite
from catchlake.operators.quality.rules import DEFAULT_RULES, Rule
from catchlake.sources import catalog
from catchlake.sources.csv import read_options, read_raw, write_csv
from catchlake.sources.parquet import read_partitioned, read_processed, write_distinct, write_partitioned, write_processed


def zone_path(root: str, zone: str, dataset: str | None = None) -> str:
    base = f"{root.rstrip('/')}/{zone}"
    return base if dataset is None else f"{base}/{dataset}"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def run_concurrently(tasks: list) -> list:
    """Run independent Spark actions (one per dataset) from a few driver threads.

    Each action is its own Spark job; submitting them together lets small
    datasets share the executors instead of queueing, while a large dataset still
    gets the whole cluster.  Errors propagate to the caller.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(len(tasks), 4)) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _drop_required_nulls(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    return df.dropna(subset=list(spec.required)) if spec.required else df


def ingest(datasets: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each raw dataset to ``processed/<dataset>`` partitioned by year.

    Rows missing a required column (``year`` for ``global`` only) are dropped;
    nothing else changes.  Returns (dataset, rows_in, rows_out): rows_in is counted while the input
    is read, rows_out from the files written.
    """
    spark = next(iter(datasets.values())).sparkSession
    paths = {name: zone_path(root, "processed", name) for name in datasets}

    read = {name: Observation(f"{name} input") for name in datasets}

    def write(name: str):
        spec = SPEC_BY_NAME[name]
        rows = datasets[name].select(*spec.columns).observe(read[name], F.count(F.lit(1)).alias("rows_in"))
        return lambda: write_processed(_drop_required_nulls(rows, spec), paths[name], spec.partition_by)

    run_concurrently([write(name) for name in datasets])
    counts = []
    for name in datasets:
        written = _count(read_processed(spark, paths[name], SPEC_BY_NAME[name]), "rows_out")
        counts.append(written.select(F.lit(name).alias("dataset"),
                                     F.lit(read[name].get["rows_in"]).cast("bigint").alias("rows_in"), "rows_out"))
    return _union(counts)


def read_raw_zone(spark: SparkSession, root: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """The raw CSV datasets of a lake, keyed by dataset name."""
    return {s.name: read_raw(spark, zone_path(root, "raw", s.name), s.columns)
            for s in SPECS if names is None or s.name in names}


def read_processed_zone(spark: SparkSession, root: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    return {s.name: read_processed(spark, zone_path(root, "processed", s.name), s)
            for s in SPECS if names is None or s.name in names}


def register_catalog(spark: SparkSession, root: str, database: str = "catch_lake") -> list[str]:
    """Create the database and (re)declare raw and processed tables of all four datasets."""
    catalog.ensure_database(spark, database)
    tables = []
    for spec in SPECS:
        tables += catalog.declare_dataset(spark, database, spec, zone_path(root, "raw", spec.name),
                                          zone_path(root, "processed", spec.name))
    return tables


def catalog_summary(spark: SparkSession, tables: list[str]) -> DataFrame:
    """(table_name, n_columns, n_partitions) from catalog metadata of the given tables."""
    rows = []
    for t in tables:
        rows.append((t.split(".")[-1], len(spark.catalog.listColumns(t)), catalog.count_partitions(spark, t)))
    return spark.createDataFrame(rows, "table_name string, n_columns int, n_partitions bigint")


def refresh(spark: SparkSession, root: str, database: str = "catch_lake") -> DataFrame:
    """End-to-end refresh: ingest the raw zone, declare raw and processed tables, count every table."""
    ingest(read_raw_zone(spark, root), root).collect()
    tables = register_catalog(spark, root, database)
    return catalog.row_counts(spark, tables)


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows per stored year partition of each processed dataset."""
    return _union([df.groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(name).alias("dataset"), "year", "n_rows")
                   for name, df in read_processed_zone(spark, root).items()])


def discover_processed(spark: SparkSession, root: str, database: str = "catch_lake") -> DataFrame:
    """Register every dataset folder of the processed zone and list columns, types and partition flags."""
    return catalog.discover(spark, database, {
        f"{name}_processed": zone_path(root, "processed", name)
        for name in catalog.dataset_folders(spark, zone_path(root, "processed"))})


# Catalog names of the analytic views and the functions that compute them.
VIEW_NAMES = {
    "analytics_top10_fishing_countries": ("global", analytics.top_countries),
    "analytics_catch_trend_by_year": ("global", analytics.catch_trend),
    "analytics_sector_vs_reporting": ("eez", analytics.sector_reporting),
    "analytics_top_species_high_seas": ("high_seas", analytics.top_species),
    "analytics_eez_by_decade": ("eez", analytics.zone_by_decade),
}


# The same views as query text, which a catalog view needs.
VIEW_SQL = {
    "analytics_top10_fishing_countries": analytics.TOP_COUNTRIES_SQL,
    "analytics_catch_trend_by_year": analytics.CATCH_TREND_SQL,
    "analytics_sector_vs_reporting": analytics.SECTOR_REPORTING_SQL,
    "analytics_top_species_high_seas": analytics.TOP_SPECIES_SQL,
    "analytics_eez_by_decade": analytics.ZONE_BY_DECADE_SQL,
}


def processed_tables(spark: SparkSession, root: str, database: str = "catch_lake",
                     names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Declare ``<dataset>_processed`` catalog tables over the processed zone and return them.

    Old definitions are replaced (files kept) and partitions are recovered, so the
    tables read exactly what is in the zone and prune partitions through the catalog.
    """
    catalog.ensure_database(spark, database)
    out = {}
    for spec in SPECS:
        if names is not None and spec.name not in names:
            continue
        name = f"{database}.{spec.name}_processed"
        catalog.drop_table(spark, name)
        catalog.register_processed(spark, name, zone_path(root, "processed", spec.name),
                                   spec.processed_columns, spec.partition_by)
        out[spec.name] = spark.table(name)
    return out


def publish_views(spark: SparkSession, root: str, database: str = "catch_lake") -> DataFrame:
    """Create the five analytic views over the processed tables in the catalog; returns (view_name, n_rows)."""
    processed_tables(spark, root, database, tuple({ds for ds, _ in VIEW_NAMES.values()}))
    catalog.register_views(spark, {
        f"{database}.{view}": spark_sql(VIEW_SQL[view]).replace(
            f"FROM {SPEC_BY_NAME[ds].table}", f"FROM {database}.{ds}_processed")
        for view, (ds, _) in VIEW_NAMES.items()})
    return catalog.row_counts(spark, [f"{database}.{view}" for view in VIEW_NAMES], label="view_name")


def materialize_views(spark: SparkSession, root: str, database: str = "catch_lake") -> DataFrame:
    """Store each analytic view's current answer in ``curated/<view>`` as table ``curated_<view>``."""
    processed = processed_tables(spark, root, database, tuple({ds for ds, _ in VIEW_NAMES.values()}))
    tables = []
    for view, (ds, fn) in VIEW_NAMES.items():
        name = f"{database}.curated_{view}"
        catalog.drop_table(spark, name)
        catalog.materialize(fn(processed[ds]), name, zone_path(root, "curated", view))
        tables.append(name)
    return catalog.row_counts(spark, tables)


# ---------------------------------------------------------------------------
# Raw versus processed layout
# ---------------------------------------------------------------------------

# The three layout benchmark queries: dataset, query function, result keys.
BENCHMARK_QUERIES = {
    "Q1": ("global", analytics.yearly_total, ["year"]),
    "Q2": ("global", analytics.top_countries_in_year, ["fishing_entity"]),
    "Q3": ("eez", analytics.sector_breakdown, ["fishing_sector", "catch_type", "reporting_status"]),
}


def compare_results(left: DataFrame, right: DataFrame, keys: list[str], measure_col: str = "total_tonnes",
                    rel_tol: float = 1e-9) -> DataFrame:
    """Row counts of both results and rows present on one side only or with differing measures."""
    a = left.select(*keys, F.col(measure_col).alias("__a"), F.lit(True).alias("__in_a"))
    b = right.select(*keys, F.col(measure_col).alias("__b"), F.lit(True).alias("__in_b"))
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[k])
        cond = c if cond is None else cond & c
    j = a.join(b, cond, "full_outer")
    va, vb = F.col("__a"), F.col("__b")
    same_value = (va.isNull() & vb.isNull()) | (F.abs(va - vb) <= rel_tol * F.greatest(F.abs(va), F.abs(vb)))
    bad = F.col("__in_a").isNull() | F.col("__in_b").isNull() | ~F.coalesce(same_value, F.lit(False))
    return j.agg(F.count_if(F.col("__in_a").isNotNull()).alias("raw_rows"),
                 F.count_if(F.col("__in_b").isNotNull()).alias("processed_rows"),
                 F.count_if(bad).alias("n_mismatched"))


def compare_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Run each benchmark query on the raw CSV and the processed Parquet layout and compare answers."""
    used = tuple(sorted({ds for ds, _, _ in BENCHMARK_QUERIES.values()}))
    raw, processed = read_raw_zone(spark, root, used), read_processed_zone(spark, root, used)
    parts = []
    for qid, (ds, fn, keys) in BENCHMARK_QUERIES.items():
        parts.append(compare_results(fn(raw[ds]), fn(processed[ds]), keys)
                     .select(F.lit(qid).alias("query_id"), "*"))
    return _union(parts).withColumn("matched", F.col("n_mismatched") == 0)


def _year_is_2010() -> Column:
    return F.col("year") == "2010"


def _year_2000_to_2018() -> Column:
    return year_int("year").between(2000, 2018)


# Partition predicates of the benchmark queries, on the text ``year`` column.
SCAN_PREDICATES = {
    "Q1": ("global", None),
    "Q2": ("global", _year_is_2010),
    "Q3": ("eez", _year_2000_to_2018),
}


DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def file_listing(spark: SparkSession, path: str, partition_by: str | None = None) -> DataFrame:
    """Files under ``path`` with their sizes, from a metadata-only listing (no file is opened).

    With ``partition_by`` the partition value is decoded from each file's
    ``<column>=<value>`` folder, so partition predicates can be evaluated on it.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.col("path").alias("file"), F.col("length").alias("bytes")))
    if partition_by is None:
        return files
    raw = F.regexp_extract("file", f"/{partition_by}=([^/]*)/[^/]*$", 1)
    # Folder names escape special characters as %XX; '+' is kept literally.
    value = F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    return files.withColumn(partition_by, F.when(raw != DEFAULT_PARTITION, value))


def _files_read(files: DataFrame, partition_by: str | None) -> DataFrame:
    parts = (F.count_distinct(F.coalesce(F.col(partition_by), F.lit("\u0000"))) if partition_by
             else F.lit(None)).cast("bigint")
    return files.agg(parts.alias("partitions_read"), F.count(F.lit(1)).alias("files_read"),
                     F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes_read"))


def scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Files, partitions and bytes each benchmark query opens on each layout, and the share saved.

    Works from a metadata-only file listing: the query's partition predicate is
    applied to the partition values of the Parquet folders, exactly as Spark
    prunes them, and no data file is opened.  Column pruning would lower the
    Parquet bytes further (they are an upper bound).  CSV is always read whole.
    """
    parts = []
    for qid, (ds, pred) in SCAN_PREDICATES.items():
        csv_side = _files_read(file_listing(spark, zone_path(root, "raw", ds)), None)
        listed = file_listing(spark, zone_path(root, "processed", ds), "year")
        pq_side = _files_read(listed if pred is None else listed.where(pred()), "year")
        csv_bytes = csv_side.select(F.col("bytes_read").alias("csv_bytes"))
        parts.append(csv_side.select(F.lit(qid).alias("query_id"), F.lit("csv").alias("layout"), "partitions_read",
                                     "files_read", "bytes_read", F.lit(0.0).alias("pct_saved")))
        saved = 100.0 * (1 - F.try_divide(F.col("bytes_read").cast("double"),
                                          F.when(F.col("csv_bytes") != 0, F.col("csv_bytes"))))
        parts.append(pq_side.crossJoin(csv_bytes).select(
            F.lit(qid).alias("query_id"), F.lit("parquet").alias("layout"), "partitions_read", "files_read",
            "bytes_read", saved.alias("pct_saved")))
    return _union(parts)


# ---------------------------------------------------------------------------
# Gated and de-duplicated ingest
# ---------------------------------------------------------------------------

# Rules whose violation sends a row to quarantine (discards for food stay good).
GATING_RULES = ("DQ-01", "DQ-02", "DQ-03", "DQ-04", "DQ-05", "DQ-06", "DQ-07")


def flag_violations(df: DataFrame, rule_ids: tuple[str, ...] = GATING_RULES,
                    rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """``df`` with ``violations``: the ids of the gating rules each row breaks (empty when clean)."""
    preds = [(r.id, p) for r, p in quality_suite.row_violations(df, rules) if r.id in rule_ids]
    ids = F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(rid)) for rid, p in preds])
    return df.withColumn("violations", F.filter(ids, lambda x: x.isNotNull()))


def gated_ingest(datasets: dict[str, DataFrame], root: str) -> DataFrame:
    """Write rule-abiding rows (one of each set of identical rows) to ``processed/`` and the rest,
    with the ids of the rules they break, to ``quarantine/``.  Both outputs are replaced on rerun.
    """
    spark = next(iter(datasets.values())).sparkSession

    def write(name: str):
        def run():
            spec = SPEC_BY_NAME[name]
            flagged = flag_violations(datasets[name].select(*spec.columns))
            good = flagged.where(F.size("violations") == 0).drop("violations")
            bad = flagged.where(F.size("violations") > 0)
            write_distinct(good, zone_path(root, "processed", name), spec.partition_by)
            bad.write.mode("overwrite").parquet(zone_path(root, "quarantine", name))
        return run

    run_concurrently([write(name) for name in datasets])
    counts = []
    for name, df in datasets.items():
        clean = read_processed(spark, zone_path(root, "processed", name), SPEC_BY_NAME[name])
        quarantined = spark.read.parquet(zone_path(root, "quarantine", name))
        c = (_count(df, "rows_in").crossJoin(_count(clean, "rows_clean"))
             .crossJoin(_count(quarantined, "rows_quarantined")))
        counts.append(c.select(F.lit(name).alias("dataset"), "rows_in", "rows_clean", "rows_quarantined",
                               (F.col("rows_in") - F.col("rows_clean") - F.col("rows_quarantined"))
                               .alias("duplicates_dropped")))
    return _union(counts)


def dedupe(datasets: dict[str, DataFrame], root: str, zone: str = "deduplicated") -> DataFrame:
    """Write the distinct rows of each dataset (NULL equals NULL) partitioned by year; count what was removed."""
    spark = next(iter(datasets.values())).sparkSession

    def write(name: str):
        spec = SPEC_BY_NAME[name]
        return lambda: write_distinct(datasets[name].select(*spec.columns), zone_path(root, zone, name), spec.partition_by)

    run_concurrently([write(name) for name in datasets])
    counts = []
    for name, df in datasets.items():
        out = read_processed(spark, zone_path(root, zone, name), SPEC_BY_NAME[name])
        counts.append(_count(df, "rows_in").crossJoin(_count(out, "rows_out"))
                      .select(F.lit(name).alias("dataset"), "rows_in", "rows_out",
                              (F.col("rows_in") - F.col("rows_out")).alias("rows_removed")))
    return _union(counts)


# ---------------------------------------------------------------------------
# Quality results out
# ---------------------------------------------------------------------------

def export_results(results: DataFrame, path: str) -> DataFrame:
    """Write quality results as headered CSV to ``path`` and return them read back with their schema."""
    write_csv(results.coalesce(1), path)
    return (results.sparkSession.read.options(**read_options())
            .schema(quality_suite.RESULT_STRUCT).csv(path))


def save_report(results: DataFrame, path: str, run_at: datetime | None = None) -> DataFrame:
    """Write the quality report (rows, score, run time) as headered CSV and return it read back."""
    spark = results.sparkSession
    stamp = run_at or datetime.now(timezone.utc)
    rep = quality_suite.report(results, stamp)
    write_csv(rep.coalesce(1), path)
    schema = rep.schema
    return spark.read.options(**read_options()).schema(schema).csv(path)


def write_merged_records(records: DataFrame, root: str, zone: str = "current") -> DataFrame:
    """Write current catch records per dataset partitioned by year, replacing earlier output."""
    spark = records.sparkSession
    path = zone_path(root, zone)
    write_partitioned(records, path, "dataset", "year")
    schema = records.drop("dataset", "year").schema.add("dataset", "string").add("year", "string")
    back = read_partitioned(spark, path, schema, "dataset", "year")
    return back.select(*records.columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered under their names)
# ---------------------------------------------------------------------------

def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _kept_sql(spec: DatasetSpec) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in spec.required) or "TRUE"


LAKE_INGEST_SQL = _sql_union([
    f"SELECT '{s.name}' AS dataset, count(*) AS rows_in, count(*) FILTER (WHERE {_kept_sql(s)}) AS rows_out "
    f"FROM {s.table}" for s in SPECS])

PARTITION_INVENTORY_SQL = _sql_union([
    f"SELECT '{s.name}' AS dataset, year, count(*) AS n_rows FROM {s.table} WHERE {_kept_sql(s)} GROUP BY year"
    for s in SPECS])

DEDUPE_CATCH_SQL = _sql_union([
    f"SELECT '{s.name}' AS dataset, count(*) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {s.table})) AS rows_out, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {s.table})) AS rows_removed FROM {s.table}"
    for s in SPECS])


def _bad_row_sql(spec: DatasetSpec) -> str:
    from catchlake.functions.sqltext import T, V, year_number_sql
    crit = [c for c in ("year", "tonnes", "fishing_entity") if c in spec.columns]
    yn = year_number_sql("year")
    parts = [" OR ".join(f"{c} IS NULL" for c in crit),
             f"coalesce({yn} < 1950 OR {yn} > 2018, false)",
             f"coalesce({T} < 0, false)", f"coalesce({V} < 0, false)",
             "coalesce(fishing_sector NOT IN ('Industrial', 'Artisanal', 'Subsistence', 'Recreational'), false)",
             "coalesce(catch_type NOT IN ('Landings', 'Discards'), false)",
             "coalesce(reporting_status NOT IN ('Reported', 'Unreported'), false)"]
    return "(" + " OR ".join(f"({p})" for p in parts) + ")"


QUALITY_GATED_INGEST_SQL = _sql_union([
    f"""SELECT '{s.name}' AS dataset, count(*) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {s.table} WHERE NOT {_bad_row_sql(s)})) AS rows_clean,
       count(*) FILTER (WHERE {_bad_row_sql(s)}) AS rows_quarantined,
       count(*) FILTER (WHERE NOT {_bad_row_sql(s)})
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM {s.table} WHERE NOT {_bad_row_sql(s)}))
         AS duplicates_dropped
    FROM {s.table}""" for s in SPECS])

_VIEW_SQL = {
    "analytics_top10_fishing_countries": analytics.TOP_COUNTRIES_SQL,
    "analytics_catch_trend_by_year": analytics.CATCH_TREND_SQL,
    "analytics_sector_vs_reporting": analytics.SECTOR_REPORTING_SQL,
    "analytics_top_species_high_seas": analytics.TOP_SPECIES_SQL,
    "analytics_eez_by_decade": analytics.ZONE_BY_DECADE_SQL,
}

VIEW_REGISTER_SQL = _sql_union([f"SELECT '{v}' AS view_name, (SELECT count(*) FROM ({q})) AS n_rows"
                                for v, q in _VIEW_SQL.items()])

CURATED_MATERIALIZE_SQL = _sql_union([f"SELECT 'curated_{v}' AS table_name, (SELECT count(*) FROM ({q})) AS n_rows"
                                      for v, q in _VIEW_SQL.items()])

CATALOG_DISCOVER_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{s.name}_processed', '{c}', {i}, 'string', {'true' if c == s.partition_by else 'false'})"
    for s in SPECS for i, c in enumerate(s.processed_columns, start=1)
) + ") AS t(table_name, column_name, position, data_type, is_partition)"
