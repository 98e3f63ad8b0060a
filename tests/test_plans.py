"""Plan shape: row rules share one scan, no Python UDFs, top-k without a full sort."""

from __future__ import annotations

from catchlake.datasets import load_datasets
from catchlake.operators import analytics, quality, trends


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_suite_scans_each_dataset_once(spark, sf0001):
    datasets = load_datasets(spark, sf0001)
    row_rules = tuple(r for r in quality.DEFAULT_RULES if r.kind in ("row", "duplicates"))
    plan = plan_of(quality.validate(datasets, row_rules))
    assert plan.count("FileScan parquet") == 8  # row rules, and duplicates by digest
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffled) >= 4 and all("(_groupingexpression" in line for line in shuffled)
    assert "unhex(sha2" in plan


def test_no_python_udfs_in_catalogue_queries(spark, sf0001):
    d = load_datasets(spark, sf0001)
    frames = [analytics.top_countries(d["global"]), analytics.zone_by_decade(d["eez"]),
              trends.entity_yoy_change(d["global"]), quality.validate(d)]
    for f in frames:
        p = plan_of(f)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_top_k_is_bounded(spark, sf0001):
    d = load_datasets(spark, sf0001)
    assert "TakeOrderedAndProject" in plan_of(analytics.top_countries(d["global"]))


def test_column_pruning(spark, sf0001):
    d = load_datasets(spark, sf0001)
    plan = plan_of(analytics.top_countries_in_year(d["global"]))
    schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert set(schema.replace("struct<", "").split(",")) == {"year:string", "fishing_entity:string", "tonnes:string"}
