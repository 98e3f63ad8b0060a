"""Quality rules: hand-written edge cases and suite counts against independent SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from catchlake.datasets import GLOBAL_COLUMNS, load_datasets
from catchlake.functions.sqltext import T, V, year_number_sql
from catchlake.operators import quality
from catchlake.operators.quality import suite

from helpers import duck


def frame(spark, rows, columns=GLOBAL_COLUMNS):
    """Rows given as dicts; absent columns are NULL.  Values are made up for the test."""
    data = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns))


def result(spark, rows, rule_ids, columns=GLOBAL_COLUMNS, name="global"):
    rules = tuple(quality.rule_by_id(r) for r in rule_ids)
    out = quality.validate({name: frame(spark, rows, columns)}, rules).collect()
    return {r["id"]: r for r in out}


BASE = {"year": "2000", "tonnes": "1.0", "fishing_entity": "A", "fishing_sector": "Industrial",
        "catch_type": "Landings", "reporting_status": "Reported", "landed_value": "5"}


def row(**kw):
    r = dict(BASE)
    r.update(kw)
    return r


def test_completeness_counts_rows_once(spark):
    r = result(spark, [row(year=None, tonnes=None), row(), row(fishing_entity=None)], ["DQ-01"])["DQ-01"]
    assert (r.total_rows, r.failed, r.passed, r.status) == (3, 2, 1, "FAIL")


def test_completeness_narrows_to_present_columns(spark):
    cols = ("year", "tonnes", "area_name")
    r = result(spark, [{"year": "1", "tonnes": None}, {"year": "1", "tonnes": "2"}], ["DQ-01"], cols)["DQ-01"]
    assert r.failed == 1 and "year, tonnes" in r.details


def test_year_range_reads_decimal_text_and_passes_other_text(spark):
    years = ["1949", "1950", "2018", "2019", None, "abc", "NaN", "2004.0", " 1987", "19 88"]
    r = result(spark, [row(year=y) for y in years], ["DQ-02"])["DQ-02"]
    assert (r.total_rows, r.failed) == (10, 2)


def test_non_negative_measures(spark):
    rows = [row(tonnes=t, landed_value=t) for t in ["-1", "0", None, "abc"]]
    got = result(spark, rows, ["DQ-03", "DQ-04"])
    assert (got["DQ-03"].total_rows, got["DQ-03"].failed) == (4, 1)
    assert (got["DQ-04"].total_rows, got["DQ-04"].failed) == (2, 1)


def test_domain_is_exact_and_null_passes(spark):
    rows = [row(fishing_sector=s) for s in ["Industrial", "industrial", None, "Artisanal "]]
    assert result(spark, rows, ["DQ-05"])["DQ-05"].failed == 2


def test_discard_consistency_warns(spark):
    rows = [row(catch_type="Discards", end_use_type="Direct human consumption"), row(catch_type="Discards")]
    r = result(spark, rows, ["DQ-08"])["DQ-08"]
    assert (r.failed, r.status) == (1, "WARN")
    assert result(spark, [row()], ["DQ-08"])["DQ-08"].status == "PASS"


def test_duplicates_count_surplus_copies_with_nulls_equal(spark):
    rows = [row(gear_type=None)] * 3 + [row(gear_type="x"), row(gear_type="y")]
    r = result(spark, rows, ["DQ-09"])["DQ-09"]
    assert (r.total_rows, r.failed) == (5, 2)


@pytest.mark.parametrize("child_keys,parent_keys,status", [
    (["a", "b", "c", "d", "e"], ["a", "b", "c", "d"], "PASS"),
    (["a", "b", "c", "d"], ["a", "b", "c"], "FAIL"),
    ([None], ["a"], "PASS"),
])
def test_referential_share(spark, child_keys, parent_keys, status):
    child = frame(spark, [row(fishing_entity=k) for k in child_keys])
    parent = frame(spark, [row(fishing_entity=k) for k in parent_keys])
    rule = quality.references("fishing_entity", "global", 80.0, datasets=("eez",))
    out = quality.validate({"global": parent, "eez": child}, (rule,)).collect()
    assert len(out) == 1 and out[0].status == status
    assert out[0].total_rows == len({k for k in child_keys if k is not None})


def test_empty_dataset_and_missing_columns(spark):
    cols = ("year", "tonnes", "fishing_entity", "fishing_sector")
    out = quality.validate({"global": frame(spark, [], cols)}).collect()
    ids = {r.id for r in out}
    assert "DQ-06" not in ids and "DQ-08" not in ids and "DQ-07" not in ids
    assert all(r.total_rows == 0 and r.failed == 0 and r.status == "PASS" for r in out)


def test_score(spark):
    empty = spark.createDataFrame([], suite.RESULT_STRUCT)
    s = quality.score(empty).collect()[0]
    assert (s.checks, s.score, s.healthy) == (0, 0.0, False)
    rows = [("DQ-01", "n", "high", "g", 1, 1, 0, "PASS", ""), ("DQ-08", "n", "low", "g", 1, 0, 1, "WARN", "")]
    two = spark.createDataFrame(rows, suite.RESULT_STRUCT)
    s = quality.score(two).collect()[0]
    assert (s.checks, s.passed_checks, s.warned_checks, s.score) == (2, 1, 1, 50.0)
    rep = quality.report(two).collect()
    assert {r.score for r in rep} == {50.0} and len({r.run_at for r in rep}) == 1


def test_rule_summary_worst_status(spark):
    rows = [("DQ-01", "n", "high", "g", 1, 1, 0, "PASS", ""), ("DQ-01", "n", "high", "e", 1, 0, 1, "FAIL", ""),
            ("DQ-08", "n", "low", "g", 1, 0, 1, "WARN", "")]
    out = {r.id: r for r in quality.by_rule(spark.createDataFrame(rows, suite.RESULT_STRUCT)).collect()}
    assert (out["DQ-01"].worst_status, out["DQ-01"].n_failing, out["DQ-01"].n_datasets) == ("FAIL", 1, 2)
    assert out["DQ-08"].worst_status == "WARN"


DATASET_TABLES = {"global": "catch_global", "eez": "catch_eez", "high_seas": "catch_high_seas",
                  "fishing_entity": "catch_entity"}


def expected_counts(con, table, columns):
    crit = [c for c in ("year", "tonnes", "fishing_entity") if c in columns]
    yn = year_number_sql("year")
    allc = ", ".join(columns)
    q = f"""SELECT count(*),
      count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in crit)}),
      count(*) FILTER (WHERE {yn} < 1950 OR {yn} > 2018),
      count(*) FILTER (WHERE {T} < 0),
      count(*) FILTER (WHERE {V} IS NOT NULL), count(*) FILTER (WHERE {V} < 0),
      count(*) FILTER (WHERE fishing_sector NOT IN ('Industrial','Artisanal','Subsistence','Recreational')),
      count(*) FILTER (WHERE catch_type NOT IN ('Landings','Discards')),
      count(*) FILTER (WHERE reporting_status NOT IN ('Reported','Unreported')),
      count(*) FILTER (WHERE catch_type = 'Discards' AND end_use_type = 'Direct human consumption'),
      (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {allc} FROM {table}))
      FROM {table}"""
    return con.execute(q).fetchall()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suite_counts_match_sql(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    datasets = load_datasets(spark, path)
    con = duck(path)
    out = quality.validate(datasets).collect()
    assert len(out) == 38
    assert [r.dataset for r in out][:9] == ["global"] * 9 and [r.id for r in out][-2:] == ["DQ-10", "DQ-10"]
    got = {(r.dataset, r.id): r for r in out}
    for name, table in DATASET_TABLES.items():
        n, r1, r2, r3, n4, r4, r5, r6, r7, r8, r9 = expected_counts(con, table, datasets[name].columns)
        for rid, failed, total in [("DQ-01", r1, n), ("DQ-02", r2, n), ("DQ-03", r3, n), ("DQ-04", r4, n4),
                                   ("DQ-05", r5, n), ("DQ-06", r6, n), ("DQ-07", r7, n), ("DQ-08", r8, n),
                                   ("DQ-09", r9, n)]:
            r = got[(name, rid)]
            assert (r.failed, r.total_rows, r.passed) == (failed, total, total - failed), (name, rid)
    for name in ("eez", "high_seas"):
        keys, found = con.execute(f"""
            SELECT count(*), count(*) FILTER (WHERE fishing_entity IN (SELECT fishing_entity FROM catch_global))
            FROM (SELECT DISTINCT fishing_entity FROM {DATASET_TABLES[name]} WHERE fishing_entity IS NOT NULL)
        """).fetchall()[0]
        r = got[(name, "DQ-10")]
        assert (r.total_rows, r.passed) == (keys, found)
        assert r.status == ("PASS" if keys == 0 or found * 100 / keys >= 80 else "FAIL")


def test_by_year_sums_to_suite(spark, sf001):
    datasets = load_datasets(spark, sf001)
    by_year = suite.violations_by_year(datasets)
    totals = {r.dataset: r for r in by_year.groupBy("dataset").agg(
        F.sum("n_rows").alias("n"), F.sum("n_incomplete").alias("i"), F.sum("n_bad_sector").alias("s")).collect()}
    res = {(r.dataset, r.id): r for r in quality.validate(datasets).collect()}
    for name, t in totals.items():
        assert t.n == res[(name, "DQ-01")].total_rows
        assert t.i == res[(name, "DQ-01")].failed and t.s == res[(name, "DQ-05")].failed


def test_datasets_with_the_same_columns_share_a_predicate(spark):
    """Otherwise the code generated for all rules is too long to be compiled."""
    shared = suite.layout_violations(("DQ-03",))["DQ-03"]
    assert str(shared).count("rlike") == str(quality.rule_by_id("DQ-03").violation(("tonnes",))).count("rlike") > 0
