"""Versions, compaction, lineage, onboarding and drift of landed files; all lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from catchlake.datasets import EEZ_COLUMNS, GLOBAL_COLUMNS
from catchlake.operators.drift import delivery_drift
from catchlake.plans import history, lineage, onboard
from catchlake.sources import csv
from catchlake.sources.catalog import run_database
from catchlake.streaming.landing import RAW_LINES_SCHEMA

HEADER = ",".join(GLOBAL_COLUMNS)
T0 = dt.datetime(2026, 1, 5, 10, tzinfo=dt.timezone.utc)


def catch(year, tonnes, entity="A"):
    return f"{year},{entity},Industrial,Landings,Reported,x,Other,{tonnes},5"


#: File path: days after T0, and lines.
FILES = {
    "raw/global/batch=1/a.csv": (0, [HEADER, catch(2000, 1), catch(2000, 1), catch('""', 2)]),
    "raw/global/batch=1/b.csv": (0, [HEADER, catch("", "1.5E+01"), "", '2003,"cut', catch(2001, "abc") + ",more"]),
    "raw/global/batch=2/a.csv": (2, ["\ufeff" + HEADER.upper() + "\r", catch(2000, 10) + "\r", "\r"]),
    "raw/global/batch=2/bad.csv": (2, ["year,tonnes", "2000,1"]),
    "raw/eez/batch=3/empty.csv": (40, [",".join(EEZ_COLUMNS)]),
    "raw/global/batch=3/b.csv": (40, [HEADER, catch(2005, 3, "B"), catch(2000, "n/a", "A")]),
}


def landed(spark, paths=FILES):
    rows = [(p, n, line, T0 + dt.timedelta(days=FILES[p][0])) for p in paths for n, line in enumerate(FILES[p][1], 1)]
    return spark.createDataFrame(rows, RAW_LINES_SCHEMA).repartition(3)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-deliveries-")


def test_each_day_reads_back_as_it_was(spark, root):
    days = sorted({d for d, _ in FILES.values()})
    merged = {}
    for day in days:  # one publication for each day, and each one twice
        lines = landed(spark, [p for p, (d, _) in FILES.items() if d <= day])
        history.publish(lines, root)
        before = rows(history.history(spark, root))
        history.publish(lines, root)
        assert rows(history.history(spark, root)) == before
        merged[day] = rows(csv.merge_deliveries(lines))
    for day in days:
        assert rows(history.read_version(spark, root, (T0 + dt.timedelta(days=day)).date())) == merged[day]
    assert history.read_version(spark, root, dt.date(2026, 1, 1)).count() == 0
    jan5, jan7, feb14 = dt.date(2026, 1, 5), dt.date(2026, 1, 7), dt.date(2026, 2, 14)
    expected = [(jan5, "global", 2, 2, 4, 19.0), (jan7, "global", 2, 1, 2, 25.0), (feb14, "eez", 1, 1, 0, None), (feb14, "global", 2, 1, 3, 13.0)]
    assert rows(history.history(spark, root)) == sorted(expected, key=str)
    whole = tempfile.mkdtemp(prefix="run-deliveries-")
    history.publish(landed(spark), whole)  # all days at once
    assert rows(history.history(spark, whole)) == sorted(expected, key=str)


def test_late_copy_leaves_published_versions_alone(spark, root):
    """A copy of the first day that is only seen later joins a new version, where the newer copy still counts."""
    late = "raw/global/batch=1/a.csv"
    history.publish(landed(spark, ["raw/global/batch=1/b.csv", "raw/global/batch=2/a.csv"]), root)
    before = rows(history.history(spark, root))
    history.publish(landed(spark, [late]), root)
    assert rows(history.history(spark, root))[:len(before)] == before
    assert late not in {r.file_path for r in history.read_version(spark, root, dt.date(2026, 12, 31)).collect()}


def test_every_line_has_one_outcome(spark, root):
    lines = landed(spark)
    traced = lineage.write_lineage(lines, f"{root}/lineage")
    found = {tuple(r) for r in lineage.summarize(traced).collect()}
    a, b, again, bad, last = (f"raw/global/{p}" for p in ("batch=1/a.csv", "batch=1/b.csv", "batch=2/a.csv", "batch=2/bad.csv", "batch=3/b.csv"))
    assert found == {(a, "superseded", None, "global", 3, 2, 4), (b, "superseded", None, "global", 1, 2, 2), (b, "malformed", None, "global", 2, 4, 5),
                     (again, "current", "2000", "global", 1, 2, 2), (bad, "rejected", None, "global", 1, 2, 2),
                     (last, "current", "2005", "global", 1, 2, 2), (last, "current", "2000", "global", 1, 3, 3)}
    counts = Counter({r.file_path: r.n_data_lines for r in csv.header_check(lines).collect()})
    assert Counter(r.file_path for r in traced.collect()) == +counts
    current = {(r.file_path, r.line_number, r.year) for r in traced.where("outcome = 'current'").collect()}
    assert current == {(r.file_path, r.line_number, r.year) for r in csv.merge_deliveries(lines).collect()}


def test_unknown_datasets_become_tables(spark, root):
    files = {"raw/new-one/batch=1/a.csv": ["\ufeffB,\"a, x\"\r", "1,2\r", "3", "1,2,3", '"open', ""], "raw/new-one/batch=2/b.csv": ["c,b", '"",4', ",5"],
             "raw/new-one/batch=2/twice.csv": ["a,A", "1,2"], "raw/new-one/batch=2/gap.csv": ["a,,b", "1,2,3"], "raw/only/x/header.csv": ["k"],
             "raw/only/x/none.csv": None}
    lines = [(p, n, line, T0) for p, own in files.items() for n, line in (enumerate(own, 1) if own else [(2, "1")])]
    database = run_database(root)
    found = onboard.onboard(spark.createDataFrame(lines, RAW_LINES_SCHEMA), root, database)
    assert rows(found) == [("new-one", "a, x", 1, 2, 1), ("new-one", "b", 2, 4, 4), ("new-one", "c", 1, 2, 1), ("only", "k", 1, 0, 0)]
    table = spark.table(f"{database}.{onboard.table_name('new-one')}")
    assert table.columns == ["a, x", "b", "c"]
    assert rows(table) == sorted([("2", "1", None), (None, "3", None), (None, "4", ""), (None, "5", None)], key=str)
    assert spark.table(f"{database}.only").count() == 0
    reasons = {r.file_path.rsplit("/", 1)[-1]: r.problem for r in spark.read.parquet(f"{root}/rejected").collect()}
    assert reasons == {"twice.csv": "repeated column name", "gap.csv": "empty column name", "none.csv": "no first line"}


def test_drift_between_months(spark):
    """Entities A, A, B, NULL in January; A, B, C, C in March; nothing in common in April."""
    months = {1: ["A", "A", "B", ""], 3: ["A", "B", "C", "C"], 4: ["D"]}
    lines = []
    for month, entities in months.items():
        path, at = f"raw/global/batch={month}/f{month}.csv", dt.datetime(2026, month, 28, 23, 30, tzinfo=dt.timezone.utc)
        lines += [(path, n, line, at) for n, line in enumerate([HEADER, *(catch(2000, 1, e) for e in entities)], 1)]
    found = {(r.month.month, r.column_name): tuple(r)[3:] for r in delivery_drift(spark.createDataFrame(lines, RAW_LINES_SCHEMA)).collect()}
    assert len(found) == 3 * 7
    assert found[1, "fishing_entity"] == (4, 25.0, None, None)
    assert found[3, "fishing_entity"] == (4, 0.0, 1, 0.5)
    assert found[4, "fishing_entity"] == (1, 0.0, 1, 1.0)
    assert found[3, "year"] == (4, 0.0, 0, 0.0)


def test_no_lines(spark, root):
    none = spark.createDataFrame([], RAW_LINES_SCHEMA)
    history.publish(none, root)
    assert history.history(spark, root).count() == 0
    assert lineage.summarize(lineage.write_lineage(none, f"{root}/lineage")).count() == 0
    assert delivery_drift(none).count() == 0
    assert onboard.onboard(none, f"{root}/new", run_database(root)).count() == 0
