"""Delivery alerts for any way in which files land.  All lines are made up for the tests."""

import datetime as dt
import os
import tempfile
import time

import pytest

from catchlake.datasets import GLOBAL_COLUMNS
from catchlake.streaming import alerts
from catchlake.streaming.landing import RAW_LINES_SCHEMA

HEADER = ",".join(GLOBAL_COLUMNS)
GOOD = "2000,A,Industrial,Landings,Reported,x,Other,1.0,5"
DIRTY = ["1900,A,Industrial,Landings,Reported,x,Other,1.0,5", "2000,,Industrial,Landings,Reported,x,Other,1.0,5",
         "2000,A,Industrial,Landings,Reported,x,Other,1.0,-5", '2000,"A', GOOD + ",6"]
FILES = {
    "raw/global/batch=1/limit.csv": [HEADER.upper() + "\r", *[GOOD] * 4, "", "\r", DIRTY[0]],
    "raw/global/batch=1/dirty.csv": [HEADER, *[GOOD] * 19, *DIRTY],
    "raw/global/batch=1/header.csv": ["fishing_entity,year", GOOD, GOOD],
    "raw/global/batch=1/empty.csv": [HEADER],
    "raw/elsewhere/batch=1/a.csv": [HEADER, GOOD],
}
T0 = dt.datetime(2026, 1, 5, 10)
ROWS = [(path, n, line, T0 + dt.timedelta(minutes=n)) for path, lines in FILES.items() for n, line in enumerate(lines, start=1)]
ROWS += [("raw/global/batch=1/headless.csv", 2, GOOD, T0)]
EXPECTED = {("raw/global/batch=1/dirty.csv", "global", "dirty_lines", T0 + dt.timedelta(minutes=25), 24, 19),
            ("raw/global/batch=1/header.csv", "global", "bad_header", T0 + dt.timedelta(minutes=3), 2, 0),
            ("raw/global/batch=1/headless.csv", "global", "bad_header", T0, 1, 0),
            ("raw/elsewhere/batch=1/a.csv", "elsewhere", "bad_header", T0 + dt.timedelta(minutes=2), 1, 0)}


@pytest.mark.parametrize("deal", [lambda i, row: 0, lambda i, row: i % 3, lambda i, row: 3 - min(row[1], 3)],
                         ids=["at once", "mixed", "headers last"])
def test_same_alerts_however_files_land(spark, deal):
    root = tempfile.mkdtemp(prefix="run-alerts-")
    for part in range(3):
        own = [row for i, row in enumerate(ROWS) if deal(i, row) == part]
        out = os.path.join(root, "landing", f"part{part}")
        spark.createDataFrame(own, RAW_LINES_SCHEMA).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            os.utime(os.path.join(out, f), (time.time() - 1000 + part,) * 2)
        alerts.alert_stream(spark, os.path.join(root, "landing", "*"), root, max_files_per_trigger=1)  # a restart each time
    assert sorted(map(tuple, alerts.read_alerts(spark, root).collect())) == sorted(EXPECTED)
    changes = {}
    for r in alerts.read_alert_changes(spark, root).orderBy("batch_id").collect():
        assert r.before == changes.get(r.file_path)  # none is raised or withdrawn twice
        changes[r.file_path] = r.reason
    assert {path for path, reason in changes.items() if reason} == {row[0] for row in EXPECTED}


def test_nothing_landed(spark):
    assert alerts.read_alerts(spark, tempfile.mkdtemp(prefix="run-alerts-")).count() == 0


def test_many_small_files_are_one_batch(spark):
    root = tempfile.mkdtemp(prefix="run-alerts-")
    spark.createDataFrame(ROWS, RAW_LINES_SCHEMA).repartition(12).write.parquet(os.path.join(root, "landing"))
    alerts.alert_stream(spark, os.path.join(root, "landing"), root)
    assert [f for f in os.listdir(os.path.join(root, "standings")) if f.startswith("batch_id")] == ["batch_id=0"]
    assert sorted(map(tuple, alerts.read_alerts(spark, root).collect())) == sorted(EXPECTED)
