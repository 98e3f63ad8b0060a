"""Streaming ingest of landed files: upserts of re-deliveries, restarts and windowed volume."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from catchlake.datasets import GLOBAL_COLUMNS
from catchlake.sources import csv
from catchlake.streaming import landing

HEADER = ",".join(GLOBAL_COLUMNS)
T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def land(spark, folder, files, order):
    """Write one landing file per delivered CSV file (lines made up for the test), oldest first."""
    for i, path in enumerate(order):
        lines, landed_at = files[path]
        rows = [(path, n, line, landed_at) for n, line in enumerate(lines, start=1)]
        out = os.path.join(folder, f"part{i:03d}")
        (spark.createDataFrame(rows, "file_path string, line_number bigint, line string, landed_at timestamp")
         .coalesce(1).write.parquet(out))
        for f in os.listdir(out):
            stamp = time.time() - 1000 + i
            os.utime(os.path.join(out, f), (stamp, stamp))


def files_v1():
    return {
        "raw/global/batch=1/a.csv": ([HEADER, "2000,A,Industrial,Landings,Reported,x,Other,1.0,5",
                                      "2001,A,Industrial,Landings,Reported,x,Other,2.0,5"], T0),
        "raw/global/batch=1/b.csv": ([HEADER, "2000,B,Industrial,Landings,Reported,x,Other,4.0,5",
                                      "1950,B,industrial,Landings,Reported,x,Other,-1,5"], T0),
        "raw/global/batch=1/bad.csv": (["YEAR,FISHING_ENTITY", "2000,C"], T0),
        # Corrected re-delivery of a.csv: 2001 is gone, 2000 changed, 2002 added.
        "raw/global/batch=2/a.csv": ([HEADER, "2000,A,Industrial,Landings,Reported,x,Other,10.0,5",
                                      "2002,A,Industrial,Landings,Reported,x,Other,3.0,5", '2003,"cut'],
                                     T0 + dt.timedelta(hours=2)),
    }


def batches(root, name):
    """Micro-batches that a stream has finished."""
    return [f for f in os.listdir(os.path.join(root, "checkpoints", name, "commits")) if f.isdigit()]


def glob_landing(root):
    return os.path.join(root, "landing", "*")


def test_stream_upserts_redeliveries_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-stream-")
    files = files_v1()
    land(spark, os.path.join(root, "landing"), files, list(files))
    landing.ingest_stream(spark, glob_landing(root), root, max_files_per_trigger=1)
    current = landing.read_current(spark, root)
    got = sorted((r.file_path, r.year, r.tonnes) for r in current.collect())
    assert got == [("raw/global/batch=1/b.csv", "1950", "-1"), ("raw/global/batch=1/b.csv", "2000", "4.0"),
                   ("raw/global/batch=2/a.csv", "2000", "10.0"), ("raw/global/batch=2/a.csv", "2002", "3.0")]
    # Same answer as the batch merge of all landed lines.
    all_lines = spark.read.parquet(glob_landing(root))
    batch = sorted((r.file_path, r.year, r.tonnes) for r in csv.merge_deliveries(all_lines).collect())
    assert got == batch
    totals = {r.year: (r.n_records, r.total_tonnes) for r in landing.read_yearly_totals(spark, root).collect()}
    assert totals == {1950: (1, -1.0), 2000: (2, 14.0), 2002: (1, 3.0)}
    quality_counts = landing.read_quality_counts(spark, root).collect()[0]
    assert quality_counts.n_records == 6 and quality_counts.n_bad_sector == 1 and quality_counts.n_negative_tonnes == 1
    bad_headers = spark.read.parquet(os.path.join(root, "quarantine", "headers"))
    assert [r.file_path for r in bad_headers.collect()] == ["raw/global/batch=1/bad.csv"]
    malformed = spark.read.parquet(os.path.join(root, "quarantine", "malformed")).collect()
    assert [(r.line_number, r.reason) for r in malformed] == [(4, "unclosed_quote")]
    # Restart: nothing new lands, nothing changes.
    landing.ingest_stream(spark, glob_landing(root), root, max_files_per_trigger=1)
    assert sorted((r.file_path, r.year, r.tonnes) for r in landing.read_current(spark, root).collect()) == got


@pytest.mark.parametrize("files_per_batch", [1, 2, 10])
def test_files_in_parts_and_headers_late(spark, files_per_batch):
    """Lines made up for the test: one file arrives in three parts, its header last, around its re-delivery."""
    root = tempfile.mkdtemp(prefix="run-stream-")
    files = files_v1()
    rows = [(path, n, line, at) for path, (lines, at) in files.items() for n, line in enumerate(lines, start=1)]
    first, again = "raw/global/batch=1/a.csv", "raw/global/batch=2/a.csv"
    parts = [[r for r in rows if r[0] == again and r[1] == 2], [r for r in rows if r[0] == first and r[1] == 3],
             [r for r in rows if r[0] == first and r[1] == 2], [r for r in rows if r[0] == again and r[1] != 2],
             [r for r in rows if r[0] not in (first, again)], [r for r in rows if r[0] == first and r[1] == 1]]
    expected = sorted(map(tuple, csv.merge_deliveries(spark.createDataFrame(rows, landing.RAW_LINES_SCHEMA)).collect()), key=str)
    for stop in (3, 6):  # the stream ends and starts again in between
        for i in range(stop - 3, stop):
            out = os.path.join(root, "landing", f"part{i}")
            spark.createDataFrame(parts[i], landing.RAW_LINES_SCHEMA).coalesce(1).write.parquet(out)
            for f in os.listdir(out):
                os.utime(os.path.join(out, f), (time.time() - 1000 + i,) * 2)
        landing.ingest_stream(spark, glob_landing(root), root, max_files_per_trigger=files_per_batch)
    assert sorted(map(tuple, landing.read_current(spark, root).collect()), key=str) == expected
    assert landing.read_quality_counts(spark, root).first().n_records == 6


def test_late_older_copy_does_not_replace_newer(spark):
    root = tempfile.mkdtemp(prefix="run-stream-")
    files = files_v1()
    order = ["raw/global/batch=2/a.csv", "raw/global/batch=1/b.csv", "raw/global/batch=1/a.csv"]
    land(spark, os.path.join(root, "landing"), files, order)
    landing.ingest_stream(spark, glob_landing(root), root, max_files_per_trigger=1)
    paths = {r.file_path for r in landing.read_current(spark, root).collect()}
    assert paths == {"raw/global/batch=2/a.csv", "raw/global/batch=1/b.csv"}


def test_landing_volume_windows(spark):
    root = tempfile.mkdtemp(prefix="run-stream-")
    files = files_v1()
    land(spark, os.path.join(root, "landing"), files, list(files))
    out = landing.landing_volume_stream(spark, glob_landing(root), root, max_files_per_trigger=1)
    got = sorted((r.dataset, r.window_start, r.n_files, r.n_lines) for r in out.collect())
    assert got == [("global", T0, 3, 5), ("global", T0 + dt.timedelta(hours=2), 1, 3)]


def test_landing_volume_of_files_in_parts(spark):
    """Lines made up for the test: one file lands over two hours, another has no first line."""
    root = tempfile.mkdtemp(prefix="run-stream-")
    later = T0 + dt.timedelta(hours=1)
    rows = [("raw/eez/a.csv", 1, "h", T0), ("raw/eez/a.csv", 2, "x", T0), ("raw/eez/a.csv", 3, "x", later), ("raw/eez/b.csv", 2, "x", later)]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], landing.RAW_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(root, "landing", f"part{i}"))
    out = landing.landing_volume_stream(spark, glob_landing(root), root, max_files_per_trigger=2)
    assert sorted(map(tuple, out.collect())) == [("eez", T0, 1, 1), ("eez", later, 2, 2)]


def test_inventory_counts_files(spark):
    root = tempfile.mkdtemp(prefix="run-stream-")
    files = files_v1()
    land(spark, os.path.join(root, "landing"), files, list(files))
    landing.ingest_stream(spark, glob_landing(root), root)
    inv = {r.year: (r.n_rows, r.n_files) for r in landing.current_inventory(spark, root).collect()}
    assert inv == {"1950": (1, 1), "2000": (2, 2), "2002": (1, 1)}
    assert landing.read_current(spark, root).where(F.col("year") == "2001").count() == 0


def test_volume_of_many_small_files_takes_one_batch(spark):
    root, files = tempfile.mkdtemp(prefix="run-stream-"), files_v1()
    for part in range(2):
        land(spark, os.path.join(root, "landing", str(part)), files, list(files))
    landing.landing_volume_stream(spark, os.path.join(root, "landing", "*", "*"), root)
    assert batches(root, "landing_volume") == ["0"]


def test_ingest_of_many_small_files_takes_one_batch(spark):
    root, files = tempfile.mkdtemp(prefix="run-stream-"), files_v1()
    for part in range(2):
        land(spark, os.path.join(root, "landing", str(part)), files, list(files))
    landing.ingest_stream(spark, os.path.join(root, "landing", "*", "*"), root)
    assert batches(root, "ingest") == ["0"]


def test_lines_meet_the_stored_header_verdicts(spark):
    """Their files tell Spark how small they are; worked out from the lines again, they count as large as those."""
    root, files = tempfile.mkdtemp(prefix="run-stream-"), files_v1()
    batch = spark.createDataFrame([(path, n, line, at) for path, (lines, at) in files.items() for n, line in enumerate(lines, start=1)],
                                  landing.RAW_LINES_SCHEMA)
    lines, headers = landing._with_headers(batch, 0, root)
    assert headers.inputFiles() and all("/state/headers/batch_id=0/" in f for f in headers.inputFiles())
    both = csv.sort_out_lines(lines, headers=headers).collect()
    assert len(both) == 7 and [(r.line_number, r.malformed, r.reason) for r in both if r.reason] == [(4, '2003,"cut', "unclosed_quote")]
    assert sorted((r.file_path, r.line_number, r.tonnes) for r in both if not r.reason) == sorted(
        (r.file_path, r.line_number, r.tonnes) for r in csv.parse_lines(batch).collect())
