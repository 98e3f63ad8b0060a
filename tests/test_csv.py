"""Parsing landed raw lines and reading/writing raw CSV."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import re
import tempfile

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from catchlake.datasets import ALL_CATCH_COLUMNS, GLOBAL_COLUMNS, SPEC_BY_NAME
from catchlake.sources import csv

LANDED = dt.datetime(2026, 1, 5, 10, 0, 0)
HEADER = ",".join(GLOBAL_COLUMNS)


def lines_frame(spark, files):
    """files: {file_path: [line, ...]}; the lines are made up for the test."""
    rows = []
    for i, (path, lines) in enumerate(files.items()):
        for n, line in enumerate(lines, start=1):
            rows.append((path, n, line, LANDED + dt.timedelta(hours=i)))
    return spark.createDataFrame(rows, "file_path string, line_number bigint, line string, landed_at timestamp")


GOOD = "raw/global/batch=2026-01-05T100000/global-1.csv"


def test_fields_quotes_and_short_rows(spark):
    files = {GOOD: [HEADER + "\r",
                    '2000,"Land, North",Industrial,Discards,Reported,trawl,,1.5\r',
                    '2001,"Say ""hi""",Artisanal,Landings,Reported,,Other,2.0,10\r',
                    "\r",
                    "",
                    '2002,"",Industrial,Landings,Reported,x,Other,1,2']}
    got = {r.line_number: r for r in csv.parse_lines(lines_frame(spark, files)).collect()}
    assert sorted(got) == [2, 3, 6]
    assert got[2].fishing_entity == "Land, North" and got[2].end_use_type is None
    assert got[2].tonnes == "1.5" and got[2].landed_value is None and got[2].area_name is None
    assert got[3].fishing_entity == 'Say "hi"' and got[3].gear_type is None and got[3].landed_value == "10"
    assert got[6].fishing_entity == ""


def test_headers_bom_case_and_swapped(spark):
    swapped = ",".join(["fishing_entity", "year"] + list(GLOBAL_COLUMNS[2:]))
    files = {"raw/global/b/a.csv": ["\ufeff" + HEADER.upper(), "2000,A,Industrial,Landings,Reported,x,Other,1,2"],
             "raw/global/b/b.csv": [swapped, "A,2000,Industrial,Landings,Reported,x,Other,1,2"],
             "raw/eez/b/c.csv": [HEADER, "2000,A,Industrial,Landings,Reported,x,Other,1,2"]}
    lines = lines_frame(spark, files)
    checks = {r.file_path: r for r in csv.header_check(lines).collect()}
    assert checks["raw/global/b/a.csv"].header_ok
    assert not checks["raw/global/b/b.csv"].header_ok and not checks["raw/eez/b/c.csv"].header_ok
    assert checks["raw/eez/b/c.csv"].dataset == "eez" and checks["raw/global/b/b.csv"].n_data_lines == 1
    assert [r.file_path for r in csv.parse_lines(lines).collect()] == ["raw/global/b/a.csv"]


def test_malformed_lines(spark):
    files = {GOOD: [HEADER,
                    "2000,A,Industrial,Landings,Reported,x,Other,1,2,extra",
                    '2000,"A cut off',
                    "2000,A,Industrial,Landings,Reported,x,Other,1,2"]}
    lines = lines_frame(spark, files)
    bad = {r.line_number: r.reason for r in csv.malformed_lines(lines).collect()}
    assert bad == {2: "too_many_fields", 3: "unclosed_quote"}
    assert [r.line_number for r in csv.parse_lines(lines).collect()] == [4]


def test_latest_copy_wins(spark):
    old, new = "raw/global/batch=1/g.csv", "raw/global/batch=2/g.csv"
    files = {old: [HEADER, "2000,A,Industrial,Landings,Reported,x,Other,1,2"],
             new: [HEADER, "2000,A,Industrial,Landings,Reported,x,Other,9,2", "2001,A,,,,,,,"]}
    merged = csv.merge_deliveries(lines_frame(spark, files)).collect()
    assert {r.file_path for r in merged} == {new} and len(merged) == 2


def tokenize(text: str) -> list[str | None]:
    """Reference field splitter: quoted fields lose their quotes, an empty unquoted field is None."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.index('"', j)
                buf.append(text[j:k])
                if k + 1 < n and text[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append("".join(buf))
            if i < n and text[i] != ",":
                k = text.find(",", i)
                i = n if k < 0 else k
        else:
            k = text.find(",", i)
            v = text[i:] if k < 0 else text[i:k]
            fields.append(v if v != "" else None)
            i = n if k < 0 else k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def brute_force(pdf: pd.DataFrame):
    """Reference reading of the landed lines, file by file, in plain Python."""
    records, malformed = [], set()
    for path, g in pdf.sort_values(["file_path", "line_number"]).groupby("file_path"):
        spec = SPEC_BY_NAME[path.split("/")[1]]
        head = g[g.line_number == 1].line.iloc[0]
        head = head[:-1] if head.endswith("\r") else head
        if head.lstrip("\ufeff").lower() != ",".join(spec.columns).lower():
            continue
        for n, line in zip(g.line_number, g.line):
            text = line[:-1] if line.endswith("\r") else line
            if n == 1 or text == "":
                continue
            if text.count('"') % 2:
                malformed.add((path, n, "unclosed_quote"))
                continue
            fields = tokenize(text)
            if len(fields) > len(spec.columns):
                malformed.add((path, n, "too_many_fields"))
                continue
            rec = dict.fromkeys(ALL_CATCH_COLUMNS)
            rec.update(zip(spec.columns, fields))
            records.append((path, n, *[rec[c] for c in ALL_CATCH_COLUMNS]))
    return records, malformed


def _line_key(r):
    return r[0], r[1]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_parse_matches_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "raw_lines.parquet")
    pdf = pd.read_parquet(path)
    want_records, want_bad = brute_force(pdf)
    lines = spark.read.parquet(path)
    got = [tuple(r) for r in csv.parse_lines(lines).drop("dataset").collect()]
    assert sorted(got, key=_line_key) == sorted(want_records, key=_line_key)
    assert {tuple(r) for r in csv.malformed_lines(lines).select("file_path", "line_number", "reason").collect()} \
        == want_bad


def test_csv_round_trip_keeps_text(spark):
    cols = ("a", "b", "c")
    rows = [(" 1987", 'say "x", then', None), ("", "  ", "n/a")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "csv")
    csv.write_csv(df, out)
    back = sorted((tuple(r) for r in csv.read_raw(spark, out, cols).collect()), key=repr)
    assert back == sorted(rows, key=repr)


def test_read_raw_short_rows_quotes_and_typed_load(spark):
    folder = tempfile.mkdtemp(prefix="run-csv-")
    # Made-up catch lines: a discard one field short, a quoted comma, a doubled quote, null tokens.
    text = "\n".join([
        HEADER,
        '2000,"Land, North",Industrial,Discards,Reported,trawl,,1.5',
        '2001,"Say ""hi""",Artisanal,Landings,Reported,n/a,Other,2,10',
        "NA,C,Industrial,Landings,Reported,x,Other,3,NULL",
    ]) + "\n"
    with open(os.path.join(folder, "part-0.csv"), "w") as fh:
        fh.write(text)
    rows = {r.fishing_entity: r for r in csv.read_raw(spark, folder, GLOBAL_COLUMNS).collect()}
    assert rows["Land, North"].landed_value is None and rows["Land, North"].end_use_type is None
    assert rows['Say "hi"'].landed_value == "10"
    typed = csv.read_typed(spark, {"global": folder})["global"]
    kinds = dict(typed.dtypes)
    assert kinds["year"] == "bigint" and kinds["tonnes"] == "double" and kinds["landed_value"] == "bigint"
    assert kinds["gear_type"] == "string"
    got = {r.fishing_entity: r for r in typed.collect()}
    assert got["C"].year is None and got["C"].landed_value is None and got['Say "hi"'].gear_type is None


def test_redelivery_changes_and_batch_quality(spark):
    from catchlake.operators import deliveries
    old, new = "raw/global/batch=1/g.csv", "raw/global/batch=2/g.csv"
    files = {old: [HEADER, "2000,A,Industrial,Landings,Reported,x,Other,1,2",
                   "2001,A,industrial,Landings,Reported,x,Other,5,2"],
             new: [HEADER, "2000,A,Industrial,Landings,Reported,x,Other,1.5,2",
                   "2001,A,industrial,Landings,Reported,x,Other,5,2", "2002,A,,,,,,,"],
             "raw/global/batch=2/h.csv": ["year", "2000"]}
    lines = lines_frame(spark, files)
    ch = deliveries.redelivery_changes(lines).collect()
    assert len(ch) == 1
    r = ch[0]
    assert (r.older_path, r.latest_path, r.n_lines_older, r.n_lines_latest, r.n_matched, r.n_tonnes_changed) == \
        (old, new, 2, 3, 2, 1)
    assert abs(r.tonnes_delta - 0.5) < 1e-12
    q = {r.batch: r for r in deliveries.quality_by_batch(lines).collect()}
    assert (q["1"].n_files, q["1"].n_records, q["1"].n_bad_sector) == (1, 2, 1)
    assert (q["2"].n_files, q["2"].n_rejected_files, q["2"].n_records, q["2"].n_incomplete) == (2, 1, 3, 1)


field_text = st.one_of(st.none(), st.text(alphabet='ab ,"x1.', max_size=8))


def render(value, quoted):
    """One CSV field as a delivering system writes it: quotes doubled inside quoted fields."""
    if value is None:
        return ""
    if quoted or any(ch in value for ch in ',"') or value == "":
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.lists(field_text, min_size=9, max_size=9), st.booleans()), min_size=20, max_size=60))
def test_parse_round_trips_rendered_records(spark, records):
    lines = [HEADER] + [",".join(render(v, q) for v in vals) for vals, q in records]
    parsed = sorted(csv.parse_lines(lines_frame(spark, {GOOD: lines})).collect(), key=lambda r: r.line_number)
    assert len(parsed) == len(records)
    for row, (vals, _) in zip(parsed, records):
        assert [row[c] for c in GLOBAL_COLUMNS] == vals


def test_quotes_inside_fields_and_doubled_carriage_return(spark):
    """Lines made up for the test: quotes that do not enclose a field, and two carriage returns."""
    lines = [",".join(GLOBAL_COLUMNS), '2000,Land "A" North,x', '2001,a"b,c"d,"e ""f"", g"', "2002,E,x\r\r", '2003,"",x']
    got = {r.year: (r.fishing_entity, r.fishing_sector) for r in csv.parse_lines(lines_frame(spark, {GOOD: lines})).collect()}
    assert got == {"2000": ('Land "A" North', "x"), "2001": ('a"b,c"d', 'e "f", g'), "2002": ("E", "x\r"), "2003": ("", "x")}


def test_each_line_is_split_once(spark):
    lines = lines_frame(spark, {GOOD: [",".join(GLOBAL_COLUMNS), "2000,A"]})
    plan = csv.parse_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_values_are_taken_out_once(spark):
    """One step serves all fields; one for each catch column made code that is too long to be compiled."""
    lines = lines_frame(spark, {GOOD: [",".join(GLOBAL_COLUMNS), "2000,A"]})
    plan = csv.parse_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("startswith(") + plan.count("RLIKE") == 1


def test_field_values_follow_the_quoting_rules(spark):
    """Every text of up to six quotes, letters and carriage returns, against the rules as regular expressions."""
    texts = ["".join(t) for n in range(7) for t in itertools.product('"a\r', repeat=n)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", csv.unquote(F.col("t")), csv.strip_cr(F.col("t"))).collect()
    for text, value, stripped in rows:
        enclosed = re.fullmatch(r'"((?:[^"]|"")*)"', text)
        assert value == (enclosed[1].replace('""', '"') if enclosed else text or None)
        assert stripped == re.sub(r"\r\Z", "", text)
