"""Text parsing rules: Spark expressions against a plain-Python statement of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from catchlake.functions import decade, measure, year_int, year_number

MEASURE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def py_measure(s):
    if s is None:
        return None
    t = s.strip(" ")
    return float(t) if MEASURE.fullmatch(t) else None


def py_year_int(s):
    if s is None:
        return None
    t = s.strip(" ")
    return int(t) if re.fullmatch(r"[0-9]+", t) and int(t) < 2**31 else None


def py_year_number(s):
    if s is None:
        return None
    t = s.strip(" ")
    return float(t) if DECIMAL.fullmatch(t) else None


texts = st.one_of(st.none(), st.text(alphabet="0123456789+-.eE ,aN/", max_size=12))


def evaluate(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select("s", measure("s").alias("m"), year_int("s").alias("y"), year_number("s").alias("n")).collect()
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=50, max_size=200))
def test_parsers_match_python(spark, values):
    for r in evaluate(spark, values):
        for got, want in ((r.m, py_measure(r.s)), (r.y, py_year_int(r.s)), (r.n, py_year_number(r.s))):
            if want is None or got is None:
                assert got == want, (r.s, got, want)
            else:
                assert math.isclose(got, want, rel_tol=1e-15) or (math.isinf(got) and math.isinf(want)), (r.s, got)


def test_known_texts(spark):
    # Odd texts of the kind found in delivered files.
    cases = ["4.1E-05", "1.234567890E+01", " 1987", "2004.0", "NaN", "n/a", "19 88", "1,234.5", "--", "abc",
             "-1.00", "", None]
    got = {r.s: (r.m, r.y, r.n) for r in evaluate(spark, cases)}
    assert got["4.1E-05"][0] == 4.1e-05 and got["1.234567890E+01"][0] == 12.3456789
    assert got[" 1987"] == (1987.0, 1987, 1987.0)
    assert got["2004.0"] == (2004.0, None, 2004.0)
    for bad in ("NaN", "n/a", "19 88", "1,234.5", "--", "abc", "", None):
        assert got[bad] == (None, None, None)
    assert got["-1.00"] == (-1.0, None, -1.0)


def test_decade_labels(spark):
    df = spark.createDataFrame([(1957,), (1960,), (2019,), (1900,), (None,)], "y int")
    assert [r.d for r in df.select(decade("y").alias("d")).collect()] == ["1950s", "1960s", "2010s", "1900s", None]
