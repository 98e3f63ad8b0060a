"""SQL text of the parsing rules, for reference SQL that restates a query in plain SQL.

The reference SQL beside each query is written for DuckDB and is used to test
that the DataFrame plan and a plain relational reading of the same rules agree.
"""

from __future__ import annotations

import re

_MEASURE_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def measure_sql(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '{_MEASURE_RE}') "
            f"THEN CAST(trim({c}) AS DOUBLE) END)")


def year_int_sql(c: str = "year") -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def year_number_sql(c: str = "year") -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{_DECIMAL_RE}') THEN CAST(trim({c}) AS DOUBLE) END)"


def decade_sql(y: str) -> str:
    return f"(CAST(CAST(floor({y} / 10) * 10 AS BIGINT) AS VARCHAR) || 's')"


def spark_sql(query: str) -> str:
    """A reference query in Spark's dialect, for catalog views that state it."""
    query = re.sub(r"regexp_full_match\((.*?), '(.*?)'\)", r"regexp_like(\1, r'\\A(\2)\\z')", query)
    return query.replace("AS VARCHAR", "AS STRING")


T = measure_sql("tonnes")
V = measure_sql("landed_value")
Y = year_int_sql("year")
