"""Text to number parsing for columns that arrive as raw CSV text.

Every catch column is stored as text.  Queries read numbers out of it with two
policies: measures (``tonnes``, ``landed_value``) accept trimmed decimal or
exponent notation and turn any other text into NULL, so a stray ``abc`` or
``1,234.5`` never fails a job; years count as integers only when their trimmed
text is all digits.  All of them are plain Catalyst expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number in decimal or exponent notation, optionally signed ("-1.5", "4.1E-05").
MEASURE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A number in plain decimal notation ("2004.0", "1987").
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# An unsigned run of digits.
DIGITS_PATTERN = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measure(c: Column | str) -> Column:
    """Lenient text → double: trimmed decimal or exponent notation, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(MEASURE_PATTERN), t.cast("double"))


def year_int(c: Column | str) -> Column:
    """Text → int year when the trimmed text is only digits, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("int"))


def year_number(c: Column | str) -> Column:
    """Text → double when the trimmed text is decimal notation ("2004.0" is 2004), else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def decade(year: Column | str) -> Column:
    """Integer year → decade label: 1957 → '1950s'; NULL stays NULL."""
    y = _col(year)
    return F.concat((F.floor(y / 10) * 10).cast("bigint").cast("string"), F.lit("s"))
