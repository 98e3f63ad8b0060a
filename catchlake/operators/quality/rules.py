"""Quality rules as data: each rule is a frozen description plus a Spark predicate.

Row rules (``not_null``, ``in_range``, ``non_negative``, ``in_set``, ``forbid``)
are Column predicates that mark a violating row; the suite evaluates all of a
dataset's row rules in one aggregate.  ``unique_rows`` counts surplus copies of
whole rows and ``references`` checks the share of a column's distinct keys that
exist in a parent dataset.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from catchlake.functions import measure, year_number

# Allowed values of the three category columns (exact, case-sensitive).
SECTORS = ("Industrial", "Artisanal", "Subsistence", "Recreational")
CATCH_TYPES = ("Landings", "Discards")
REPORTING_STATUSES = ("Reported", "Unreported")

ROW, DUPLICATES, REFERENCE = "row", "duplicates", "reference"


@dataclass(frozen=True)
class Rule:
    """One quality check.

    ``violation(present)`` builds the predicate of a failing row from the columns
    the dataset has; ``counted`` (if set) builds the predicate of rows that enter
    ``total_rows``.  ``narrows`` lets a rule run on whichever of its columns exist
    instead of requiring all of them.
    """

    id: str
    name: str
    severity: str
    columns: tuple[str, ...]
    kind: str = ROW
    violation: Callable[[tuple[str, ...]], Column] | None = None
    counted: Callable[[tuple[str, ...]], Column] | None = None
    on_fail: str = "FAIL"
    narrows: bool = False
    describe: str = ""
    parent: str | None = None
    min_pct: float = 80.0
    datasets: tuple[str, ...] | None = None

    def present_columns(self, columns: list[str] | tuple[str, ...]) -> tuple[str, ...] | None:
        """The rule's columns available in ``columns``, or None when the rule does not apply."""
        have = tuple(c for c in self.columns if c in columns)
        if self.narrows:
            return have or None
        return have if len(have) == len(self.columns) else None


def not_null(columns: tuple[str, ...], id: str = "DQ-01", severity: str = "high") -> Rule:
    """Rows with a NULL in any of ``columns`` (the ones the dataset has) fail."""
    def violation(present):
        cond = F.lit(False)
        for c in present:
            cond = cond | F.col(c).isNull()
        return cond
    return Rule(id, "Completeness of critical fields", severity, tuple(columns), violation=violation,
                narrows=True, describe="rows with a NULL in {cols}")


def in_range(column: str, lo: float, hi: float, id: str = "DQ-02", severity: str = "high") -> Rule:
    """Rows whose number (decimal notation) lies outside [lo, hi] fail; text that is not a number passes."""
    def violation(present):
        n = year_number(column)
        return n.isNotNull() & ~n.between(lo, hi)
    return Rule(id, f"{column} within {lo:g}-{hi:g}", severity, (column,), violation=violation,
                describe=f"rows with {column} outside {lo:g}-{hi:g}")


def non_negative(column: str, id: str, severity: str, skip_missing: bool = False) -> Rule:
    """Rows whose measure is below 0 fail; with ``skip_missing`` only numeric values are counted."""
    def violation(present):
        return F.coalesce(measure(column) < 0, F.lit(False))
    counted = (lambda present: measure(column).isNotNull()) if skip_missing else None
    return Rule(id, f"Non-negative {column}", severity, (column,), violation=violation, counted=counted,
                describe=f"negative {column} values")


def in_set(column: str, allowed: tuple[str, ...], id: str, severity: str = "medium") -> Rule:
    """Rows whose value is not NULL and not exactly one of ``allowed`` fail."""
    def violation(present):
        return F.col(column).isNotNull() & ~F.col(column).isin(*allowed)
    return Rule(id, f"Allowed values of {column}", severity, (column,), violation=violation,
                describe=f"rows with {column} outside {', '.join(allowed)}")


def forbid(conditions: dict[str, str], id: str, severity: str = "low", on_fail: str = "WARN",
           name: str = "Forbidden combination") -> Rule:
    """Rows where every column equals its given value fail (with ``on_fail`` as status)."""
    def violation(present):
        cond = F.lit(True)
        for c, v in conditions.items():
            cond = cond & F.coalesce(F.col(c) == v, F.lit(False))
        return cond
    text = " and ".join(f"{c} = {v}" for c, v in conditions.items())
    return Rule(id, name, severity, tuple(conditions), violation=violation, on_fail=on_fail,
                describe=f"rows with {text}")


def unique_rows(id: str = "DQ-09", severity: str = "medium") -> Rule:
    """Surplus copies of whole rows: three identical rows count 2; NULL equals NULL."""
    return Rule(id, "Duplicate rows", severity, (), kind=DUPLICATES, describe="surplus copies of whole rows")


def references(column: str, parent: str, min_pct: float = 80.0, id: str = "DQ-10", severity: str = "high",
               datasets: tuple[str, ...] | None = None) -> Rule:
    """Share of the distinct non-NULL keys of ``column`` that occur in dataset ``parent``."""
    return Rule(id, f"{column} known in {parent}", severity, (column,), kind=REFERENCE, parent=parent,
                min_pct=min_pct, datasets=datasets, describe=f"distinct {column} values found in {parent}")


DEFAULT_RULES: tuple[Rule, ...] = (
    not_null(("year", "tonnes", "fishing_entity")),
    in_range("year", 1950, 2018),
    non_negative("tonnes", "DQ-03", "high"),
    non_negative("landed_value", "DQ-04", "medium", skip_missing=True),
    in_set("fishing_sector", SECTORS, "DQ-05"),
    in_set("catch_type", CATCH_TYPES, "DQ-06"),
    in_set("reporting_status", REPORTING_STATUSES, "DQ-07"),
    forbid({"catch_type": "Discards", "end_use_type": "Direct human consumption"}, "DQ-08",
           name="Discards not used for direct human consumption"),
    unique_rows(),
    references("fishing_entity", "global", 80.0, datasets=("eez", "high_seas")),
)


def rule_by_id(rule_id: str, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Rule:
    for r in rules:
        if r.id == rule_id:
            return r
    raise KeyError(rule_id)
