"""Distributed data-quality rules, the suite runner and its scoring and reports."""

from catchlake.operators.quality.rules import (
    DEFAULT_RULES,
    Rule,
    SECTORS,
    CATCH_TYPES,
    REPORTING_STATUSES,
    forbid,
    in_range,
    in_set,
    non_negative,
    not_null,
    references,
    rule_by_id,
    unique_rows,
)
from catchlake.operators.quality.suite import (
    RESULT_SCHEMA,
    by_rule,
    report,
    score,
    validate,
    with_score,
)

__all__ = [
    "DEFAULT_RULES", "Rule", "SECTORS", "CATCH_TYPES", "REPORTING_STATUSES", "forbid", "in_range",
    "in_set", "non_negative", "not_null", "references", "rule_by_id", "unique_rows", "RESULT_SCHEMA",
    "by_rule", "report", "score", "validate", "with_score",
]
