"""The quality suite runner, its score and the report tables.

For each dataset all row rules are counted in one pass that shuffles no rows.
Duplicates take a second pass, which groups the rows by a digest of all their
columns, so only digests are shuffled.  The referential rule joins the
distinct key sets of the child and parent datasets.  The result is a small lazy
DataFrame: no fact row ever reaches the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from catchlake.operators.quality.rules import DEFAULT_RULES, DUPLICATES, REFERENCE, ROW, Rule

RESULT_SCHEMA = ("id string, name string, severity string, dataset string, total_rows bigint, "
                 "passed bigint, failed bigint, status string, details string")
RESULT_STRUCT = StructType([
    StructField("id", StringType()), StructField("name", StringType()), StructField("severity", StringType()),
    StructField("dataset", StringType()), StructField("total_rows", LongType()), StructField("passed", LongType()),
    StructField("failed", LongType()), StructField("status", StringType()), StructField("details", StringType())])
RESULT_COLUMNS = ["id", "name", "severity", "dataset", "total_rows", "passed", "failed", "status", "details"]


def applicable_row_rules(columns: list[str], rules: tuple[Rule, ...]) -> list[tuple[Rule, tuple[str, ...]]]:
    """Row rules that apply to a dataset with ``columns``, with the columns each one checks."""
    out = []
    for r in rules:
        if r.kind != ROW:
            continue
        present = r.present_columns(columns)
        if present is not None:
            out.append((r, present))
    return out


def row_violations(df: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> list[tuple[Rule, Column]]:
    """(rule, violation predicate) for every row rule that applies to ``df``."""
    return [(r, r.violation(present)) for r, present in applicable_row_rules(df.columns, rules)]


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a whole row of texts; rows with equal digests are equal in every column.

    Each value is written with its length, and NULL as a length of its own, so no two rows read alike.
    """
    values = [F.concat(F.coalesce(F.length(F.col(c).cast("string")), F.lit(-1)).cast("string"), F.lit(":"),
                       F.coalesce(F.col(c).cast("string"), F.lit(""))) for c in columns]
    return F.unhex(F.sha2(F.concat(*values), 256))


def _details(failed: Column, total: Column, describe: str) -> Column:
    share = F.coalesce(F.try_divide(failed * 100.0, F.when(total != 0, total)), F.lit(0.0))
    return F.format_string("%,d of %,d (%.1f%%): %s", failed, total, share, F.lit(describe))


def _status(failed: Column, on_fail: str) -> Column:
    return F.when(failed == 0, F.lit("PASS")).otherwise(F.lit(on_fail))


def _dataset_results(dataset: str, df: DataFrame, rules: tuple[Rule, ...], order_base: int) -> DataFrame | None:
    """Result rows of the row and duplicate rules for one dataset, as one row of counts."""
    picked = []
    for i, r in enumerate(rules):
        if r.kind == ROW:
            present = r.present_columns(df.columns)
            if present is not None:
                picked.append((i, r, present))
        elif r.kind == DUPLICATES:
            picked.append((i, r, ()))
    if not picked:
        return None

    def total(pred: Column | None, name: str) -> Column:
        return (F.count(F.lit(1)) if pred is None else F.count_if(pred)).cast("bigint").alias(name)

    aggs, surplus = [total(None, "__rows")], None
    for j, (_, r, present) in enumerate(picked):
        if r.kind == DUPLICATES:
            copies = df.groupBy(row_digest(df.columns).alias("__digest")).agg(F.count(F.lit(1)).alias("__copies"))
            surplus = copies.agg(F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias(f"__f{j}"))
            aggs.append(total(None, f"__t{j}"))
        else:
            aggs.append(total(r.violation(present), f"__f{j}"))
            aggs.append(total(r.counted(present) if r.counted else None, f"__t{j}"))
    counts = df.agg(*aggs)
    if surplus is not None:
        counts = counts.crossJoin(surplus)  # one row each

    structs = []
    for j, (i, r, present) in enumerate(picked):
        failed, total = F.col(f"__f{j}"), F.col(f"__t{j}")
        describe = r.describe.format(cols=", ".join(present))
        structs.append(F.struct(
            F.lit(r.id).alias("id"), F.lit(r.name).alias("name"), F.lit(r.severity).alias("severity"),
            F.lit(dataset).alias("dataset"), total.alias("total_rows"), (total - failed).alias("passed"),
            failed.alias("failed"), _status(failed, r.on_fail).alias("status"),
            _details(failed, total, describe).alias("details"), F.lit(order_base + i).alias("__order")))
    return counts.select(F.inline(F.array(*structs)))


def _reference_result(dataset: str, df: DataFrame, parent_df: DataFrame, r: Rule, order: int) -> DataFrame:
    """Share of the child's distinct keys found among the parent's distinct keys."""
    key = r.columns[0]
    child = df.select(key).where(F.col(key).isNotNull()).distinct()
    parent = parent_df.select(key).where(F.col(key).isNotNull()).distinct().withColumn("__found", F.lit(True))
    counts = child.join(parent, key, "left").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("__found").isNotNull()).alias("passed"))
    total, passed = F.col("total"), F.col("passed")
    share = F.try_divide(passed * 100.0, F.when(total != 0, total))
    ok = (total == 0) | (share >= r.min_pct)
    details = F.format_string("%,d of %,d distinct %s values (%.1f%%) found in %s; pass at %.0f%%",
                              passed, total, F.lit(key), F.coalesce(share, F.lit(100.0)), F.lit(r.parent),
                              F.lit(r.min_pct))
    return counts.select(
        F.lit(r.id).alias("id"), F.lit(r.name).alias("name"), F.lit(r.severity).alias("severity"),
        F.lit(dataset).alias("dataset"), total.alias("total_rows"), passed.alias("passed"),
        (total - passed).alias("failed"), F.when(ok, "PASS").otherwise("FAIL").alias("status"),
        details.alias("details"), F.lit(order).alias("__order"))


def validate(datasets: dict[str, DataFrame], rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Run ``rules`` on every dataset; one result row per applicable (rule, dataset).

    Rows come rule by rule per dataset in the order of ``datasets``, then the
    referential rows.  A rule whose columns a dataset lacks gives no row, except
    a narrowing rule (completeness), which checks the columns present.
    """
    parts = []
    names = list(datasets)
    for d, name in enumerate(names):
        part = _dataset_results(name, datasets[name], rules, order_base=d * 100)
        if part is not None:
            parts.append(part)
    for i, r in enumerate(rules):
        if r.kind != REFERENCE or r.parent not in datasets:
            continue
        for d, name in enumerate(names):
            df = datasets[name]
            if r.datasets is not None and name not in r.datasets:
                continue
            if name == r.parent or r.present_columns(df.columns) is None:
                continue
            parts.append(_reference_result(name, df, datasets[r.parent], r, 10_000 + i * 100 + d))
    if not parts:
        spark = next(iter(datasets.values())).sparkSession
        return spark.createDataFrame([], RESULT_STRUCT)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("__order").select(*RESULT_COLUMNS)


def score(results: DataFrame) -> DataFrame:
    """One row: checks by status, percentage passed (WARN lowers it) and whether it is at least 80."""
    agg = results.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "PASS").alias("passed_checks"),
        F.count_if(F.col("status") == "FAIL").alias("failed_checks"),
        F.count_if(F.col("status") == "WARN").alias("warned_checks"))
    s = F.coalesce(F.try_divide(F.col("passed_checks") * 100.0,
                                F.when(F.col("checks") != 0, F.col("checks"))), F.lit(0.0))
    return agg.select("*", s.alias("score")).withColumn("healthy", F.col("score") >= 80.0)


def with_score(results: DataFrame) -> DataFrame:
    """The result rows with the run's score columns repeated on every row.

    The totals are windows over the (small) result table, so the suite is not
    evaluated a second time for a separate score query.
    """
    whole = Window.partitionBy()
    checks = F.count(F.lit(1)).over(whole)
    by_status = {s: F.sum(F.when(F.col("status") == s, 1).otherwise(0)).over(whole).cast("bigint")
                 for s in ("PASS", "FAIL", "WARN")}
    sc = F.coalesce(F.try_divide(by_status["PASS"] * 100.0, checks), F.lit(0.0))
    return results.select(*RESULT_COLUMNS, checks.alias("checks"), by_status["PASS"].alias("passed_checks"),
                          by_status["FAIL"].alias("failed_checks"), by_status["WARN"].alias("warned_checks"),
                          sc.alias("score"), (sc >= 80.0).alias("healthy"))


def report(results: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Report table: every result row with the overall score and the run time."""
    ts = F.current_timestamp() if run_at is None else F.lit(run_at).cast("timestamp")
    return with_score(results).withColumn("run_at", ts)


def by_rule(results: DataFrame) -> DataFrame:
    """One row per rule: datasets checked, failing and warning counts and the worst status."""
    agg = results.groupBy("id").agg(
        F.first("severity").alias("severity"),
        F.count(F.lit(1)).alias("n_datasets"),
        F.count_if(F.col("status") == "FAIL").alias("n_failing"),
        F.count_if(F.col("status") == "WARN").alias("n_warning"))
    worst = (F.when(F.col("n_failing") > 0, "FAIL").when(F.col("n_warning") > 0, "WARN").otherwise("PASS"))
    return agg.withColumn("worst_status", worst).orderBy("id")


# Names of the per-rule violation counts in per-year and streaming reports.
VIOLATION_COLUMNS = {
    "DQ-01": "n_incomplete",
    "DQ-02": "n_year_out_of_range",
    "DQ-03": "n_negative_tonnes",
    "DQ-04": "n_negative_value",
    "DQ-05": "n_bad_sector",
    "DQ-06": "n_bad_catch_type",
    "DQ-07": "n_bad_reporting",
    "DQ-08": "n_discard_for_food",
}


def violation_counts(df: DataFrame, rule_ids: tuple[str, ...], rules: tuple[Rule, ...] = DEFAULT_RULES) -> list[Column]:
    """Aggregate columns counting each rule's violating rows (NULL when a rule does not apply)."""
    preds = {r.id: p for r, p in row_violations(df, rules)}
    out = []
    for rid in rule_ids:
        name = VIOLATION_COLUMNS[rid]
        out.append((F.count_if(preds[rid]) if rid in preds else F.lit(None)).cast("bigint").alias(name))
    return out


def layout_violations(rule_ids: tuple[str, ...], specs=None, rules: tuple[Rule, ...] = DEFAULT_RULES,
                      dataset_col: str = "dataset") -> dict[str, Column]:
    """Violation predicates for records of several datasets in one table (a ``dataset`` column tells them apart).

    Each rule is applied with the columns of the record's own dataset layout, so
    completeness on ``fishing_entity`` records checks only year and tonnes even
    though the table has a (NULL) ``fishing_entity`` column.  Datasets with the same
    columns for a rule share one predicate, so that the generated code stays short.
    """
    from catchlake.datasets import SPECS

    by_id = {r.id: r for r in rules}
    out = {}
    for rid in rule_ids:
        rule = by_id[rid]
        alike: dict[tuple[str, ...] | None, list[str]] = {}
        for spec in (specs or SPECS):
            alike.setdefault(rule.present_columns(spec.columns), []).append(spec.name)
        pred = F.lit(False)
        for present, names in alike.items():
            if present is not None:
                pred = F.when(F.col(dataset_col).isin(*names), rule.violation(present)).otherwise(pred)
        out[rid] = F.coalesce(pred, F.lit(False))
    return out


def layout_violation_counts(rule_ids: tuple[str, ...], specs=None,
                            rules: tuple[Rule, ...] = DEFAULT_RULES, dataset_col: str = "dataset") -> list[Column]:
    """Number of records that break each rule, see :func:`layout_violations`."""
    return [F.count_if(broken).cast("bigint").alias(VIOLATION_COLUMNS[rid])
            for rid, broken in layout_violations(rule_ids, specs, rules, dataset_col).items()]


def violations_by_year(datasets: dict[str, DataFrame], rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Row-rule violations per dataset and stored year text, to find dirty year partitions."""
    ids = tuple(VIOLATION_COLUMNS)
    parts = [df.groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"), *violation_counts(df, ids, rules))
             .select(F.lit(name).alias("dataset"), "*")
             for name, df in datasets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
