"""Distinct rows by partition.  All rows are made up for the tests."""

from catchlake.sources.parquet import distinct_rows


def test_each_row_is_kept_once_and_moved_once(spark):
    kept = [(str(2000 + i % 3), f"a{i}") for i in range(30)] + [(None, None), (None, ""), ("", None), ("", "")]
    rows = distinct_rows(spark.createDataFrame(kept * 3, "year string, entity string"), "year", share_rows=4)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(kept, key=str)
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len([m for m in moves if "__share" in m]) == 1 and len(moves) == 2, plan  # the other one counts each year's rows
