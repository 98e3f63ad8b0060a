"""Running sums over sorted rows without holding a group, or the whole table, in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` in which NULL equals NULL; the keys appear once."""
    renamed = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__right_{k}")) for k in keys])
    return left.join(renamed, same).drop(*[f"__right_{k}" for k in keys])


def running_sums(df: DataFrame, keys: list[str], order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` with the columns ``sums``: each sum over the rows of the group up to and including the row.

    Rows are dealt out by range of (``keys``, ``order``), so a hot group spans many
    slices.  A row's sum is the one inside its slice plus the totals of the group's earlier
    slices, a table of one row per slice and group.  The slices are checkpointed, so they
    stay the same if a task is run again.  ``order`` must tell a group's rows apart.
    """
    ordered = [F.col(k).asc_nulls_first() for k in keys] + order
    dealt = df.repartitionByRange(*ordered).withColumn("__slice", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("__slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("__slice", *keys).agg(*[F.sum(value).alias(f"__{name}") for name, value in sums.items()])
    before = totals.select("__slice", *keys, *[
        F.coalesce(F.sum(f"__{name}").over(earlier), F.lit(0)).alias(f"__{name}") for name in sums])
    summed = dealt.withColumns({name: F.sum(value).over(inside) for name, value in sums.items()})
    return join_null_safe(summed, before, ["__slice", *keys]).withColumns(
        {name: F.col(name) + F.col(f"__{name}") for name in sums}).drop("__slice", *[f"__{name}" for name in sums])
