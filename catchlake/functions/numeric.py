"""Rounding and percentage expressions."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int) -> Column:
    """Round a double half away from zero on its shortest decimal form (1.005 → 1.01)."""
    return F.round(c, places)


def pct(part: Column, whole: Column, default: Column | None = None) -> Column:
    """``part * 100 / whole``; NULL (or ``default``) when either side is NULL or ``whole`` is 0."""
    share = F.try_divide(part * F.lit(100.0), F.when(whole != 0, whole))
    return share if default is None else F.coalesce(share, default)


def share_of_total(total: Column) -> Column:
    """A group's share of the sum of ``total`` over every row of an aggregated result.

    Only for small, already aggregated results: the empty window puts all rows in
    one partition.
    """
    return pct(total, F.sum(total).over(Window.partitionBy()))
