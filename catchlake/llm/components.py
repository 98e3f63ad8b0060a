"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchlake.llm.common import staged


def _hook(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Ties the neighbours of every node to the smallest node among it and them.

    ``only_smaller`` moves the neighbours below the node and the node itself; otherwise those above.
    """
    if only_smaller:
        near = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        near = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b"), F.col("a")))
    least = near.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("hub"), F.least("node", "low").alias("low"))
    tied = near.join(least, near.node == least.hub)
    if only_smaller:
        moved = tied.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            least.select(F.col("hub"), F.col("low")))
    else:
        moved = tied.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is its smallest node.

    Alternates two steps that hang each neighbourhood on its smallest member until every
    node hangs on its component's smallest.  Hubs are joined, not gathered, so adaptive
    execution can split them; each round is written out, so no lineage builds up.
    """
    links = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = staged(_hook(_hook(links, only_smaller=False), only_smaller=True), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct())
