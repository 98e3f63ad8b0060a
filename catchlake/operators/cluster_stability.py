"""Whether zones that once fished alike still do: zone clusters of two decades and their agreement.

Shares are whole numbers out of ``WHOLE`` and centres are rounded, so every distance is exact.
Clusters therefore depend on the compositions alone, not on names, row order or tonnage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchlake.functions import measure, year_int

#: A power of two: shares that are simple fractions do not fall between two whole numbers.
WHOLE = 1 << 30
CLUSTERS, ROUNDS = 5, 5


def compositions(catch: DataFrame, decades: tuple[int, int]) -> DataFrame:
    """``(decade, zone, taxon, weight)`` of the zones with catch in both decades; weights add up to ``WHOLE``."""
    decade = (F.floor(year_int("year") / 10) * 10).cast("int")
    tonnes = catch.select(decade.alias("decade"), F.col("area_name").alias("zone"), F.col("scientific_name").alias("taxon"),
                          measure("tonnes").alias("t")).where(
        F.col("decade").isin(*decades) & F.col("zone").isNotNull() & F.col("taxon").isNotNull() & (F.col("t") > 0))
    taxa = tonnes.groupBy("decade", "zone", "taxon").agg(F.sum("t").alias("t"))
    both = taxa.groupBy("zone").agg(F.count_distinct("decade").alias("n")).where("n = 2")
    share = F.col("t") / F.sum("t").over(Window.partitionBy("decade", "zone"))
    return taxa.withColumn("weight", F.round(share * WHOLE).cast("bigint")).join(both, "zone", "left_semi").select(
        "decade", "zone", "taxon", "weight")


def _distances(mixes: DataFrame, centres: DataFrame) -> DataFrame:
    """Squared distance of each zone to each centre of its decade.  There are at most ``CLUSTERS`` centres a decade."""
    norms = centres.groupBy("decade", "cluster").agg(F.sum(F.col("centre") * F.col("centre")).alias("norm"))
    dots = mixes.join(centres, ["decade", "taxon"]).groupBy("decade", "zone", "cluster").agg(
        F.sum(F.col("weight") * F.col("centre")).alias("dot"))
    zones = mixes.groupBy("decade", "zone").agg(F.sum(F.col("weight") * F.col("weight")).alias("own"))
    return zones.join(norms, "decade").join(dots, ["decade", "zone", "cluster"], "left").select(
        "decade", "zone", "cluster", (F.col("own") + F.col("norm") - 2 * F.coalesce("dot", F.lit(0))).alias("distance"))


def _nearest(mixes: DataFrame, centres: DataFrame) -> DataFrame:
    return _distances(mixes, centres).groupBy("decade", "zone").agg(F.min(F.struct("distance", "cluster")).alias("best")).select(
        "decade", "zone", "best.*")


def decade_clusters(mixes: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """``(decade, zone, cluster)`` by k-means, each decade by itself.

    The first centre is the most specialised zone's composition, each further one that of the zone
    farthest from all before it.  Equal compositions always share a cluster; a decade with fewer
    than ``k`` different ones has fewer clusters.
    """
    code = F.xxhash64(F.array_sort(F.collect_list(F.struct("taxon", "weight"))))
    mixes = mixes.checkpoint()
    zones = mixes.groupBy("decade", "zone").agg(code.alias("code"), F.sum(F.col("weight") * F.col("weight")).alias("distance")).checkpoint()

    def farthest(distances: DataFrame, cluster: int) -> DataFrame:
        best = distances.where("distance > 0").groupBy("decade").agg(F.max(F.struct("distance", "code", "zone")).alias("best"))
        return mixes.join(best.select("decade", "best.zone"), ["decade", "zone"]).select(
            "decade", F.lit(cluster).alias("cluster"), "taxon", F.col("weight").alias("centre"))

    centres = farthest(zones, 0).checkpoint()
    for cluster in range(1, k):
        near = _nearest(mixes, centres).join(zones.select("decade", "zone", "code"), ["decade", "zone"])
        centres = centres.union(farthest(near, cluster)).checkpoint()
    for _ in range(rounds):
        found = _nearest(mixes, centres).select("decade", "zone", "cluster").checkpoint()
        sizes = found.groupBy("decade", "cluster").agg(F.count(F.lit(1)).alias("size"))
        centres = mixes.join(found, ["decade", "zone"]).groupBy("decade", "cluster", "taxon").agg(F.sum("weight").alias("sum")).join(
            sizes, ["decade", "cluster"]).select("decade", "cluster", "taxon", F.expr("sum div size").alias("centre"))
    return _nearest(mixes, centres).select("decade", "zone", "cluster")


def adjusted_rand(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """One row with the adjusted Rand index of two clusterings of the same rows, from their contingency table.

    1 is full agreement and 0 what chance gives; NULL where both put all rows together or all apart.
    """
    def twos(n):
        return (n * (n - 1) / 2).cast("double")

    cells = pairs.groupBy(left, right).agg(F.count(F.lit(1)).alias("n"))
    sums = [cells.groupBy(*by).agg(F.sum("n").alias("n")).agg(F.coalesce(F.sum(twos(F.col("n"))), F.lit(0.0)).alias(name))
            for by, name in (((left, right), "together"), ((left,), "a"), ((right,), "b"), ((), "all"))]
    one = sums[0].crossJoin(sums[1]).crossJoin(sums[2]).crossJoin(sums[3])  # one row each
    return one.select(F.expr("try_divide(2 * (together * all - a * b), all * (a + b) - 2 * a * b)").alias("agreement"))


def zone_clusters_stability(catch: DataFrame, decades: tuple[int, int] = (1950, 2000)) -> DataFrame:
    """Each zone's cluster in both decades, and how well the two clusterings agree (on every row)."""
    found = decade_clusters(compositions(catch, decades))
    first, last = (found.where(F.col("decade") == d).select("zone", F.col("cluster").cast("int").alias(f"cluster_{d}s")) for d in decades)
    both = first.join(last, "zone").checkpoint()
    return both.crossJoin(adjusted_rand(both, *both.columns[1:]))  # the index is one row
