"""Fast approximate answers for very large catch tables.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) keep a fixed-size buffer per group, so hot groups never hold their
rows in memory.  The sampled quality estimate evaluates the row rules on a
Bernoulli sample in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchlake.functions import measure, year_int
from catchlake.operators.quality.rules import DEFAULT_RULES, Rule
from catchlake.operators.quality.suite import row_violations


def approx_entities_by_year(global_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL entities per integer year (HyperLogLog++, relative sd ``rsd``)."""
    rows = global_df.select(year_int("year").alias("year"), "fishing_entity").where(F.col("year").isNotNull())
    return rows.groupBy("year").agg(F.approx_count_distinct("fishing_entity", rsd).alias("n_countries_est"))


def tonnes_quantiles(datasets: dict[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of record tonnes per dataset and fishing sector.

    ``percentile_approx`` with ``accuracy`` A has a rank error of at most n / A.
    """
    parts = []
    for name, df in datasets.items():
        rows = df.select("fishing_sector", measure("tonnes").alias("t")).where(F.col("t").isNotNull())
        q = F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy)
        agg = (rows.groupBy("fishing_sector").agg(F.count(F.lit(1)).alias("n_records"), q.alias("q"))
               .select(F.lit(name).alias("dataset"), "fishing_sector", "n_records",
                       F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
        parts.append(agg)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heavy_hitter_species(frames: list[DataFrame], min_share: float = 0.01) -> DataFrame:
    """Taxa holding at least ``min_share`` of all area-level catch records, with their row counts.

    The per-name counts are exact: the partial aggregate shrinks every task's rows
    to one row per taxon before the shuffle, so the work is one scan.  The total
    is a scalar aggregate joined back as a single row.
    """
    rows = frames[0].select("scientific_name")
    for f in frames[1:]:
        rows = rows.unionByName(f.select("scientific_name"))
    counts = rows.groupBy("scientific_name").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows").alias("n_all"))
    return (counts.where(F.col("scientific_name").isNotNull()).crossJoin(F.broadcast(total))
            .where(F.col("est_rows") >= F.col("n_all") * min_share)
            .select("scientific_name", "est_rows"))


SAMPLED_RULES = ("DQ-01", "DQ-02", "DQ-03", "DQ-05", "DQ-06", "DQ-07")


def sampled_rule_rates(datasets: dict[str, DataFrame], fraction: float = 0.01, seed: int = 17,
                       rule_ids: tuple[str, ...] = SAMPLED_RULES,
                       rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Estimated failure percentage of row rules from a Bernoulli sample of each dataset.

    Each row is kept with probability ``fraction``, and only kept rows are checked.  When a
    dataset's sample comes out empty, one row of it stands in, so every estimate rests on at
    least one row.  One aggregate per dataset: no row reaches the driver.
    """
    parts = []
    for name, df in datasets.items():
        ids = [r.id for r, _ in row_violations(df, rules) if r.id in rule_ids]
        ids = [rid for rid in rule_ids if rid in ids]
        sample = df.where(F.rand(seed) < fraction).withColumn("__drawn", F.lit(1)).unionByName(
            df.limit(1).withColumn("__drawn", F.lit(0)))
        preds = {r.id: F.coalesce(p, F.lit(False)) for r, p in row_violations(df, rules)}
        drawn = F.col("__drawn") == 1
        agg = sample.agg(F.count_if(drawn).alias("m"), F.count(F.lit(1)).alias("n"),
                         *[F.count_if(drawn & preds[rid]).alias(f"x{i}") for i, rid in enumerate(ids)],
                         *[F.count_if(~drawn & preds[rid]).alias(f"y{i}") for i, rid in enumerate(ids)])
        empty = F.col("m") == 0
        cells = []
        for i, rid in enumerate(ids):
            fails = F.when(empty, F.col(f"y{i}")).otherwise(F.col(f"x{i}"))
            m = F.when(empty, F.col("n")).otherwise(F.col("m"))
            cells.append(F.struct(F.lit(rid).alias("rule_id"), m.cast("bigint").alias("sample_rows"),
                                  F.try_divide(fails * 100.0, m).alias("est_failed_pct")))
        parts.append(agg.select(F.inline(F.array(*cells))).select(F.lit(name).alias("dataset"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
