"""Dataset and column profiles, label standardisation and entity name checks.

Column-wise questions unpivot the columns into (column_name, value) pairs and
aggregate on them.  Because the catch columns have small vocabularies, the
map-side partial aggregate collapses the pairs before the shuffle; no column's
values are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchlake.functions.parsing import MEASURE_PATTERN
from catchlake.operators.quality.rules import CATCH_TYPES, REPORTING_STATUSES, SECTORS

# Category columns and their allowed values.
DOMAINS: dict[str, tuple[str, ...]] = {
    "fishing_sector": SECTORS,
    "catch_type": CATCH_TYPES,
    "reporting_status": REPORTING_STATUSES,
}

# Texts read as missing by a typed load, compared after trimming.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

BIGINT_PATTERN = r"^[+-]?[0-9]+$"


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unpivot(df: DataFrame, columns: list[str] | tuple[str, ...], value: Column | None = None) -> DataFrame:
    """(column_name, value) pairs of ``columns``: one output row per input row and column."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*pairs)))


def dataset_profile(datasets: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each dataset."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(name).alias("dataset"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
                   for name, df in datasets.items()])


def column_profile(datasets: dict[str, DataFrame]) -> DataFrame:
    """Per column: NULL count, distinct non-NULL texts, smallest/largest text and longest length."""
    parts = []
    for name, df in datasets.items():
        counted = unpivot(df, df.columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.groupBy("column_name").agg(
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.min("value").alias("min_value"), F.max("value").alias("max_value"),
            F.max(F.char_length("value")).cast("int").alias("max_length"))
            .select(F.lit(name).alias("dataset"), "*"))
    return _union(parts)


def trimmed(c: Column) -> Column:
    """Text without white space of any kind, no-break spaces included, at its ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def label_standardize(datasets: dict[str, DataFrame], domains: dict[str, tuple[str, ...]] = DOMAINS) -> DataFrame:
    """Each distinct raw category label with its canonical domain value (trim + case-insensitive), or NULL."""
    parts = []
    for name, df in datasets.items():
        cols = [c for c in domains if c in df.columns]
        if not cols:
            continue
        counted = (unpivot(df, cols).where(F.col("value").isNotNull())
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows")))
        key = F.lower(trimmed(F.col("value")))
        canonical = F.lit(None).cast("string")
        for c in cols:
            for allowed in domains[c]:
                canonical = F.when((F.col("column_name") == c) & (key == allowed.lower()), F.lit(allowed)) \
                    .otherwise(canonical)
        parts.append(counted.select(F.lit(name).alias("dataset"), "column_name",
                                    F.col("value").alias("raw_value"), canonical.alias("canonical"), "n_rows"))
    return _union(parts)


def invalid_samples(datasets: dict[str, DataFrame], domains: dict[str, tuple[str, ...]] = DOMAINS,
                    n: int = 5) -> DataFrame:
    """Per dataset and category column: rows with an out-of-domain value and the ``n`` smallest such values.

    The smallest values come from ``row_number() <= n`` per column, which Spark
    limits map-side, so only ``n`` candidates per column and task are shuffled.
    """
    parts = []
    spark = next(iter(datasets.values())).sparkSession
    for name, df in datasets.items():
        cols = [c for c in domains if c in df.columns]
        if not cols:
            continue
        bad = F.lit(False)
        for c in cols:
            bad = bad | (F.col(c).isNotNull() & ~F.col(c).isin(*domains[c]))
        pairs = unpivot(df.where(bad), cols)
        allowed = F.lit(True)
        for c in cols:
            allowed = F.when(F.col("column_name") == c, F.col("value").isin(*domains[c])).otherwise(allowed)
        invalid = (pairs.where(F.col("value").isNotNull() & ~allowed)
                   .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
        totals = invalid.groupBy("column_name").agg(F.sum("n").cast("bigint").alias("n_invalid"))
        w = Window.partitionBy("column_name").orderBy("value")
        smallest = (invalid.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= n)
                    .groupBy("column_name")
                    .agg(F.array_sort(F.collect_list("value")).alias("samples")))
        frame = spark.createDataFrame([(c,) for c in cols], "column_name string")
        parts.append(frame.join(totals, "column_name", "left").join(smallest, "column_name", "left")
                     .select(F.lit(name).alias("dataset"), "column_name",
                             F.coalesce("n_invalid", F.lit(0)).cast("bigint").alias("n_invalid"),
                             F.coalesce("samples", F.array().cast("array<string>")).alias("samples")))
    return _union(parts)


def infer_types(datasets: dict[str, DataFrame], null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Type a typed load would give each text column, after mapping null tokens to NULL.

    One aggregate per dataset with three counters per column (values, non-integer,
    non-number): a single scan and no shuffle of the rows.
    """
    parts = []
    for name, df in datasets.items():
        aggs = []
        for i, c in enumerate(df.columns):
            t = F.trim(F.col(c).cast("string"))
            v = F.when(~t.isin(*null_tokens), t)
            is_long = v.rlike(BIGINT_PATTERN) & v.try_cast("bigint").isNotNull()
            aggs += [F.count(v).alias(f"n{i}"),
                     F.count_if(v.isNotNull() & ~is_long).alias(f"l{i}"),
                     F.count_if(v.isNotNull() & ~v.rlike(MEASURE_PATTERN)).alias(f"d{i}")]
        row = df.agg(*aggs)
        cells = []
        for i, c in enumerate(df.columns):
            n, l, d = F.col(f"n{i}"), F.col(f"l{i}"), F.col(f"d{i}")
            kind = (F.when(n == 0, "string").when(l == 0, "bigint").when(d == 0, "double").otherwise("string"))
            cells.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"), n.alias("n_values")))
        parts.append(row.select(F.inline(F.array(*cells))).select(F.lit(name).alias("dataset"), "*"))
    return _union(parts)


def orphan_keys(child: DataFrame, parent: DataFrame, key: str = "fishing_entity") -> DataFrame:
    """Distinct non-NULL keys of ``child`` missing from ``parent``, with the child's row count per key."""
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return counts.join(parent_keys, key, "left_anti")


def matched_keys(child: DataFrame, parent: DataFrame, key: str = "fishing_entity") -> DataFrame:
    """Distinct non-NULL keys of ``child`` that also occur in ``parent``."""
    child_keys = child.select(key).where(F.col(key).isNotNull()).distinct()
    return child_keys.join(parent.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def orphan_entities(datasets: dict[str, DataFrame], parent: str = "global",
                    children: tuple[str, ...] = ("eez", "high_seas"), key: str = "fishing_entity") -> DataFrame:
    """Entities of the zone datasets never seen in the parent dataset, with their row counts."""
    return _union([orphan_keys(datasets[c], datasets[parent], key)
                   .select(F.lit(c).alias("dataset"), key, "n_rows") for c in children])


def name_key(c: Column) -> Column:
    """Matching key of a name: trimmed, inner white space collapsed, case folded; accents kept."""
    # Upper case writes out letters such as the sharp s.  Spark drops it if lower case follows at once.
    return F.lower(F.regexp_replace(trimmed(F.upper(c)), r"(?U)\s+", " "))


def entity_name_resolution(frames: list[DataFrame], key: str = "fishing_entity") -> DataFrame:
    """Each distinct raw entity name with its canonical variant (the most used, then the smallest)."""
    names = _union([f.select(F.col(key).alias("raw_name")) for f in frames]).where(F.col("raw_name").isNotNull())
    counts = names.groupBy("raw_name").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("k", name_key(F.col("raw_name")))
    # One row per distinct name: the window runs over the name vocabulary, not the fact rows.
    w = Window.partitionBy("k")
    best = F.min(F.struct((-F.col("n_rows")).alias("neg"), F.col("raw_name").alias("name"))).over(w)
    return counts.select("raw_name", best["name"].alias("canonical"), "n_rows",
                         F.count(F.lit(1)).over(w).alias("n_variants"))


def variant_impact(frames: list[DataFrame], key: str = "fishing_entity") -> DataFrame:
    """Per canonical entity with spelling variants: tonnes under the canonical and the other spellings.

    Shows how much catch moves between entities once variants are resolved.  Works
    on one row per distinct raw name (the name vocabulary), never on fact rows
    beyond the first partial aggregate.
    """
    from catchlake.functions import measure, pct
    rows = _union([f.select(F.col(key).alias("raw_name"), measure("tonnes").alias("t")) for f in frames])
    tonnes = rows.where(F.col("raw_name").isNotNull()).groupBy("raw_name").agg(F.sum("t").alias("t"))
    names = entity_name_resolution(frames, key).join(tonnes, "raw_name")
    is_canonical = F.col("raw_name") == F.col("canonical")
    agg = (names.where(F.col("n_variants") > 1).groupBy("canonical")
           .agg(F.first("n_variants").alias("n_variants"),
                F.coalesce(F.sum(F.when(is_canonical, F.col("t"))), F.lit(0.0)).alias("canonical_tonnes"),
                F.coalesce(F.sum(F.when(~is_canonical, F.col("t"))), F.lit(0.0)).alias("variant_tonnes")))
    total = F.col("canonical_tonnes") + F.col("variant_tonnes")
    return agg.select("canonical", "n_variants", "canonical_tonnes", "variant_tonnes",
                      pct(F.col("variant_tonnes"), total).alias("variant_pct"))


DATASET_PROFILE_SQL = """
SELECT 'global' AS dataset, count(*) AS n_rows, 9 AS n_columns FROM catch_global
UNION ALL SELECT 'eez', count(*), 17 FROM catch_eez
UNION ALL SELECT 'high_seas', count(*), 15 FROM catch_high_seas
UNION ALL SELECT 'fishing_entity', count(*), 14 FROM catch_entity
"""

ORPHAN_ENTITIES_SQL = """
SELECT 'eez' AS dataset, fishing_entity, count(*) AS n_rows FROM catch_eez
WHERE fishing_entity IS NOT NULL
  AND fishing_entity NOT IN (SELECT fishing_entity FROM catch_global WHERE fishing_entity IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'high_seas', fishing_entity, count(*) FROM catch_high_seas
WHERE fishing_entity IS NOT NULL
  AND fishing_entity NOT IN (SELECT fishing_entity FROM catch_global WHERE fishing_entity IS NOT NULL)
GROUP BY 2
"""

_DATASET_TABLES = (("global", "catch_global"), ("eez", "catch_eez"), ("high_seas", "catch_high_seas"),
                   ("fishing_entity", "catch_entity"))


def _label_sql() -> str:
    parts = []
    for ds, table in _DATASET_TABLES:
        for col, allowed in DOMAINS.items():
            cases = " ".join(f"WHEN lower(trim({col})) = '{a.lower()}' THEN '{a}'" for a in allowed)
            parts.append(f"SELECT '{ds}' AS dataset, '{col}' AS column_name, {col} AS raw_value, "
                         f"CASE {cases} END AS canonical, count(*) AS n_rows FROM {table} "
                         f"WHERE {col} IS NOT NULL GROUP BY {col}")
    return "\nUNION ALL\n".join(parts)


LABEL_STANDARDIZE_SQL = _label_sql()


def _invalid_sql() -> str:
    parts = []
    for ds, table in _DATASET_TABLES:
        for col, allowed in DOMAINS.items():
            inlist = ", ".join(f"'{a}'" for a in allowed)
            parts.append(
                f"SELECT '{ds}' AS dataset, '{col}' AS column_name, "
                f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN ({inlist})) AS n_invalid, "
                f"coalesce(list_slice(list_sort(list_distinct(list({col}) FILTER "
                f"(WHERE {col} IS NOT NULL AND {col} NOT IN ({inlist})))), 1, 5), []) AS samples FROM {table}")
    return "\nUNION ALL\n".join(parts)


INVALID_SAMPLES_SQL = _invalid_sql()

ENTITY_NAME_RESOLUTION_SQL = r"""
WITH n AS (
  SELECT fishing_entity AS raw_name FROM catch_global
  UNION ALL SELECT fishing_entity FROM catch_eez
  UNION ALL SELECT fishing_entity FROM catch_high_seas),
c AS (SELECT raw_name, count(*) AS n_rows,
             lower(regexp_replace(regexp_replace(raw_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS k
      FROM n WHERE raw_name IS NOT NULL GROUP BY raw_name),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY n_rows DESC, raw_name) AS rn,
             count(*) OVER (PARTITION BY k) AS n_variants FROM c)
SELECT c.raw_name, b.raw_name AS canonical, c.n_rows, r.n_variants
FROM c JOIN r ON c.raw_name = r.raw_name JOIN r b ON b.k = c.k AND b.rn = 1
"""


def _column_profile_sql() -> str:
    from catchlake.datasets import SPECS
    parts = []
    for s in SPECS:
        for c in s.columns:
            parts.append(f"SELECT '{s.name}' AS dataset, '{c}' AS column_name, count(*) - count({c}) AS n_null, "
                         f"count(DISTINCT {c}) AS n_distinct, min({c}) AS min_value, max({c}) AS max_value, "
                         f"CAST(max(length({c})) AS INTEGER) AS max_length FROM {s.table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()


def _infer_types_sql() -> str:
    from catchlake.datasets import SPECS
    from catchlake.functions.sqltext import _MEASURE_RE
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    parts = []
    for s in SPECS:
        for c in s.columns:
            v = f"(CASE WHEN trim({c}) NOT IN ({tokens}) THEN trim({c}) END)"
            is_long = f"(regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS BIGINT) IS NOT NULL)"
            parts.append(
                f"SELECT '{s.name}' AS dataset, '{c}' AS column_name, CASE "
                f"WHEN count({v}) = 0 THEN 'string' "
                f"WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND NOT {is_long}) = 0 THEN 'bigint' "
                f"WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND NOT regexp_full_match({v}, '{_MEASURE_RE}')) = 0 "
                f"THEN 'double' ELSE 'string' END AS inferred_type, count({v}) AS n_values FROM {s.table}")
    return "\nUNION ALL\n".join(parts)


INFER_TYPES_SQL = _infer_types_sql()


def _variant_impact_sql() -> str:
    from catchlake.functions.sqltext import T
    return f"""
WITH n AS (
  SELECT fishing_entity AS raw_name, tonnes FROM catch_global
  UNION ALL SELECT fishing_entity, tonnes FROM catch_eez
  UNION ALL SELECT fishing_entity, tonnes FROM catch_high_seas),
t AS (SELECT raw_name, sum({T}) AS t FROM n WHERE raw_name IS NOT NULL GROUP BY raw_name),
r AS ({ENTITY_NAME_RESOLUTION_SQL}),
j AS (SELECT r.raw_name, r.canonical, r.n_variants, t.t FROM r JOIN t ON r.raw_name = t.raw_name),
a AS (SELECT canonical, any_value(n_variants) AS n_variants,
             coalesce(sum(CASE WHEN raw_name = canonical THEN t END), 0) AS canonical_tonnes,
             coalesce(sum(CASE WHEN raw_name <> canonical THEN t END), 0) AS variant_tonnes
      FROM j WHERE n_variants > 1 GROUP BY canonical)
SELECT *, variant_tonnes * 100.0 / NULLIF(canonical_tonnes + variant_tonnes, 0) AS variant_pct FROM a
"""


VARIANT_IMPACT_SQL = _variant_impact_sql()
