"""The curated zone's reporting model: shared dimensions with lasting keys, and a fact table per dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlake.datasets import SPEC_BY_NAME
from catchlake.sources import catalog
from catchlake.sources.commits import commit, committed

#: Columns of each dimension.
DIMENSIONS = {
    "dim_area": ("area_name", "area_type"),
    "dim_taxon": ("scientific_name", "common_name", "functional_group", "commercial_group"),
    "dim_entity": ("fishing_entity",),
    "dim_fishery": ("fishing_sector", "catch_type", "reporting_status", "gear_type", "end_use_type"),
}


def key_of(dimension: str) -> str:
    return dimension.replace("dim_", "") + "_key"


def dimensions_of(dataset: str) -> list[str]:
    """The dimensions whose columns a dataset has."""
    return [d for d, columns in DIMENSIONS.items() if set(columns) <= set(SPEC_BY_NAME[dataset].columns)]


def _same_member(left: DataFrame, right: DataFrame, columns: tuple[str, ...]):
    return reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[c]) for c in columns))


def read_dimension(spark: SparkSession, root: str, dimension: str) -> DataFrame:
    """All members of a dimension with their keys."""
    schema = ", ".join([f"{key_of(dimension)} bigint", *(f"{c} string" for c in DIMENSIONS[dimension])])
    paths = committed(spark, f"{root}/{dimension}")
    return spark.read.schema(schema).parquet(paths[-1]) if paths else spark.createDataFrame([], schema)


def extend_dimension(datasets: dict[str, DataFrame], root: str, dimension: str) -> None:
    """Give a key to every member of the datasets that has none yet; known members keep theirs.

    New keys go up from the highest one.  Each task numbers its own members in a range of its
    own, so keys are unique but have gaps.
    """
    columns, key = DIMENSIONS[dimension], key_of(dimension)
    members = reduce(DataFrame.union, (df.select(*columns) for name, df in datasets.items() if dimension in dimensions_of(name))).distinct()
    known = read_dimension(members.sparkSession, root, dimension)
    new = members.join(known, _same_member(members, known, columns), "left_anti")
    highest = known.agg(F.max(key)).first()[0]
    keyed = new.select((F.monotonically_increasing_id() + (0 if highest is None else highest + 1)).alias(key), *columns)
    if highest is None or not new.isEmpty():
        commit(known.unionByName(keyed), f"{root}/{dimension}")


def _write_facts(df: DataFrame, dataset: str, root: str) -> str:
    """Store a dataset with keys in place of its dimensions' columns, and check every key."""
    spark, path = df.sparkSession, f"{root}/fact_{dataset}"
    facts, dimensions = df.select(*SPEC_BY_NAME[dataset].columns), dimensions_of(dataset)
    for d in dimensions:
        members = read_dimension(spark, root, d)
        keys = members.select(F.col(key_of(d)), *(F.col(c).alias(f"_{c}") for c in DIMENSIONS[d]))
        same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DIMENSIONS[d]))
        facts = facts.join(keys, same, "left").drop(*DIMENSIONS[d], *(f"_{c}" for c in DIMENSIONS[d]))
    facts.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    for d in dimensions:
        used = stored.select(key_of(d)).distinct()
        if not used.join(read_dimension(spark, root, d), key_of(d), "left_anti").isEmpty():
            raise RuntimeError(f"fact_{dataset} has keys that {d} lacks")
    return path


def build(datasets: dict[str, DataFrame], root: str, database: str) -> DataFrame:
    """Bring the reporting model below ``root`` up to date and register its tables in ``database``.

    Dimensions hold each distinct combination of their columns once, one of only NULLs included;
    texts compare exactly.  Facts have one row per input row and replace earlier ones.  Returns
    (table_name, n_rows).
    """
    spark = next(iter(datasets.values())).sparkSession
    dimensions = [d for d in DIMENSIONS if any(d in dimensions_of(name) for name in datasets)]
    catalog.ensure_database(spark, database)
    for dimension in dimensions:
        extend_dimension(datasets, root, dimension)
        catalog.drop_table(spark, f"{database}.{dimension}")
        catalog.register_files(spark, f"{database}.{dimension}", committed(spark, f"{root}/{dimension}")[-1])
    for name, df in datasets.items():
        path = _write_facts(df, name, root)
        catalog.drop_table(spark, f"{database}.fact_{name}")
        catalog.register_files(spark, f"{database}.fact_{name}", path)
    return catalog.row_counts(spark, [f"{database}.{t}" for t in (*dimensions, *(f"fact_{n}" for n in datasets))])
