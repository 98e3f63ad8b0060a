"""Catalog of the lake: database, raw and processed tables, views and curated tables.

Tables are external: dropping a definition never deletes its files.  Raw tables
read CSV with the lake's dialect; processed tables are partitioned by ``year``
(declared as text) and their partitions are recovered from the folders after
declaration, so a new table is never empty by accident.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchlake.datasets import DatasetSpec


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table definition if present; the files of an external table stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def register_raw(spark: SparkSession, name: str, path: str, columns: tuple[str, ...]) -> None:
    """Declare a CSV table over ``path`` with text columns; a file with another header is an error when read."""
    cols = ", ".join(f"{_q(c)} STRING" for c in columns)
    spark.sql(f"""CREATE TABLE {name} ({cols}) USING csv
                  OPTIONS (header 'true', enforceSchema 'false', quote '"', escape '"', mode 'PERMISSIVE',
                           ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false',
                           nullValue '\\u0000')
                  LOCATION {_lit(path)}""")


def register_processed(spark: SparkSession, name: str, path: str, columns: tuple[str, ...],
                       partition_by: str = "year") -> None:
    """Declare a Parquet table partitioned by ``partition_by`` (text, last) and recover its partitions."""
    cols = ", ".join(f"{_q(c)} STRING" for c in columns)
    spark.sql(f"""CREATE TABLE {name} ({cols}) USING parquet
                  PARTITIONED BY ({_q(partition_by)}) LOCATION {_lit(path)}""")
    recover_partitions(spark, name)


def register_files(spark: SparkSession, name: str, path: str) -> None:
    """Declare a table over the Parquet files at ``path``, with their columns."""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {_lit(path)}")


def run_database(run_dir: str) -> str:
    """A database name of a run's own, so that runs at the same time do not replace each other's tables."""
    return re.sub(r"\W", "_", run_dir.rstrip("/").rsplit("/", 1)[-1])


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Add the partition folders found under the table's location to the catalog."""
    spark.catalog.recoverPartitions(name)


def declare_dataset(spark: SparkSession, database: str, spec: DatasetSpec, raw_path: str,
                    processed_path: str) -> tuple[str, str]:
    """Replace the raw and processed table definitions of one dataset; returns their names."""
    raw_name, processed_name = f"{database}.{spec.name}_raw", f"{database}.{spec.name}_processed"
    drop_table(spark, raw_name)
    drop_table(spark, processed_name)
    register_raw(spark, raw_name, raw_path, spec.columns)
    register_processed(spark, processed_name, processed_path, spec.processed_columns, spec.partition_by)
    return raw_name, processed_name


def partition_columns_of(spark: SparkSession, path: str) -> list[str]:
    """Partition column names of a dataset folder, from its ``key=value`` sub-folders.

    Walks down one folder per level, so it costs a listing per partition level,
    not per file.
    """
    jvm = spark.sparkContext._jvm
    current = jvm.org.apache.hadoop.fs.Path(path)
    fs = current.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = []
    while True:
        dirs = [st.getPath() for st in fs.listStatus(current)
                if st.isDirectory() and "=" in st.getPath().getName()
                and not st.getPath().getName().startswith(("_", "."))]
        if not dirs:
            return names
        names.append(dirs[0].getName().split("=", 1)[0])
        current = dirs[0]


def discover(spark: SparkSession, database: str, locations: dict[str, str]) -> DataFrame:
    """Register each processed dataset found at ``locations`` (table → folder) from its files.

    Data columns and their types come from the Parquet footers; partition columns
    are declared as text so a year is never read as a number.  Returns one row per
    table and column: position, type and partition flag, from the catalog.
    """
    ensure_database(spark, database)
    rows = []
    for table, path in locations.items():
        found = spark.read.parquet(path)
        partitions = partition_columns_of(spark, path)
        data_cols = [(f.name, f.dataType.simpleString()) for f in found.schema.fields if f.name not in partitions]
        cols = ", ".join([f"{_q(n)} {t.upper()}" for n, t in data_cols] + [f"{_q(p)} STRING" for p in partitions])
        name = f"{database}.{table}"
        drop_table(spark, name)
        part_clause = f"PARTITIONED BY ({', '.join(_q(p) for p in partitions)})" if partitions else ""
        spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet {part_clause} LOCATION {_lit(path)}")
        if partitions:
            recover_partitions(spark, name)
        for pos, c in enumerate(spark.catalog.listColumns(name), start=1):
            rows.append((table, c.name, pos, c.dataType, bool(c.isPartition)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, is_partition boolean")


def count_partitions(spark: SparkSession, name: str) -> int:
    """Number of partitions the catalog lists for a table (0 for unpartitioned tables)."""
    if not any(c.isPartition for c in spark.catalog.listColumns(name)):
        return 0
    return spark.sql(f"SHOW PARTITIONS {name}").count()


def register_views(spark: SparkSession, views: dict[str, str]) -> None:
    """Create or replace a catalog view for each query text, for every session to use."""
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def dataset_folders(spark: SparkSession, zone: str) -> list[str]:
    """Names of the dataset folders that lie in a zone, in order."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(zone)
    listed = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(f.getPath().getName() for f in listed
                  if f.isDirectory() and not f.getPath().getName().startswith(("_", ".")))


def materialize(df: DataFrame, name: str, path: str) -> None:
    """Store ``df`` as a Parquet table at ``path`` registered as ``name``; a rerun replaces it."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def row_counts(spark: SparkSession, tables: list[str], label: str = "table_name") -> DataFrame:
    """One lazy row per table with its row count."""
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t.split(".")[-1]).alias(label),
                                                                           "n_rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
