"""The four catch datasets of the lake: names, column layouts and ingest rules."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class DatasetSpec:
    """Layout of one raw catch dataset.

    ``columns`` is the CSV header order.  ``required`` lists the columns whose
    NULL values ingest drops; only ``global`` has any.
    """

    name: str
    table: str
    columns: tuple[str, ...]
    partition_by: str = "year"
    required: tuple[str, ...] = field(default_factory=tuple)

    @property
    def processed_columns(self) -> tuple[str, ...]:
        """Column order of the processed table: the partition column comes last."""
        rest = tuple(c for c in self.columns if c != self.partition_by)
        return rest + (self.partition_by,)


# Column layouts of the four delivered CSV datasets, in header order.
GLOBAL_COLUMNS = (
    "year", "fishing_entity", "fishing_sector", "catch_type", "reporting_status",
    "gear_type", "end_use_type", "tonnes", "landed_value",
)
EEZ_COLUMNS = (
    "area_name", "area_type", "data_layer", "uncertainty_score", "year",
    "scientific_name", "common_name", "functional_group", "commercial_group",
    "fishing_entity", "fishing_sector", "catch_type", "reporting_status",
    "gear_type", "end_use_type", "tonnes", "landed_value",
)
HIGH_SEAS_COLUMNS = (
    "area_name", "area_type", "year", "scientific_name", "common_name",
    "functional_group", "commercial_group", "fishing_entity", "fishing_sector",
    "catch_type", "reporting_status", "gear_type", "end_use_type", "tonnes",
    "landed_value",
)
ENTITY_COLUMNS = (
    "area_name", "area_type", "year", "scientific_name", "common_name",
    "functional_group", "commercial_group", "fishing_sector", "catch_type",
    "reporting_status", "gear_type", "end_use_type", "tonnes", "landed_value",
)

GLOBAL = DatasetSpec("global", "catch_global", GLOBAL_COLUMNS, required=("year",))
EEZ = DatasetSpec("eez", "catch_eez", EEZ_COLUMNS)
HIGH_SEAS = DatasetSpec("high_seas", "catch_high_seas", HIGH_SEAS_COLUMNS)
FISHING_ENTITY = DatasetSpec("fishing_entity", "catch_entity", ENTITY_COLUMNS)

# Dataset order used by every per-dataset report.
SPECS: tuple[DatasetSpec, ...] = (GLOBAL, EEZ, HIGH_SEAS, FISHING_ENTITY)
SPEC_BY_NAME = {s.name: s for s in SPECS}

# The union of all catch columns, in the order of the widest layout (eez).
ALL_CATCH_COLUMNS = EEZ_COLUMNS


def table_path(root: str, table: str) -> str:
    """Location of a Parquet table named ``table`` under ``root``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def load_datasets(spark: SparkSession, root: str,
                  names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Read the catch tables under ``root`` keyed by dataset name, in dataset order."""
    wanted = names or tuple(s.name for s in SPECS)
    return {s.name: read_table(spark, root, s.table) for s in SPECS if s.name in wanted}
