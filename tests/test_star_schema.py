"""The reporting model against its input; members made up for the tests."""

from __future__ import annotations

import tempfile

from catchlake.datasets import SPECS, SPEC_BY_NAME, load_datasets
from catchlake.plans import star_schema
from catchlake.sources.catalog import run_database


def joined(spark, root, dataset):
    """A fact table with its dimensions' columns back in place."""
    facts = spark.read.parquet(f"{root}/fact_{dataset}")
    for d in star_schema.dimensions_of(dataset):
        facts = facts.join(star_schema.read_dimension(spark, root, d), star_schema.key_of(d))
    return facts.select(*SPEC_BY_NAME[dataset].columns)


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_facts_and_dimensions_give_the_input_back(spark, data_dir):
    datasets, root = load_datasets(spark, f"{data_dir}/odd"), tempfile.mkdtemp(prefix="run-star-")
    counts = {r.table_name: r.n_rows for r in star_schema.build(datasets, root, run_database(root)).collect()}
    assert set(counts) == {*star_schema.DIMENSIONS, *(f"fact_{s.name}" for s in SPECS)}
    for name, df in datasets.items():
        assert counts[f"fact_{name}"] == df.count()
        assert multiset(joined(spark, root, name)) == multiset(df.select(*SPEC_BY_NAME[name].columns))
    for d, columns in star_schema.DIMENSIONS.items():
        members = star_schema.read_dimension(spark, root, d)
        assert members.select(star_schema.key_of(d)).distinct().count() == members.select(*columns).distinct().count() == counts[d]


def test_members_keep_their_keys(spark):
    root, columns = tempfile.mkdtemp(prefix="run-star-"), SPEC_BY_NAME["global"].columns

    def build(entities):
        df = spark.createDataFrame([tuple(e if c == "fishing_entity" else None for c in columns) for e in entities],
                                   ", ".join(f"{c} string" for c in columns))
        star_schema.build({"global": df}, root, run_database(root))
        return {r.fishing_entity: r.entity_key for r in star_schema.read_dimension(spark, root, "dim_entity").collect()}

    first = build(["A", "a", None, "A "])
    second = build(["É", "A", "B", None])
    assert len(first) == 4 and len(second) == len(set(second.values())) == 6
    assert first.items() <= second.items()
    assert build(["B"]) == second
    assert multiset(joined(spark, root, "global"))[0][1] == "B"
