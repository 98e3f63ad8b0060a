import numpy as np
import pytest
from pyspark.sql import functions as F

from catchlake.llm import topk


@pytest.mark.parametrize("shard", [8192, 150])
def test_matches_brute_force(spark, monkeypatch, shard):
    """With ties, one very common vector, and faulty vectors; small shards make the k-th scores travel."""
    monkeypatch.setattr(topk, "SHARD", shard)
    monkeypatch.setattr(topk, "QUERIES", 40)
    draw = np.random.default_rng(2)
    vectors = {i: [float(x) for x in draw.normal(size=6).astype(np.float32)] for i in range(900)}
    vectors |= {i: vectors[0] for i in range(300, 600)}
    faulty = {1000: None, 1010: [1.0, None], 1020: [float("nan")] * 6, 1030: [float("inf")] + [0.0] * 5}
    table = spark.createDataFrame([(i, v, 0) for i, v in (vectors | faulty).items()], "vec_id bigint, embedding array<float>, score int")
    found = topk.top_k(table.repartition(4), F.col("id") % 10 == 0).collect()
    ids = np.array(list(vectors))
    whole = np.floor(256 * np.array(list(vectors.values()))).astype(np.int64)
    expected = set()
    for q in range(0, 900, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        expected |= {(q, rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(order)}
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found} == expected


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0, 1.0]), (2, [])], "vec_id bigint, embedding array<double>")
    assert [tuple(r) for r in topk.top_k(table, F.col("id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 131072), (0, 2, 2, 0)]
    assert topk.top_k(table.limit(0), F.col("id") == 0).count() == 0


@pytest.mark.parametrize("shard", [8192, 20])
def test_repeated_ids_are_one_row(spark, monkeypatch, shard):
    """Copies change nothing, and of unequal vectors under one id the last in order counts."""
    monkeypatch.setattr(topk, "SHARD", shard)
    rows = [(i, [float(i % 7), float(i % 5)]) for i in range(60)]
    schema = "vec_id bigint, embedding array<double>"
    plain = topk.top_k(spark.createDataFrame(rows, schema), F.col("id") % 10 == 0).collect()
    more = rows + rows[:35] + [(i, [-1.0, 9.0]) for i in (0, 7, 10)]
    larger = [(i, max(v for j, v in more if j == i)) for i in range(60)]
    expected = topk.top_k(spark.createDataFrame(larger, schema), F.col("id") % 10 == 0).collect()
    assert sorted(topk.top_k(spark.createDataFrame(more, schema).repartition(5), F.col("id") % 10 == 0).collect()) == sorted(expected)
    assert sorted(topk.top_k(spark.createDataFrame(rows * 2, schema), F.col("id") % 10 == 0).collect()) == sorted(plain)
