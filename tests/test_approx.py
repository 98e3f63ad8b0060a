"""Approximate answers within their stated error bounds, checked against exact computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from catchlake.datasets import load_datasets
from catchlake.operators import approx
from catchlake.functions.sqltext import T, Y

from helpers import duck


@pytest.fixture(scope="module")
def sf01(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    return load_datasets(spark, folder), duck(folder)


def test_approx_entities_within_five_percent(sf01):
    datasets, con = sf01
    got = {r.year: r.n_countries_est for r in approx.approx_entities_by_year(datasets["global"]).collect()}
    exact = dict(con.execute(f"SELECT {Y}, count(DISTINCT fishing_entity) FROM catch_global "
                             f"WHERE {Y} IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n


def test_quantiles_within_rank_error(sf01):
    datasets, con = sf01
    got = approx.tonnes_quantiles(datasets).toPandas()
    values = con.execute(f"SELECT 'global' AS d, fishing_sector, {T} AS t FROM catch_global UNION ALL "
                         f"SELECT 'eez', fishing_sector, {T} FROM catch_eez UNION ALL "
                         f"SELECT 'high_seas', fishing_sector, {T} FROM catch_high_seas UNION ALL "
                         f"SELECT 'fishing_entity', fishing_sector, {T} FROM catch_entity").df().dropna(subset=["t"])
    for r in got.itertuples():
        sector = values.fishing_sector.isna() if r.fishing_sector is None else values.fishing_sector == r.fishing_sector
        t = np.sort(values[(values.d == r.dataset) & sector].t.to_numpy())
        n = len(t)
        assert r.n_records == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo, hi = np.searchsorted(t, v, "left") + 1, np.searchsorted(t, v, "right")
            assert lo <= hi, "returned value is not a value of the group"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_cover_every_one_percent_taxon(sf01):
    datasets, con = sf01
    got = {r.scientific_name: r.est_rows for r in
           approx.heavy_hitter_species([datasets["eez"], datasets["high_seas"], datasets["fishing_entity"]]).collect()}
    counts = con.execute("SELECT scientific_name, count(*) FROM (SELECT scientific_name FROM catch_eez "
                         "UNION ALL SELECT scientific_name FROM catch_high_seas UNION ALL "
                         "SELECT scientific_name FROM catch_entity) GROUP BY 1").fetchall()
    n = sum(c for _, c in counts)
    for name, c in counts:
        if name is None:
            continue
        if c >= 0.01 * n:
            assert name in got and abs(got[name] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert name not in got


def test_sampled_rates_within_bound(sf01, spark):
    datasets, _ = sf01
    from catchlake.operators import quality
    exact = {(r.dataset, r.id): r.failed * 100.0 / r.total_rows
             for r in quality.validate(datasets).collect() if r.id in approx.SAMPLED_RULES}
    for r in approx.sampled_rule_rates(datasets).collect():
        p, m = exact[(r.dataset, r.rule_id)], r.sample_rows
        assert m >= 1
        assert abs(r.est_failed_pct - p) <= 300 * math.sqrt(p / 100 * (1 - p / 100) / m) + 200 / m


def test_sample_never_empty(spark):
    tiny = spark.createDataFrame([("2000", "1", "A")], "year string, tonnes string, fishing_entity string")
    out = approx.sampled_rule_rates({"global": tiny}, fraction=1e-9).collect()
    assert {r.sample_rows for r in out} == {1}
