"""Exact order statistics over a skewed group, against a pandas computation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from catchlake.operators import outliers
from catchlake.operators.running import running_sums


def test_running_sums_of_a_group_that_spans_slices(spark):
    rows = [("hot", i) for i in range(2000)] + [(None, 5), (None, 7), ("a", 1)]
    df = spark.createDataFrame(rows, "g string, t long").repartition(7)
    got = running_sums(df, ["g"], [F.col("t")], {"place": F.lit(1), "total": F.col("t")}).collect()
    assert len(got) == len(rows)
    want = {("hot", i): (i + 1, i * (i + 1) // 2) for i in range(2000)}
    want |= {(None, 5): (1, 5), (None, 7): (2, 12), ("a", 1): (1, 1)}
    assert {(r.g, r.t): (r.place, r.total) for r in got} == want


def test_a_very_frequent_value_counts_every_time(spark):
    rows = [("x", "0")] * 600 + [("x", str(v)) for v in range(1, 701)] + [("y", "3")] * 5 + [("z", None)]
    got = {r[0]: tuple(r)[1:] for r in outliers.tonnes_outliers(
        spark.createDataFrame(rows, "functional_group string, tonnes string"), factor=2.0).collect()}
    # x: the 650th of 1300 values is 50; the 650th smallest distance from it is 50; above 50 + 2 * 50 lie 151 to 700.
    assert got == {"x": (1300, 50.0, 50.0, 550), "y": (5, 3.0, 0.0, 0)}


def test_median_mad_outliers_match_pandas(spark):
    rng = np.random.default_rng(5)
    n = 3000
    pdf = pd.DataFrame({"functional_group": rng.choice(["x", "y", None], n, p=[0.8, 0.15, 0.05]),
                        "tonnes": [f"{v:.4f}" for v in rng.lognormal(0, 2, n)]})
    pdf.loc[::97, "tonnes"] = "abc"
    df = spark.createDataFrame(pdf)
    got = {r.functional_group: r for r in outliers.tonnes_outliers(df).collect()}
    num = pdf.assign(t=pd.to_numeric(pdf.tonnes, errors="coerce")).dropna(subset=["t"])
    for g, part in num.groupby(num.functional_group.fillna("<null>")):
        t = np.sort(part.t.to_numpy())
        k = math.ceil(len(t) / 2)
        med = t[k - 1]
        mad = np.sort(np.abs(t - med))[k - 1]
        r = got[None if g == "<null>" else g]
        assert (r.n_records, r.median_tonnes, r.mad_tonnes) == (len(t), med, mad)
        assert r.n_outliers == int(((t > med + 10 * mad) & (mad > 0)).sum())
