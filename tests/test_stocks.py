"""Stock status and the allocation of unnamed catch on hand-written rows (all made up for the test)."""

from __future__ import annotations

from catchlake.datasets import EEZ_COLUMNS, ENTITY_COLUMNS, HIGH_SEAS_COLUMNS
from catchlake.operators import stocks


def frame(spark, rows, columns):
    base = {"area_name": "Z", "scientific_name": "Gadus morhua", "common_name": "Cod", "year": "2010", "tonnes": "1"}
    return spark.createDataFrame([tuple({**base, **r}.get(c) for c in columns) for r in rows],
                                 ", ".join(f"{c} string" for c in columns))


def test_stock_status_follows_the_peak(spark):
    rows = [{"year": "2010", "tonnes": "50"}, {"year": "2012", "tonnes": "60"}, {"year": " 2012 ", "tonnes": "40"},
            {"year": "2013", "tonnes": "100"}, {"year": "2014", "tonnes": "10"}, {"year": "2015", "tonnes": "50.5"},
            {"year": "2012", "tonnes": "abc"}, {"year": "2012.0", "tonnes": "900"}, {"year": "2019", "tonnes": "900"},
            {"common_name": "Marine fishes nei", "tonnes": "900"}, {"common_name": None, "tonnes": "900"},
            {"scientific_name": None, "tonnes": "900"}, {"scientific_name": "Zero", "tonnes": "0"}]
    found = {r.year: (r.status, r.n_stocks, r.total_tonnes)
             for r in stocks.stock_status_by_year(frame(spark, rows, ENTITY_COLUMNS)).collect()}
    assert found == {
        2010: ("developing", 1, 50.0), 2011: ("developing", 1, 0.0), 2012: ("exploited", 1, 100.0),
        2013: ("exploited", 1, 100.0), 2014: ("overexploited", 1, 10.0), 2015: ("exploited", 1, 50.5),
        2016: ("collapsed", 1, 0.0), 2017: ("collapsed", 1, 0.0), 2018: ("collapsed", 1, 0.0)}


def test_unnamed_catch_goes_to_the_taxa_of_its_area_and_year(spark):
    eez = [{"tonnes": "30"}, {"scientific_name": "Clupea", "tonnes": "10"}, {"scientific_name": None, "tonnes": "4"},
           {"year": "2011", "tonnes": "7"}, {"area_name": None, "tonnes": "900"}, {"tonnes": "-5"}]
    high_seas = [{"common_name": "Marine fishes nei", "tonnes": "4"}, {"area_name": "Y", "scientific_name": None, "tonnes": "3"}]
    out = stocks.unidentified_catch_allocation(frame(spark, eez, EEZ_COLUMNS), frame(spark, high_seas, HIGH_SEAS_COLUMNS))
    assert {tuple(r) for r in out.collect()} == {
        ("Z", 2010, "Gadus morhua", 30.0, 6.0), ("Z", 2010, "Clupea", 10.0, 2.0),
        ("Z", 2011, "Gadus morhua", 7.0, 0.0), ("Y", 2010, None, 3.0, 0.0)}
