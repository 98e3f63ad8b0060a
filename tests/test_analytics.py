"""Hand-written edge cases of the views, trends and dashboard tables (all rows made up for the test)."""

from __future__ import annotations

from catchlake.datasets import EEZ_COLUMNS, GLOBAL_COLUMNS
from catchlake.operators import analytics, dashboard, trends


def frame(spark, rows, columns):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows],
                                 ", ".join(f"{c} string" for c in columns))


def g(**kw):
    base = {"year": "2000", "fishing_entity": "A", "fishing_sector": "Industrial", "catch_type": "Landings",
            "reporting_status": "Reported", "tonnes": "1", "landed_value": "1"}
    base.update(kw)
    return base


def test_top_countries_discard_only_value_is_null_and_ties_go_to_smaller_name(spark):
    rows = [g(fishing_entity=f"E{i:02d}", tonnes=str(100 - i)) for i in range(9)]
    rows += [g(fishing_entity="Zed", tonnes="50", landed_value=None), g(fishing_entity="Yak", tonnes="50")]
    rows += [g(fishing_entity="Big", tonnes="abc"), g(year=None, fishing_entity="NoYear", tonnes="1000")]
    out = analytics.top_countries(frame(spark, rows, GLOBAL_COLUMNS)).collect()
    assert [r.country for r in out] == [f"E{i:02d}" for i in range(9)] + ["Yak"]
    disc = analytics.top_countries(frame(spark, [g(fishing_entity="D", landed_value=None)], GLOBAL_COLUMNS)).collect()
    assert disc[0].total_value_usd is None and disc[0].n_records == 1


def test_sector_share_of_zero_total_is_null(spark):
    rows = [dict(g(tonnes="0"), area_name="Z", area_type="eez"), dict(g(tonnes="0.0", fishing_sector="Artisanal"))]
    out = analytics.sector_reporting(frame(spark, rows, EEZ_COLUMNS)).collect()
    assert {r.pct_of_total for r in out} == {None}
    share = dashboard.sector_share(frame(spark, rows, EEZ_COLUMNS)).collect()
    assert {r.pct_of_total for r in share} == {None}


def test_zone_by_decade_threshold_is_strict_and_unrounded(spark):
    rows = [dict(g(year="1959", tonnes="1000"), area_name="Z1"),
            dict(g(year="1960", tonnes="1000.004"), area_name="Z1"),
            dict(g(year="1961", tonnes="5000"), area_name="Z2")]
    out = {(r.zone, r.decade): r.total_tonnes for r in analytics.zone_by_decade(frame(spark, rows, EEZ_COLUMNS)).collect()}
    assert out == {("Z1", "1960s"): 1000.0, ("Z2", "1960s"): 5000.0}


def test_pivot_drops_other_decades_but_keeps_zone(spark):
    rows = [dict(g(year="1905", tonnes="2000"), area_name="Old"), dict(g(year="1955", tonnes="3000"), area_name="New")]
    out = {r.zone: r for r in dashboard.zone_decade_matrix(frame(spark, rows, EEZ_COLUMNS)).collect()}
    assert set(out) == {"Old", "New"}
    assert all(out["Old"][d] is None for d in dashboard.DECADES)
    assert out["New"]["1950s"] == 3000.0


def test_year_over_year_needs_the_previous_calendar_year(spark):
    rows = [g(year="2000", tonnes="10"), g(year="2001", tonnes="15"), g(year="2003", tonnes="30"),
            g(year="2004", tonnes="abc"), g(year="2005", tonnes="3"), g(year="2006", tonnes="6")]
    out = {r.year: r for r in trends.entity_yoy_change(frame(spark, rows, GLOBAL_COLUMNS)).collect()}
    assert out[2001].change_pct == 50.0 and out[2003].prev_tonnes is None
    assert out[2004].total_tonnes is None and out[2005].prev_tonnes is None and out[2005].change_pct is None
    assert out[2006].change_pct == 100.0


def test_rolling_average_uses_years_present(spark):
    rows = [g(year=y, tonnes=t) for y, t in [("1950", "10"), ("1951", "20"), ("1954", "40"), ("1956", "80"),
                                             ("2019", "999"), ("1949", "999")]]
    out = {r.year: r.rolling_5y_avg for r in trends.catch_trend_rolling(frame(spark, rows, GLOBAL_COLUMNS)).collect()}
    assert out == {1950: 10.0, 1951: 15.0, 1954: 70 / 3, 1956: 60.0}


def test_pareto_ties_and_cumulative_share(spark):
    rows = [g(fishing_entity="B", tonnes="30"), g(fishing_entity="A", tonnes="30"), g(fishing_entity="C", tonnes="40"),
            g(fishing_entity="N", tonnes="x")]
    out = [(r.fishing_entity, r.rank, r.cumulative_pct) for r in
           sorted(trends.entity_pareto(frame(spark, rows, GLOBAL_COLUMNS)).collect(), key=lambda r: r.rank)]
    assert out == [("C", 1, 40.0), ("A", 2, 70.0), ("B", 3, 100.0)]


def test_trend_slope_and_forecast(spark):
    rows = [g(year=str(y), tonnes=str(2 * (y - 2000) + 5)) for y in (2000, 2001, 2003)]
    rows.append(g(fishing_entity="Solo", year="2000", tonnes="7"))
    df = frame(spark, rows, GLOBAL_COLUMNS)
    slope = {r.fishing_entity: r for r in trends.entity_trend_slope(df).collect()}
    assert set(slope) == {"A"} and abs(slope["A"].slope - 2.0) < 1e-9
    fc = {(r.fishing_entity, r.year): r.forecast_tonnes for r in trends.catch_forecast(df).collect()}
    # Both are forecast for the five years after the table's last, though Solo's own history ends earlier.
    assert set(fc) == {(name, year) for name in ("A", "Solo") for year in range(2004, 2009)}
    assert abs(fc[("A", 2004)] - 13.0) < 1e-9 and fc[("Solo", 2004)] == 7.0


def test_variant_impact(spark):
    from catchlake.operators import profile
    rows = [g(fishing_entity="Nor Land", tonnes="10"), g(fishing_entity="Nor Land", tonnes="5"),
            g(fishing_entity="nor  land ", tonnes="5"), g(fishing_entity="Solo", tonnes="7")]
    out = profile.variant_impact([frame(spark, rows, GLOBAL_COLUMNS)]).collect()
    assert [(r.canonical, r.n_variants, r.canonical_tonnes, r.variant_tonnes, r.variant_pct) for r in out] == \
        [("Nor Land", 2, 15.0, 5.0, 25.0)]
