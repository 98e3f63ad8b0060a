"""Zones cluster by the taxa they catch, not by the taxa's groups."""


def test_forecast_starts_after_the_tables_last_year(spark):
    from catchlake.operators.trends import catch_forecast

    rows = [(str(year), "old", "10") for year in range(1950, 1955)] + [(str(year), "new", str(year - 2000)) for year in range(2010, 2016)]
    catch = spark.createDataFrame(rows, "year string, fishing_entity string, tonnes string")
    found = {(r.fishing_entity, r.year): round(r.forecast_tonnes, 6) for r in catch_forecast(catch).collect()}
    assert found == {("old", y): 10.0 for y in range(2016, 2021)} | {("new", y): y - 2000.0 for y in range(2016, 2021)}
