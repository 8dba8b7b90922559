"""Forecasts use the right rows: a recount by hand on made-up hourly loads."""

import datetime as dt

from snapstats.operators import series
from snapstats.plans import series as jobs
from tests.helpers import data_root

START = dt.datetime(2026, 3, 2)


def test_forecast_matches_recount(spark):
    # load is the hour of day in the first ten days, and 5 more later; 03:00 has no early rows
    hours = [START + dt.timedelta(hours=i) for i in range(17 * 24)]
    load = {h: h.hour + (5.0 if h >= START + dt.timedelta(days=10) else 0.0)
            for h in hours if h.hour != 3 or h >= START + dt.timedelta(days=10)}
    rows = [("s", 1, 1, h, 2 * v, 2) for h, v in load.items()] + [("s", 1, 2, START, 1.0, 1)]
    hourly = spark.createDataFrame(
        rows, "server string, dbid long, instance_number int, hour timestamp_ntz, total double, n long")
    got = {r["hour"]: r for r in series.forecast_load(hourly).collect()}
    last = max(load)
    assert sorted(got) == [last + dt.timedelta(hours=i) for i in range(-167, 169)]
    for hour, row in got.items():
        used = {h: v for h, v in load.items() if h < START + dt.timedelta(days=10) or hour > last}
        same = [v for h, v in used.items() if h.hour == hour.hour] or list(used.values())
        assert row["instance_number"] == 1 and row["is_test"] == (hour <= last)
        assert row["actual_aas"] == load.get(hour)
        assert abs(row["forecast_aas"] - sum(same) / len(same)) < 1e-9


def test_forecast_of_exports(spark):
    found = jobs.forecast_load(spark, data_root("sf0.01"))
    assert found.filter("forecast_aas IS NULL OR forecast_aas < 0").count() == 0
    assert found.count() % 336 == 0 and found.filter("actual_aas IS NOT NULL").count() > 0
