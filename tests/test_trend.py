"""Week-over-week wait-class trend, checked against a brute-force recount."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from snapstats.operators import series


def _t(day, hour):
    return dt.datetime(2026, 3, day, hour, 0, 0)


# A small chart: day 2 has each class at one of its two times only; day 9 (a week
# later) adds Network, which day 2 lacks; day 23's week-earlier day (16) has no
# Commit; day 16 itself compares with day 9; a second server appears once.
CHART = [
    ("a", _t(2, 1), "CPU", "1.25"),
    ("a", _t(2, 2), "User I/O", "0.50"),
    ("a", _t(9, 1), "CPU", "2.00"),
    ("a", _t(9, 1), "User I/O", "0.33"),
    ("a", _t(9, 1), "Network", "0.20"),
    ("a", _t(9, 5), "CPU", "0.01"),
    ("a", _t(9, 9), "CPU", "0.00"),
    ("a", _t(16, 3), "CPU", "0.75"),
    ("a", _t(23, 3), "Commit", "0.05"),
    ("b", _t(9, 1), "CPU", "3.10"),
]


def _brute_force(rows):
    by_day = {}
    for server, time, cls, sessions in rows:
        day = time.date()
        entry = by_day.setdefault((server, day), {"times": set(), "sums": {}})
        entry["times"].add(time)
        entry["sums"][cls] = entry["sums"].get(cls, Decimal(0)) + Decimal(sessions)
    means = {}
    for (server, day), e in by_day.items():
        for cls, total in e["sums"].items():
            means[(server, day, cls)] = (total / len(e["times"])).quantize(
                Decimal("0.01"), ROUND_HALF_UP)
    out = {}
    week = dt.timedelta(days=7)
    keys = set(means) | {(s, d + week, c) for s, d, c in means if (s, d + week) in by_day}
    for server, day, cls in keys:
        mean = means.get((server, day, cls), Decimal("0.00"))
        prior_day = day - week
        if (server, prior_day) in by_day:
            prior = means.get((server, prior_day, cls), Decimal("0.00"))
            out[(server, day, cls)] = (mean, prior, mean - prior)
        else:
            out[(server, day, cls)] = (mean, None, None)
    return out


def test_trend_matches_brute_force(spark):
    chart = spark.createDataFrame(
        [(s, t, c, Decimal(v)) for s, t, c, v in CHART],
        "server string, time timestamp_ntz, wait_class string, sessions decimal(18,2)")
    got = {(r["server"], r["day"], r["wait_class"]): (r["mean"], r["prior_mean"], r["change"])
           for r in series.wait_class_trend(chart).collect()}
    want = _brute_force(CHART)
    assert got == want
    assert got[("a", dt.date(2026, 3, 9), "Network")][1] == Decimal("0.00")
    assert got[("a", dt.date(2026, 3, 9), "User I/O")][1] == Decimal("0.25")
    assert got[("a", dt.date(2026, 3, 23), "Commit")][1] == Decimal("0.00")
    assert got[("a", dt.date(2026, 3, 2), "CPU")][1] is None
    assert got[("a", dt.date(2026, 3, 16), "Network")] == (0, Decimal("0.07"), Decimal("-0.07"))


def test_weekday_names(spark):
    chart = spark.createDataFrame(
        [("a", _t(2, 1), "CPU", Decimal("1.00"))],
        "server string, time timestamp_ntz, wait_class string, sessions decimal(18,2)")
    assert series.wait_class_trend(chart).first()["weekday"] == "Monday"
