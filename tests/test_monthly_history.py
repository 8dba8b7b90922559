"""Monthly figures equal those of the charts' points, and outlive the snapshots."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from snapstats.operators import summaries
from snapstats.plans import history, load, refresh, statements
from snapstats.schemas import SCHEMAS
from snapstats.sources.expire import EXPIRING, expire
from snapstats.sources.tables import HISTORY_LAYOUT, Tables
from tests.helpers import assert_same_rows, data_root


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("whole"))
    return target, history.monthly_load_history(spark, data_root("sf0.001"), target).collect()


def test_figures_equal_those_of_all_points(spark, whole):
    root = data_root("sf0.001")
    points = history.chart_points(load.system_events(spark, root), statements.sql_summary(spark, root))
    groups = defaultdict(list)
    for r in points.collect():
        groups[r.server, r.time.date().replace(day=1), r.panel, r.series].append(r.value)
    assert {key[2] for key in groups} == {"activity", "executions"}
    want = [(*key, len(v), float(max(v)), float(sum(v)) / len(v), float(sorted(v)[math.ceil(0.95 * len(v)) - 1]))
            for key, v in groups.items()]
    assert_same_rows(whole[1], want, "months")


def test_many_points_stay_within_the_error(spark):
    n = 60000
    points = spark.range(n).select(
        F.lit("a").alias("server"), F.lit("activity").alias("panel"), F.lit("CPU").alias("series"),
        F.expr("timestamp_ntz '2026-03-01' + make_interval(0, 0, 0, 0, 0, 0, id * 40)").alias("time"),
        F.expr("cast(id * 7919 % 60000 AS decimal(18,2))").alias("value"))
    got = summaries.monthly_figures(summaries.daily_summaries(points)).first()
    assert (got.points, got.peak, got["mean"]) == (n, n - 1, (n - 1) / 2)
    assert abs(got.p95 + 1 - math.ceil(0.95 * n)) <= 0.01 * n


def test_late_snapshots_and_any_order_give_the_same(spark, whole, tmp_path):
    t = Tables(spark, data_root("sf0.001"))
    for part in (1, 0):  # the even snapshots come late, between the odd ones
        folder = str(tmp_path / f"part{part}")
        for name in SCHEMAS:
            keyed = name in ("snaps", "sys_events", "sys_stats", "sql_stats")
            rows = t[name].filter(F.col("snap_id") % 2 == part) if keyed else t[name]
            rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
        got = history.monthly_load_history(spark, folder, str(tmp_path / "target"))
        if part:
            assert sum(r.points for r in got.collect()) < sum(r.points for r in whole[1])
    assert_same_rows(got.collect(), whole[1], "in two runs")


def test_expired_days_keep_their_figures(spark, whole, tmp_path):
    merged, kept, relations = os.path.join(whole[0], "merged", "history"), str(tmp_path / "kept"), str(tmp_path / "new")
    expire(spark, merged, kept, keep_days=3)
    for name in set(os.listdir(merged)) - set(EXPIRING):
        Tables(spark, merged, HISTORY_LAYOUT)[name].write.parquet(os.path.join(kept, name))
    refresh.refresh(spark, kept, relations)
    stored = os.path.join(whole[0], "summaries")
    assert_same_rows(history.summarise(spark, kept, relations, stored).collect(), whole[1], "after an expiry")
    fresh = history.summarise(spark, kept, relations, str(tmp_path / "fresh"))
    assert sum(r.points for r in fresh.collect()) < sum(r.points for r in whole[1])
