"""Removing old snapshots changes no figure from the cutoff on."""

import os

import pytest
from pyspark.sql import functions as F

from snapstats.plans import refresh
from snapstats.plans.sources import merge_snapshot_exports
from snapstats.schemas import SNAPSHOT
from snapstats.sources.expire import EXPIRING, cursors_left, expire
from snapstats.sources.tables import HISTORY_LAYOUT, Tables
from tests.helpers import assert_same_rows, data_root, wide_shuffles


class Shortened:
    """The tables left by an expiry, with the lookups of the history that it read."""

    def __init__(self, spark, history, kept):
        self.history, self.kept = (Tables(spark, folder, HISTORY_LAYOUT) for folder in (history, kept))

    def __getattr__(self, name):
        return (self.kept if name in EXPIRING else self.history)[name]


@pytest.mark.parametrize("data, keep_days", [("sf0.001", 5), ("sf0.01", 12)])
def test_later_figures_stay_and_a_second_run_removes_nothing(spark, tmp_path, data, keep_days):
    merge_snapshot_exports(spark, data_root(data), str(tmp_path))
    history, kept, again = (str(tmp_path / name) for name in ("history", "kept", "again"))
    report = expire(spark, history, kept, keep_days).collect()
    t, left = Tables(spark, history, HISTORY_LAYOUT), Shortened(spark, history, kept)
    assert all(r.removed_rows == r.old_rows for r in report if r.table_name == "plan_usage")
    for name in EXPIRING:
        own = [r for r in report if r.table_name == name]
        assert sum(r.old_rows + r.recent_rows for r in own) == t[name].count()
        assert sum(r.removed_rows for r in own) == t[name].count() - left.kept[name].count()
    assert sum(r.removed_rows for r in report) > 0.3 * sum(r.old_rows for r in report)
    cutoffs = spark.createDataFrame([(r.server, r.cutoff) for r in report if r.table_name == "snaps"],
                                    "server string, cutoff timestamp_ntz")
    recent = t.snaps.join(cutoffs, "server").filter("snap_time >= cutoff").select("server", "snap_id").distinct()
    for name in refresh.RELATIONS:
        before, after = (refresh._relations(x)[name]().join(recent, ["server", "snap_id"], "left_semi") for x in (t, left))
        assert_same_rows(after.collect(), before.collect(), name)
    for name in set(os.listdir(history)) - set(EXPIRING):  # the next run reads one folder
        t[name].write.parquet(os.path.join(kept, name))
    assert {r.removed_rows for r in expire(spark, kept, again, keep_days).collect()} == {0}


def test_statement_rows_are_shuffled_once(spark):
    t = Tables(spark, data_root("sf0.001"))
    ages = t.snaps.selectExpr(*SNAPSHOT, "startup_time AS _startup", "1L AS _elapsed_s", "false AS _old", "true AS _used")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert wide_shuffles(cursors_left(t.sql_stats, ages)) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
