"""Physical plans: no cartesian products or row-at-a-time Python, filters reach the scan."""

import pytest

from snapstats.plans import load, statements
from tests.helpers import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    load.system_events, load.system_events_corrected, load.activity_by_class,
    statements.sql_summary, statements.sql_summary_corrected, statements.top_sql,
])
def test_no_cartesian_or_python(spark, job):
    plan = _plan(job(spark, data_root("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_statistic_filter_reaches_scan(spark):
    plan = _plan(load.time_deltas(spark, data_root("sf0.01")))
    assert "PushedFilters: [In(name" in plan or "PushedFilters: [IsNotNull(name), In(name" in plan


def test_scan_prunes_columns(spark):
    plan = _plan(load.snapshot_intervals(spark, data_root("sf0.01")))
    assert "ucomment" not in plan and "snap_level" not in plan
