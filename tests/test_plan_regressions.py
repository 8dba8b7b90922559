"""Slow plans are found although a cursor was reloaded in between."""

from snapstats.operators import exec_plans, statements
from tests.frames import frame, ts

BASE = {"server": "s", "dbid": 1, "instance_number": 1}
CURSOR = {**BASE, "address": "a", "sql_id": "q", "old_hash_value": 10, "text_subset": "select 1"}


def test_reloaded_cursor_does_not_hide_a_slow_plan(spark):
    snaps = frame(spark, "snaps", [
        {**BASE, "snap_id": i, "snap_level": 7, "snap_time": ts(f"2026-03-02 0{i}:00:00"),
         "startup_time": ts("2026-03-01 00:00:00")} for i in range(1, 6)])
    # cumulative values: plan 7 takes 10 us per execution; the reload before snapshot 4
    # starts again from zero, and plan 8 takes 10,000 us
    counters = {1: (100, 1_000), 2: (200, 2_000), 3: (300, 3_000), 4: (50, 500_000), 5: (60, 600_000)}
    cursors = frame(spark, "sql_stats", [
        {**CURSOR, "snap_id": i, "executions": n, "elapsed_time": us} for i, (n, us) in counters.items()])
    usage = frame(spark, "plan_usage", [
        {**BASE, "snap_id": i, "sql_id": "q", "old_hash_value": 10, "plan_hash_value": 7 if i < 4 else 8}
        for i in counters])
    found = exec_plans.plan_regressions(usage, statements.cursor_work(snaps, cursors))
    got = {r["plan_hash_value"]: (r["executions"], r["elapsed_us"], r["regressed"]) for r in found.collect()}
    assert got == {7: (200, 2_000, False), 8: (60, 600_000, True)}
