"""Incidents, object workload and statement templates on small made-up exports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapstats.operators import activity, investigations
from tests.frames import frame, ts

BASE = {"server": "s", "dbid": 1, "instance_number": 1}


def test_incident_names_its_leading_event_and_statement(spark):
    # hourly snapshots over ten days; DB time is 36 s an hour (0.01 sessions) but for 09:00
    # and 10:00 of the eighth day, each with 3600 s, mostly waits for "lock"
    start, startup = ts("2026-03-02 00:00:00"), ts("2026-03-01 00:00:00")
    snaps, stats, events = [], [], []
    db, cpu, waits = 0, 0, {"lock": 0, "read": 0}
    for i in range(240):
        at = start + dt.timedelta(hours=i)
        hot = at.day == 9 and at.hour in (9, 10)
        db, cpu = db + (360_000 if hot else 3_600), cpu + (10_000 if hot else 1_000)
        waits["lock"] += 3_000_000_000 if hot else 0
        waits["read"] += 10_000_000
        snap = {**BASE, "snap_id": i + 1}
        snaps.append({**snap, "snap_time": at, "startup_time": startup, "snap_level": 5})
        stats += [{**snap, "statistic_no": n, "name": name, "value": value}
                  for n, name, value in ((1, "DB time", db), (2, "CPU used by this session", cpu))]
        events += [{**snap, "event_id": n, "event": name, "total_waits": i, "time_waited_micro": waits[name]}
                   for n, name in ((1, "lock"), (2, "read"))]
    names = frame(spark, "event_names", [
        {"event_id": n, "name": name, "wait_class": "Other", "wait_class_id": 1}
        for n, name in ((1, "lock"), (2, "read"))])
    snaps, stats, events = (frame(spark, n, r) for n, r in
                            (("snaps", snaps), ("sys_stats", stats), ("sys_events", events)))
    work = spark.createDataFrame(
        [("s", 1, 1, 178, "b", 1, 50), ("s", 1, 1, 179, "a", 1, 50), ("s", 1, 1, 20, "c", 1, 900)],
        "server string, dbid long, instance_number int, snap_id long, sql_id string, "
        "executions long, elapsed_time long")
    busy = investigations.busy_snapshots(activity.db_time_breakdown(snaps, events, names, stats), snaps)
    found = investigations.load_incidents(busy, activity.event_wait_time(snaps, events, names), work)
    assert [tuple(r) for r in found.collect()] == [(
        "s", 1, 1, 178, 179, ts("2026-03-09 09:00:00"), ts("2026-03-09 10:00:00"), 2, 1, "lock", "a")]


def test_a_plan_counts_once_for_each_object(spark):
    line = {"server": "s", "depth": 1, "position": 1, "operation": "TABLE ACCESS"}
    lines = frame(spark, "plan_lines", [
        {**line, "plan_hash_value": 1, "id": 1, "object_name": "T", "options": "FULL"},
        {**line, "plan_hash_value": 1, "id": 2, "object_name": "T"},
        {**line, "plan_hash_value": 1, "id": 3, "object_name": "I", "object_owner": "o"},
        {**line, "plan_hash_value": 2, "id": 1, "object_name": "T"},
        {**line, "plan_hash_value": 3, "id": 1, "object_name": "I", "object_owner": "o"},
        {**line, "plan_hash_value": 3, "id": 2},
    ])
    work = spark.createDataFrame([("s", "a", 1, 5, 100), ("s", "a", 2, 1, 7), ("s", "b", 1, 2, 10)],
                                 "server string, sql_id string, plan_hash_value long, executions long, elapsed_us long")
    got = sorted((tuple(r) for r in investigations.object_workload(lines, work).collect()), key=str)
    assert got == [("s", "o", "I", 2, 2, 7, 110, 0), ("s", None, "T", 2, 2, 8, 117, 110)]


@pytest.mark.parametrize("text, template", [
    ("SELECT  *\n FROM T1 WHERE a=12 ", "select * from t1 where a=?"),
    ("select 'It''s' || \"Name 1\" from Dual", "select ? || \"Name 1\" from dual"),
    ("where x = :1 and y in (1.5,2 , -3.)", "where x = :1 and y in (?,? , -?.)"),
    ("a 'open and 7", "a 'open and ?"),
    ("v$x#1 ÄB9 1e5 a.1", "v$x#1 äb9 ?e5 a.?"),
    ("'a''b", "'a?b"),
    ("\t", ""),
])
def test_sql_template(spark, text, template):
    row = spark.createDataFrame([(text,)], "t string").select(investigations.sql_template(F.col("t"))).first()
    assert row[0] == template


def test_long_strings_in_statements(spark):
    text = "insert into t values ('" + "it''s " * 20_000 + "')"
    row = spark.createDataFrame([(text,)], "t string").select(investigations.sql_template(F.col("t"))).first()
    assert row[0] == "insert into t values (?)"
