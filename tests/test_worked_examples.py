"""Worked examples computed by hand from the definitions of each report."""

from decimal import Decimal

from pyspark.sql import functions as F

from snapstats.operators import activity, exec_plans, fleet, statements, text
from snapstats.sources import federation
from tests.frames import frame, ts
from tests.helpers import wide_shuffles

I = {"server": "a", "dbid": 1, "instance_number": 1}


def _load_inputs(spark):
    snaps = frame(spark, "snaps", [
        {**I, "snap_id": 1, "snap_time": ts("2024-01-01 10:00:00"),
         "startup_time": ts("2024-01-01 09:00:00"), "snap_level": 7},
        {**I, "snap_id": 2, "snap_time": ts("2024-01-01 10:01:40"),
         "startup_time": ts("2024-01-01 09:00:00"), "snap_level": 7},
    ])
    waits = [("read", 1, "User I/O", 10_000_000, 40_000_000),
             ("sync", 2, "Commit", 0, 12_500_000),
             ("latch", 3, "Concurrency", 0, 1_000_000),
             ("idle", 4, "Idle", 0, 200_000_000)]
    events = frame(spark, "sys_events", [
        {**I, "snap_id": s, "event_id": eid, "event": name, "total_waits": 1,
         "time_waited_micro": v}
        for name, eid, _, v1, v2 in waits for s, v in ((1, v1), (2, v2))])
    names = frame(spark, "event_names", [
        {"event_id": eid, "name": name, "wait_class": cls, "wait_class_id": eid}
        for name, eid, cls, _, _ in waits])
    stats = frame(spark, "sys_stats", [
        {**I, "snap_id": s, "statistic_no": no, "name": name, "value": v}
        for name, no, v1, v2 in (("CPU used by this session", 1, 1000, 6000),
                                 ("DB time", 2, 2000, 14000))
        for s, v in ((1, v1), (2, v2))])
    servers = frame(spark, "servers", [{"server": "a", "time_zone": "UTC"}])
    return snaps, events, names, stats, servers


def test_active_sessions_as_written(spark):
    se = activity.system_events(*_load_inputs(spark))
    got = {r["event"]: (r["sessions"], r["status"], r["wait_class"]) for r in se.collect()}
    assert got == {
        "read": (Decimal("0.30"), "Active", "User I/O"),
        "sync": (Decimal("0.13"), "Active", "Commit"),
        "idle": (Decimal("2.00"), "Inactive", "Idle"),
        "CPU": (Decimal("0.50"), "Active", "CPU"),
        "Other DB time": (Decimal("0.43"), "Active", "CPU"),
    }
    chart = activity.activity_by_class(se)
    assert {r["wait_class"]: r["sessions"] for r in chart.collect()} == {
        "CPU": Decimal("0.93"), "User I/O": Decimal("0.30"), "Commit": Decimal("0.13")}


def test_active_sessions_corrected(spark):
    se = activity.system_events(*_load_inputs(spark), corrected=True)
    got = {r["event"]: r["sessions"] for r in se.collect()}
    assert got["Other DB time"] == Decimal("0.27")
    assert "latch" not in got
    chart = activity.activity_by_class(se)
    assert {r["wait_class"]: r["sessions"] for r in chart.collect()}["CPU"] == Decimal("0.77")


def test_class_prefixes_are_literal(spark):
    se = activity.system_events(*_load_inputs(spark))
    chart = activity.activity_by_class(se, classes=["C"])
    assert sorted(r["wait_class"] for r in chart.collect()) == ["CPU", "Commit"]
    assert activity.activity_by_class(se, classes=["."]).count() == 0


def _statement_inputs(spark):
    times = ["10:00", "11:00", "12:00", "13:00", "14:00"]
    starts = ["09:00", "09:00", "09:00", "12:30", "12:30"]
    cumulative = [100, 7300, 18100, 50, 3650]
    snaps = frame(spark, "snaps", [
        {**I, "snap_id": i + 1, "snap_time": ts(f"2024-01-01 {t}:00"),
         "startup_time": ts(f"2024-01-01 {s}:00"), "snap_level": 5}
        for i, (t, s) in enumerate(zip(times, starts))])
    inst = frame(spark, "db_instances", [
        {**I, "startup_time": ts(f"2024-01-01 {s}:00"), "version": "v1", "platform_name": "os",
         "instance_name": "i1", "db_name": "db", "host_name": "h", "parallel": "NO"}
        for s in ("09:00", "12:30")])
    counters = {c: 0 for c in statements.STATEMENT_COUNTERS}
    stats = frame(spark, "sql_stats", [
        {**I, **counters, "snap_id": i + 1, "command_type": 3, "address": "A1",
         "sql_id": "q1", "old_hash_value": 7, "text_subset": "select 1",
         "executions": e, "fetches": e, "rows_processed": 2 * e}
        for i, e in enumerate(cumulative)])
    commands = frame(spark, "command_types", [{"action": 3, "name": "SELECT"}])
    servers = frame(spark, "servers", [{"server": "a", "time_zone": "UTC"}])
    return snaps, inst, stats, commands, servers


def test_statement_deltas_across_restart(spark):
    args = _statement_inputs(spark)
    raw = statements.sql_summary(*args)
    fixed = statements.sql_summary(*args, corrected=True)
    assert sorted(r["executions"] for r in raw.collect()) == [-14450, 7300, 10800]
    assert sorted(r["executions"] for r in fixed.collect()) == [3600, 7200, 10800]
    top = statements.top_sql(raw).first()
    assert (top["exe"], top["exe_per_hour"], top["rows_per_exe"]) == (18100, 9050, 2)
    top = statements.top_sql(fixed).first()
    assert (top["exe"], top["exe_per_hour"]) == (21600, 7200)
    end = "2024-01-01 14:00:00"
    rates = {r["time"].hour: r["exe_per_s"]
             for r in statements.execution_rate(raw, end=end).collect()}
    assert rates == {11: 2, 12: 3}
    rates = {r["time"].hour: r["exe_per_s"]
             for r in statements.execution_rate(fixed, end=end).collect()}
    assert rates == {11: 2, 12: 3}
    history = statements.statement_history(raw, "q1")
    assert -14450 in [r["executions"] for r in history.collect()]


def test_statement_rows_are_shuffled_once_for_deltas(spark):
    snaps, instances, cursors, commands, servers = _statement_inputs(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with too many snapshots to send around
    try:
        for corrected in (False, True):
            assert wide_shuffles(statements.sql_summary(
                snaps, instances, cursors, F.broadcast(commands), servers, corrected=corrected)) == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _startups(spark):
    rows = [ts("2024-01-01 06:00:00"), ts("2024-01-03 08:00:00"), ts("2024-01-03 20:00:00")]
    inst = frame(spark, "db_instances", [
        {**I, "startup_time": t, "version": "v", "platform_name": "p", "instance_name": "i",
         "db_name": "d", "host_name": "h", "parallel": "NO"} for t in rows])
    other = frame(spark, "db_instances", [
        {**I, "instance_number": 2, "startup_time": ts("2024-01-02 00:00:00"), "version": "v",
         "platform_name": "p", "instance_name": "i2", "db_name": "d", "host_name": "h",
         "parallel": "NO"}])
    current = frame(spark, "current_instances", [I])
    return inst.unionByName(other), current


def test_uptime(spark):
    inst, current = _startups(spark)
    as_of = "2024-01-05 12:00:00"
    raw = sorted(r["uptime_days"] for r in fleet.instance_uptime(inst, current, as_of).collect())
    assert raw == [0.0, 2.0, 2.5]
    fixed = fleet.instance_uptime(inst, current, as_of, corrected=True).orderBy("time").collect()
    assert [round(r["uptime_days"] * 24, 9) for r in fixed] == [50, 12, 40]


def test_text_and_plans(spark):
    pieces = frame(spark, "sql_text_pieces", [
        {"server": "a", "sql_id": "s", "old_hash_value": 1, "piece": p, "sql_text": t,
         "command_type": 3, "last_snap_id": 7} for p, t in ((10, "c"), (0, "a"), (2, "b"))])
    snaps = frame(spark, "snaps", [
        {**I, "instance_number": n, "snap_id": 7, "snap_time": ts(f"2024-01-02 0{n}:00:00"),
         "startup_time": ts("2024-01-01 00:00:00"), "snap_level": 7} for n in (1, 2)])
    assert text.sql_text_view(pieces, snaps).count() == 6
    assert text.sql_text_view(pieces, snaps, corrected=True).count() == 3
    full = text.assemble_text(text.sql_text_view(pieces, snaps)).collect()
    assert [(r["sql_text"], r["length"]) for r in full] == [("abc", 3)]
    usage = frame(spark, "plan_usage", [
        {**I, "snap_id": s, "sql_id": "s", "old_hash_value": 1, "plan_hash_value": 11,
         "cost": 5, "last_active_time": t}
        for s, t in ((1, ts("2024-01-02 10:00:00")), (2, ts("2024-01-04 09:00:00")))])
    lines = frame(spark, "plan_lines", [
        {"server": "a", "plan_hash_value": 11, "id": 0, "depth": 0, "position": 1,
         "operation": "SELECT", "cost": 5, "cardinality": 1, "bytes": 1, "snap_id": 1},
        {"server": "a", "plan_hash_value": 11, "id": 1, "parent_id": 0, "depth": 1,
         "position": 1, "operation": "SCAN", "object_name": "T", "cost": 4,
         "cardinality": 1, "bytes": 1, "snap_id": 1}])
    view = exec_plans.sql_plan_view(usage, lines).collect()
    assert len(view) == 1
    assert view[0]["plan"] == "SELECT (cost=5)\n  SCAN T (cost=4)"
    assert view[0]["plan_table_output"] is None
    assert str(view[0]["last_active_time"]) == "2024-01-04"


def test_union_and_availability(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(3, 4)], "x int, z int")
    u = federation.union_sources({"a": a, "b": b})
    assert u.columns == ["server", "x", "y", "z"]
    assert sorted(tuple(r) for r in u.collect()) == [("a", 1, 2, None), ("b", 3, None, 4)]
    servers = frame(spark, "servers", [
        {"server": "a", "time_zone": "UTC"}, {"server": "b", "time_zone": "UTC"},
        {"server": "c", "time_zone": "UTC", "probe_error": "listener refused"}])
    inst = frame(spark, "db_instances", [
        {"server": "a", "dbid": 1, "instance_number": n, "startup_time": t, "version": v,
         "platform_name": "os0", "instance_name": "i", "db_name": "d", "host_name": "h",
         "parallel": "NO"}
        for n, t, v in ((1, ts("2024-01-01 00:00:00"), "v1"), (2, ts("2024-01-02 00:00:00"), "v2"))])
    avail = fleet.available_servers(servers, inst)
    rows = {r["name"]: (r["version"], r["platform"], r["error_message"]) for r in avail.collect()}
    assert rows == {"a": ("v2", "os0", ""), "b": (None, None, ""),
                    "c": (None, None, "listener refused")}
    tags = sorted(((r["kind"], r["tag"]) for r in fleet.server_tags(avail).collect()),
                  key=lambda kv: (kv[0], kv[1] or ""))
    assert tags == [("platform", None), ("platform", "os0"), ("version", None), ("version", "v2")]
    assert [r["server"] for r in fleet.servers_by_tag(avail, "os0").collect()] == ["a"]
    report = federation.publish_report(servers, added=["b", "c"]).orderBy("server").collect()
    assert [(r["message"], r["published"]) for r in report] == [
        ("", True), (" (added sucessfully)", True), ("", False)]


def test_plan_line_depths_flags_broken_links(spark):
    lines = frame(spark, "plan_lines", [
        {"server": "a", "plan_hash_value": 1, "id": i, "parent_id": p, "depth": d,
         "position": 1, "operation": "OP", "cardinality": 1, "bytes": 1, "snap_id": 1}
        for i, p, d in ((0, None, 0), (1, 0, 1), (4, 1, 2), (5, 9, 1), (6, 7, 1), (7, 6, 1))])
    got = {r["id"]: (r["computed_depth"], r["path"], r["depth_matches"])
           for r in exec_plans.plan_line_depths(lines).collect()}
    assert got == {0: (0, "0", True), 1: (1, "0/1", True), 4: (2, "0/1/4", True),
                   5: (None, None, None), 6: (None, None, None), 7: (None, None, None)}


def test_text_search_counts_across_pieces(spark):
    # Invented statement text, split so one match crosses a piece boundary.
    pieces = frame(spark, "sql_text_pieces", [
        {"server": "a", "sql_id": "s", "old_hash_value": 1, "piece": p, "sql_text": t,
         "command_type": 3, "last_snap_id": 1}
        for p, t in ((0, "SELECT * FROM (SEL"), (1, "ECT 1) sel"), (2, "ectselect"))])
    got = text.sql_text_search(pieces, "select").collect()
    assert [(r["sql_id"], r["matches"]) for r in got] == [("s", 4)]
    assert text.sql_text_search(pieces, "zzz").count() == 0
