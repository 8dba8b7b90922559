"""Streaming jobs equal their batch reports however the input is split and resumed."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snapstats.operators import activity, statements
from snapstats.sources.tables import Tables
from snapstats.streaming import jobs
from tests.frames import frame, ts
from tests.helpers import assert_same_rows, data_root


def _split(name, source_root, parts, seed):
    """Shuffle an export's rows, repeat a few, and cut them into ``parts`` tables."""
    table = pq.read_table(os.path.join(source_root, f"{name}.parquet"))
    df = table.to_pandas()
    df = df.sample(frac=1.0, random_state=seed)
    df = df._append(df.head(max(1, len(df) // 50)))
    size = -(-len(df) // parts)
    return [df.iloc[i * size:(i + 1) * size] for i in range(parts)]


def _deliver(inbox, name, chunks, start):
    import pyarrow as pa

    schema = pq.read_schema(os.path.join(data_root("sf0.001"), f"{name}.parquet"))
    for i, chunk in enumerate(chunks):
        path = os.path.join(inbox, f"{name}-{start + i:04d}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), path)


def _run_in_two_halves(tmp_path, names, run, parts=6):
    root = data_root("sf0.001")
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    state = str(tmp_path / "state")
    split = {n: _split(n, root, parts, seed=7) for n in names}
    for n in names:
        _deliver(inbox, n, split[n][: parts // 2], 0)
    run(inbox, root, state)
    for n in names:
        _deliver(inbox, n, split[n][parts // 2:], parts // 2)
    run(inbox, root, state)
    return state


def test_wait_deltas_stream(spark, tmp_path):
    state = _run_in_two_halves(
        tmp_path, ["sys_events"],
        lambda inbox, root, st: jobs.wait_deltas_job(spark, inbox, root, st, max_files=1))
    got = jobs.read_wait_deltas(spark, state)
    t = Tables(spark, data_root("sf0.001"))
    assert_same_rows(got.collect(),
                     activity.wait_event_deltas(t.sys_events, t.event_names).collect(), "waits")


def test_sql_deltas_stream(spark, tmp_path):
    state = _run_in_two_halves(
        tmp_path, ["snaps", "sql_stats"],
        lambda inbox, root, st: jobs.sql_deltas_job(spark, inbox, st, max_files=1))
    got = jobs.read_sql_deltas(spark, state, data_root("sf0.001"))
    t = Tables(spark, data_root("sf0.001"))
    want = statements.sql_summary(t.snaps, t.db_instances, t.sql_stats, t.command_types,
                                  t.servers, corrected=True)
    assert_same_rows(got.collect(), want.collect(), "sql deltas")


@pytest.mark.parametrize("parts", [2, 5])
def test_activity_stream(spark, tmp_path, parts):
    state = _run_in_two_halves(
        tmp_path, ["snaps", "sys_events", "sys_stats"],
        lambda inbox, root, st: jobs.activity_job(spark, inbox, root, st, max_files=2,
                                                  input_complete=True),
        parts=parts)
    got = jobs.read_chart(spark, state)
    t = Tables(spark, data_root("sf0.001"))
    want = activity.activity_by_class(activity.system_events(
        t.snaps, t.sys_events, t.event_names, t.sys_stats, t.servers))
    assert_same_rows(got.collect(), want.collect(), "chart")


def test_restart_events_stream(spark, tmp_path):
    state = _run_in_two_halves(
        tmp_path, ["snaps"],
        lambda inbox, root, st: jobs.restart_events_job(spark, inbox, st, max_files=1))
    got = jobs.read_restarts(spark, state)
    want = jobs.first_snapshots(Tables(spark, data_root("sf0.001")).snaps)
    assert_same_rows(got.collect(), want.select(*jobs.RESTART_COLUMNS).collect(), "restarts")
    alerts = spark.read.parquet(os.path.join(state, "alerts"))
    keys = ["server", "dbid", "instance_number", "startup_time"]
    assert alerts.count() == alerts.select(*keys).distinct().count() == want.count()


def test_tables_stored_as_folders_and_numeric_server_names(spark, tmp_path):
    snaps = Tables(spark, data_root("sf0.001")).snaps.withColumn("server", F.lit("007"))
    snaps.repartition(3).write.parquet(str(tmp_path / "in" / "snaps.parquet"))
    jobs.restart_events_job(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    got = jobs.read_restarts(spark, str(tmp_path / "state"))
    assert_same_rows(got.collect(), jobs.first_snapshots(snaps).select(*jobs.RESTART_COLUMNS).collect(), "restarts")
    assert {r["server"] for r in got.collect()} == {"007"}


def test_wait_deltas_write_only_new_rows_and_those_after_late_ones(spark, tmp_path):
    inbox, state = str(tmp_path / "in"), str(tmp_path / "state")
    root = data_root("sf0.001")
    t = Tables(spark, root)
    known = t.sys_events.join(t.event_names, "event_id", "left_semi")
    one = known.orderBy("server", "dbid", "instance_number", "event_id", "snap_id").first()
    series = known.filter((F.col("server") == one["server"]) & (F.col("dbid") == one["dbid"])
                          & (F.col("instance_number") == one["instance_number"])
                          & (F.col("event_id") == one["event_id"]))
    first = series.filter(F.col("snap_id") == one["snap_id"])
    # the snap_ids of one series, delivered in this order
    for i, snap_id in enumerate([10, 40, 50, 20, 60, 60]):
        row = first.withColumn("snap_id", F.lit(snap_id).cast("long")).withColumn(
            "total_waits", F.lit(snap_id * 3).cast("long"))
        row.coalesce(1).write.parquet(os.path.join(inbox, f"sys_events-{i}.parquet"))
        jobs.wait_deltas_job(spark, inbox, root, state)
    written = spark.read.parquet(os.path.join(state, "output")).select("batch", "snap_id", "waits_delta")
    assert sorted(map(tuple, written.filter("batch < 5").collect()), key=str) == sorted([
        (0, 10, None), (1, 40, 90), (2, 50, 30), (3, 20, 30), (3, 40, 60), (4, 60, 30)], key=str)
    got = {r["snap_id"]: r["waits_delta"] for r in jobs.read_wait_deltas(spark, state).collect()}
    assert got == {10: None, 20: 30, 40: 60, 50: 30, 60: 30}


def test_chart_points_wait_for_all_counters(spark, tmp_path):
    inbox, state = tmp_path / "in", str(tmp_path / "state")
    root = data_root("sf0.001")
    t = Tables(spark, root)
    for name in ("snaps", "sys_events"):
        t[name].write.parquet(str(inbox / f"{name}.parquet"))
    frame = spark.createDataFrame([], t.sys_stats.schema)
    frame.write.parquet(str(inbox / "sys_stats.parquet"))
    jobs.activity_job(spark, str(inbox), root, state)
    assert jobs.read_chart(spark, state).count() == 0
    t.sys_stats.write.parquet(str(inbox / "sys_stats-late.parquet"))
    jobs.activity_job(spark, str(inbox), root, state, input_complete=True)
    want = activity.activity_by_class(activity.system_events(
        t.snaps, t.sys_events, t.event_names, t.sys_stats, t.servers))
    assert_same_rows(jobs.read_chart(spark, state).collect(), want.collect(), "chart")


def test_cursor_rows_wait_for_their_snapshot_and_restate_only_the_next_one(spark, tmp_path):
    inbox, state, lookups = (str(tmp_path / name) for name in ("in", "state", "lookups"))
    base = {"server": "s", "dbid": 1, "instance_number": 1}
    start = ts("2026-03-01 00:00:00")
    for name, row in {
        "servers": {"server": "s", "time_zone": "UTC"}, "command_types": {"action": 3, "name": "SELECT"},
        "db_instances": {**base, "startup_time": start, "db_name": "d", "host_name": "h"},
    }.items():
        frame(spark, name, [row]).write.parquet(os.path.join(lookups, f"{name}.parquet"))
    snap = lambda i: {**base, "snap_id": i, "snap_time": ts(f"2026-03-02 0{i}:00:00"), "startup_time": start}
    cursor = lambda i, address="a": {**base, "snap_id": i, "address": address, "sql_id": "q", "old_hash_value": 1,
                                     "command_type": 3, "executions": 10 * i, "elapsed_time": 100 * i * i}
    batches = [([0, 1, 2], [1, 4]), ([4], [2]), ([3], [3, 3])]  # snapshots, then cursor rows
    for i, (snaps, cursors) in enumerate(batches):
        frame(spark, "snaps", [snap(k) for k in snaps]).coalesce(1).write.parquet(f"{inbox}/snaps-{i}.parquet")
        rows = [cursor(k) for k in cursors] + ([cursor(1, "b")] if i == 0 else [])
        frame(spark, "sql_stats", rows).coalesce(1).write.parquet(f"{inbox}/sql_stats-{i}.parquet")
        jobs.sql_deltas_job(spark, inbox, state)
    written = spark.read.parquet(os.path.join(state, "output")).filter("address = 'a'")
    # snapshot 4 arrives after its cursor row; the late row 3 restates row 4, and no other
    assert sorted((r.batch, r.snap_id, r.executions_delta) for r in written.collect() if r.snap_id > 1) == [
        (1, 2, 10), (1, 4, 20), (2, 3, 10), (2, 4, 10)]
    got = sorted((r.snap_id, r.executions, r.elapsed_time, r.elapsed_s) for r in
                 jobs.read_sql_deltas(spark, state, lookups).collect())
    assert got == [(1, 10, 100, 3600), (1, 10, 100, 3600), (2, 10, 300, 3600), (3, 10, 500, 3600), (4, 10, 700, 3600)]


def test_a_late_snapshot_restates_two_points(spark, tmp_path):
    inbox, state, lookups = (str(tmp_path / name) for name in ("in", "state", "lookups"))
    base = {"server": "s", "dbid": 1, "instance_number": 1}
    start = ts("2026-03-01 00:00:00")
    names = [{"event_id": i, "name": f"e{i}", "wait_class": "User I/O"} for i in (1, 2)]
    frame(spark, "event_names", names).write.parquet(f"{lookups}/event_names.parquet")
    frame(spark, "servers", [{"server": "s", "time_zone": "UTC"}]).write.parquet(f"{lookups}/servers.parquet")

    def deliver(number, ids):
        rows = {"snaps": [], "sys_events": [], "sys_stats": []}
        for i in ids:
            own = {**base, "snap_id": i}
            rows["snaps"].append({**own, "snap_time": ts(f"2026-03-02 0{i}:00:00"), "startup_time": start})
            rows["sys_events"] += [{**own, "event_id": e, "event": f"e{e}", "total_waits": i,
                                    "time_waited_micro": e * i * i * 3_600_000_000} for e in (1, 2)]
            rows["sys_stats"].append({**own, "statistic_no": 1, "name": activity.CPU_STAT, "value": i * 360_000})
        for name, own in rows.items():
            frame(spark, name, own).coalesce(1).write.parquet(f"{inbox}/{name}-{number}.parquet")
        jobs.activity_job(spark, inbox, lookups, state)
        return jobs.read_chart(spark, state)

    def sessions(chart):
        return {(r.time.hour, r.wait_class): float(r.sessions) for r in chart.collect()}

    # e1 and e2 wait 3 * (i * i - k * k) hours together between the snapshots k and i
    assert sessions(deliver(0, [1, 2, 4, 5])) == {
        (2, "User I/O"): 9, (4, "User I/O"): 18, (5, "User I/O"): 27, (2, "CPU"): 1, (4, "CPU"): 1, (5, "CPU"): 1}
    assert sessions(deliver(1, [3])) == {
        (2, "User I/O"): 9, (3, "User I/O"): 15, (4, "User I/O"): 21, (5, "User I/O"): 27,
        **{(i, "CPU"): 1 for i in (2, 3, 4, 5)}}
    points = spark.read.parquet(os.path.join(state, "points"))
    assert sorted(r.snap_id for r in points.filter("step = 2").collect()) == [3, 4]
