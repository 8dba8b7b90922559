"""Merge into history and refresh of stored relations: idempotent and restartable."""

import os

from pyspark.sql import functions as F

from snapstats.plans import refresh as rf
from snapstats.sources import merge
from snapstats.sources.merge import HISTORY_TABLES, merge_batch
from snapstats.sources.tables import HISTORY_LAYOUT, Tables
from tests.frames import frame, ts
from tests.helpers import assert_same_rows, data_root, wide_shuffles


def _exports(spark, scale="sf0.001"):
    t = Tables(spark, data_root(scale))
    return {name: t[name] for name in HISTORY_TABLES}


def test_merge_law_and_rerun(spark, tmp_path):
    target = str(tmp_path / "h")
    first = {r["table_name"]: r for r in merge_batch(spark, _exports(spark, "odd"), target).collect()}
    for r in first.values():
        assert r["rows_read"] == r["rows_stored"] + r["repeats_dropped"] + r["quarantined"]
    assert first["snaps"]["repeats_dropped"] > 0
    history = Tables(spark, os.path.join(target, "history"), HISTORY_LAYOUT)
    before = {n: history[n].count() for n in HISTORY_TABLES}
    again = {r["table_name"]: r for r in merge_batch(spark, _exports(spark, "odd"), target).collect()}
    for name, r in again.items():
        assert r["rows_stored"] == 0 and r["quarantined"] == 0
        assert r["repeats_dropped"] + first[name]["quarantined"] == r["rows_read"]
    assert {n: history[n].count() for n in HISTORY_TABLES} == before


def test_merge_quarantines_conflicts_and_gaps(spark, tmp_path):
    base = {"server": "a", "dbid": 1, "instance_number": 1, "snap_level": 5,
            "startup_time": ts("2026-03-01 00:00:00")}
    snaps = frame(spark, "snaps", [
        {**base, "snap_id": 1, "snap_time": ts("2026-03-02 00:00:00")},
        {**base, "snap_id": 1, "snap_time": ts("2026-03-02 00:00:00")},
        {**base, "snap_id": 2, "snap_time": ts("2026-03-02 01:00:00")},
        {**base, "snap_id": 2, "snap_time": ts("2026-03-02 01:00:05")},
        {**base, "snap_id": 3, "snap_time": None},
    ])
    r = merge_batch(spark, {"snaps": snaps}, str(tmp_path / "h")).first()
    assert (r["rows_read"], r["repeats_dropped"], r["quarantined"], r["rows_stored"]) == (5, 1, 3, 1)


def _relation(t, name):
    return rf._relations(t)[name]()


def test_refresh_incremental_and_resumed(spark, tmp_path):
    exports = _exports(spark, "sf0.001")
    cut = exports["snaps"].agg(F.percentile_approx("snap_id", 0.5)).first()[0]
    early = {n: (df.filter(F.col("snap_id") <= cut) if "snap_id" in df.columns and n != "plan_lines"
                 else df) for n, df in exports.items()}
    late = {n: df.filter(F.col("snap_id") > cut) for n, df in exports.items()
            if "snap_id" in df.columns and n != "plan_lines"}
    merged = str(tmp_path / "m")
    history = os.path.join(merged, "history")
    merge_batch(spark, early, merged)
    steady = str(tmp_path / "steady")
    rf.refresh(spark, history, steady)
    merge_batch(spark, late, merged)
    assert rf.refresh(spark, history, steady)
    # A second run that stopped after two relations, then ran again in full.
    resumed = str(tmp_path / "resumed")
    rf.refresh(spark, history, resumed, relations=rf.RELATIONS[:2])
    rf.refresh(spark, history, resumed)
    assert rf.refresh(spark, history, resumed) == []
    whole = Tables(spark, history, HISTORY_LAYOUT)
    for name in rf.RELATIONS:
        expected = _relation(whole, name)
        cols = expected.columns
        for folder in (steady, resumed):
            stored = spark.read.parquet(os.path.join(folder, name)).select(*cols)
            assert_same_rows(stored.collect(), expected.collect(), name)


def test_a_disputed_key_never_enters_history(spark, tmp_path):
    row = {"server": "a", "dbid": 1, "instance_number": 1, "snap_level": 5, "snap_id": 2,
           "startup_time": ts("2026-03-01 00:00:00")}
    versions = [{**row, "snap_time": ts(f"2026-03-02 01:00:0{i}")} for i in range(3)]
    target = str(tmp_path / "h")
    counts = []
    for batch in (versions[:2], versions[:1], versions[2:]):
        r = merge_batch(spark, {"snaps": frame(spark, "snaps", batch)}, target).first()
        counts.append((r["repeats_dropped"], r["quarantined"], r["rows_stored"]))
    assert counts == [(0, 2, 0), (1, 0, 0), (0, 1, 0)]
    assert Tables(spark, os.path.join(target, "history"), HISTORY_LAYOUT).snaps.count() == 0


def test_refresh_follows_new_event_names(spark, tmp_path):
    exports = _exports(spark)
    half = exports["event_names"].filter(F.col("event_id") % 2 == 0)
    merged, stored = str(tmp_path / "m"), str(tmp_path / "r")
    history = os.path.join(merged, "history")
    merge_batch(spark, {**exports, "event_names": half}, merged)
    rf.refresh(spark, history, stored, relations=rf.RELATIONS)
    merge_batch(spark, {"event_names": exports["event_names"]}, merged)
    assert rf.refresh(spark, history, stored)
    expected = _relation(Tables(spark, history, HISTORY_LAYOUT), "system_events")
    got = spark.read.parquet(os.path.join(stored, "system_events")).select(*expected.columns)
    assert_same_rows(got.collect(), expected.collect(), "system_events")


def test_rows_with_a_key_of_their_own_are_merged_without_a_shuffle(spark):
    rows = _exports(spark)["sql_stats"]
    keys = merge.shared_keys(rows, rows.limit(0), rows.limit(0), "sql_stats")
    assert wide_shuffles(merge.with_keys(rows, F.broadcast(keys), "sql_stats", "left_anti")) == 0


def test_many_repeated_keys_are_merged_alike(spark, tmp_path, monkeypatch):
    exports = {name: df for name, df in _exports(spark, "odd").items() if name in ("snaps", "sql_stats")}
    few = merge_batch(spark, exports, str(tmp_path / "few")).collect()
    monkeypatch.setattr(merge, "BROADCAST_KEYS", -1)
    assert merge_batch(spark, exports, str(tmp_path / "many")).collect() == few
    for part in ("history", "quarantine"):
        a, b = (Tables(spark, str(tmp_path / run / part), HISTORY_LAYOUT) for run in ("few", "many"))
        for name in exports:
            assert_same_rows(b[name].collect(), a[name].collect(), name)
