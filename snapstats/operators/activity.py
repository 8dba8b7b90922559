"""Database load: wait-event and statistic deltas turned into active sessions.

Average active sessions for an event over an interval is the time spent in it
divided by the interval length.  Waits come from ``sys_events`` (microseconds);
CPU and DB time come from ``sys_stats`` (centiseconds).  Internally all times
are whole microseconds, and sessions are rounded to hundredths exactly.

Two definitions are offered.  The default reproduces the load relation of the
monitoring source, whose "Other DB time" row equals the sum of the non-idle waits
that passed the 0.01 session cut, and whose deltas may span a restart.  With
``corrected=True`` deltas stay within one instance incarnation and the residual
is DB time minus waits minus CPU, cut like every other row.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapstats.functions import (
    active_classes,
    drop_repeats,
    hundredths,
    micros_to_seconds,
    round_div,
    time_range,
)
from snapstats.operators.counters import snapshot_spine, with_utc_time
from snapstats.schemas import INSTANCE, SNAPSHOT

CPU_STAT = "CPU used by this session"
DB_TIME_STAT = "DB time"
US_PER_CS = 10000           # microseconds per centisecond
CUT_US_PER_S = 10000        # 0.01 sessions = 10,000 us of wait per second of interval


def _non_idle(wait_class):
    return F.col(wait_class).isNotNull() & (F.col(wait_class) != "Idle")


def with_wait_class(sys_events, event_names):
    """Attach each event's wait class; events missing from the lookup are dropped."""
    lookup = event_names.select("event_id", "wait_class")
    return sys_events.join(lookup, "event_id")


def cpu_statistics(sys_stats):
    """CPU and DB time statistic rows with their per-key deltas (centiseconds)."""
    return _stat_deltas(sys_stats, [CPU_STAT, DB_TIME_STAT])


def with_interval(facts, intervals):
    """Attach snapshot time and interval length to counter rows (inner join on snapshot)."""
    return facts.join(intervals.select(*SNAPSHOT, "time", "elapsed_s"),
                      SNAPSHOT)


def significant_events(rows, min_sessions=0.01, value="us"):
    """Rows with a positive interval and more than ``min_sessions`` of activity, exactly.

    ``value`` is in microseconds; NULL and negative values drop out.
    """
    per_second = int(round(min_sessions * 1_000_000))
    return rows.filter((F.col("elapsed_s") > 0)
                       & (F.col(value) > F.col("elapsed_s") * per_second))


def _wait_deltas(events):
    """Deltas of both wait counters per (instance, event) by snap_id."""
    key = INSTANCE + ["event"]
    ev = drop_repeats(events, key, ["snap_id"])
    w = Window.partitionBy(*key).orderBy("snap_id")
    return ev.select(
        "*",
        (F.col("total_waits") - F.lag("total_waits").over(w)).alias("waits_delta"),
        (F.col("time_waited_micro") - F.lag("time_waited_micro").over(w)).alias("waited_us_delta"),
    )


def _stat_deltas(stats, names):
    key = INSTANCE + ["name"]
    st = drop_repeats(stats.filter(F.col("name").isin(list(names))), key, ["snap_id"])
    w = Window.partitionBy(*key).orderBy("snap_id")
    return st.select("*", (F.col("value") - F.lag("value").over(w)).alias("value_delta"))


def wait_event_deltas(sys_events, event_names):
    """Per-interval increase of waits and wait time per known event and instance.

    Deltas are against the key's previous row by ``snap_id``, whatever lies between.
    """
    d = _wait_deltas(with_wait_class(sys_events, event_names))
    return d.select(*SNAPSHOT, "event", "wait_class", "waits_delta", "waited_us_delta")


def _time_rows(waits, stats):
    """Union of wait and CPU / DB-time rows with their delta in microseconds ``us``."""
    w = waits.select(*SNAPSHOT, "wait_class", "event",
                     F.col("waited_us_delta").alias("us"), "total_waits")
    s = stats.select(
        *SNAPSHOT, F.lit(None).cast("string").alias("wait_class"),
        F.when(F.col("name") == CPU_STAT, "CPU").otherwise(DB_TIME_STAT).alias("event"),
        (F.col("value_delta") * US_PER_CS).alias("us"),
        F.lit(None).cast("bigint").alias("total_waits"))
    return w.unionByName(s)


def counter_times(events, stats):
    """Cumulative wait, CPU and DB time in microseconds, ``total_us``, in one relation."""
    w = events.select(*SNAPSHOT, F.lit(True).alias("wait"), "wait_class", "event",
                      F.col("time_waited_micro").alias("total_us"))
    s = stats.filter(F.col("name").isin(CPU_STAT, DB_TIME_STAT)).select(
        *SNAPSHOT, F.lit(False).alias("wait"), F.lit(None).cast("string").alias("wait_class"),
        F.when(F.col("name") == CPU_STAT, "CPU").otherwise(DB_TIME_STAT).alias("event"),
        (F.col("value") * US_PER_CS).alias("total_us"))
    return w.unionByName(s)


def time_deltas(sys_events, event_names, sys_stats):
    """Wait, CPU and DB time per instance and snapshot in seconds, in one relation."""
    rows = _time_rows(_wait_deltas(with_wait_class(sys_events, event_names)),
                      _stat_deltas(sys_stats, [CPU_STAT, DB_TIME_STAT]))
    return rows.select(*SNAPSHOT, "wait_class", "event",
                       micros_to_seconds("us").alias("time_waited_s"), "total_waits")


def _labelled(rows, value, elapsed):
    """Sessions, status and display labels of rows that passed the cut."""
    return rows.select(
        "*",
        hundredths(round_div(value, F.col(elapsed) * CUT_US_PER_S)).alias("sessions"),
        F.when(F.col("wait_class") == "Idle", "Inactive").otherwise("Active").alias("status"),
        F.coalesce(F.col("wait_class"), F.lit("CPU")).alias("wait_class_label"),
        F.when(F.col("event") == DB_TIME_STAT, "Other DB time")
         .otherwise(F.col("event")).alias("event_label"),
    )


def as_written_sessions(rows, elapsed):
    """Cut at 0.01 sessions, then give the DB time row the sum of kept non-idle waits."""
    kept = significant_events(rows)
    waits = F.sum(F.when(_non_idle("wait_class"), F.col("us"))).over(Window.partitionBy(*SNAPSHOT))
    kept = kept.withColumn(
        "v", F.when(F.col("event") == DB_TIME_STAT, F.coalesce(waits, F.lit(0)))
              .otherwise(F.col("us")))
    return _labelled(kept, "v", elapsed)


def _corrected_sessions(rows, elapsed):
    """DB time minus all non-idle waits minus CPU, then the cut on every row."""
    accounted = F.sum(
        F.when(_non_idle("wait_class"), F.col("us"))
         .when(F.col("event") == "CPU", F.col("us"))).over(Window.partitionBy(*SNAPSHOT))
    rows = rows.withColumn(
        "v", F.when(F.col("event") == DB_TIME_STAT,
                    F.col("us") - F.coalesce(accounted, F.lit(0)))
              .otherwise(F.col("us")))
    kept = significant_events(rows, value="v")
    return _labelled(kept, "v", elapsed)


def system_events(snaps, sys_events, event_names, sys_stats, servers, corrected=False):
    """Average active sessions per wait event and snapshot for every instance.

    ``time`` is the snapshot time in UTC.  Rows of instances sharing a time are not
    told apart (no dbid or instance_number in the output).
    """
    spine = with_utc_time(snapshot_spine(snaps), servers)
    if not corrected:
        rows = _time_rows(_wait_deltas(with_wait_class(sys_events, event_names)),
                          cpu_statistics(sys_stats))
        out = as_written_sessions(with_interval(rows, spine), "elapsed_s")
    else:
        rows = counter_times(with_wait_class(sys_events, event_names), sys_stats).join(
            spine.select(*SNAPSHOT, "time", "startup_time", F.col("uninterrupted_s").alias("elapsed_s")), SNAPSHOT)
        series = [*INSTANCE, "wait", "event", "startup_time"]
        before = F.lag("total_us").over(Window.partitionBy(*series).orderBy("snap_id"))
        rows = drop_repeats(rows, series, ["snap_id"]).withColumn("us", F.col("total_us") - before)
        out = _corrected_sessions(rows, "elapsed_s")
    return out.select("server", "time", "elapsed_s", "snap_id", "sessions", "status",
                      F.col("wait_class_label").alias("wait_class"),
                      F.col("event_label").alias("event"))


def system_events_by_host(snaps, db_instances, sys_events, event_names, sys_stats):
    """Legacy load relation labelled with database and host, in local server time.

    Snapshots are first matched to their instance startup; intervals run between
    consecutive matched snapshots only.
    """
    inst = db_instances.select(*INSTANCE, "startup_time", "db_name", "host_name")
    s = drop_repeats(snaps.select(*SNAPSHOT, "snap_time", "startup_time")
                          .join(inst, INSTANCE + ["startup_time"]),
                     INSTANCE, ["snap_id"])
    w = Window.partitionBy(*INSTANCE).orderBy("snap_id")
    hosts = s.select(*SNAPSHOT, "snap_time", "db_name", "host_name",
                     F.timestamp_diff("SECOND", F.lag("snap_time").over(w),
                                      F.col("snap_time")).alias("elapsed_s"))
    rows = _time_rows(_wait_deltas(with_wait_class(sys_events, event_names)),
                      _stat_deltas(sys_stats, [CPU_STAT, DB_TIME_STAT])).join(hosts, SNAPSHOT)
    out = as_written_sessions(rows, "elapsed_s")
    return out.select("server", F.col("snap_time").alias("time"), "db_name", "host_name",
                      "sessions", "status", F.col("wait_class_label").alias("wait_class"),
                      F.col("event_label").alias("event"))


def activity_by_class(events, start=None, end=None, classes=None):
    """Load chart: summed active sessions per (server, time, wait class).

    ``events`` is a ``system_events`` result.  Idle is left out; ``classes`` is a
    list of literal, case-sensitive wait-class prefixes (default: all).  The range
    is inclusive and applies after the deltas.
    """
    rows = active_classes(time_range(events, start, end), classes)
    return rows.groupBy("server", "time", "wait_class").agg(
        F.sum("sessions").cast("decimal(18,2)").alias("sessions"))


def _adjacent_deltas(df, key, value, spine, keep=()):
    """Deltas against the instance's immediately preceding snapshot, same incarnation.

    Returns ``df`` rows joined to ``spine`` with ``delta`` = value minus the value of
    the same key at ``prev_snap_id`` when that row exists and the incarnation is the
    same, else NULL.  Columns in ``keep`` stay.
    """
    w = Window.partitionBy(*INSTANCE, *key).orderBy("snap_id")
    d = drop_repeats(df, INSTANCE + key, ["snap_id"]).select(
        *SNAPSHOT, *key, *keep, value,
        F.lag("snap_id").over(w).alias("_key_prev_snap"),
        F.lag(value).over(w).alias("_key_prev_value"))
    d = d.join(spine.select(*SNAPSHOT, "startup_time", "prev_snap_id", "prev_startup_time",
                            "uninterrupted_s"), SNAPSHOT)
    ok = ((F.col("_key_prev_snap") == F.col("prev_snap_id"))
          & (F.col("prev_startup_time") == F.col("startup_time")))
    return d.withColumn("delta", F.when(ok, F.col(value) - F.col("_key_prev_value")))


def event_wait_time(snaps, sys_events, event_names):
    """Microseconds waited for each known non-idle event since the preceding snapshot."""
    known = with_wait_class(sys_events, event_names).filter(_non_idle("wait_class"))
    waits = _adjacent_deltas(known, ["event_id"], "time_waited_micro", snapshot_spine(snaps),
                             ["event", "wait_class"])
    return waits.select(*SNAPSHOT, "wait_class", "event", F.col("delta").alias("us"))


def db_time_breakdown(snaps, sys_events, event_names, sys_stats):
    """DB time split into CPU, non-idle waits and unaccounted time per snapshot."""
    spine = snapshot_spine(snaps)
    stats = _adjacent_deltas(
        sys_stats.filter(F.col("name").isin(CPU_STAT, DB_TIME_STAT)), ["name"], "value", spine)
    stat_sums = stats.groupBy(*SNAPSHOT).agg(
        F.sum(F.when(F.col("name") == DB_TIME_STAT, F.col("delta"))).alias("db_cs"),
        F.sum(F.when(F.col("name") == CPU_STAT, F.col("delta"))).alias("cpu_cs"))
    waits = event_wait_time(snaps, sys_events, event_names)
    wait_sums = waits.groupBy(*SNAPSHOT).agg(F.sum("us").alias("wait_us"))
    base = spine.filter(F.col("uninterrupted_s") > 0).select(
        *SNAPSHOT, F.col("uninterrupted_s").alias("elapsed_s"))
    j = base.join(stat_sums, SNAPSHOT, "left").join(wait_sums, SNAPSHOT, "left")
    db_cs = F.coalesce(F.col("db_cs"), F.lit(0))
    cpu_cs = F.coalesce(F.col("cpu_cs"), F.lit(0))
    wait_us = F.coalesce(F.col("wait_us"), F.lit(0))
    other_us = db_cs * US_PER_CS - cpu_cs * US_PER_CS - wait_us
    return j.select(
        *SNAPSHOT, "elapsed_s",
        micros_to_seconds(db_cs * US_PER_CS).alias("db_time_s"),
        micros_to_seconds(cpu_cs * US_PER_CS).alias("cpu_s"),
        micros_to_seconds(wait_us).alias("wait_s"),
        micros_to_seconds(other_us).alias("other_s"),
        hundredths(round_div(db_cs, F.col("elapsed_s"))).alias("aas"))


def load_profile(snaps, sys_stats):
    """Per-second rate of every statistic over each uninterrupted interval."""
    spine = snapshot_spine(snaps)
    d = _adjacent_deltas(sys_stats, ["name"], "value", spine)
    d = d.filter((F.col("uninterrupted_s") > 0) & F.col("delta").isNotNull())
    return d.select(*SNAPSHOT, "name",
                    (F.col("delta") / F.col("uninterrupted_s")).cast("double").alias("per_second"))


def unknown_wait_events(sys_events, event_names):
    """Wait events present in the counters but absent from the event lookup."""
    ids = event_names.select("event_id").dropDuplicates()
    missing = sys_events.join(ids, "event_id", "left_anti").dropDuplicates()
    return missing.groupBy("server", "event_id").agg(
        F.min("event").alias("event"),
        F.count("*").alias("rows"),
        F.min("snap_id").alias("first_snap_id"),
        F.max("snap_id").alias("last_snap_id"))
