"""Snapshot spine, interval lengths and incarnation (restart) reports.

A snapshot is ``(server, dbid, instance_number, snap_id)``.  Intervals are always
measured from the instance's preceding ``snap_id``, never from row order, because
exports arrive late and out of order.  Each instance's snapshots form one window
partition, which grows with retention, not with the size of the fleet.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapstats.functions import drop_repeats, local_to_utc, round_div, ts_literal
from snapstats.schemas import INSTANCE, SNAPSHOT

# An instance's series are dealt into so many parts, which tasks can work on at the same time.
PARTS = 16


def by_instance():
    """Window over one instance's snapshots in snap_id order."""
    return Window.partitionBy(*INSTANCE).orderBy("snap_id")


def snapshot_spine(snaps):
    """One row per snapshot with its interval lengths and the preceding snapshot.

    ``elapsed_s`` is the time since the instance's preceding snapshot (NULL for the
    first); ``uninterrupted_s`` is the same but NULL when the preceding snapshot is
    not later than this snapshot's ``startup_time``, i.e. the interval spans a
    restart.  ``prev_snap_id`` and ``prev_startup_time`` describe the preceding
    snapshot.
    """
    s = drop_repeats(snaps.select(*SNAPSHOT, "snap_time", "startup_time"),
                     INSTANCE, ["snap_id"])
    w = by_instance()
    prev_time = F.lag("snap_time").over(w)
    elapsed = F.timestamp_diff("SECOND", prev_time, F.col("snap_time"))
    return s.select(
        *SNAPSHOT, "snap_time", "startup_time",
        elapsed.alias("elapsed_s"),
        F.when(prev_time > F.col("startup_time"), elapsed).alias("uninterrupted_s"),
        F.lag("snap_id").over(w).alias("prev_snap_id"),
        F.lag("startup_time").over(w).alias("prev_startup_time"),
    )


def with_snapshots(rows, snapshots, series):
    """Rows with the columns of their snapshots (NULL without one), and each series in one place.

    Rows are dealt out by instance and ``_part``, a hash of the ``series`` columns, and every
    part gets the snapshots of its instance.  So wide rows are shuffled once: windows over
    the instance, ``_part`` and any other columns of the series work where the rows are.
    """
    place = [*INSTANCE, "_part"]
    found = [c for c in snapshots.columns if c not in SNAPSHOT]
    known = snapshots.dropna(subset=SNAPSHOT).select(
        *SNAPSHOT, F.struct(*found).alias("_snapshot"),
        F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part"))
    part = F.pmod(F.xxhash64(*series), F.lit(PARTS)).cast("int")
    dealt = rows.select("*", part.alias("_part"), F.lit(True).alias("_is_row"))
    same_snapshot = Window.partitionBy(*place, "snap_id")
    return dealt.unionByName(known, allowMissingColumns=True).repartition(*place).withColumn(
        "_snapshot", F.first("_snapshot", ignorenulls=True).over(same_snapshot)).filter("_is_row").select(
        *rows.columns, "_part", "_snapshot.*")


def with_utc_time(spine, servers):
    """Add ``time``: the snapshot time converted from its server's zone to UTC."""
    zones = servers.select("server", "time_zone")
    return (spine.join(zones, "server")
                 .withColumn("time", local_to_utc("snap_time", "time_zone"))
                 .drop("time_zone"))


def snapshot_intervals(snaps):
    """Seconds since each instance's preceding snapshot; NULL for its first."""
    return snapshot_spine(snaps).select(*SNAPSHOT, "snap_time", "elapsed_s")


def uninterrupted_intervals(snaps):
    """Interval lengths, void (NULL) when the interval spans an instance restart."""
    return snapshot_spine(snaps).select(
        *SNAPSHOT, "snap_time", "startup_time",
        F.col("uninterrupted_s").alias("elapsed_s"))


def restart_log(snaps):
    """One row per instance incarnation with its first and last snapshot."""
    s = snaps.dropDuplicates(SNAPSHOT)
    inc = s.groupBy(*INSTANCE, "startup_time").agg(
        F.min("snap_id").alias("first_snap_id"),
        F.max("snap_id").alias("last_snap_id"),
        F.min_by("snap_time", "snap_id").alias("first_snap_time"),
        F.max_by("snap_time", "snap_id").alias("last_snap_time"),
        F.count("*").alias("snapshots"),
    )
    w = Window.partitionBy(*INSTANCE).orderBy("startup_time")
    return inc.select(
        *INSTANCE, "startup_time", "first_snap_id", "last_snap_id", "first_snap_time",
        "last_snap_time", "snapshots",
        F.lag("startup_time").over(w).alias("previous_startup_time"))


def snapshot_gaps(snaps):
    """Uninterrupted intervals longer than 1.5 times the instance's lower median.

    ``missed`` estimates the snapshots lost in the gap.
    """
    iv = uninterrupted_intervals(snaps).filter(F.col("elapsed_s").isNotNull())
    medians = iv.groupBy(*INSTANCE).agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY elapsed_s)")
         .cast("bigint").alias("median_s"))
    return (iv.join(medians, INSTANCE)
              .filter(F.col("elapsed_s") * 2 > F.col("median_s") * 3)
              .select(*SNAPSHOT, "elapsed_s", "median_s",
                      (round_div("elapsed_s", "median_s") - 1).alias("missed")))


def collection_freshness(snaps, servers, as_of):
    """Latest snapshot per instance and its lag, in minutes, behind ``as_of`` (UTC)."""
    s = snaps.dropDuplicates(SNAPSHOT)
    last = s.groupBy(*INSTANCE).agg(
        F.max("snap_id").alias("last_snap_id"),
        F.max_by("snap_time", "snap_id").alias("last_snap_time"))
    zones = servers.select("server", "time_zone")
    utc = local_to_utc("last_snap_time", "time_zone")
    lag_s = F.timestamp_diff("SECOND", F.col("last_snap_utc"), ts_literal(as_of))
    return (last.join(zones, "server")
                .withColumn("last_snap_utc", utc)
                .select(*INSTANCE, "last_snap_id", "last_snap_time", "last_snap_utc",
                        (lag_s / F.lit(60.0)).alias("lag_minutes")))


def counter_deltas(df, keys, counters, order="snap_id", first="null"):
    """Each cumulative counter minus the key's previous row in ``order``.

    ``keys`` identify one series (e.g. instance and event).  With ``first="null"``
    a series' first row has NULL deltas; with ``first="zero"`` a missing or NULL
    previous value counts as 0.  Repeated rows of a series are dropped first, in
    the same window.
    """
    d = drop_repeats(df, keys, [order])
    w = Window.partitionBy(*keys).orderBy(order)
    def prev(c):
        p = F.lag(c).over(w)
        return F.coalesce(p, F.lit(0)) if first == "zero" else p
    return d.select(*[c for c in d.columns if c not in counters],
                    *[(F.col(c) - prev(c)).alias(c) for c in counters])
