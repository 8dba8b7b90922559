"""Remove old snapshots from the merged history without changing any later figure.

Deltas compare a row with the one before it in its series, so the last old row of every
series that goes on must stay.  So must the snapshots of such rows, which tell their
incarnation, and the snapshot before each, which tells whether the interval counts.
"""

import os
from functools import reduce

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapstats.operators.activity import CPU_STAT, DB_TIME_STAT
from snapstats.operators.counters import snapshot_spine, with_snapshots
from snapstats.schemas import CURSOR, INSTANCE, SCHEMAS, SNAPSHOT
from snapstats.sources.merge import _exists
from snapstats.sources.tables import HISTORY_LAYOUT, Tables

EXPIRING = ["sys_events", "sys_stats", "sql_stats", "plan_usage", "snaps"]
KEEP_DAYS = 30
CUTOFFS = "expired_until"


def _goes_on(*series):
    """True for an old row whose next row in the series is not old."""
    following = F.lead("_old").over(Window.partitionBy(*series).orderBy("snap_id"))
    return F.col("_old") & ~F.coalesce(following, F.lit(True))


def cursors_left(sql_stats, ages):
    """Statement rows that aren't old, and the old ones that later deltas start from.

    ``ages`` has, per snapshot: _startup, _elapsed_s, _old, and _used if that startup is known.
    """
    rows = with_snapshots(sql_stats, ages, CURSOR).withColumns({
        "_old": F.coalesce("_old", F.lit(False)),
        "_ran": F.coalesce(F.col("_used") & (F.col("_elapsed_s") > 0) & (F.col("executions") > 0), F.lit(False))})
    series = [*CURSOR, "_part"]
    return rows.withColumn("_stays", (F.col("_ran") & _goes_on(*series, "_ran")) | (
        F.col("_used") & _goes_on(*series, "_used", "_startup"))).filter("NOT _old OR _stays")


def expired_until(spark, history):
    """Local time (server, cutoff) before which a history has gaps; None if it never expired."""
    path = os.path.join(history, CUTOFFS)
    return spark.read.parquet(path) if _exists(spark, path) else None


def expire(spark, history, target, keep_days=KEEP_DAYS):
    """Write the snapshot-keyed tables of ``history`` to ``target``, without what is too old.

    A server's rows are old if their snapshot was taken more than ``keep_days`` before its
    latest one; rows without a snapshot never are.  Load and statement figures from then on
    stay the same.  ``history`` isn't touched: readers switch to ``target`` when this
    returns, and after a stop it is run again.  The cutoffs are stored beside the
    tables, see ``expired_until``.  Returns one row per server and table: cutoff, old_rows, recent_rows and removed_rows.
    """
    t = Tables(spark, history, HISTORY_LAYOUT)
    cutoffs = t.snaps.groupBy("server").agg(
        (F.max("snap_time") - F.expr(f"INTERVAL {int(keep_days)} DAYS")).alias("cutoff"))
    spine = snapshot_spine(t.snaps).join(cutoffs, "server").select(
        *SNAPSHOT, "startup_time", F.col("uninterrupted_s").alias("_elapsed_s"), "prev_snap_id",
        (F.col("snap_time") < F.col("cutoff")).alias("_old"))

    ages = spine.select(*SNAPSHOT, F.col("startup_time").alias("_startup"), "_elapsed_s", "_old")

    def aged(rows):
        return rows.join(ages, SNAPSHOT, "left").withColumn("_old", F.coalesce("_old", F.lit(False)))

    def write(name, rows):
        rows.select(*SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(os.path.join(target, name))

    known = t.event_names.select("event_id", F.lit(True).alias("_used"))
    waits = aged(t.sys_events).join(known, "event_id", "left")
    write("sys_events", waits.withColumn("_stays", F.col("_used") & (
        _goes_on(*INSTANCE, "_used", "event") | _goes_on(*INSTANCE, "_used", "event", "_startup"))
    ).filter("NOT _old OR _stays"))

    times = aged(t.sys_stats).withColumn("_used", F.col("name").isin(CPU_STAT, DB_TIME_STAT))
    write("sys_stats", times.withColumn("_stays", F.col("_used") & (
        _goes_on(*INSTANCE, "name") | _goes_on(*INSTANCE, "name", "_startup"))).filter("NOT _old OR _stays"))

    started = t.db_instances.select(*INSTANCE, F.col("startup_time").alias("_startup"), F.lit(True).alias("_used"))
    write("sql_stats", cursors_left(t.sql_stats, ages.join(started, [*INSTANCE, "_startup"], "left")))

    write("plan_usage", aged(t.plan_usage).filter("NOT _old"))

    # the snapshots of the old rows that stayed, and the one before each
    left = Tables(spark, target, HISTORY_LAYOUT)
    old = spine.filter("_old")
    used = reduce(lambda a, b: a.unionByName(b), [
        left[name].select(*SNAPSHOT) for name in ("sys_events", "sys_stats", "sql_stats")])
    used = old.join(used, SNAPSHOT, "left_semi")
    last = spine.filter("NOT _old").select(*INSTANCE, F.col("prev_snap_id").alias("snap_id"))
    wanted = last.unionByName(used.select(*SNAPSHOT)).unionByName(
        used.select(*INSTANCE, F.col("prev_snap_id").alias("snap_id"))).distinct()
    removed = old.join(wanted, SNAPSHOT, "left_anti").select(*SNAPSHOT)
    write("snaps", t.snaps.join(removed, SNAPSHOT, "left_anti"))

    earlier = expired_until(spark, history)
    until = cutoffs if earlier is None else cutoffs.unionByName(earlier)
    until.groupBy("server").agg(F.max("cutoff").alias("cutoff")).write.mode("overwrite").parquet(
        os.path.join(target, CUTOFFS))

    def counts(name):
        before = aged(t[name].groupBy(*SNAPSHOT).agg(F.count("*").alias("_rows"))).groupBy("server").agg(
            F.sum(F.when(F.col("_old"), F.col("_rows")).otherwise(0)).alias("old_rows"),
            F.sum(F.when(F.col("_old"), 0).otherwise(F.col("_rows"))).alias("recent_rows"))
        after = left[name].groupBy("server").agg(F.count("*").alias("_left"))
        rows = before.join(cutoffs, "server").join(after, "server", "left")
        return rows.select(
            "server", F.lit(name).alias("table_name"), "cutoff", "old_rows", "recent_rows",
            (F.col("old_rows") + F.col("recent_rows") - F.coalesce("_left", F.lit(0))).alias("removed_rows"))

    return reduce(lambda a, b: a.unionByName(b), [counts(name) for name in EXPIRING])
