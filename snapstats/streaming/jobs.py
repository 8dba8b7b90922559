"""Streaming jobs: wait deltas, statement deltas, restart alerts, and the load chart's entry."""

import os

from pyspark import StorageLevel
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snapstats.operators import activity, statements
from snapstats.schemas import INSTANCE, SCHEMAS, SNAPSHOT
from snapstats.session import shared_dir
from snapstats.sources.merge import _exists
from snapstats.sources.tables import Tables
from snapstats.streaming.load_chart import activity_job, read_chart
from snapstats.streaming.maintained import (
    maintain_deltas, read_deltas, restate_deltas, slot, stored_batches, table_stream, tagged_union,
)

WAIT_COLUMNS = ["server", "dbid", "instance_number", "snap_id", "event", "wait_class",
                "waits_delta", "waited_us_delta"]
RESTART_COLUMNS = ["server", "dbid", "instance_number", "startup_time", "first_snap_id",
                   "first_snap_time"]
RESTARTS = (StructType([SCHEMAS["snaps"][c] for c in [*INSTANCE, "startup_time"]])
            .add("first_snap_id", "long").add("first_snap_time", "timestamp_ntz"))


def _streams(spark, inbox, names, max_files):
    """One stream per export: ``<table>*.parquet`` under ``inbox``, files or folders."""
    return {n: table_stream(spark, inbox, n, max_files) for n in names}


def _run(query):
    query.awaitTermination()
    return query


def wait_deltas_job(spark, inbox, lookups_root, state, max_files=None):
    """Keep per-interval wait-event deltas current; returns the finished query."""
    events = activity.with_wait_class(
        table_stream(spark, inbox, "sys_events", max_files), Tables(spark, lookups_root).event_names)
    rows = events.select(*SNAPSHOT, "event", "wait_class", F.col("total_waits").alias("waits"),
                         F.col("time_waited_micro").alias("waited_us"))
    return _run(maintain_deltas(rows, [*INSTANCE, "event"], ["waits", "waited_us"], state))


def read_wait_deltas(spark, state):
    """The table that ``wait_deltas_job`` maintains."""
    return read_deltas(spark, state, [*SNAPSHOT, "event"], WAIT_COLUMNS)


# A cursor within one incarnation, without NULLs: ``text_key`` stands for text_subset.
CURSOR_SERIES = [*INSTANCE, "startup_time", "old_hash_value", "address", "sql_id", "text_key"]


def sql_deltas_job(spark, inbox, state, max_files=None):
    """Keep statement deltas current as snapshots and cursors arrive; returns the finished query.

    A cursor row waits until its snapshot is there, as that names the incarnation.  Then it
    is compared with the last values of its cursor (see ``restate_deltas``).  What depends on
    the snapshot alone, such as the interval's length, is joined when the table is read, so
    a late snapshot restates no cursor rows.
    """
    cursors = StructType([*SCHEMAS["sql_stats"].fields, SCHEMAS["snaps"]["startup_time"],
                          StructField("text_key", StringType())])

    def process(batch, batch_id):
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        waiting = slot(state, "waiting", batch_id - 1)
        try:
            batch.filter("tbl = 'snaps'").select("snaps.*").write.mode("overwrite").parquet(
                os.path.join(state, "snaps", f"batch={batch_id}"))
            rows = batch.filter("tbl = 'sql_stats'").select("sql_stats.*")
            if _exists(spark, waiting):
                rows = rows.unionByName(spark.read.schema(SCHEMAS["sql_stats"]).parquet(waiting))
            known = arrived_snapshots(spark, state).select(*SNAPSHOT, "startup_time").distinct()
            rows = rows.join(known, SNAPSHOT, "left").withColumn(
                "text_key", F.coalesce(F.concat(F.lit("="), "text_subset"), F.lit("")))
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
            rows.filter("startup_time IS NOT NULL").select(*cursors.fieldNames()).write.mode(
                "overwrite").parquet(os.path.join(state, "raw", f"batch={batch_id}"))
            rows.filter("startup_time IS NULL").select(*SCHEMAS["sql_stats"].fieldNames()).write.mode(
                "overwrite").parquet(slot(state, "waiting", batch_id))
            rows.unpersist()
        finally:
            batch.unpersist()
        restate_deltas(spark, cursors, CURSOR_SERIES, statements.STATEMENT_COUNTERS, state, batch_id)

    streams = _streams(spark, inbox, ["snaps", "sql_stats"], max_files)
    return _run(tagged_union(streams).writeStream.foreachBatch(process)
                .option("checkpointLocation", os.path.join(state, "checkpoint"))
                .trigger(availableNow=True).start())


def arrived_snapshots(spark, state):
    """All snapshot rows that a ``sql_deltas_job`` has taken in so far."""
    return spark.read.schema(SCHEMAS["snaps"]).parquet(os.path.join(state, "snaps"))


def read_sql_deltas(spark, state, lookups_root):
    """The table that ``sql_deltas_job`` maintains, labelled like the corrected summary."""
    t = Tables(spark, lookups_root)
    counters = statements.STATEMENT_COUNTERS
    kept = ["text_subset", "module", "command_type", *counters, *[f"{c}_delta" for c in counters]]
    rows = read_deltas(spark, state, [*CURSOR_SERIES, "snap_id"], [*CURSOR_SERIES, "snap_id", *kept])
    rows = statements.on_snapshots(
        rows.drop("startup_time"), arrived_snapshots(spark, state), t.db_instances, t.servers)
    rows = rows.filter((F.col("elapsed_s") > 0) & (F.col("executions") > 0)).withColumns(
        {c: F.coalesce(f"{c}_delta", c) for c in counters})  # a cursor's first row counts from zero
    return statements.with_command_name(rows, t.command_types).select(*statements.SUMMARY_COLUMNS)


def first_snapshots(snaps):
    """Each incarnation's lowest snap_id and its snapshot time."""
    return snaps.dropDuplicates(["server", "dbid", "instance_number", "snap_id"]).groupBy(
        "server", "dbid", "instance_number", "startup_time").agg(
        F.min("snap_id").alias("first_snap_id"),
        F.min_by("snap_time", "snap_id").alias("first_snap_time"))


def restart_events_job(spark, inbox, state, max_files=None):
    """Keep the first snapshot of every incarnation, and append each new one once to an alert log.

    A batch is compared with one row per incarnation, and writes those that are new or began
    earlier than known.
    """
    output = os.path.join(state, "output")
    key = [*INSTANCE, "startup_time"]

    def process(batch, batch_id):
        found = first_snapshots(batch).select(*RESTART_COLUMNS)
        known = found.limit(0)
        if _exists(spark, output):  # without what this batch wrote if it runs again
            known = _earliest(stored_batches(spark, RESTARTS, output).filter(F.col("batch") < batch_id))
        known = known.select(*key, F.col("first_snap_id").alias("known_snap_id"))
        found = found.join(known, key, "left").filter(
            "known_snap_id IS NULL OR first_snap_id < known_snap_id").persist(StorageLevel.MEMORY_AND_DISK)
        found.filter("known_snap_id IS NULL").select(
            *RESTART_COLUMNS, F.lit(batch_id).alias("alerted_in_batch")).write.mode("overwrite").parquet(
            os.path.join(state, "alerts", f"batch={batch_id}"))
        found.select(*RESTART_COLUMNS).write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))
        found.unpersist()

    return _run(table_stream(spark, inbox, "snaps", max_files).writeStream.foreachBatch(process)
                .option("checkpointLocation", os.path.join(state, "checkpoint"))
                .trigger(availableNow=True).start())


def _earliest(rows):
    first = F.min(F.struct("first_snap_id", "first_snap_time")).alias("first")
    return rows.groupBy(*INSTANCE, "startup_time").agg(first).select(*INSTANCE, "startup_time", "first.*")


def read_restarts(spark, state):
    """The table that ``restart_events_job`` maintains: one row per incarnation."""
    return _earliest(stored_batches(spark, RESTARTS, os.path.join(state, "output")))


def stream_wait_deltas(spark, root):
    """Wait-event deltas maintained from a stream of the ``sys_events`` export."""
    state = shared_dir(spark, "stream-wait-deltas")
    wait_deltas_job(spark, root, root, state)
    return read_wait_deltas(spark, state)


def stream_sql_deltas(spark, root):
    """Restart-safe statement deltas maintained from streams of snapshots and cursors."""
    state = shared_dir(spark, "stream-sql-deltas")
    sql_deltas_job(spark, root, state)
    return read_sql_deltas(spark, state, root)


def stream_activity(spark, root):
    """The load chart maintained from streams of snapshots, waits and statistics."""
    state = shared_dir(spark, "stream-activity")
    activity_job(spark, root, root, state, input_complete=True)
    return read_chart(spark, state)


def stream_restart_events(spark, root):
    """One row per instance incarnation maintained from a stream of snapshots."""
    state = shared_dir(spark, "stream-restarts")
    restart_events_job(spark, root, state)
    return read_restarts(spark, state)

