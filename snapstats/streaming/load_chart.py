"""The fleet load chart, kept current from streams of snapshots, waits and statistics.

A snapshot's clock, its waits and its CPU and DB time are counters alike, and share one
relation of series.  When a row arrives late, only it and the next row of its series change.
The snapshots of these rows are the ones whose chart points are computed again: for one late
snapshot, its own and the following one.
"""

import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from snapstats.functions import ts_literal
from snapstats.operators import activity
from snapstats.operators.counters import with_utc_time
from snapstats.schemas import INSTANCE, SCHEMAS, SNAPSHOT
from snapstats.sources.merge import _exists
from snapstats.sources.tables import Tables
from snapstats.streaming.maintained import (
    changed_deltas, restate_deltas, slot, stored_batches, table_stream, tagged_union,
)

PARTS = ["snaps", "sys_events", "sys_stats"]
SERIES = [*INSTANCE, "part", "event"]
_SNAPSHOT_FIELDS = [SCHEMAS["snaps"][c] for c in SNAPSHOT]
ARRIVALS = StructType([*_SNAPSHOT_FIELDS, StructField("part", StringType())])
COUNTERS = (StructType([*ARRIVALS.fields]).add("event", "string").add("wait_class", "string")
            .add("snap_time", "timestamp_ntz").add("total_us", "long"))
DELTAS = StructType([*COUNTERS.fields]).add("total_us_delta", "long")
POINTS = (StructType([*_SNAPSHOT_FIELDS]).add("time", "timestamp_ntz")
          .add("loads", ArrayType(StructType().add("wait_class", "string").add("sessions", "decimal(18,2)"))))


def _counters(snaps, sys_events, event_names, sys_stats):
    """Clock, wait, CPU and DB time of each snapshot in microseconds, as rows of one relation."""
    clock = snaps.select(
        *SNAPSHOT, F.lit("snaps").alias("part"), F.lit("").alias("event"), "snap_time",
        F.timestamp_diff("MICROSECOND", ts_literal("1970-01-01"), F.col("snap_time")).alias("total_us"))
    times = activity.counter_times(activity.with_wait_class(sys_events, event_names), sys_stats)
    times = times.withColumns({
        "part": F.when(F.col("wait"), "sys_events").otherwise("sys_stats"),
        "event": F.coalesce("event", F.lit(""))}).drop("wait")
    return times.unionByName(clock, allowMissingColumns=True).select(*COUNTERS.fieldNames())


def _complete(spark, state):
    """Snapshots whose own row, waits and statistics are all there."""
    parts = spark.read.schema(ARRIVALS).parquet(os.path.join(state, "arrivals"))
    return parts.groupBy(*SNAPSHOT).agg(F.count_distinct("part").alias("parts")).filter(
        F.col("parts") == len(PARTS)).select(*SNAPSHOT, F.lit(True).alias("complete"))


def _take_in(batch, event_names, state, batch_id):
    """Store the batch's counters: those of complete snapshots as new, the others as waiting."""
    spark = batch.sparkSession
    tables = {n: batch.filter(F.col("tbl") == n).select(f"{n}.*") for n in PARTS}
    arrivals = [df.select(*SNAPSHOT, F.lit(n).alias("part")) for n, df in tables.items()]
    reduce(DataFrame.unionByName, arrivals).distinct().write.mode("overwrite").parquet(
        os.path.join(state, "arrivals", f"batch={batch_id}"))
    rows = _counters(tables["snaps"], tables["sys_events"], event_names, tables["sys_stats"])
    before = slot(state, "waiting", batch_id - 1)
    if _exists(spark, before):
        rows = rows.unionByName(spark.read.schema(COUNTERS).parquet(before))
    rows = rows.join(_complete(spark, state), SNAPSHOT, "left").persist(StorageLevel.MEMORY_AND_DISK)
    for condition, path in (("complete", os.path.join(state, "raw", f"batch={batch_id}")),
                            ("complete IS NULL", slot(state, "waiting", batch_id))):
        rows.filter(condition).drop("complete").write.mode("overwrite").parquet(path)
    rows.unpersist()


def _write_points(spark, changed, servers, state, step):
    """Compute the points of the snapshots in ``changed``, the deltas that a step restated.

    Other deltas of these snapshots are read from the batches that wrote their points before,
    and from no others.  A snapshot without load gets an empty point, which hides its former one.
    """
    path = os.path.join(state, "points")
    own = changed.select(*SNAPSHOT).distinct()
    deltas = changed.withColumn("batch", F.lit(step).cast("long"))
    if _exists(spark, path):
        points = stored_batches(spark, POINTS, path, "step").filter(F.col("step") < step)
        held = points.join(own, SNAPSHOT, "left_semi").select(F.expr("step div 2")).distinct().collect()
        if held:
            stored = stored_batches(spark, DELTAS, os.path.join(state, "output"))
            stored = stored.filter(F.col("batch").isin([r[0] for r in held]))
            deltas = deltas.unionByName(stored.join(own, SNAPSHOT, "left_semi"))
    latest = F.max_by(F.struct("wait_class", "snap_time", "total_us_delta"), "batch")
    snapshot = Window.partitionBy(*SNAPSHOT)
    rows = deltas.groupBy(*SNAPSHOT, "part", "event").agg(latest.alias("row")).select(
        *SNAPSHOT, "part", "event", "row.wait_class", F.col("row.total_us_delta").alias("us"),
        F.max("row.snap_time").over(snapshot).alias("snap_time"),
        F.max(F.when(F.col("part") == "snaps", F.expr("row.total_us_delta div 1000000")))
         .over(snapshot).alias("elapsed_s"))
    rows = with_utc_time(rows.filter("part != 'snaps'"), servers)
    loads = activity.as_written_sessions(rows, "elapsed_s").groupBy(
        *SNAPSHOT, "time", F.col("wait_class_label").alias("wait_class")).agg(
        F.sum("sessions").cast("decimal(18,2)").alias("sessions"))
    loads = loads.groupBy(*SNAPSHOT, "time").agg(
        F.collect_list(F.struct("wait_class", "sessions")).alias("loads"))
    own.join(loads, SNAPSHOT, "left").write.mode("overwrite").parquet(os.path.join(path, f"step={step}"))


def _count_waiting(spark, servers, state):
    """Write points as if the snapshots that still wait were complete; they go on waiting."""
    arrivals = os.path.join(state, "arrivals")
    if not _exists(spark, arrivals):
        return
    last = stored_batches(spark, ARRIVALS, arrivals).agg(F.max("batch")).first()[0]
    waiting = spark.read.schema(COUNTERS).parquet(slot(state, "waiting", last))
    known = stored_batches(spark, COUNTERS, os.path.join(state, "raw")).drop("batch").join(
        waiting.select(*SERIES).distinct(), SERIES, "left_semi")
    rows = waiting.withColumn("_new", F.lit(True)).unionByName(known.withColumn("_new", F.lit(False)))
    changed = changed_deltas(rows, COUNTERS.fieldNames(), SERIES, ["total_us"], "snap_id")
    changed = changed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not changed.isEmpty():
            _write_points(spark, changed, servers, state, 2 * last + 1)
    finally:
        changed.unpersist()


def activity_job(spark, inbox, lookups_root, state, max_files=None, input_complete=False):
    """Keep the fleet load chart current as waits, statistics and snapshots arrive.

    A snapshot counts once its row, waits and statistics are there; until then the chart is
    as if it had not been taken.  With ``input_complete`` nothing more is expected, and
    snapshots that lack a part count in the end too, as in the batch report.
    """
    t = Tables(spark, lookups_root)

    def process(batch, batch_id):
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _take_in(batch, t.event_names, state, batch_id)
        finally:
            batch.unpersist()
        restate_deltas(spark, COUNTERS, SERIES, ["total_us"], state, batch_id)
        changed = spark.read.schema(DELTAS).parquet(os.path.join(state, "output", f"batch={batch_id}"))
        _write_points(spark, changed, t.servers, state, 2 * batch_id)

    streams = {n: table_stream(spark, inbox, n, max_files) for n in PARTS}
    query = (tagged_union(streams).writeStream.foreachBatch(process)
             .option("checkpointLocation", os.path.join(state, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if input_complete:
        _count_waiting(spark, t.servers, state)
    return query


def read_chart(spark, state):
    """The chart that ``activity_job`` maintains: sessions by server, time and wait class."""
    points = stored_batches(spark, POINTS, os.path.join(state, "points"), "step")
    latest = points.groupBy(*SNAPSHOT).agg(F.max_by(F.struct("time", "loads"), "step").alias("point"))
    return activity.activity_by_class(latest.select("server", "point.time", F.inline("point.loads")))
