"""Statement workload: per-interval cursor counter deltas and the reports on them.

A cursor is ``(server, dbid, instance_number, old_hash_value, text_subset, address,
sql_id)``; it is captured only in some snapshots, and its 16 counters are
cumulative.  Deltas are taken per cursor in ``snap_id`` order, so each window
partition holds one cursor's series: its size is bounded by the number of
snapshots, however many rows one hot statement contributes across its cursors.

``sql_summary`` reproduces the monitoring source, which drops intervals before
taking deltas (a cursor's first kept row then reports its whole cumulative
value).  ``corrected=True`` takes deltas within each incarnation first.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapstats.functions import (
    drop_repeats,
    in_range,
    local_to_utc,
    round_div,
    select_statement,
    threshold_band,
    time_range,
    trailing_day,
)
from snapstats.operators.counters import counter_deltas, snapshot_spine, with_snapshots, with_utc_time
from snapstats.schemas import CURSOR, INSTANCE, SNAPSHOT, STATEMENT_COUNTERS

STATEMENT_GROUP = ["server", "command_name", "sql_id", "old_hash_value", "text_subset"]


def with_instance(snapshots, db_instances, columns=("db_name", "host_name")):
    """Attach attributes of the snapshot's incarnation (inner join on its startup)."""
    # db_instances holds one row per incarnation, so the join adds no rows.
    inst = db_instances.select(*INSTANCE, "startup_time", *columns)
    return snapshots.join(inst, INSTANCE + ["startup_time"])


def with_command_name(df, command_types):
    """Attach ``command_name``; command types missing from the lookup are 'unknown'."""
    names = command_types.select(
        F.col("action").alias("command_type"), F.col("name").alias("command_name"))
    return df.join(names, "command_type", "left").withColumn(
        "command_name", F.coalesce(F.col("command_name"), F.lit("unknown")))


def statement_snapshots(snaps, db_instances, servers):
    """Snapshots matched to their instance startup, with UTC time and interval."""
    spine = with_utc_time(snapshot_spine(snaps), servers)
    return with_instance(spine, db_instances).select(
        *SNAPSHOT, "time", "startup_time", F.col("uninterrupted_s").alias("elapsed_s"),
        "db_name", "host_name")


def statement_deltas(df, key, counters=STATEMENT_COUNTERS):
    """Each counter minus the key's previous row (missing or NULL previous = 0)."""
    return counter_deltas(df, key, counters, first="zero")


SUMMARY_COLUMNS = ["server", "time", "snap_id", "db_name", "host_name", "command_name", "sql_id",
                   "old_hash_value", "text_subset", "module", "elapsed_s", *STATEMENT_COUNTERS]


def on_snapshots(rows, snaps, db_instances, servers):
    """Cursor rows with their snapshot's UTC time, interval, incarnation and labels.

    Rows meet the snapshot spine first, then the small incarnation and server lookups,
    so each join's build side is chosen by its own size.
    """
    spine = snapshot_spine(snaps).select(
        *SNAPSHOT, "snap_time", "startup_time", F.col("uninterrupted_s").alias("elapsed_s"))
    rows = with_instance(rows.join(spine, SNAPSHOT), db_instances)
    return rows.join(servers.select("server", "time_zone"), "server").withColumn(
        "time", local_to_utc("snap_time", "time_zone"))


def sql_summary(snaps, db_instances, sql_stats, command_types, servers, corrected=False):
    """Per-interval deltas of the 16 statement counters for every captured cursor."""
    known = statement_snapshots(snaps, db_instances, servers)
    series = [*CURSOR, "_part"]
    if corrected:
        rows = with_snapshots(sql_stats, known, CURSOR).filter(F.col("startup_time").isNotNull())
        d = statement_deltas(rows.withColumn("cumulative_executions", F.col("executions")), series + ["startup_time"]).filter(
            (F.col("elapsed_s") > 0) & (F.col("cumulative_executions") > 0))
    else:
        rows = with_snapshots(sql_stats.filter(F.col("executions") > 0), known, CURSOR)
        d = statement_deltas(rows.filter(F.col("elapsed_s") > 0), series)
    return with_command_name(d, command_types).select(*SUMMARY_COLUMNS)


def latest_interval_time(snaps, db_instances, sql_stats, servers):
    """Latest ``time`` of ``sql_summary``, in either form, without taking deltas.

    Deltas keep every row, so the summary's times are those of snapshots with an
    interval (``elapsed_s > 0``) and a cursor row with executions above 0.  A
    semi-join of the snapshot spine with those snapshot keys finds them without
    shuffling the cursor rows by cursor.  Returns one scalar.
    """
    ran = sql_stats.filter(F.col("executions") > 0).select(*SNAPSHOT)
    spine = statement_snapshots(snaps, db_instances, servers).filter(F.col("elapsed_s") > 0)
    return spine.join(ran, SNAPSHOT, "left_semi").agg(F.max("time")).first()[0]


def _sums():
    return [
        F.sum("elapsed_time").alias("s_elapsed_time"),
        F.sum("executions").alias("s_executions"),
        F.sum("elapsed_s").alias("s_elapsed_s"),
        F.sum("rows_processed").alias("s_rows_processed"),
        F.sum("buffer_gets").alias("s_buffer_gets"),
        F.sum("disk_reads").alias("s_disk_reads"),
        F.sum("fetches").alias("s_fetches"),
    ]


def _ratios():
    """Execution count and per-execution ratios over summed deltas, rounded exactly."""
    exe = F.col("s_executions")
    return [
        exe.alias("exe"),
        round_div(exe * 3600, F.col("s_elapsed_s")).alias("exe_per_hour"),
        round_div("s_rows_processed", exe).alias("rows_per_exe"),
        round_div("s_buffer_gets", exe).alias("gets_per_exe"),
        round_div("s_disk_reads", exe).alias("disk_per_exe"),
        round_div("s_rows_processed", "s_fetches").alias("rows_per_fetch"),
    ]


def executed(summary, start=None, end=None):
    return summary.filter((F.col("executions") > 0) & in_range("time", start, end))


def top_sql(summary, start=None, end=None, n=100):
    """Top ``n`` statements per server by elapsed time, with per-execution ratios."""
    g = executed(summary, start, end).groupBy(*STATEMENT_GROUP).agg(*_sums())
    w = Window.partitionBy("server").orderBy(
        F.col("s_elapsed_time").desc(), F.col("sql_id").asc(), F.col("old_hash_value").asc(),
        F.col("command_name").asc(), F.col("text_subset").asc_nulls_first())
    ranked = g.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
    return ranked.select(
        *STATEMENT_GROUP,
        (F.col("s_elapsed_time") / F.lit(60000000.0)).alias("ela_min"),
        *_ratios(),
        F.coalesce("text_subset", "command_name", F.lit("unknown")).alias("label"))


def top_sql_bands(top):
    """Dashboard colour bands of the top statements' execution rate and rows/exe."""
    return top.select(
        *STATEMENT_GROUP,
        threshold_band("exe_per_hour", [60, 3600, 36000, 360000]).alias("exe_per_hour_band"),
        threshold_band("rows_per_exe", [1, 50, 100]).alias("rows_per_exe_band"))


def execution_rate(summary, start=None, end=None):
    """Executions per second by command type at each snapshot of the last day of a range.

    The last day starts 24 hours before midnight of ``end``'s date, so it covers 24
    to 48 hours.  Groups whose exact rate is not above 1 are dropped.
    """
    return command_rates(trailing_day(executed(summary, start, end), end))


def command_rates(executed_rows):
    """Executions per second by command type at each snapshot, where above 1."""
    g = executed_rows.groupBy("server", "time", "command_name").agg(
        F.sum("executions").alias("exe"), F.max("elapsed_s").alias("secs"))
    return g.filter(F.col("exe") > F.col("secs")).select(
        "server", "time", "command_name", round_div("exe", "secs").alias("exe_per_s"))


def _one_statement(summary, sql_id, start=None, end=None):
    return time_range(select_statement(summary, sql_id), start, end)


def statement_header(summary, sql_id, start=None, end=None):
    """Identifying columns of one statement per server: its row with the lowest snap_id."""
    first = _one_statement(summary, sql_id, start, end).groupBy("server").agg(
        F.min(F.struct("snap_id", "old_hash_value", "text_subset")).alias("f"))
    return first.select("server", F.lit(sql_id).alias("sql_id"), "f.old_hash_value",
                        "f.text_subset", "f.snap_id")


def statement_profile(summary, sql_id, server_names, start=None, end=None):
    """Profile of one statement for each server of ``server_names`` (a one-column frame).

    Servers where the statement did not run get NULL metrics.
    """
    rows = _one_statement(summary, sql_id, start, end).filter(F.col("executions") > 0)
    g = rows.groupBy("server").agg(*_sums())
    return server_names.select("server").dropDuplicates().join(g, "server", "left").select(
        "server", (F.col("s_elapsed_time") / F.lit(1000.0)).alias("ela_ms"), *_ratios())


def statement_history(summary, sql_id, start=None, end=None):
    """Per-interval figures of one statement at each snapshot in range."""
    return _one_statement(summary, sql_id, start, end).select(
        "server", "time", "executions", "rows_processed", "buffer_gets", "disk_reads",
        "fetches")


def command_mix(summary):
    """Daily executions, elapsed and CPU time per command type and server."""
    rows = summary.filter(F.col("executions") > 0).withColumn("day", F.to_date("time"))
    return rows.groupBy("server", "day", "command_name").agg(
        F.sum("executions").alias("executions"),
        F.sum("elapsed_time").alias("elapsed_us"),
        F.sum("cpu_time").alias("cpu_us"),
        F.countDistinct("sql_id").alias("statements"))


def module_workload(summary, start=None, end=None):
    """Workload per application module and server, with its share of elapsed time."""
    g = executed(summary, start, end).groupBy("server", "module").agg(
        F.sum("executions").alias("executions"),
        F.sum("elapsed_time").alias("elapsed_us"),
        F.sum("cpu_time").alias("cpu_us"),
        F.sum("buffer_gets").alias("buffer_gets"),
        F.countDistinct("sql_id").alias("statements"))
    total = F.sum("elapsed_us").over(Window.partitionBy("server"))
    return g.withColumn(
        "share", F.when(total != 0, F.col("elapsed_us") / total).cast("double"))


def statement_fleet_spread(summary):
    """Statements seen on two or more servers, with fleet totals and the top server."""
    per_server = summary.filter(F.col("executions") > 0).groupBy("sql_id", "server").agg(
        F.sum("executions").alias("executions"), F.sum("elapsed_time").alias("elapsed_us"))
    g = per_server.groupBy("sql_id").agg(
        F.count("*").alias("servers"),
        F.sum("executions").alias("executions"),
        F.sum("elapsed_us").alias("elapsed_us"),
        F.min(F.struct((-F.col("elapsed_us")).alias("neg"), F.col("server"))).alias("top"))
    return g.filter(F.col("servers") >= 2).select(
        "sql_id", "servers", "executions", "elapsed_us",
        F.col("top.server").alias("top_server"),
        F.when(F.col("elapsed_us") != 0,
               (-F.col("top.neg")) / F.col("elapsed_us")).cast("double").alias("top_server_share"))


def negative_cursor_deltas(snaps, sql_stats):
    """Cursor rows whose cumulative executions fell below the previous capture."""
    inc = snaps.dropDuplicates(SNAPSHOT).select(*SNAPSHOT, "startup_time")
    key = CURSOR + ["startup_time"]
    rows = drop_repeats(sql_stats.join(inc, SNAPSHOT), key, ["snap_id"])
    w = Window.partitionBy(*key).orderBy("snap_id")
    d = rows.select(*CURSOR, "snap_id", "executions",
                    F.lag("executions").over(w).alias("previous_executions"))
    return d.filter(F.col("executions") < F.col("previous_executions")).select(
        *INSTANCE, "sql_id", "old_hash_value", "address", "snap_id", "executions",
        "previous_executions")


def approx_distinct_statements(sql_stats, snaps, relative_error=0.01):
    """Estimated distinct statements per server and local calendar day (HyperLogLog++)."""
    days = snaps.dropDuplicates(SNAPSHOT).select(*SNAPSHOT, F.to_date("snap_time").alias("day"))
    rows = sql_stats.select(*SNAPSHOT, "sql_id").join(days, SNAPSHOT)
    return rows.groupBy("server", "day").agg(
        F.approx_count_distinct("sql_id", rsd=relative_error).cast("double")
         .alias("distinct_sql_ids"))


def heavy_statements(summary, min_share=0.01):
    """Statements holding at least ``min_share`` of fleet-wide elapsed time.

    Returns the per-statement totals (to be materialised once) and a function that,
    given the fleet total, yields ``(sql_id, est_share)``.
    """
    rows = summary.filter((F.col("executions") > 0) & (F.col("elapsed_time") > 0))
    per_statement = rows.groupBy("sql_id").agg(F.sum("elapsed_time").alias("elapsed_us"))

    def finish(totals, fleet_total):
        if not fleet_total:
            return totals.limit(0).select("sql_id", F.lit(0.0).alias("est_share"))
        share = F.col("elapsed_us") / F.lit(float(fleet_total))
        return totals.filter(share >= min_share).select("sql_id", share.alias("est_share"))

    return per_statement, finish


def corrected_cursor_deltas(snaps, sql_stats):
    """Restart-safe cursor deltas keyed by snapshot (with dbid and instance_number).

    Rows are those of the corrected summary before labelling: intervals with
    ``elapsed_s > 0`` and cumulative executions above 0.
    """
    spine = snapshot_spine(snaps).select(
        *SNAPSHOT, "startup_time", F.col("uninterrupted_s").alias("elapsed_s"))
    rows = sql_stats.join(spine, SNAPSHOT).withColumn(
        "cumulative_executions", F.col("executions"))
    return statement_deltas(rows, CURSOR + ["startup_time"]).filter(
        (F.col("elapsed_s") > 0) & (F.col("cumulative_executions") > 0))


def cursor_work(snaps, sql_stats):
    """What each cursor did in every interval, keyed by snapshot: executions, elapsed_time.

    Like ``corrected_cursor_deltas``, but a cursor that was reloaded, so that either
    counter fell, has counted from zero since: its new values are the work done.
    """
    spine = snapshot_spine(snaps).select(
        *SNAPSHOT, "startup_time", F.col("uninterrupted_s").alias("elapsed_s"))
    rows = sql_stats.join(spine, SNAPSHOT).dropDuplicates([*CURSOR, "startup_time", "snap_id"])
    w = Window.partitionBy(*CURSOR, "startup_time").orderBy("snap_id")
    counters = ["executions", "elapsed_time"]
    rows = rows.withColumns({f"_{c}": F.coalesce(F.lag(c).over(w), F.lit(0)) for c in counters})
    reloaded = (F.col("executions") < F.col("_executions")) | (
        F.col("elapsed_time") < F.col("_elapsed_time"))
    work = {c: F.col(c) - F.when(reloaded, 0).otherwise(F.col(f"_{c}")) for c in counters}
    return rows.filter(F.col("elapsed_s") > 0).select(
        *SNAPSHOT, "sql_id", "old_hash_value", *[v.alias(c) for c, v in work.items()])
