"""Scheduled publication of the dashboards from the stored relations.

The load chart looks back 30 days, the execution chart and the top statements 24 hours,
and the statement drill-downs six months.  The stored relations are partitioned by server
and sorted by time within, so a publication reads the chosen servers' files and, of those,
the parts that its range touches.
"""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snapstats.functions import local_to_utc, select_servers, time_range
from snapstats.operators import activity, exec_plans, statements, text
from snapstats.plans.refresh import refresh_derived_tables
from snapstats.session import shared_dir
from snapstats.sources.tables import HISTORY_LAYOUT, Tables

STATEMENT = ["server", "sql_id"]


def read_relation(spark, relations, name, servers=None):
    """A stored relation of one, several or all servers; others' files are not read."""
    path = os.path.join(relations, name)
    stored = spark.read.parquet(path).schema
    # the folder names are texts, also where all of them look like numbers
    schema = StructType([StructField("_server", StringType()) if f.name == "_server" else f for f in stored])
    rows = spark.read.schema(schema).parquet(path)
    if servers is not None:
        names = [servers] if isinstance(servers, str) else list(servers)
        rows = rows.filter(F.col("_server").isin(names))
    return rows.drop("_server")


def latest_time(t):
    """The fleet's latest snapshot time in UTC, as text; None without snapshots."""
    zones = t.servers.select("server", "time_zone")
    time = t.snaps.join(zones, "server").select(F.max(local_to_utc("snap_time", "time_zone")))
    return time.select(F.col(time.columns[0]).cast("string")).first()[0]


def publish(spark, history, relations, target, servers=None, end=None):
    """Write the dashboards' tables under ``target`` and return the chart points.

    ``history`` and ``relations`` are the folders that a merge and a refresh keep.  The
    tables are ``chart_points``, ``top_sql``, and for each top statement
    ``statement_history``, ``statement_text`` and ``statement_plans``.  ``end`` is in UTC and
    defaults to the fleet's latest snapshot time.  Values are those over the whole history,
    whatever the range and the servers.
    """
    end = end or latest_time(Tables(spark, history, HISTORY_LAYOUT)) or "1970-01-01 00:00:00"
    limit = F.lit(str(end)).cast("timestamp_ntz")
    month, day, half_year = (limit - F.expr(f"INTERVAL {span}") for span in ("30 DAYS", "24 HOURS", "6 MONTHS"))
    t = Tables(spark, history, HISTORY_LAYOUT, only=servers)
    summary = read_relation(spark, relations, "sql_summary", servers)

    def write(name, rows):
        path = os.path.join(target, name)
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    events = read_relation(spark, relations, "system_events", servers)
    load = activity.activity_by_class(events, month, limit).select(
        "server", F.lit("activity").alias("panel"), "time", F.col("wait_class").alias("series"),
        F.col("sessions").cast("double").alias("value"))
    rate = statements.execution_rate(summary, day, limit).select(
        "server", F.lit("executions").alias("panel"), "time", F.col("command_name").alias("series"),
        F.col("exe_per_s").cast("double").alias("value"))
    points = write("chart_points", load.unionByName(rate))

    top = write("top_sql", statements.top_sql(summary, day, limit)).select(*STATEMENT).distinct()
    write("statement_history", time_range(summary, half_year, limit).join(top, STATEMENT, "left_semi").select(
        *STATEMENT, "time", "executions", "rows_processed", "buffer_gets", "disk_reads", "fetches"))
    write("statement_text", text.sql_text_view(t.sql_text_pieces, t.snaps).join(top, STATEMENT, "left_semi").select(
        *STATEMENT, F.col("last_snap_time").alias("time"), "piece", "sql_text"))
    write("statement_plans", exec_plans.sql_plan_view(t.plan_usage, t.plan_lines).join(top, STATEMENT, "left_semi").select(
        *STATEMENT, F.col("last_active_time").alias("time"), "plan_hash_value", "plan", "plan_table_output"))
    return points


def publish_dashboards(spark, root, target=None, servers=None, end=None):
    """Merge the exports under ``root``, refresh the stored relations and publish from them.

    ``target`` defaults to a new folder under the session's checkpoint folder.
    """
    target = target or shared_dir(spark, "dashboards")
    refresh_derived_tables(spark, root, target)
    return publish(spark, os.path.join(target, "merged", "history"), os.path.join(target, "relations"),
                   os.path.join(target, "published"), servers, end)
