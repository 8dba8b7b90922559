"""Scheduled publication of the derived relations as fleet-wide views."""

from functools import reduce

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapstats.operators import activity, exec_plans, fleet, statements, text
from snapstats.plans.common import tables
from snapstats.schemas import STATEMENT_COUNTERS
from snapstats.session import shared_dir
from snapstats.sources.federation import fleet_table
from snapstats.sources.live import by_position
from snapstats.sources.versions import publish_version, read_version

#: Columns of every view, in order.
VIEWS = {
    "database_instance": "server string, version string, platform_name string, instance_name string, "
                         "db_name string, host_name string, startup_time date",
    "system_events": "server string, time timestamp_ntz, elapsed_s bigint, snap_id bigint, "
                     "sessions decimal(18,2), status string, wait_class string, event string",
    "sql_summary": "server string, time timestamp_ntz, snap_id bigint, db_name string, host_name string, "
                   "command_name string, sql_id string, old_hash_value bigint, text_subset string, "
                   "module string, elapsed_s bigint, " + ", ".join(f"{c} bigint" for c in STATEMENT_COUNTERS),
    "sql_plan": "server string, sql_id string, plan_hash_value bigint, plan_table_output string, "
                "last_active_time date, plan string",
    "sql_text": "server string, sql_id string, piece int, sql_text string, last_snap_time date",
    "xxxdatabase_instances": "server string, time timestamp_ntz, db_name string, host_name string, "
                             "platform_name string, instance_name string, version string",
    "xxsystem_events": "server string, time timestamp_ntz, db_name string, host_name string, "
                       "sessions decimal(18,2), status string, wait_class string, event string",
}


def relation_views(t):
    """``{view: DataFrame}`` over a table set, for readable servers only."""
    rows = {
        "database_instance": fleet.database_instance(t.db_instances, t.current_instances),
        "system_events": activity.system_events(t.snaps, t.sys_events, t.event_names, t.sys_stats, t.servers),
        "sql_summary": statements.sql_summary(t.snaps, t.db_instances, t.sql_stats, t.command_types, t.servers),
        "sql_plan": exec_plans.sql_plan_view(t.plan_usage, t.plan_lines),
        "sql_text": text.sql_text_view(t.sql_text_pieces, t.snaps),
        "xxxdatabase_instances": fleet.instance_history(t.db_instances),
        "xxsystem_events": activity.system_events_by_host(
            t.snaps, t.db_instances, t.sys_events, t.event_names, t.sys_stats),
    }
    return {name: by_position(fleet_table(rows[name], t.servers), StructType.fromDDL(columns))
            for name, columns in VIEWS.items()}


def filled_columns(name, rows):
    """One row per column of a view: its place, the view's rows, and those where it isn't NULL."""
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in rows.columns])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("view_name"), F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                 F.col("_rows").alias("rows"), F.col(c).alias("filled"))
        for i, c in enumerate(rows.columns, start=1)])))


def publish_relation_views(spark, root, target=None):
    """Publish the seven derived relations under ``target`` and report how full they are.

    Readers open them with ``sources.versions.register_views``.  They see the former
    publication until this one is complete.  Servers that can't be read, or are no longer
    registered, have no rows in it.  ``target`` defaults to a new folder under the
    session's checkpoint folder.
    """
    target = target or shared_dir(spark, "views")
    publish_version(spark, target, relation_views(tables(spark, root)))
    return reduce(lambda a, b: a.unionByName(b), [
        filled_columns(name, rows) for name, rows in read_version(spark, target).items()])
