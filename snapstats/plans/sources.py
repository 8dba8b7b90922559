"""Source jobs: coverage, fleet publication, live reads and merges."""

import os

from snapstats.schemas import PER_SERVER
from snapstats.plans.common import tables
from snapstats.session import shared_dir
from snapstats.sources import federation
from snapstats.sources.expire import expire

FLEET_RELATIONS = ["db_instances", "current_instances", "snaps", "sys_events", "sys_stats",
                   "sql_stats", "sql_text_pieces", "plan_usage", "plan_lines"]


def source_coverage(spark, root):
    """Which servers supply rows to which per-server table."""
    t = tables(spark, root)
    return federation.source_coverage({name: t[name] for name in PER_SERVER})


def publish_fleet_tables(spark, root, target=None, added=()):
    """Publish fleet tables of readable servers under ``target`` and report each server.

    ``target`` defaults to a new folder under the session's checkpoint folder.
    """
    t = tables(spark, root)
    target = target or shared_dir(spark, "fleet")
    return federation.publish_fleet_tables(
        t.servers, {name: t[name] for name in FLEET_RELATIONS}, target, added)


def merge_snapshot_exports(spark, root, target=None):
    """Merge the exports under ``root`` into history tables under ``target``.

    ``target`` defaults to a new folder under the session's checkpoint folder,
    which makes the counts those of a merge into empty history.
    """
    from snapstats.sources.merge import HISTORY_TABLES, merge_batch

    t = tables(spark, root)
    target = target or shared_dir(spark, "history")
    return merge_batch(spark, {name: t[name] for name in HISTORY_TABLES}, target)


def expire_history(spark, root, target=None, keep_days=30):
    """Merge the exports under ``root`` into history and remove what is older than ``keep_days``.

    ``target`` defaults to a new folder under the session's checkpoint folder.
    """
    target = target or shared_dir(spark, "retention")
    merge_snapshot_exports(spark, root, target)
    return expire(spark, os.path.join(target, "history"), os.path.join(target, "kept"), keep_days)


def read_live_source(spark, root, allow_list=None):
    """Read the allow-listed tables of every registered server and report each read.

    Here every server's source is the Parquet export folder ``root``; a server whose
    last probe recorded an error is treated as unreadable.  Returns rows read per
    server and table, with the error message of unreadable servers.
    """
    from pyspark.sql import functions as F

    from snapstats.sources import live

    allow_list = allow_list or live.DEFAULT_TABLES
    registered = tables(spark, root).servers.select("server", "probe_error").collect()
    readable = [{"server": r["server"], "format": "parquet", "path": root}
                for r in registered if r["probe_error"] is None]
    fleet, status = live.read_sources(spark, readable, allow_list)
    failed = spark.createDataFrame(
        [(r["server"], r["probe_error"]) for r in registered if r["probe_error"] is not None],
        "server string, error_message string")
    report = live.source_report(spark, fleet, status.unionByName(failed), allow_list)
    return report.orderBy(F.col("server"), F.col("table_name"))

