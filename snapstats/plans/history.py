"""Scheduled job that keeps the charts' figures after their snapshots have expired."""

import os

from pyspark.sql import functions as F

from snapstats.functions import local_to_utc
from snapstats.operators import activity, statements, summaries
from snapstats.plans.dashboards import read_relation
from snapstats.plans.refresh import refresh_derived_tables
from snapstats.session import shared_dir
from snapstats.sources.expire import expired_until
from snapstats.sources.tables import HISTORY_LAYOUT, Tables
from snapstats.sources.versions import publish_version, read_version


def chart_points(events, summary):
    """Points of the load and the execution chart over all times, from the stored relations."""
    load = activity.activity_by_class(events).select(
        "server", F.lit("activity").alias("panel"), "time", F.col("wait_class").alias("series"),
        F.col("sessions").alias("value"))
    rates = statements.command_rates(statements.executed(summary)).select(
        "server", F.lit("executions").alias("panel"), "time", F.col("command_name").alias("series"),
        F.col("exe_per_s").cast("decimal(18,2)").alias("value"))
    return load.unionByName(rates)


def summarise(spark, history, relations, target):
    """Bring the daily summaries under ``target`` up to date, and return the monthly figures.

    ``history`` and ``relations`` are the folders that a merge and a refresh keep.  Late
    snapshots correct the days they touch.  Days up to the one at which ``history`` was cut
    by an expiry stay as they were.
    """
    days = summaries.daily_summaries(chart_points(
        read_relation(spark, relations, "system_events"), read_relation(spark, relations, "sql_summary")))
    stored = read_version(spark, target).get("daily")
    cutoffs = expired_until(spark, history)
    if cutoffs is not None:
        zones = Tables(spark, history, HISTORY_LAYOUT).servers.select("server", "time_zone").distinct()
        cutoffs = cutoffs.join(zones, "server").select("server", local_to_utc("cutoff", "time_zone").alias("cutoff"))
        days = summaries.corrected_days(days, days.limit(0) if stored is None else stored, cutoffs)
    publish_version(spark, target, {"daily": days})
    return summaries.monthly_figures(read_version(spark, target)["daily"])


def monthly_load_history(spark, root, target=None):
    """Merge the exports under ``root`` and return the monthly figures of the charts' series.

    ``target`` defaults to a new folder under the session's checkpoint folder.
    """
    target = target or shared_dir(spark, "monthly")
    refresh_derived_tables(spark, root, target)
    return summarise(spark, os.path.join(target, "merged", "history"), os.path.join(target, "relations"),
                     os.path.join(target, "summaries"))
