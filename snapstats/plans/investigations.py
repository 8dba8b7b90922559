"""Jobs that explain load: incidents, slower days, busy objects and uncached literals."""

from snapstats.operators import activity, investigations, statements
from snapstats.operators.counters import uninterrupted_intervals
from snapstats.plans.common import tables
from snapstats.plans.statements import sql_summary_corrected
from snapstats.plans.text import plan_regressions
from snapstats.schemas import INSTANCE
from snapstats.session import shared_dir


def compare_periods(spark, root, end=None, hours=24, days_back=7):
    """Why a day was slower than the same day a week before, by statement.

    ``end`` (UTC) defaults to the latest statement interval.
    """
    if end is None:
        t = tables(spark, root)
        end = statements.latest_interval_time(t.snaps, t.db_instances, t.sql_stats, t.servers)
    return investigations.compare_periods(sql_summary_corrected(spark, root), end, hours, days_back)


def load_incidents(spark, root):
    """Periods far busier than usual, with the event and the statement that led each."""
    t = tables(spark, root)
    breakdown = activity.db_time_breakdown(t.snaps, t.sys_events, t.event_names, t.sys_stats)
    # few rows that three parts of the report read, so they are found once
    path = shared_dir(spark, "busy-snapshots")
    investigations.busy_snapshots(breakdown, t.snaps).write.parquet(path)
    return investigations.load_incidents(
        spark.read.parquet(path), activity.event_wait_time(t.snaps, t.sys_events, t.event_names), _known_work(t))


def _known_work(t):
    """Cursor deltas as in the statement summary: for known instance startups and servers."""
    return statements.corrected_cursor_deltas(t.snaps, t.sql_stats).join(
        t.db_instances, [*INSTANCE, "startup_time"], "left_semi").join(t.servers, "server", "left_semi")


def statement_wait_links(spark, root):
    """Which statements' activity rises and falls with each wait class of an instance."""
    t = tables(spark, root)
    return investigations.statement_wait_links(
        uninterrupted_intervals(t.snaps).filter("elapsed_s > 0"),
        activity.event_wait_time(t.snaps, t.sys_events, t.event_names), _known_work(t).filter("executions > 0"))


def object_workload(spark, root):
    """Which tables and indexes carry the workload, and how much of it scans them in full."""
    return investigations.object_workload(tables(spark, root).plan_lines, plan_regressions(spark, root))


def literal_statements(spark, root):
    """Statements cached separately only because of literals, case or spacing."""
    return investigations.literal_statements(
        tables(spark, root).sql_text_pieces, sql_summary_corrected(spark, root))
