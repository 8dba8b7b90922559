"""Chart-shaped load jobs built on the load chart and session relations."""

from snapstats.operators import activity, series
from snapstats.plans.common import tables
from snapstats.plans.load import _system_events, activity_by_class, activity_by_class_corrected
from snapstats.session import shared_dir


def activity_pivot(spark, root, start=None, end=None):
    """Load chart as one row per server and time, one column per wait class."""
    return series.activity_pivot(activity_by_class(spark, root, start, end))


def activity_stack(spark, root, start=None, end=None):
    """Stacked band edges of the load chart."""
    return series.activity_stack(activity_by_class(spark, root, start, end))


def peak_sessions_by_class(spark, root, start=None, end=None):
    """Peak and mean sessions per class and server."""
    return series.peak_sessions_by_class(activity_by_class(spark, root, start, end))


def business_hours_load(spark, root, start=None, end=None):
    """Mean sessions per class inside and outside 08:00-18:00 local time."""
    return series.business_hours_load(activity_by_class(spark, root, start, end),
                                      tables(spark, root).servers)


def fleet_load_ranking(spark, root, start=None, end=None):
    """Servers ranked by average active sessions (corrected figures)."""
    return series.fleet_load_ranking(activity_by_class_corrected(spark, root, start, end))


def top_wait_events_daily(spark, root):
    """Top five timed events per server and day."""
    return series.top_wait_events_daily(_system_events(spark, root, True))


def approx_session_quantiles(spark, root, start=None, end=None):
    """Approximate session percentiles per class and server."""
    return series.approx_session_quantiles(_system_events(spark, root, True), start, end)


def wait_class_trend(spark, root):
    """Daily mean sessions per class and server against the same weekday a week earlier.

    Built on the corrected load chart, so restarts and the residual do not distort it.
    """
    return series.wait_class_trend(activity_by_class_corrected(spark, root))


def forecast_load(spark, root):
    """Hourly load expected of every instance for the coming week, with a test on the last."""
    t = tables(spark, root)
    breakdown = activity.db_time_breakdown(t.snaps, t.sys_events, t.event_names, t.sys_stats)
    # one small row per instance and hour, found once
    path = shared_dir(spark, "hourly-load")
    series.hourly_load(breakdown, t.snaps).write.parquet(path)
    return series.forecast_load(spark.read.parquet(path))
