"""Load-chart jobs: snapshot intervals, wait deltas, active sessions and charts."""

from snapstats.operators import activity, counters
from snapstats.plans.common import tables


def snapshot_intervals(spark, root):
    """Seconds since each instance's preceding snapshot."""
    return counters.snapshot_intervals(tables(spark, root).snaps)


def uninterrupted_intervals(spark, root):
    """Interval lengths that are void across an instance restart."""
    return counters.uninterrupted_intervals(tables(spark, root).snaps)


def restart_log(spark, root):
    """Every instance incarnation with its first and last snapshot."""
    return counters.restart_log(tables(spark, root).snaps)


def snapshot_gaps(spark, root):
    """Intervals much longer than the instance's usual spacing."""
    return counters.snapshot_gaps(tables(spark, root).snaps)


def wait_event_deltas(spark, root):
    """Per-interval wait deltas of every known event."""
    t = tables(spark, root)
    return activity.wait_event_deltas(t.sys_events, t.event_names)


def time_deltas(spark, root):
    """Wait, CPU and DB time per instance and snapshot in seconds."""
    t = tables(spark, root)
    return activity.time_deltas(t.sys_events, t.event_names, t.sys_stats)


def _system_events(spark, root, corrected, servers=None):
    t = tables(spark, root, servers)
    return activity.system_events(t.snaps, t.sys_events, t.event_names, t.sys_stats,
                                  t.servers, corrected=corrected)


def system_events(spark, root):
    """Active sessions per event and snapshot, as the monitoring source defines them."""
    return _system_events(spark, root, corrected=False)


def system_events_corrected(spark, root):
    """Active sessions per event and snapshot with restart-safe deltas and a true residual."""
    return _system_events(spark, root, corrected=True)


def system_events_by_host(spark, root):
    """Legacy load relation labelled with database and host name."""
    t = tables(spark, root)
    return activity.system_events_by_host(t.snaps, t.db_instances, t.sys_events,
                                          t.event_names, t.sys_stats)


def activity_by_class(spark, root, start=None, end=None, classes=None, servers=None):
    """Load chart: active sessions per wait class at each snapshot time.

    ``servers`` names one or several servers (default: the fleet); only theirs is read.
    """
    return activity.activity_by_class(_system_events(spark, root, False, servers), start, end, classes)


def activity_by_class_corrected(spark, root, start=None, end=None, classes=None, servers=None):
    """Load chart over the corrected session figures."""
    return activity.activity_by_class(_system_events(spark, root, True, servers), start, end, classes)


def db_time_breakdown(spark, root):
    """DB time split into CPU, waits and unaccounted time per snapshot."""
    t = tables(spark, root)
    return activity.db_time_breakdown(t.snaps, t.sys_events, t.event_names, t.sys_stats)


def load_profile(spark, root):
    """Per-second rates of every system statistic."""
    t = tables(spark, root)
    return activity.load_profile(t.snaps, t.sys_stats)


def unknown_wait_events(spark, root):
    """Wait events missing from the event lookup."""
    t = tables(spark, root)
    return activity.unknown_wait_events(t.sys_events, t.event_names)


def collection_freshness(spark, root, as_of=None):
    """Latest snapshot per instance and its lag behind ``as_of`` (UTC).

    ``as_of`` defaults to the latest snapshot time of the fleet, read as UTC.
    """
    t = tables(spark, root)
    if as_of is None:
        from snapstats.plans.common import latest
        as_of = latest(t.snaps, "snap_time")
    return counters.collection_freshness(t.snaps, t.servers, as_of)
