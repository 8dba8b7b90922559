"""Fleet inventory jobs."""

from pyspark.sql import functions as F

from snapstats.operators import fleet
from snapstats.plans.common import latest, tables


def available_servers(spark, root):
    """One row per registered server with its latest startup or its read error."""
    t = tables(spark, root)
    return fleet.available_servers(t.servers, t.db_instances)


def database_instance(spark, root):
    """Startup history of each server's connected instance, as dates."""
    t = tables(spark, root)
    return fleet.database_instance(t.db_instances, t.current_instances)


def instance_history(spark, root):
    """Every startup of every instance."""
    return fleet.instance_history(tables(spark, root).db_instances)


def _as_of(t, as_of):
    return as_of if as_of is not None else latest(t.snaps, "snap_time")


def instance_uptime(spark, root, as_of=None):
    """Uptime days per startup from startup dates; ``as_of`` defaults to the last snapshot."""
    t = tables(spark, root)
    return fleet.instance_uptime(t.db_instances, t.current_instances, _as_of(t, as_of))


def instance_uptime_corrected(spark, root, as_of=None):
    """Uptime days per startup at full time precision."""
    t = tables(spark, root)
    return fleet.instance_uptime(t.db_instances, t.current_instances, _as_of(t, as_of),
                                 corrected=True)


def server_tags(spark, root):
    """Distinct versions and platforms for choosing servers."""
    return fleet.server_tags(available_servers(spark, root))


def servers_by_tag(spark, root, tag=None):
    """Servers whose version or platform equals ``tag`` (default: the lowest version)."""
    available = available_servers(spark, root)
    if tag is None:
        tag = available.agg(F.min("version")).first()[0]
    return fleet.servers_by_tag(available, tag)
