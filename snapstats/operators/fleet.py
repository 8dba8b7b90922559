"""Fleet inventory: availability, startup history, uptime and server tags."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapstats.functions import ts_literal
from snapstats.schemas import INSTANCE

ATTRIBUTES = ["version", "platform_name", "instance_name", "db_name", "host_name"]


def available_servers(servers, db_instances):
    """One row per registered server with its latest instance startup or read error.

    The latest startup is taken across all instances of the server (ties: lowest
    instance_number).  Unreadable servers get NULL attributes and their message.
    """
    latest = db_instances.groupBy("server").agg(
        F.max_by(F.struct(*ATTRIBUTES, "startup_time"),
                 F.struct("startup_time", (-F.col("instance_number")).alias("n"))).alias("s"))
    readable = F.col("probe_error").isNull()
    j = servers.select("server", "probe_error").join(latest, "server", "left")
    def attr(name):
        return F.when(readable, F.col(f"s.{name}"))
    return j.select(
        F.col("server").alias("name"),
        attr("version").alias("version"),
        attr("platform_name").alias("platform"),
        attr("instance_name").alias("instance_name"),
        attr("db_name").alias("db_name"),
        attr("host_name").alias("host_name"),
        F.to_date(attr("startup_time")).alias("startup_time"),
        F.coalesce(F.col("probe_error"), F.lit("")).alias("error_message"))


def connected_instance(db_instances, current_instances):
    """Startups of the instance each server's connection lands on (a semi-join)."""
    current = current_instances.select(*INSTANCE)
    return db_instances.join(current, INSTANCE, "left_semi")


def database_instance(db_instances, current_instances):
    """Startup history of the connected instance, startup reduced to a date."""
    return connected_instance(db_instances, current_instances).select(
        "server", *ATTRIBUTES, F.to_date("startup_time").alias("startup_time"))


def instance_history(db_instances):
    """Every startup of every instance at full precision."""
    return db_instances.select("server", F.col("startup_time").alias("time"), "db_name",
                               "host_name", "platform_name", "instance_name", "version")


def _uptime(rows, as_of):
    w = Window.partitionBy("server").orderBy("time")
    until = F.coalesce(F.lead("time").over(w), ts_literal(as_of))
    return rows.select("server", "time",
                       (F.timestamp_diff("SECOND", F.col("time"), until) / F.lit(86400.0))
                       .alias("uptime_days"))


def instance_uptime(db_instances, current_instances, as_of, corrected=False):
    """Days each startup of the connected instance lasted, up to the next or ``as_of``.

    As the source computes it, startups are reduced to dates first, so same-day
    restarts tie.  ``corrected=True`` keeps full startup times.
    """
    rows = connected_instance(db_instances, current_instances)
    if corrected:
        rows = rows.select("server", F.col("startup_time").alias("time"))
    else:
        rows = rows.select(
            "server", F.to_date("startup_time").cast("timestamp_ntz").alias("time"))
    return _uptime(rows, as_of)


def server_tags(available):
    """Distinct versions followed by distinct platforms of the availability rows."""
    versions = available.select(F.lit("version").alias("kind"), F.col("version").alias("tag"))
    platforms = available.select(F.lit("platform").alias("kind"), F.col("platform").alias("tag"))
    return versions.distinct().unionByName(platforms.distinct())


def servers_by_tag(available, tag):
    """Servers whose current version or platform equals ``tag`` exactly."""
    hit = (F.col("version") == F.lit(tag)) | (F.col("platform") == F.lit(tag))
    return available.filter(hit).select(F.col("name").alias("server")).distinct()
