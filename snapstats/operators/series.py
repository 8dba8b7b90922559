"""Chart-shaped views of the load: pivot, stacking, legend figures and rankings."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapstats.functions import business_hours, hundredths, in_range, round_div, utc_to_local
from snapstats.schemas import INSTANCE, SNAPSHOT

# Wait classes with a column of their own in the wide load table, and the columns.
PIVOT_CLASSES = [
    ("CPU", "aas_cpu"), ("User I/O", "aas_user_io"), ("System I/O", "aas_system_io"),
    ("Commit", "aas_commit"), ("Concurrency", "aas_concurrency"),
    ("Application", "aas_application"), ("Configuration", "aas_configuration"),
    ("Network", "aas_network"), ("Other", "aas_other"), ("Cluster", "aas_cluster"),
    ("Administrative", "aas_administrative"), ("Scheduler", "aas_scheduler"),
    ("Queueing", "aas_queueing"),
]


def pivot_series(df, keys, label, value, labels, names=None):
    """Long rows to one column per label in ``labels``; missing points stay NULL.

    Listing the labels keeps the pivot to one aggregation (no distinct pass).
    """
    names = names or labels
    wide = df.groupBy(*keys).pivot(label, list(labels)).agg(F.first(value))
    kind = df.schema[value].dataType
    return wide.select(*keys, *[F.col(f"`{lab}`").cast(kind).alias(name)
                                for lab, name in zip(labels, names)])


def stack_series(df, keys, label, value, lower="lower", upper="upper"):
    """Lower and upper edge of each series in a stacked total, in label order."""
    w = Window.partitionBy(*keys).orderBy(label)
    below = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, -1))
    low = F.coalesce(below, F.lit(0)).cast("decimal(28,2)")
    return df.select(*keys, label, low.alias(lower),
                     (low + F.col(value)).cast("decimal(28,2)").alias(upper))


def reduce_series(df, keys, value, how=("count", "max", "mean")):
    """One figure per series: ``count`` (points), ``max`` (peak) and ``mean``."""
    aggs = {"count": F.count("*").alias("points"),
            "max": F.max(value).alias("peak"),
            "mean": F.avg(F.col(value).cast("double")).alias("mean")}
    return df.groupBy(*keys).agg(*[aggs[h] for h in how])


def activity_pivot(activity):
    """One row per (server, time), one sessions column per known wait class."""
    return pivot_series(activity, ["server", "time"], "wait_class", "sessions",
                        [c for c, _ in PIVOT_CLASSES], [n for _, n in PIVOT_CLASSES])


def activity_stack(activity):
    """Lower and upper edge of each class band, classes stacked in name order."""
    return stack_series(activity, ["server", "time"], "wait_class", "sessions")


def peak_sessions_by_class(activity):
    """Points, peak and mean sessions per server and class (legend figures)."""
    return reduce_series(activity, ["server", "wait_class"], "sessions")


def business_hours_load(activity, servers, start="08:00", end="18:00"):
    """Mean sessions per class inside and outside business hours, server local time."""
    zones = servers.select("server", "time_zone")
    rows = business_hours(
        activity.join(zones, "server").withColumn("local_time", utc_to_local("time", "time_zone")),
        "local_time", start, end)
    return rows.groupBy("server", "wait_class", "in_business_hours").agg(
        F.count("*").alias("points"),
        F.avg(F.col("sessions").cast("double")).alias("mean_sessions"))


def fleet_load_ranking(activity):
    """Servers ranked by average total active sessions, with peak load."""
    totals = activity.groupBy("server", "time").agg(F.sum("sessions").alias("total"))
    per_server = totals.groupBy("server").agg(
        F.count("*").alias("points"),
        F.avg(F.col("total").cast("double")).alias("avg_active"),
        F.max("total").cast("decimal(28,2)").alias("peak_active"))
    # One row per server: the fleet-wide rank runs over a table as small as the fleet.
    w = Window.orderBy(F.col("avg_active").desc())
    return per_server.withColumn("rank", F.rank().over(w).cast("int"))


def top_wait_events_daily(events, n=5):
    """Top ``n`` active events per server and UTC day by session time spent."""
    rows = events.filter(F.col("status") == "Active").withColumn("day", F.to_date("time"))
    g = rows.groupBy("server", "day", "event", "wait_class").agg(
        F.sum(F.col("sessions") * F.col("elapsed_s")).cast("decimal(38,2)").alias("db_seconds"))
    w = Window.partitionBy("server", "day").orderBy(
        F.col("db_seconds").desc(), F.col("event"), F.col("wait_class"))
    return (g.withColumn("rank", F.row_number().over(w).cast("int"))
             .filter(F.col("rank") <= n))


def approx_session_quantiles(events, start=None, end=None, accuracy=10000):
    """Approximate p50, p95 and p99 of active sessions per server and class.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a class
    with a huge number of points costs no more memory than a small one; the rank
    error is at most ``n / accuracy``.
    """
    rows = events.filter((F.col("status") == "Active") & in_range("time", start, end))
    q = F.percentile_approx("sessions", [0.5, 0.95, 0.99], accuracy)
    g = rows.groupBy("server", "wait_class").agg(F.count("*").alias("n"), q.alias("q"))
    return g.select("server", "wait_class", "n",
                    *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                      for i, name in enumerate(["p50", "p95", "p99"])])


def wait_class_trend(chart):
    """Daily mean active sessions per server and wait class, against a week earlier.

    ``chart`` is a load chart (server, time, wait_class, sessions).  A day's mean is
    the class's summed sessions over the number of chart times the server has that
    day, so a time where the class is absent counts as 0.  ``prior_mean`` is the
    same figure for the same weekday one week earlier (0 when the server was charted
    that day without the class, NULL when it was not charted); ``change`` is the
    difference.  A class charted a week earlier but not on the day has a mean of 0.

    The chart is read once: each daily mean counts for its own day and, as the prior
    mean, for the day a week later, so no self-join recomputes the chart.
    """
    per_day = Window.partitionBy("server", "day")
    rows = chart.select("server", "time", "wait_class", "sessions", F.to_date("time").alias("day")).withColumn(
        "points", F.size(F.collect_set("time").over(per_day)))
    daily = rows.groupBy("server", "day", "wait_class").agg(
        F.sum("sessions").alias("total"), F.first("points").alias("points"))
    mean = hundredths(round_div(F.col("total") * 100, F.col("points")))
    none = F.lit(None).cast("decimal(18,2)")
    both = daily.select("server", "wait_class", F.inline(F.array(
        F.struct("day", mean.alias("mean"), none.alias("prior_mean")),
        F.struct(F.date_add("day", 7).alias("day"), none.alias("mean"), mean.alias("prior_mean")))))
    out = both.groupBy("server", "day", "wait_class").agg(
        F.max("mean").alias("mean"), F.max("prior_mean").alias("prior_mean"))
    zero = F.lit(0).cast("decimal(18,2)")
    out = out.withColumns({
        "charted": F.count("mean").over(per_day) > 0,
        "prior_charted": F.count("prior_mean").over(per_day) > 0,
    }).filter("charted").select(
        "server", "day", "wait_class", F.coalesce("mean", zero).alias("mean"),
        F.when(F.col("prior_charted"), F.coalesce("prior_mean", zero)).alias("prior_mean"))
    return out.select(
        "server", "day", F.date_format("day", "EEEE").alias("weekday"), "wait_class", "mean",
        "prior_mean", (F.col("mean") - F.col("prior_mean")).cast("decimal(18,2)").alias("change"))


def hourly_load(breakdown, snaps):
    """Summed load and number of snapshots per instance and clock hour, local time."""
    times = snaps.select(*SNAPSHOT, "snap_time").dropDuplicates(SNAPSHOT)
    hour = F.to_date("snap_time").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour("snap_time"))
    return breakdown.join(times, SNAPSHOT).groupBy(*INSTANCE, hour.alias("hour")).agg(
        F.sum(F.col("aas").cast("double")).alias("total"), F.count("aas").alias("n"))


def forecast_load(hourly, horizon=168):
    """Expected load per instance and hour, for the last ``horizon`` hours and the next ones.

    The forecast is the mean load at the same hour of day, or at all hours where that one
    was never seen.  That for the last hours (``is_test``) uses earlier rows only, so it can be
    compared with ``actual_aas``.  Instances without earlier rows are left out.  ``hourly``
    comes from :func:`hourly_load` and is read several times.
    """
    ends = hourly.groupBy(*INSTANCE).agg(F.max("hour").alias("latest"))
    earlier = F.col("hour") <= F.col("latest") - F.make_dt_interval(hours=F.lit(horizon))
    spread = hourly.join(ends, INSTANCE).select(
        *INSTANCE, F.hour("hour").alias("hour_of_day"), "total", "n",
        F.explode(F.when(earlier, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False))))
        .alias("is_test"))
    by_hour = spread.groupBy(*INSTANCE, "is_test", "hour_of_day").agg(
        (F.sum("total") / F.sum("n")).alias("same_hour"))
    overall = spread.groupBy(*INSTANCE, "is_test").agg((F.sum("total") / F.sum("n")).alias("any_hour"))
    known = overall.filter("is_test").select(*INSTANCE)
    step = F.explode(F.sequence(F.lit(1 - horizon), F.lit(horizon)))
    grid = ends.join(known, INSTANCE, "left_semi").select(*INSTANCE, "latest", step.alias("step")).select(
        *INSTANCE, (F.col("latest") + F.make_dt_interval(hours=F.col("step"))).alias("hour"),
        (F.col("step") <= 0).alias("is_test")).withColumn("hour_of_day", F.hour("hour"))
    actual = hourly.select(*INSTANCE, "hour", (F.col("total") / F.col("n")).alias("actual_aas"))
    return (grid.join(actual, [*INSTANCE, "hour"], "left")
                .join(by_hour, [*INSTANCE, "is_test", "hour_of_day"], "left")
                .join(overall, [*INSTANCE, "is_test"])
                .select(*INSTANCE, "hour", "is_test", "actual_aas",
                        F.greatest(F.coalesce("same_hour", "any_hour"), F.lit(0.0)).alias("forecast_aas")))
