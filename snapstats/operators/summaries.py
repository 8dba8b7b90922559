"""Daily summaries of chart points, from which the figures of any longer range follow."""

from pyspark.sql import functions as F

# Up to this many values a quantile sketch is exact; beyond, ranks are off by about 0.1 %.
SKETCH_SIZE = 4096
SERIES = ["server", "panel", "series"]


def daily_summaries(points):
    """One row per UTC day and series of (server, panel, time, series, value).

    ``points``, ``peak`` and ``total`` add up over days, and so does ``sketch`` of the values.
    """
    return points.groupBy(*SERIES, F.to_date("time").alias("day")).agg(
        F.count("value").alias("points"), F.max("value").alias("peak"), F.sum("value").alias("total"),
        F.kll_sketch_agg_double(F.col("value").cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"))


def monthly_figures(days):
    """Number, highest, mean and 95th percentile of every series' points in a month."""
    months = days.groupBy(*SERIES, F.trunc("day", "month").alias("month")).agg(
        F.sum("points").alias("points"), F.max("peak").alias("peak"), F.sum("total").alias("total"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return months.select(
        "server", "month", "panel", "series", "points", F.col("peak").cast("double").alias("peak"),
        (F.col("total").cast("double") / F.col("points")).alias("mean"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(0.95)).alias("p95"))


def corrected_days(days, stored, cutoffs):
    """All summaries after a new run: ``days`` where history is whole, else the stored ones.

    ``cutoffs`` has the UTC time (server, cutoff) up to which a server's snapshots have
    expired.  Days up to that one keep the figures they had.
    """
    last = cutoffs.select("server", F.to_date("cutoff").alias("_last"))
    expired = F.coalesce(F.col("day") <= F.col("_last"), F.lit(False))
    fresh = days.join(last, "server", "left").filter(~expired)
    kept = stored.join(last, "server").filter(expired)
    return fresh.unionByName(kept).drop("_last")
