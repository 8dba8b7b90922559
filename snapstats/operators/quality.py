"""Data-quality counts of the snapshot-keyed exports."""

from functools import reduce

from pyspark.sql import functions as F

from snapstats.schemas import SNAPSHOT

SNAPSHOT_KEYED = ["snaps", "sys_events", "sys_stats", "sql_stats", "plan_usage"]


def export_quality(name, df, snaps):
    """Rows, exact repeats and orphan rows (no snapshot) per server of one export."""
    distinct = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    if name == "snaps":
        flagged = distinct.withColumn("_orphan", F.lit(0))
    else:
        keys = snaps.select(*SNAPSHOT).distinct().withColumn("_known", F.lit(1))
        flagged = distinct.join(keys, SNAPSHOT, "left").withColumn(
            "_orphan", F.when(F.col("_known").isNull(), 1).otherwise(0))
    return flagged.groupBy("server").agg(
        F.sum("_copies").alias("rows"),
        (F.sum("_copies") - F.count("*")).alias("repeated_rows"),
        F.sum("_orphan").cast("bigint").alias("orphan_rows"),
    ).select(F.lit(name).alias("table_name"), "server", "rows", "repeated_rows", "orphan_rows")


def export_quality_report(frames):
    """``frames`` maps each snapshot-keyed table name to its DataFrame."""
    snaps = frames["snaps"]
    parts = [export_quality(name, frames[name], snaps) for name in SNAPSHOT_KEYED]
    return reduce(lambda a, b: a.unionByName(b), parts)
