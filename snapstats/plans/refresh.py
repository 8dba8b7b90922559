"""Scheduled refresh of the stored load and statement relations after a merge.

The stored relations are Parquet tables partitioned by ``server`` and sorted by time.  A refresh
fingerprints each server's history (row counts and highest snapshot of the
counter tables) and the lookups that all servers share, recomputes the four relations only for servers whose
fingerprint changed, over their whole history so that deltas at the boundary
of new data use the prior snapshots, and replaces just those server partitions.
The fingerprints are written last: a run stopped midway repeats the same
deterministic work when started again and ends in the same state.
"""

import os
from functools import reduce

from pyspark.sql import functions as F

from snapstats.operators import activity, statements
from snapstats.sources.merge import HISTORY_TABLES, _exists, merge_batch, run_concurrently
from snapstats.sources.tables import HISTORY_LAYOUT, Tables
from snapstats.session import shared_dir

FINGERPRINTED = ["db_instances", "snaps", "sys_events", "sys_stats", "sql_stats"]
LOOKUPS = ["event_names", "command_types"]


class ServerSubset:
    """Tables restricted to some servers; the filter reaches each Parquet scan."""

    def __init__(self, tables, servers):
        self._tables, self._names = tables, list(servers)

    def __getattr__(self, name):
        if name.startswith("_"):
            raise AttributeError(name)
        df = self._tables[name]
        return df.filter(F.col("server").isin(self._names)) if "server" in df.columns else df

    def __getitem__(self, name):
        return getattr(self, name)


def _relations(t):
    return {
        "system_events": lambda: activity.system_events(
            t.snaps, t.sys_events, t.event_names, t.sys_stats, t.servers),
        "system_events_corrected": lambda: activity.system_events(
            t.snaps, t.sys_events, t.event_names, t.sys_stats, t.servers, corrected=True),
        "sql_summary": lambda: statements.sql_summary(
            t.snaps, t.db_instances, t.sql_stats, t.command_types, t.servers),
        "sql_summary_corrected": lambda: statements.sql_summary(
            t.snaps, t.db_instances, t.sql_stats, t.command_types, t.servers, corrected=True),
    }


RELATIONS = list(_relations(None))


def fingerprints(t):
    """Per server: row counts of the counter tables, the highest snap_id, and the lookups."""
    parts = [t[name].groupBy("server").agg(F.count(F.lit(1)).alias(f"n_{name}"))
             for name in FINGERPRINTED]
    top = t["snaps"].groupBy("server").agg(F.max("snap_id").alias("max_snap_id"))
    zones = t["servers"].select("server", "time_zone")
    out = reduce(lambda a, b: a.join(b, "server", "full"), parts + [top, zones])
    for name in LOOKUPS:  # a change of a lookup concerns every server
        rows = F.sum(F.xxhash64(*t[name].columns).cast("decimal(38,0)")).cast("string")
        out = out.withColumn(f"of_{name}", F.lit(t[name].agg(rows).first()[0]).cast("string"))
    return out


def refresh(spark, history_root, target, relations=RELATIONS):
    """Bring the stored relations under ``target`` up to date with ``history_root``."""
    t = Tables(spark, history_root, HISTORY_LAYOUT)
    current = fingerprints(t)
    fp_path = os.path.join(target, "_fingerprints")
    cols = [c for c in current.columns if c != "server"]
    if _exists(spark, fp_path):
        prior = spark.read.parquet(fp_path)
        same = reduce(lambda a, b: a & b,
                      [current[c].eqNullSafe(prior[c]) for c in cols])
        changed = current.join(prior, current["server"] == prior["server"], "left").filter(
            prior["server"].isNull() | ~same).select(current["server"])
    else:
        changed = current.select("server")
    servers = [r["server"] for r in changed.collect()]
    if servers:
        subset = _relations(ServerSubset(t, servers))

        def rewrite(name):
            # a copy, as Spark would guess the type of a column kept in paths only; sorted by
            # time, so that readers of a range skip the other parts of a file
            (subset[name]().withColumn("_server", F.col("server"))
             .sortWithinPartitions("_server", "time").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("_server").parquet(os.path.join(target, name)))

        run_concurrently(rewrite, list(relations))
    if list(relations) == RELATIONS:
        current.write.mode("overwrite").parquet(fp_path)
    return servers


def stored_counts(spark, history_root, target):
    """Rows of each stored relation per readable server (0 when it has none)."""
    t = Tables(spark, history_root, HISTORY_LAYOUT)
    readable = t.servers.filter(F.col("probe_error").isNull()).select("server")
    parts = []
    for name in RELATIONS:
        path = os.path.join(target, name)
        if _exists(spark, path):
            counts = spark.read.parquet(path).groupBy("server").agg(
                F.count(F.lit(1)).alias("rows"))
        else:
            counts = spark.createDataFrame([], "server string, rows bigint")
        parts.append(readable.join(counts, "server", "left").select(
            "server", F.lit(name).alias("table_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def refresh_derived_tables(spark, root, target=None):
    """Merge the exports under ``root`` into history, refresh the stored relations.

    ``target`` defaults to a new folder under the session's checkpoint folder.
    Returns the rows of each stored relation per readable server.
    """
    target = target or shared_dir(spark, "derived")
    history_root = os.path.join(target, "merged")
    exports = Tables(spark, root)
    merge_batch(spark, {name: exports[name] for name in HISTORY_TABLES}, history_root)
    history = os.path.join(history_root, "history")
    refresh(spark, history, os.path.join(target, "relations"))
    return stored_counts(spark, history, os.path.join(target, "relations"))
