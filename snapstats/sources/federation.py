"""Fleet federation: align per-server relations by column name and publish them.

Monitored databases are read one source at a time; a fleet-wide relation is their
union with a leading ``server`` column.  Columns are matched by name, ordered by
their earliest position in any source (ties by name) and NULL where a source
lacks them.  Unreadable servers are left out instead of failing the job.
"""

from functools import reduce

from pyspark.sql import functions as F

ADDED_MESSAGE = " (added sucessfully)"  # text reported for a newly added, readable server


def union_sources(frames_by_server):
    """Union one relation over servers, ``{server: DataFrame}``, aligned by column name."""
    if not frames_by_server:
        raise ValueError("no sources to union")
    position, kind = {}, {}
    for df in frames_by_server.values():
        for i, field in enumerate(df.schema.fields):
            if field.name == "server":
                continue
            position[field.name] = min(position.get(field.name, i), i)
            kind.setdefault(field.name, field.dataType)
    columns = sorted(position, key=lambda c: (position[c], c))

    def aligned(server, df):
        present = set(df.columns)
        return df.select(
            F.lit(server).alias("server"),
            *[(F.col(c) if c in present else F.lit(None)).cast(kind[c]).alias(c)
              for c in columns])

    parts = [aligned(s, df) for s, df in frames_by_server.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def source_coverage(frames_by_table):
    """``(server, table_name)`` for every table with at least one row of that server."""
    parts = [df.select("server").distinct().withColumn("table_name", F.lit(name))
             for name, df in frames_by_table.items()]
    return reduce(lambda a, b: a.unionByName(b), parts).select("server", "table_name")


def readable_servers(servers):
    return servers.filter(F.col("probe_error").isNull()).select("server")


def fleet_table(df, servers):
    """Rows of readable servers only, ``server`` first."""
    keep = df.join(readable_servers(servers), "server", "left_semi")
    return keep.select("server", *[c for c in df.columns if c != "server"])


def publish_report(servers, added=()):
    """One row per registered server: the message and whether it was published."""
    readable = F.col("probe_error").isNull()
    is_added = F.col("server").isin(list(added)) if added else F.lit(False)
    return servers.select(
        "server",
        F.when(readable & is_added, F.lit(ADDED_MESSAGE)).otherwise(F.lit("")).alias("message"),
        readable.alias("published"))


def publish_fleet_tables(servers, frames_by_table, target, added=()):
    """Write one fleet table per relation under ``target`` and report every server.

    Each table is replaced as a whole, so adding or dropping a server and
    publishing again gives tables that hold exactly the readable servers.
    """
    for name, df in frames_by_table.items():
        fleet_table(df, servers).write.mode("overwrite").parquet(f"{target}/{name}")
    return publish_report(servers, added)
