"""Read raw snapshot tables straight from monitored databases, or from their exports.

A source is one monitored server: a JDBC URL with credentials, or a folder of
Parquet exports.  Only an allow-list of tables is read, each with its declared
schema (remote column names are lower-cased, then cast by name).  A query of one's own
gets its names and types by position.  JDBC reads use
1000-row fetches and can be split on ``snap_id``.  Every source is probed with a
one-row read; a source that fails is recorded with its message, credentials
removed, and left out of the result instead of failing the job.
"""

from functools import reduce

from pyspark.sql import functions as F

from snapstats.schemas import SCHEMAS
from snapstats.sources.federation import union_sources
from snapstats.sources.tables import read_table

DEFAULT_TABLES = ["db_instances", "snaps", "sys_events", "sys_stats", "sql_stats",
                  "sql_text_pieces", "plan_usage", "plan_lines"]
FETCH_SIZE = 1000


def _declared(df, name, server):
    """Lower-case remote names, then cast to the declared schema (absent columns NULL)."""
    df = df.toDF(*[c.lower() for c in df.columns])
    present = set(df.columns)
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name == "server":
            cols.append(F.lit(server).alias("server"))
        elif field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def by_position(rows, schema):
    """Rows under a declared list of names and types, matched by position.

    For queries whose own column names don't matter, such as computed or renamed columns.
    """
    if len(rows.columns) != len(schema):
        raise ValueError(f"{len(schema)} columns declared, but the query has {len(rows.columns)}")
    places = [f"_{i}" for i in range(len(schema))]
    return rows.toDF(*places).select(
        *[F.col(place).cast(field.dataType).alias(field.name) for place, field in zip(places, schema)])


def read_query(spark, source, query, schema, partitions=None):
    """A remote query's rows under the columns of ``schema``, after the ``server`` column."""
    rows = by_position(_remote(spark, source, query, partitions), schema)
    return rows.select(F.lit(source["server"]).alias("server"), *schema.fieldNames())


def _remote(spark, source, query, partitions=None):
    reader = (spark.read.format("jdbc").option("url", source["url"])
              .option("query" if partitions is None else "dbtable",
                      query if partitions is None else f"({query}) q")
              .option("fetchsize", source.get("fetch_size", FETCH_SIZE)))
    for key in ("user", "password", "driver"):
        if source.get(key):
            reader = reader.option(key, source[key])
    if partitions is not None:
        low, high, n = partitions
        reader = (reader.option("partitionColumn", "snap_id").option("lowerBound", low)
                  .option("upperBound", high).option("numPartitions", n))
    return reader.load()


def read_source(spark, source, tables=DEFAULT_TABLES):
    """``{table: DataFrame}`` of one database; raises if it cannot be read."""
    frames = {}
    for name in tables:
        remote = source.get("remote_tables", {}).get(name, name)
        rows = _remote(spark, source, f"SELECT * FROM {remote}", source.get("partitions", {}).get(name))
        frames[name] = _declared(rows, name, source["server"])
    frames[tables[0]].limit(1).collect()
    return frames


def read_exports(spark, path, servers, tables=DEFAULT_TABLES):
    """``{table: DataFrame}`` of the exports that several servers share in one folder.

    Every table is read once, whatever the number of servers.
    """
    wanted = spark.createDataFrame([(s,) for s in servers], "server string")
    frames = {name: read_table(spark, path, name).join(wanted, "server", "left_semi")
              for name in tables}
    frames[tables[0]].limit(1).collect()
    return frames


def _clean(message, source):
    for key in ("password", "user"):
        if source.get(key):
            message = message.replace(str(source[key]), "***")
    return message or "unreadable"


def read_sources(spark, sources, tables=DEFAULT_TABLES):
    """Read every source; returns ``({table: fleet DataFrame}, status DataFrame)``.

    ``status`` has one row per source: ``server, error_message`` (NULL when read).
    """
    frames, status, folders = {name: {} for name in tables}, [], {}
    for source in sources:
        if source.get("format", "jdbc") == "parquet":
            folders.setdefault(source["path"], []).append(source["server"])
            continue
        try:
            got = read_source(spark, source, tables)
        except Exception as exc:
            status.append((source["server"], _clean(str(exc), source)))
            continue
        for name in tables:
            frames[name][source["server"]] = got[name]
        status.append((source["server"], None))
    parts = {name: [union_sources(by_server)] if by_server else []
             for name, by_server in frames.items()}
    for path, servers in folders.items():
        try:
            shared, message = read_exports(spark, path, servers, tables), None
        except Exception as exc:
            shared, message = {}, _clean(str(exc), {})
        for name, df in shared.items():
            parts[name].append(df)
        status += [(server, message) for server in servers]
    fleet = {name: reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
             for name, found in parts.items() if found}
    return fleet, spark.createDataFrame(status, "server string, error_message string")


def source_report(spark, fleet, status, tables=DEFAULT_TABLES):
    """Rows read per source and table, with the error of unreadable sources."""
    counts = [fleet[name].groupBy("server").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("table_name", F.lit(name)) for name in tables if name in fleet]
    per_table = [status.withColumn("table_name", F.lit(t)) for t in tables]
    grid = reduce(lambda a, b: a.unionByName(b), per_table)
    rows = reduce(lambda a, b: a.unionByName(b), counts) if counts else None
    out = grid.join(rows, ["server", "table_name"], "left") if rows is not None else \
        grid.withColumn("rows", F.lit(None).cast("bigint"))
    return out.select("server", "table_name",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce(F.col("error_message"), F.lit("")).alias("error_message"))
