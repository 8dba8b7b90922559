"""Statement workload jobs: cursor deltas, top SQL, rates and drill-downs."""

from pyspark.sql import functions as F

from snapstats.operators import statements as st
from snapstats.plans.common import tables
from snapstats.session import shared_dir


def _summary(spark, root, corrected, servers=None):
    t = tables(spark, root, servers)
    return st.sql_summary(t.snaps, t.db_instances, t.sql_stats, t.command_types, t.servers,
                          corrected=corrected)


def busiest_statement(spark, root):
    """The sql_id with the most captured cursor rows (ties: smallest sql_id).

    Used as the default drill-down target.
    """
    top = (tables(spark, root).sql_stats.groupBy("sql_id").count()
           .orderBy(F.col("count").desc(), F.col("sql_id")).first())
    return top["sql_id"] if top else None


def sql_summary(spark, root):
    """Per-interval statement counter deltas, as the monitoring source defines them."""
    return _summary(spark, root, corrected=False)


def sql_summary_corrected(spark, root):
    """Per-interval statement counter deltas taken within each incarnation first."""
    return _summary(spark, root, corrected=True)


def _rate(spark, root, corrected, start, end):
    summary = _summary(spark, root, corrected)
    if end is None:
        t = tables(spark, root)
        end = st.latest_interval_time(t.snaps, t.db_instances, t.sql_stats, t.servers)
    return st.execution_rate(summary, start, end)


def execution_rate(spark, root, start=None, end=None):
    """Executions per second by command type over the last day of the range.

    ``end`` defaults to the latest statement interval.
    """
    return _rate(spark, root, False, start, end)


def execution_rate_corrected(spark, root, start=None, end=None):
    """As execution_rate, from restart-safe statement deltas."""
    return _rate(spark, root, True, start, end)


def top_sql(spark, root, start=None, end=None, n=100, servers=None):
    """Top statements per server by elapsed time, of one, several or all ``servers``."""
    return st.top_sql(_summary(spark, root, False, servers), start, end, n)


def top_sql_corrected(spark, root, start=None, end=None, n=100, servers=None):
    """Top statements per server by elapsed time, from restart-safe deltas."""
    return st.top_sql(_summary(spark, root, True, servers), start, end, n)


def top_sql_bands(spark, root, start=None, end=None, n=100):
    """Colour bands of the top statements' execution rate and rows per execution."""
    return st.top_sql_bands(st.top_sql(_summary(spark, root, False), start, end, n))


def statement_header(spark, root, sql_id=None, start=None, end=None):
    """Identifying columns of one statement per server (default: the busiest one)."""
    sql_id = sql_id or busiest_statement(spark, root)
    return st.statement_header(_summary(spark, root, False), sql_id, start, end)


def statement_profile(spark, root, sql_id=None, start=None, end=None, servers=None):
    """Profile of one statement on each requested server (default: readable servers)."""
    sql_id = sql_id or busiest_statement(spark, root)
    t = tables(spark, root)
    if servers is None:
        names = t.servers.filter(F.col("probe_error").isNull()).select("server")
    else:
        names = spark.createDataFrame([(s,) for s in servers], "server string")
    return st.statement_profile(_summary(spark, root, False), sql_id, names, start, end)


def statement_history(spark, root, sql_id=None, start=None, end=None):
    """Per-interval history of one statement."""
    sql_id = sql_id or busiest_statement(spark, root)
    return st.statement_history(_summary(spark, root, False), sql_id, start, end)


def command_mix(spark, root):
    """Daily workload per command type and server."""
    return st.command_mix(_summary(spark, root, True))


def module_workload(spark, root, start=None, end=None):
    """Workload per application module and server."""
    return st.module_workload(_summary(spark, root, True), start, end)


def statement_fleet_spread(spark, root):
    """Statements shared by several servers, with fleet totals."""
    return st.statement_fleet_spread(_summary(spark, root, True))


def negative_cursor_deltas(spark, root):
    """Cursor captures whose executions fell within one incarnation (reloads)."""
    t = tables(spark, root)
    return st.negative_cursor_deltas(t.snaps, t.sql_stats)


def approx_distinct_statements(spark, root):
    """Estimated distinct statements per server and day."""
    t = tables(spark, root)
    return st.approx_distinct_statements(t.sql_stats, t.snaps)


def approx_heavy_statements(spark, root, min_share=0.01):
    """Statements holding at least ``min_share`` of fleet elapsed time.

    The per-statement totals are computed in one pass over the deltas and written
    as a table to the shared checkpoint folder; the fleet total and the filter read
    them back, so the deltas are never computed twice.
    """
    folder = shared_dir(spark, "heavy")
    per_statement, finish = st.heavy_statements(_summary(spark, root, True), min_share)
    per_statement.write.parquet(folder)
    totals = spark.read.parquet(folder)
    fleet_total = totals.agg(F.sum("elapsed_us")).first()[0]
    return finish(totals, fleet_total)
