"""Approximate reports stay within their stated error bounds of the exact answer."""

import math

from pyspark.sql import functions as F

from snapstats.operators import series
from snapstats.plans import load, statements
from tests.helpers import data_root, duck_connection


def test_distinct_statements_within_five_percent(spark):
    root = data_root("sf0.01")
    est = {(r["server"], r["day"]): r["distinct_sql_ids"]
           for r in statements.approx_distinct_statements(spark, root).collect()}
    exact = duck_connection(root).execute("""
        SELECT s.server, CAST(n.snap_time AS DATE), count(DISTINCT s.sql_id)
        FROM sql_stats s JOIN (SELECT DISTINCT server, dbid, instance_number, snap_id, snap_time
                               FROM snaps) n USING (server, dbid, instance_number, snap_id)
        GROUP BY ALL""").fetchall()
    assert len(est) == len(exact)
    for server, day, n in exact:
        assert abs(est[(server, day)] - n) <= 0.05 * n


def test_session_quantiles_rank_error(spark):
    root = data_root("sf0.01")
    events = load.system_events_corrected(spark, root)
    got = series.approx_session_quantiles(events).collect()
    rows = (events.filter(F.col("status") == "Active")
            .groupBy("server", "wait_class").agg(F.sort_array(F.collect_list("sessions")).alias("v"))
            .collect())
    values = {(r["server"], r["wait_class"]): r["v"] for r in rows}
    assert len(got) == len(values)
    for r in got:
        v = values[(r["server"], r["wait_class"])]
        n = len(v)
        assert r["n"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            ok = [i + 1 for i, x in enumerate(v) if x == r[name]]
            assert ok and min(abs(p - target) for p in ok) <= 0.01 * n + 1e-9


def test_heavy_statements_shares(spark):
    root = data_root("sf0.01")
    got = {r["sql_id"]: r["est_share"]
           for r in statements.approx_heavy_statements(spark, root).collect()}
    summary = statements.sql_summary_corrected(spark, root).filter(
        (F.col("executions") > 0) & (F.col("elapsed_time") > 0))
    total = summary.agg(F.sum("elapsed_time")).first()[0]
    shares = {r["sql_id"]: r["e"] / total
              for r in summary.groupBy("sql_id").agg(F.sum("elapsed_time").alias("e")).collect()}
    for sql_id, share in shares.items():
        if share >= 0.01:
            assert sql_id in got
        if share < 0.005:
            assert sql_id not in got
    for sql_id, est in got.items():
        assert abs(est - shares[sql_id]) <= 0.001
