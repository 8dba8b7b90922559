"""Published dashboards equal the reports over the whole history, and read only their part."""

import os

import pytest
from pyspark.sql import functions as F

from snapstats.plans import dashboards, load, statements, text
from tests.helpers import assert_same_rows, data_root


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("stored"))
    points = dashboards.publish_dashboards(spark, data_root("sf0.001"), target).collect()
    return target, points


def _published(spark, stored, name):
    return spark.read.parquet(os.path.join(stored[0], "published", name))


def test_points_equal_the_reports_of_the_same_range(spark, stored):
    root = data_root("sf0.001")
    end = dashboards.latest_time(dashboards.Tables(spark, root))
    bound = F.lit(end).cast("timestamp_ntz")
    want = [(r.server, "activity", r.time, r.wait_class, float(r.sessions)) for r in load.activity_by_class(
        spark, root, start=bound - F.expr("INTERVAL 30 DAYS"), end=end).collect()]
    want += [(r.server, "executions", r.time, r.command_name, float(r.exe_per_s)) for r in statements.execution_rate(
        spark, root, start=bound - F.expr("INTERVAL 24 HOURS"), end=end).collect()]
    assert {row[1] for row in want} == {"activity", "executions"}
    assert_same_rows(stored[1], want, "points")


def test_drill_downs_of_a_top_statement(spark, stored):
    root = data_root("sf0.001")
    one = _published(spark, stored, "top_sql").orderBy(F.desc("ela_min")).first()
    for name, want in {
        "statement_history": statements.statement_history(spark, root, one["sql_id"]),
        "statement_text": text.statement_text(spark, root, one["sql_id"]),
        "statement_plans": text.statement_plans(spark, root, one["sql_id"]),
    }.items():
        mine = (F.col("server") == one["server"]) & (F.col("sql_id") == one["sql_id"])
        got = _published(spark, stored, name).filter(mine).drop("sql_id")
        assert_same_rows(got.collect(), want.filter(F.col("server") == one["server"]).select(*got.columns).collect(), name)


def test_chosen_servers_have_the_same_points(spark, stored, tmp_path):
    history, relations = (os.path.join(stored[0], *part) for part in (("merged", "history"), ("relations",)))
    server = stored[1][0]["server"]
    got = dashboards.publish(spark, history, relations, str(tmp_path / "a"), [server, "unknown"])
    assert_same_rows(got.collect(), [r for r in stored[1] if r["server"] == server], "one server")
    assert dashboards.publish(spark, history, relations, str(tmp_path / "b"), ["unknown"]).isEmpty()


def test_only_chosen_servers_and_times_are_read(spark, stored):
    rows = dashboards.read_relation(spark, os.path.join(stored[0], "relations"), "system_events", ["a"])
    plan = rows.filter(F.col("time") > F.lit("2026-03-20").cast("timestamp_ntz"))._jdf.queryExecution().toString()
    scan = plan[plan.rindex("PartitionFilters"):]
    assert "_server" in scan.split("PushedFilters")[0] and "GreaterThan(time" in scan
