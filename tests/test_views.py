"""Published views are whole, change at once, and follow the registered servers."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapstats.plans import fleet, load, statements, text, views
from snapstats.plans.common import tables
from snapstats.sources import versions
from snapstats.sources.live import by_position
from tests.helpers import assert_same_rows, data_root

SAME = {
    "database_instance": fleet.database_instance, "system_events": load.system_events,
    "sql_summary": statements.sql_summary, "sql_plan": text.sql_plan_view, "sql_text": text.sql_text_view,
    "xxxdatabase_instances": fleet.instance_history, "xxsystem_events": load.system_events_by_host,
}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_views_have_the_rows_of_readable_servers(spark, tmp_path, data):
    root = data_root(data)
    report = views.publish_relation_views(spark, root, str(tmp_path)).collect()
    readable = tables(spark, root).servers.filter("probe_error IS NULL")
    assert set(versions.register_views(spark, str(tmp_path))) == set(SAME)
    for name, job in SAME.items():
        want = job(spark, root).join(readable, "server", "left_semi")
        got = spark.table(name)
        assert got.columns == want.columns
        assert_same_rows(got.collect(), want.collect(), name)
        own = sorted((r.position, r.column_name, r.rows, r.filled) for r in report if r.view_name == name)
        counts = want.agg(F.count("*"), *[F.count(c) for c in want.columns]).first()
        assert own == [(i, c, counts[0], counts[i]) for i, c in enumerate(want.columns, start=1)]


class Changed:
    """A table set with another list of servers."""

    def __init__(self, tables, servers):
        self._tables, self.servers = tables, servers

    def __getattr__(self, name):
        return self._tables[name]


def test_added_unreadable_and_dropped_servers(spark, tmp_path):
    t = tables(spark, data_root("sf0.01"))
    present = sorted(r.server for r in t.db_instances.select("server").distinct().collect())
    first, second = present[:2]
    everyone = t.servers.withColumn("probe_error", F.lit(None).cast("string"))

    def published(servers):
        rows = views.relation_views(Changed(t, servers))
        versions.publish_version(spark, str(tmp_path), {"xxxdatabase_instances": rows["xxxdatabase_instances"]})
        rows = versions.read_version(spark, str(tmp_path))["xxxdatabase_instances"]
        return sorted(r.server for r in rows.select("server").distinct().collect())

    assert published(everyone.filter(F.col("server") == first)) == [first]
    assert published(everyone.filter(F.col("server").isin(first, second))) == [first, second]
    failed = F.when(F.col("server") == first, F.lit("no route to host"))
    assert published(everyone.withColumn("probe_error", failed)) == present[1:]
    assert published(everyone.limit(0)) == []
    assert versions.read_version(spark, str(tmp_path))["xxxdatabase_instances"].columns[0] == "server"


def test_a_stopped_publication_is_never_seen(spark, tmp_path):
    def one(n):
        return spark.range(n).withColumn("n", F.lit(n))

    versions.publish_version(spark, str(tmp_path), {"a": one(1), "b": one(1)})
    reader = versions.read_version(spark, str(tmp_path))
    broken = one(2).withColumn("n", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        versions.publish_version(spark, str(tmp_path), {"a": one(2), "b": broken})
    assert [df.count() for df in versions.read_version(spark, str(tmp_path)).values()] == [1, 1]
    versions.publish_version(spark, str(tmp_path), {"a": one(3), "b": one(3)})
    assert [df.count() for df in versions.read_version(spark, str(tmp_path)).values()] == [3, 3]
    assert [df.count() for df in reader.values()] == [1, 1]  # a reader keeps the version it opened


def test_columns_by_position(spark):
    rows = spark.sql("SELECT 1 + 1, 'x' AS other, 'x' AS other, DATE '2026-03-01'")
    got = by_position(rows, StructType.fromDDL("n bigint, name string, again string, day timestamp_ntz"))
    assert got.dtypes == [("n", "bigint"), ("name", "string"), ("again", "string"), ("day", "timestamp_ntz")]
    assert got.first()[:3] == (2, "x", "x")
    with pytest.raises(ValueError, match="2 columns declared"):
        by_position(rows, StructType.fromDDL("a int, b int"))
