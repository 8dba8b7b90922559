"""Exports shared by several servers are read once; errors are reported whole."""

import re

from snapstats.sources import live
from tests.helpers import data_root


def test_scans_do_not_grow_with_servers(spark):
    root, scans = data_root("sf0.001"), set()
    servers = [r[0] for r in spark.read.parquet(f"{root}/snaps.parquet").select("server").distinct().collect()]
    for n in (1, len(servers)):
        sources = [{"server": s, "format": "parquet", "path": root} for s in servers[:n]]
        fleet, status = live.read_sources(spark, sources, ["snaps", "sys_stats"])
        plan = fleet["sys_stats"]._jdf.queryExecution().executedPlan().toString()
        scans.add(len(re.findall("FileScan parquet", plan)))
        assert fleet["snaps"].select("server").distinct().count() == n
        assert status.where("error_message IS NULL").count() == n
    assert scans == {1}


def test_errors_are_whole_and_without_credentials(spark):
    message = "first line\n" + "x" * 2000 + " hunter2"  # made up for the test
    assert live._clean(message, {"password": "hunter2"}) == message.replace("hunter2", "***")
    fleet, status = live.read_sources(spark, [{"server": "a", "format": "parquet", "path": "/nowhere"}], ["snaps"])
    assert not fleet and "/nowhere" in status.first()["error_message"]
