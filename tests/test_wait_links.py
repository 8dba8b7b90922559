"""Links between statements and wait classes equal a plain computation over all intervals."""

import numpy as np

from snapstats.operators import investigations


def test_constant_and_opposite_activity(spark):
    snapshot = "server string, dbid long, instance_number int, snap_id long"
    intervals = spark.createDataFrame([("a", 1, 1, s, 10) for s in range(4)], f"{snapshot}, elapsed_s long")
    waits = spark.createDataFrame(
        [("a", 1, 1, s, "Commit", 10 * s) for s in range(4)] + [("a", 1, 1, s, "Network", 5) for s in range(4)],
        f"{snapshot}, wait_class string, us long")
    work = spark.createDataFrame(
        [("a", 1, 1, s, "falls", 30 - 10 * s) for s in range(4)] + [("a", 1, 1, s, "same", 7) for s in range(4)]
        + [("a", 1, 1, 3, "last", 9), ("a", 1, 1, 2, "nothing", 0)], f"{snapshot}, sql_id string, elapsed_time long")
    got = {(r.wait_class, r.sql_id): r.correlation for r in investigations.statement_wait_links(intervals, waits, work).collect()}
    assert {k for k, v in got.items() if v is None} == {("Commit", "same"), *(("Network", q) for q in ("falls", "same", "last"))}
    assert abs(got["Commit", "falls"] + 1) < 1e-12 and 0 < got["Commit", "last"] < 1 and len(got) == 6
