"""Plan timeline per statement and snapshot, checked against a plain recount."""

from decimal import ROUND_HALF_UP, Decimal

from snapstats.operators import exec_plans

USAGE = "server string, dbid bigint, instance_number int, snap_id bigint, sql_id string, " \
        "old_hash_value bigint, plan_hash_value bigint"
DELTAS = "server string, dbid bigint, instance_number int, snap_id bigint, sql_id string, " \
         "executions bigint, elapsed_time bigint"

# Statement q on one instance: plan 7 at snaps 1-2 (a repeated usage row at 2), plans
# 7 and 8 together at 3, plan 8 at 5; snap 4 ran without a captured plan; snap 6 has
# a plan but no work.  Statement r runs on a second instance.
PLAN_ROWS = [
    ("s", 1, 1, 1, "q", 10, 7), ("s", 1, 1, 2, "q", 10, 7), ("s", 1, 1, 2, "q", 10, 7),
    ("s", 1, 1, 3, "q", 10, 7), ("s", 1, 1, 3, "q", 11, 8), ("s", 1, 1, 5, "q", 11, 8),
    ("s", 1, 1, 6, "q", 11, 8), ("s", 1, 2, 1, "r", 20, 9),
]
DELTA_ROWS = [
    ("s", 1, 1, 1, "q", 4, 100), ("s", 1, 1, 2, "q", 3, 10), ("s", 1, 1, 2, "q", 1, 5),
    ("s", 1, 1, 3, "q", 0, 0), ("s", 1, 1, 4, "q", 6, 61), ("s", 1, 1, 5, "q", 2, 3),
    ("s", 1, 2, 1, "r", 1, 9),
]


def _recount():
    keys = sorted({r[:5] for r in PLAN_ROWS} | {r[:5] for r in DELTA_ROWS})
    out, last = {}, {}
    for k in keys:
        plans = sorted({r[6] for r in PLAN_ROWS if r[:5] == k}) or None
        work = [r for r in DELTA_ROWS if r[:5] == k]
        exe = sum(r[5] for r in work) if work else None
        ela = sum(r[6] for r in work) if work else None
        series = (k[0], k[1], k[2], k[4])
        changed = None
        if plans is not None:
            changed = series in last and last[series] != plans
            last[series] = plans
        per = (Decimal(ela) / exe).quantize(Decimal("0.1"), ROUND_HALF_UP) if exe else None
        out[k] = (plans, plans[0] if plans and len(plans) == 1 else None, changed, exe, ela, per)
    return out


def test_timeline_matches_recount(spark):
    usage = spark.createDataFrame(PLAN_ROWS, USAGE)
    deltas = spark.createDataFrame(DELTA_ROWS, DELTAS)
    got = {}
    for r in exec_plans.statement_plan_timeline(usage, deltas).collect():
        k = (r["server"], r["dbid"], r["instance_number"], r["snap_id"], r["sql_id"])
        got[k] = (r["plans"], r["plan_hash_value"], r["plan_changed"], r["executions"],
                  r["elapsed_us"], r["us_per_exe"])
    assert got == _recount()
    assert got[("s", 1, 1, 3, "q")][2] is True and got[("s", 1, 1, 5, "q")][2] is True
    assert got[("s", 1, 1, 6, "q")][2] is False
