"""Execution plans: last use, text rendering, plan changes and regressions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapstats.functions import round_div
from snapstats.schemas import INSTANCE, SNAPSHOT

PLAN = ["server", "plan_hash_value"]


def plan_last_active(plan_usage):
    """Latest time each statement used each plan, per server."""
    return plan_usage.groupBy("server", "sql_id", "plan_hash_value").agg(
        F.max("last_active_time").alias("last_active_time"))


def render_plans(plan_lines):
    """One indented text per plan: two spaces per depth, then the line's parts.

    A line is operation, options, object name and ``(cost=N)`` joined by single
    spaces, NULL parts skipped; lines follow ``id`` and are joined by newlines.
    """
    lines = plan_lines.dropDuplicates(PLAN + ["id"])
    text = F.concat(
        F.repeat(F.lit("  "), F.col("depth")),
        F.concat_ws(" ", "operation", "options", "object_name",
                    F.concat(F.lit("(cost="), F.col("cost").cast("string"), F.lit(")"))))
    rendered = lines.select(*PLAN, "id", text.alias("line"))
    return rendered.groupBy(*PLAN).agg(
        F.expr("listagg(line, '\\n') WITHIN GROUP (ORDER BY id)").alias("plan"),
        F.count("*").cast("int").alias("lines"))


def sql_plan_view(plan_usage, plan_lines):
    """Plans used per statement with last-use date and rendered text."""
    used = plan_last_active(plan_usage)
    return used.join(render_plans(plan_lines), PLAN, "left").select(
        "server", "sql_id", "plan_hash_value",
        F.lit(None).cast("string").alias("plan_table_output"),
        F.to_date("last_active_time").alias("last_active_time"), "plan")


def statement_plans(view, sql_id):
    """Every plan one statement used, for the drill-down panels."""
    return view.filter(F.col("sql_id") == F.lit(sql_id)).select(
        "server", F.col("last_active_time").alias("time"), "plan_hash_value", "plan",
        "plan_table_output")


def plan_changes(plan_usage):
    """Statements that used two or more plans, with each plan's first and last use."""
    u = plan_usage.distinct()
    per_plan = u.groupBy("server", "sql_id", "plan_hash_value").agg(
        F.min("snap_id").alias("first_snap_id"),
        F.max("snap_id").alias("last_snap_id"),
        F.countDistinct("dbid", "instance_number", "snap_id").alias("uses"))
    stmt = Window.partitionBy("server", "sql_id")
    return (per_plan
            .withColumn("plans", F.count("*").over(stmt))
            .withColumn("is_latest", F.col("last_snap_id") == F.max("last_snap_id").over(stmt))
            .filter(F.col("plans") >= 2))


def plan_switches(plan_usage):
    """How often a statement went from one single plan to another, by server."""
    statement = [*INSTANCE, "sql_id"]
    seen = plan_usage.groupBy(*statement, "snap_id").agg(
        F.min("plan_hash_value").alias("plan"), F.max("plan_hash_value").alias("_last"))
    one = F.when(F.col("plan") == F.col("_last"), F.col("plan"))
    before = F.lag(one).over(Window.partitionBy(*statement).orderBy("snap_id"))
    return seen.select("server", "sql_id", before.alias("old_plan"), one.alias("new_plan")).filter(
        "old_plan <> new_plan").groupBy("server", "sql_id", "old_plan", "new_plan").agg(
        F.count("*").alias("switches"))


def plan_access_changes(plan_usage, plan_lines):
    """What a statement's plans do differently on each object, for every switch of plans.

    A plan's accesses to an object are its distinct operations with their options.  Steps
    without an object, such as joins, form a group of their own.  Switches from or to a plan
    whose lines are not known are left out.
    """
    step = F.concat("operation", F.coalesce(F.concat(F.lit(" "), "options"), F.lit("")))
    accesses = plan_lines.groupBy(*PLAN, "object_owner", "object_name").agg(
        F.array_join(F.array_sort(F.collect_set(step)), ", ").alias("access"))
    known = plan_lines.select(*PLAN).distinct()
    switches = plan_switches(plan_usage)
    for side in ("old_plan", "new_plan"):
        switches = switches.join(known.withColumnRenamed("plan_hash_value", side), ["server", side], "left_semi")

    def of(side, old, new):
        return switches.join(accesses.withColumnRenamed("plan_hash_value", side), ["server", side]).select(
            *switches.columns, "object_owner", "object_name", old.alias("old_access"), new.alias("new_access"))

    none = F.lit(None).cast("string")
    both = of("old_plan", F.col("access"), none).unionByName(of("new_plan", none, F.col("access")))
    return both.groupBy("server", "sql_id", "old_plan", "new_plan", "object_owner", "object_name").agg(
        F.max("old_access").alias("old_access"), F.max("new_access").alias("new_access"),
        F.max("switches").alias("switches")).filter(~F.col("old_access").eqNullSafe(F.col("new_access")))


def plan_regressions(plan_usage, cursor_work, slowdown=1.5):
    """Elapsed time per execution of each statement under each plan it used.

    ``cursor_work`` has each cursor's executions and elapsed_time by snapshot.  It
    is credited to the plan seen for its statement in that snapshot; intervals
    with several plans for one statement are left out as ambiguous.  ``slowdown``
    compares each plan with the statement's fastest plan, and ``regressed``
    marks plans at least ``slowdown`` times slower.  A statement with one plan has a
    row too, never marked, so that the rows hold all work that a plan can be credited with.
    """
    key = SNAPSHOT + ["sql_id", "old_hash_value"]
    plans = plan_usage.select(*key, "plan_hash_value").distinct()
    single = plans.groupBy(*key).agg(
        F.count("*").alias("n"), F.first("plan_hash_value").alias("plan_hash_value")
    ).filter(F.col("n") == 1).drop("n")
    d = cursor_work.filter(F.col("executions") > 0).join(single, key)
    g = d.groupBy("server", "sql_id", "plan_hash_value").agg(
        F.sum("executions").alias("executions"),
        F.sum("elapsed_time").alias("elapsed_us"),
        F.min("snap_id").alias("first_snap_id"),
        F.max("snap_id").alias("last_snap_id"))
    per_exe = F.col("elapsed_us") / F.col("executions")
    stmt = Window.partitionBy("server", "sql_id")
    g = g.withColumn("us_per_exe", per_exe.cast("double"))
    best = F.min("us_per_exe").over(stmt)
    g = (g.withColumn("plans", F.count("*").over(stmt))
          .withColumn("best_us_per_exe", best)
          .withColumn("slowdown", F.when(best > 0, F.col("us_per_exe") / best)))
    slower = (F.col("plans") >= 2) & (F.col("slowdown") >= slowdown)
    return g.withColumn("regressed", F.coalesce(slower, F.lit(False)))


def statement_plan_timeline(plan_usage, cursor_deltas):
    """The plan each statement used in every snapshot interval, with that interval's work.

    One row per instance, statement and snapshot that has a captured plan or cursor
    deltas (full outer join): ``plans`` lists the distinct plans seen, ``plan_hash_value``
    is the plan when exactly one was seen, ``plan_changed`` marks a set of plans that
    differs from the statement's previous capture on the instance, and
    ``executions`` / ``elapsed_us`` / ``us_per_exe`` sum the statement's cursor deltas
    over the interval.  Windows run per instance and statement, so a partition holds
    at most one row per snapshot.
    """
    key = SNAPSHOT + ["sql_id"]
    plans = (plan_usage.select(*key, "plan_hash_value").distinct()
             .groupBy(*key).agg(F.array_sort(F.collect_set("plan_hash_value")).alias("plans")))
    work = cursor_deltas.groupBy(*key).agg(
        F.sum("executions").alias("executions"), F.sum("elapsed_time").alias("elapsed_us"))
    t = plans.join(work, key, "full")
    w = Window.partitionBy("server", "dbid", "instance_number", "sql_id").orderBy("snap_id")
    seen = F.last("plans", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    exe = F.col("executions")
    return t.select(
        *key, "plans",
        F.when(F.size("plans") == 1, F.col("plans")[0]).alias("plan_hash_value"),
        F.when(F.col("plans").isNotNull(),
               F.coalesce(seen != F.col("plans"), F.lit(False))).alias("plan_changed"),
        "executions", "elapsed_us",
        (round_div(F.col("elapsed_us") * 10, exe) / 10).cast("decimal(38,1)")
        .alias("us_per_exe"))


# One step of the walk from a line towards its plan's root.  ``m`` maps each line id
# to its parent id; state 0 = walking, 1 = reached the root, 2 = broken link.
_STEP = """
CASE
  WHEN acc.state <> 0 THEN acc
  WHEN try_element_at(m, acc.cur) IS NULL
    THEN named_struct('cur', acc.cur, 'path', acc.path, 'steps', acc.steps, 'state', 1)
  WHEN NOT map_contains_key(m, try_element_at(m, acc.cur))
    THEN named_struct('cur', acc.cur, 'path', acc.path, 'steps', acc.steps, 'state', 2)
  ELSE named_struct('cur', try_element_at(m, acc.cur),
                    'path', concat(CAST(try_element_at(m, acc.cur) AS STRING), '/', acc.path),
                    'steps', acc.steps + 1, 'state', 0)
END
"""

_WALK = f"""
transform(lines, l -> named_struct(
  'id', l.id, 'depth', l.depth,
  'walk', aggregate(sequence(0, size(lines)),
                    named_struct('cur', l.id, 'path', CAST(l.id AS STRING), 'steps', 0,
                                 'state', 0),
                    (acc, i) -> {_STEP})))
"""


def plan_line_depths(plan_lines):
    """Depth and root path of every plan line, recomputed from parent links.

    Each plan's lines are gathered into one array (a plan holds at most a few
    hundred lines) and every line walks up its parent links with SQL
    higher-order functions, all inside the JVM.  A walk that meets a parent id
    missing from the plan, or is still going after as many steps as the plan has
    lines (a cycle), gives NULL depth and path.
    """
    plans = plan_lines.groupBy(*PLAN).agg(
        F.array_distinct(F.collect_list(F.struct("id", "parent_id", "depth"))).alias("lines"))
    plans = plans.withColumn(
        "m", F.expr("map_from_arrays(transform(lines, l -> l.id), transform(lines, l -> l.parent_id))"))
    walked = plans.select(*PLAN, F.explode(F.expr(_WALK)).alias("w"))
    reached = F.col("w.walk.state") == 1
    depth = F.when(reached, F.col("w.walk.steps")).cast("int")
    return walked.select(
        *PLAN, F.col("w.id").alias("id"), depth.alias("computed_depth"),
        F.when(reached, F.col("w.walk.path")).alias("path"),
        F.when(reached, depth == F.col("w.depth")).alias("depth_matches"))
