"""Statement text and execution plan jobs."""

from snapstats.operators import exec_plans, statements, text
from snapstats.plans.common import tables
from snapstats.plans.statements import busiest_statement


def sql_text_view(spark, root):
    """Text pieces with the snapshot date, joined as the source joins them."""
    t = tables(spark, root)
    return text.sql_text_view(t.sql_text_pieces, t.snaps)


def sql_text_view_corrected(spark, root):
    """Text pieces with the full time of the last snapshot, one row per piece."""
    t = tables(spark, root)
    return text.sql_text_view(t.sql_text_pieces, t.snaps, corrected=True)


def statement_text(spark, root, sql_id=None):
    """Text pieces of one statement (default: the busiest one)."""
    sql_id = sql_id or busiest_statement(spark, root)
    return text.statement_text(sql_text_view(spark, root), sql_id)


def assemble_text(spark, root):
    """Full text of every statement per server and snapshot date."""
    return text.assemble_text(sql_text_view(spark, root))


def sql_text_search(spark, root, term="select"):
    """Statements whose full text contains ``term``, ignoring case."""
    return text.sql_text_search(tables(spark, root).sql_text_pieces, term)


def plan_last_active(spark, root):
    """Latest use of each plan by each statement."""
    return exec_plans.plan_last_active(tables(spark, root).plan_usage)


def render_plans(spark, root):
    """Indented text of every captured plan."""
    return exec_plans.render_plans(tables(spark, root).plan_lines)


def sql_plan_view(spark, root):
    """Plans used per statement with last-use date and rendered text."""
    t = tables(spark, root)
    return exec_plans.sql_plan_view(t.plan_usage, t.plan_lines)


def statement_plans(spark, root, sql_id=None):
    """Every plan one statement used (default: the busiest statement)."""
    sql_id = sql_id or busiest_statement(spark, root)
    return exec_plans.statement_plans(sql_plan_view(spark, root), sql_id)


def plan_changes(spark, root):
    """Statements that switched plans."""
    return exec_plans.plan_changes(tables(spark, root).plan_usage)


def plan_access_changes(spark, root):
    """How the old and the new plan reach each object, for every switch of plans."""
    t = tables(spark, root)
    return exec_plans.plan_access_changes(t.plan_usage, t.plan_lines)


def plan_regressions(spark, root, slowdown=1.5):
    """Elapsed time per execution of each statement under each of its plans."""
    t = tables(spark, root)
    work = statements.cursor_work(t.snaps, t.sql_stats)
    return exec_plans.plan_regressions(t.plan_usage, work, slowdown)


def statement_plan_timeline(spark, root):
    """Per instance, statement and snapshot: the plan in use and the interval's work."""
    t = tables(spark, root)
    deltas = statements.corrected_cursor_deltas(t.snaps, t.sql_stats)
    return exec_plans.statement_plan_timeline(t.plan_usage, deltas)


def plan_line_depths(spark, root):
    """Plan line depths and root paths recomputed from parent links."""
    return exec_plans.plan_line_depths(tables(spark, root).plan_lines)
