"""Reports that explain load: what was busy, what got slower, and which objects carry it."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapstats.functions import round_div, ts_literal
from snapstats.operators.text import full_texts
from snapstats.schemas import INSTANCE, SNAPSHOT

# A statement's text from left to right: strings, quoted names, numbers, blanks, words
# (which keep their digits, as in t1 or :1), and everything else.
SQL_TOKENS = (r"""'[^']*+(?:''[^']*+)*+'|"[^"]*"|[0-9]+(?:\.[0-9]+)?|[ \t\r\n]+"""
              r"""|[\p{L}_$#:][\p{L}0-9_$#:]*|[^'"0-9 \t\r\n\p{L}_$#:]+|['"]""")


def compare_periods(summary, end, hours=24, days_back=7):
    """Each statement's elapsed time in a period against the same one ``days_back`` earlier.

    The change is split into ``volume_us``, what the additional executions would have taken
    at the earlier time per execution, and ``slower_us``, the rest.  A statement that is
    new in the period changed by volume only.
    """
    end = ts_literal(end)

    def within(last):
        since = last - F.make_dt_interval(hours=F.lit(hours))
        return (F.col("time") > since) & (F.col("time") <= last)

    now, base = within(end), within(end - F.make_dt_interval(days=F.lit(days_back)))

    def total(column, period):
        return F.coalesce(F.sum(F.when(period, F.col(column))), F.lit(0))

    sums = summary.filter((F.col("executions") > 0) & (now | base)).groupBy("server", "sql_id").agg(
        total("executions", now).alias("executions"), total("executions", base).alias("base_executions"),
        total("elapsed_time", now).alias("elapsed_us"), total("elapsed_time", base).alias("base_elapsed_us"))
    change = F.col("elapsed_us") - F.col("base_elapsed_us")
    more = (F.col("executions") - F.col("base_executions")).cast("decimal(19,0)")
    volume = round_div(more * F.col("base_elapsed_us").cast("decimal(18,0)"), "base_executions")
    return sums.withColumn("change_us", change).withColumn(
        "volume_us", F.coalesce(volume.cast("bigint"), change)).withColumn(
        "slower_us", F.col("change_us") - F.col("volume_us"))


def busy_snapshots(breakdown, snaps, factor=3):
    """Snapshots with a load over ``factor`` times the usual one, and the run they belong to.

    Usual is the lower median of the instance's load at that hour of the local day.  A run
    is a row of busy snapshots without another one in between; ``first_snap_id`` names it.
    """
    times = snaps.select(*SNAPSHOT, "snap_time").dropDuplicates(SNAPSHOT)
    usual = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY aas) OVER "
                   f"(PARTITION BY {', '.join(INSTANCE)}, hour(snap_time))")
    rows = breakdown.join(times, SNAPSHOT).withColumn("busy", F.col("aas") > usual * factor)
    calm_before = F.count_if(~F.col("busy")).over(Window.partitionBy(*INSTANCE).orderBy("snap_id"))
    run = Window.partitionBy(*INSTANCE, "_run")
    return rows.withColumn("_run", calm_before).filter("busy").select(
        *SNAPSHOT, "snap_time", "aas", "cpu_s", F.min("snap_id").over(run).alias("first_snap_id"))


def load_incidents(busy, event_waits, cursor_work):
    """One row per run of busy snapshots, with the event and the statement that led it.

    ``busy`` comes from :func:`busy_snapshots`, ``event_waits`` has (snapshot, event, us) of
    non-idle waits, and ``cursor_work`` executions and elapsed_time of cursors by snapshot.
    """
    incident = [*INSTANCE, "first_snap_id"]
    runs = busy.groupBy(*incident).agg(
        F.max("snap_id").alias("last_snap_id"),
        F.min_by("snap_time", "snap_id").alias("start_time"),
        F.max_by("snap_time", "snap_id").alias("end_time"),
        F.count("*").alias("snapshots"), F.max("aas").alias("peak_aas"))
    members = busy.select(*SNAPSHOT, "first_snap_id")

    def leading(rows, name, output):
        """The name with the largest positive sum of ``us``; ties: the smaller name."""
        sums = rows.groupBy(*incident, name).agg(F.sum("us").alias("us")).filter("us > 0")
        first = F.min(F.struct((-F.col("us")).alias("less"), F.col(name).alias("name")))
        return sums.groupBy(*incident).agg(first["name"].alias(output))

    cpu = busy.select(*incident, F.lit("CPU").alias("event"),
                      (F.col("cpu_s") * 1000000).cast("bigint").alias("us"))
    waits = event_waits.join(members, SNAPSHOT).select(*incident, "event", "us")
    work = cursor_work.filter("executions > 0").join(members, SNAPSHOT).select(
        *incident, "sql_id", F.col("elapsed_time").alias("us"))
    return runs.join(leading(cpu.unionByName(waits), "event", "top_event"), incident, "left").join(
        leading(work, "sql_id", "top_sql_id"), incident, "left").select(
        *incident, "last_snap_id", "start_time", "end_time", "snapshots", "peak_aas",
        "top_event", "top_sql_id")


def object_workload(plan_lines, plan_work):
    """Work of the statements whose plans use each table or index.

    ``plan_work`` has executions and elapsed_us by (server, sql_id, plan_hash_value).  A plan
    counts once for each object that it names, and in full, so objects' sums overlap.
    ``full_scan_us`` is the part of plans that scan the object in full.
    """
    plan = ["server", "plan_hash_value"]
    target = ["server", "object_owner", "object_name"]
    uses = plan_lines.filter(F.col("object_name").isNotNull()).groupBy(
        *target, "plan_hash_value").agg(
        F.coalesce(F.bool_or(F.contains("options", F.lit("FULL"))), F.lit(False)).alias("in_full"))
    rows = uses.join(plan_work.select(*plan, "sql_id", "executions", "elapsed_us"), plan, "left")
    return rows.groupBy(*target).agg(
        F.count_distinct("plan_hash_value").alias("plans"),
        F.count_distinct("sql_id").alias("statements"),
        F.coalesce(F.sum("executions"), F.lit(0)).alias("executions"),
        F.coalesce(F.sum("elapsed_us"), F.lit(0)).alias("elapsed_us"),
        F.coalesce(F.sum(F.when(F.col("in_full"), F.col("elapsed_us"))), F.lit(0)).alias("full_scan_us"))


def sql_template(text):
    """A statement's text without its literals, and with case and spacing made equal.

    Strings and numbers become ``?``; binds and names in double quotes stay.
    """
    def plain(token):
        kind = F.substring(token, 1, 1)
        closed = F.char_length(token) > 1
        return (F.when(((kind == "'") & closed) | kind.between("0", "9"), "?")
                 .when((kind == '"') & closed, token)
                 .when(kind.isin(" ", "\t", "\r", "\n"), " ")
                 .otherwise(F.lower(token)))

    tokens = F.regexp_extract_all(text, F.lit(SQL_TOKENS), F.lit(0))
    return F.trim(F.array_join(F.transform(tokens, plain), ""))


def literal_statements(sql_text_pieces, summary):
    """Statements of a server that differ in literals, case or spacing only, and their cost."""
    texts = full_texts(sql_text_pieces).select(
        "server", "sql_id", sql_template(F.col("sql_text")).alias("template"))
    work = summary.filter("executions > 0").groupBy("server", "sql_id").agg(
        F.sum("executions").alias("executions"), F.sum("elapsed_time").alias("elapsed_us"))
    return texts.join(work, ["server", "sql_id"], "left").groupBy("server", "template").agg(
        F.count("*").alias("statements"), F.min("sql_id").alias("first_sql_id"),
        F.coalesce(F.sum("executions"), F.lit(0)).alias("executions"),
        F.coalesce(F.sum("elapsed_us"), F.lit(0)).alias("elapsed_us")).filter("statements > 1")


def statement_wait_links(intervals, event_waits, work):
    """How closely each statement's activity follows each wait class of its instance.

    ``intervals`` has (snapshot, elapsed_s), ``event_waits`` (snapshot, wait_class, us) and
    ``work`` (snapshot, sql_id, elapsed_time).  ``correlation`` is Pearson's, over all
    intervals of the instance; those without waits or work count as 0.

    Only wait classes, of which there are about a dozen, get a row for every interval.  As
    their deviations from the mean add up to zero, their product with a statement's activity
    needs only the intervals in which the statement ran.
    """
    of_class, of_statement = [*INSTANCE, "wait_class"], [*INSTANCE, "sql_id"]
    intervals = intervals.select(*SNAPSHOT, "elapsed_s")
    waits = event_waits.groupBy(*SNAPSHOT, "wait_class").agg(F.sum("us").alias("wait_us"))
    classes = waits.join(intervals, SNAPSHOT).filter("wait_us > 0").select(*of_class).distinct()
    every = intervals.join(classes, INSTANCE).join(waits, [*SNAPSHOT, "wait_class"], "left").withColumn(
        "wait_us", F.coalesce("wait_us", F.lit(0))).withColumn("rate", F.col("wait_us") / F.col("elapsed_s"))
    apart = every.withColumn("apart", F.col("rate") - F.avg("rate").over(Window.partitionBy(*of_class)))
    class_sums = apart.groupBy(*of_class).agg(
        F.count("*").alias("intervals"), F.sum("wait_us").alias("wait_us"),
        (F.min("rate") < F.max("rate")).alias("wait_varies"), F.sum(F.col("apart") * F.col("apart")).alias("wait_squares"))

    ran = work.groupBy(*SNAPSHOT, "sql_id").agg(F.sum("elapsed_time").alias("elapsed_us")).join(
        intervals, SNAPSHOT).withColumn("activity", F.col("elapsed_us") / F.col("elapsed_s"))
    number = intervals.groupBy(*INSTANCE).agg(F.count("*").alias("n"))
    ran = ran.join(number, INSTANCE).withColumn(
        "mean", F.sum("activity").over(Window.partitionBy(*of_statement)) / F.col("n"))
    off = F.col("activity") - F.col("mean")
    idle = F.col("n") - F.col("m")
    statement_sums = ran.groupBy(*of_statement, "n", "mean").agg(
        F.count("*").alias("m"), F.sum("elapsed_us").alias("elapsed_us"), F.max("elapsed_us").alias("most"),
        F.min("activity").alias("low"), F.max("activity").alias("high"), F.sum(off * off).alias("squares"),
    ).filter("most > 0").select(
        *of_statement, "elapsed_us", ((idle > 0) | (F.col("low") < F.col("high"))).alias("work_varies"),
        (F.col("squares") + idle * F.col("mean") * F.col("mean")).alias("work_squares"))

    together = ran.select(*SNAPSHOT, "sql_id", "activity").join(apart.select(*SNAPSHOT, "wait_class", "apart"), SNAPSHOT)
    together = together.groupBy(*of_class, "sql_id").agg(F.sum(F.col("apart") * F.col("activity")).alias("product"))
    r = F.col("product") / F.sqrt(F.col("wait_squares") * F.col("work_squares"))
    return together.join(class_sums, of_class).join(statement_sums, of_statement).select(
        *of_class, "sql_id", "intervals", "wait_us", "elapsed_us",
        F.when(F.col("wait_varies") & F.col("work_varies"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))
