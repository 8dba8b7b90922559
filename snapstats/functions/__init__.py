"""Column helpers: exact rounding, unit scaling, time-zone and band functions.

All helpers build JVM-side expressions, so they stay inside whole-stage codegen.
Counters are kept as whole numbers (microseconds, centiseconds) and ratios are
rounded with integer arithmetic, so results never depend on floating point.
"""

from functools import reduce

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def round_div(n, d):
    """``n / d`` rounded half away from zero to a whole number, exactly.

    Computed as ``(2|n| + d) div 2d`` in ``decimal(38,0)``, negated for negative
    ``n``.  NULL unless ``d > 0``.
    """
    n = _col(n).cast("decimal(38,0)")
    d = _col(d).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(d > 0, F.when(n < 0, -q).otherwise(q))


def hundredths(cents):
    """A whole number of hundredths as ``decimal(18,2)``."""
    return (_col(cents).cast("decimal(18,0)") / F.lit(100)).cast("decimal(18,2)")


def micros_to_seconds(us):
    """Whole microseconds as seconds in ``decimal(24,6)``, exactly."""
    return (_col(us).cast("decimal(24,0)") / F.lit(1000000)).cast("decimal(24,6)")


def local_to_utc(ts, tz):
    """Convert a local wall-clock ``timestamp_ntz`` in zone ``tz`` to UTC.

    A local time skipped by a daylight-saving gap moves forward by the gap; a
    repeated local time takes the earlier offset.
    """
    return F.convert_timezone(_col(tz), F.lit("UTC"), _col(ts))


def utc_to_local(ts, tz):
    """Convert a UTC ``timestamp_ntz`` to the wall clock of zone ``tz``."""
    return F.convert_timezone(F.lit("UTC"), _col(tz), _col(ts))


def starts_with_any(c, prefixes):
    """True when ``c`` begins with one of the literal ``prefixes``; all when None."""
    if prefixes is None:
        return F.lit(True)
    prefixes = list(prefixes)
    if not prefixes:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.startswith(_col(c), F.lit(p)) for p in prefixes])


def threshold_band(c, steps):
    """Number of ``steps`` less than or equal to the value; NULL stays NULL."""
    c = _col(c)
    band = reduce(lambda a, b: a + b, [F.when(c >= s, 1).otherwise(0) for s in steps])
    return F.when(c.isNotNull(), band).cast("int")


def seconds_of_day(ts):
    ts = _col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def within_hours(ts, start="08:00", end="18:00"):
    """True when the time of day of ``ts`` lies in ``[start, end)``."""
    def secs(hhmm):
        parts = [int(p) for p in hhmm.split(":")] + [0, 0]
        return parts[0] * 3600 + parts[1] * 60 + parts[2]
    t = seconds_of_day(ts)
    return (t >= secs(start)) & (t < secs(end))


def drop_repeats(df, partition, order):
    """Keep one row per ``(partition, order)`` value, shuffling on ``partition`` only.

    Rows sharing those values must be copies of one another.  Because the check
    runs over the same window as the deltas that follow, removing repeats costs
    no extra shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    current = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    prev = F.lag(current).over(w)
    return (df.withColumn("_prev_order", prev)
              .filter(F.col("_prev_order").isNull() | (F.col("_prev_order") != current))
              .drop("_prev_order"))


def ts_literal(value):
    """A ``timestamp_ntz`` literal from a string or a naive ``datetime``."""
    if value is None:
        return None
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if not isinstance(value, str):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def in_range(c, start=None, end=None):
    """``start <= c <= end`` with either bound optional."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (_col(c) >= ts_literal(start))
    if end is not None:
        cond = cond & (_col(c) <= ts_literal(end))
    return cond


# DataFrame-level filters and projections used by the reports.

def time_range(df, start=None, end=None, column="time"):
    """Rows with ``start <= column <= end``; either bound may be omitted."""
    return df.filter(in_range(column, start, end))


def select_servers(df, servers=None):
    """Rows of one, several or all (``None``) servers."""
    if servers is None:
        return df
    if isinstance(servers, str):
        servers = [servers]
    return df.filter(F.col("server").isin(list(servers)))


def active_classes(events, classes=None):
    """Drop the Idle class; keep classes starting with one of the literal prefixes."""
    return events.filter((F.col("wait_class") != "Idle") & starts_with_any("wait_class", classes))


def trailing_day(df, end, column="time"):
    """Rows after midnight of ``end``'s date minus 24 hours (a 24 to 48 hour window)."""
    since = F.date_sub(F.to_date(ts_literal(end)), 1).cast("timestamp_ntz")
    return df.filter(F.col(column) > since)


def select_statement(df, sql_id, executed_only=False):
    """Rows of one statement, optionally only intervals in which it executed."""
    cond = F.col("sql_id") == F.lit(sql_id)
    if executed_only:
        cond = cond & (F.col("executions") > 0)
    return df.filter(cond)


def business_hours(df, column="time", start="08:00", end="18:00", output="in_business_hours"):
    """Flag rows whose time of day lies in ``[start, end)``."""
    return df.withColumn(output, within_hours(column, start, end))
