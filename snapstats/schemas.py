"""Declared schemas, row keys and required columns of the raw snapshot exports.

Each export carries a leading ``server`` column naming the monitored database it
was read from.  ``KEYS`` lists, per table, the columns that identify a row: two
rows equal in those columns are copies of one another.  ``REQUIRED`` lists the
columns an export must always fill.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, I, T = StringType(), LongType(), IntegerType(), TimestampNTZType()


def _schema(*cols):
    return StructType([StructField(name, kind, True) for name, kind in cols])


INSTANCE = ["server", "dbid", "instance_number"]
SNAPSHOT = INSTANCE + ["snap_id"]

# The 16 cumulative statement counters, in their export order.
STATEMENT_COUNTERS = [
    "executions", "sorts", "fetches", "px_servers_executions", "end_of_fetch_count",
    "loads", "invalidations", "parse_calls", "disk_reads", "direct_writes",
    "buffer_gets", "plsql_exec_time", "java_exec_time", "rows_processed",
    "cpu_time", "elapsed_time",
]

# A statement cursor within an instance.  A NULL text_subset is a valid key value.
CURSOR = INSTANCE + ["old_hash_value", "text_subset", "address", "sql_id"]

SCHEMAS = {
    "servers": _schema(
        ("server", S), ("service", S), ("username", S), ("time_zone", S),
        ("registered_at", T), ("probe_error", S)),
    "db_instances": _schema(
        ("server", S), ("dbid", L), ("instance_number", I), ("startup_time", T),
        ("version", S), ("platform_name", S), ("instance_name", S), ("db_name", S),
        ("host_name", S), ("parallel", S)),
    "current_instances": _schema(("server", S), ("dbid", L), ("instance_number", I)),
    "snaps": _schema(
        ("server", S), ("dbid", L), ("instance_number", I), ("snap_id", L),
        ("snap_time", T), ("startup_time", T), ("snap_level", I), ("ucomment", S)),
    "event_names": _schema(
        ("event_id", L), ("name", S), ("wait_class", S), ("wait_class_id", L)),
    "sys_events": _schema(
        ("server", S), ("dbid", L), ("instance_number", I), ("snap_id", L),
        ("event_id", L), ("event", S), ("total_waits", L), ("time_waited_micro", L)),
    "sys_stats": _schema(
        ("server", S), ("dbid", L), ("instance_number", I), ("snap_id", L),
        ("statistic_no", I), ("name", S), ("value", L)),
    "sql_stats": _schema(
        ("server", S), ("dbid", L), ("instance_number", I), ("snap_id", L),
        ("command_type", I), ("address", S), ("sql_id", S), ("old_hash_value", L),
        ("text_subset", S), ("module", S), *[(c, L) for c in STATEMENT_COUNTERS]),
    "command_types": _schema(("action", I), ("name", S)),
    "sql_text_pieces": _schema(
        ("server", S), ("sql_id", S), ("old_hash_value", L), ("piece", I),
        ("sql_text", S), ("command_type", I), ("last_snap_id", L)),
    "plan_usage": _schema(
        ("server", S), ("dbid", L), ("instance_number", I), ("snap_id", L),
        ("sql_id", S), ("old_hash_value", L), ("plan_hash_value", L), ("cost", L),
        ("last_active_time", T)),
    "plan_lines": _schema(
        ("server", S), ("plan_hash_value", L), ("id", I), ("parent_id", I),
        ("depth", I), ("position", I), ("operation", S), ("options", S),
        ("object_owner", S), ("object_name", S), ("cost", L), ("cardinality", L),
        ("bytes", L), ("snap_id", L)),
}

# Row keys: rows equal in these columns are copies.  Lookups are keyed by their
# first column.
KEYS = {
    "servers": ["server"],
    "db_instances": ["server", "dbid", "instance_number", "startup_time"],
    "current_instances": ["server"],
    "snaps": ["server", "dbid", "instance_number", "snap_id"],
    "event_names": ["event_id"],
    "sys_events": ["server", "dbid", "instance_number", "snap_id", "event_id"],
    "sys_stats": ["server", "dbid", "instance_number", "snap_id", "statistic_no"],
    "sql_stats": ["server", "dbid", "instance_number", "snap_id", "old_hash_value",
                  "address"],
    "command_types": ["action"],
    "sql_text_pieces": ["server", "sql_id", "piece"],
    "plan_usage": ["server", "dbid", "instance_number", "snap_id", "old_hash_value",
                   "plan_hash_value"],
    "plan_lines": ["server", "plan_hash_value", "id"],
}

# Columns every export row must fill.
REQUIRED = {
    "servers": ["server", "service", "username", "time_zone", "registered_at"],
    "db_instances": ["server", "dbid", "instance_number", "startup_time", "version",
                     "platform_name", "instance_name", "db_name", "host_name",
                     "parallel"],
    "current_instances": ["server", "dbid", "instance_number"],
    "snaps": ["server", "dbid", "instance_number", "snap_id", "snap_time",
              "startup_time", "snap_level"],
    "event_names": ["event_id", "name", "wait_class", "wait_class_id"],
    "sys_events": ["server", "dbid", "instance_number", "snap_id", "event_id", "event",
                   "total_waits", "time_waited_micro"],
    "sys_stats": ["server", "dbid", "instance_number", "snap_id", "statistic_no",
                  "name", "value"],
    "sql_stats": ["server", "dbid", "instance_number", "snap_id", "command_type",
                  "address", "sql_id", "old_hash_value", "executions", "sorts",
                  "fetches", "loads", "invalidations", "parse_calls", "disk_reads",
                  "direct_writes", "buffer_gets", "plsql_exec_time", "java_exec_time",
                  "rows_processed", "cpu_time", "elapsed_time"],
    "command_types": ["action", "name"],
    "sql_text_pieces": ["server", "sql_id", "old_hash_value", "piece", "sql_text",
                        "command_type", "last_snap_id"],
    "plan_usage": ["server", "dbid", "instance_number", "snap_id", "sql_id",
                   "old_hash_value", "plan_hash_value", "cost"],
    "plan_lines": ["server", "plan_hash_value", "id", "depth", "position", "operation",
                   "cardinality", "bytes", "snap_id"],
}

# Tables with one row set per monitored server (everything but the fixed lookups).
PER_SERVER = ["db_instances", "current_instances", "snaps", "sys_events", "sys_stats",
              "sql_stats", "sql_text_pieces", "plan_usage", "plan_lines"]

BOOLEAN = BooleanType()
