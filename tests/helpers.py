"""Test helpers: DuckDB views over the exports and multiset comparison of results."""

import datetime
import decimal
import math
import os
import re

import duckdb

from snapstats.schemas import SCHEMAS


def data_root(scale):
    """Folder of one data set (``sf0.01``, ``odd`` ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_connection(root):
    """DuckDB with one view per export table, named after the table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def wide_shuffles(df, columns=15):
    """How many shuffles in the plan of ``df`` carry rows of at least so many columns."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    widths = re.findall(r"\) Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning", plan)
    return sum(int(n) >= columns for n in widths)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}") if v != v.to_integral_value() else int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(actual, expected, label=""):
    """Compare two row lists as multisets, tolerant only in float rounding."""
    a, e = normalise(actual), normalise(expected)
    if a == e:
        return
    sa, se = set(a), set(e)
    missing = [r for r in e if r not in sa][:5]
    extra = [r for r in a if r not in se][:5]
    raise AssertionError(
        f"{label}: {len(a)} rows vs {len(e)} expected; "
        f"missing {missing}; unexpected {extra}")


def compare_with_sql(df, sql, root, label=""):
    """Run ``sql`` in DuckDB over ``root`` and compare with ``df`` column by column."""
    con = duck_connection(root)
    cur = con.execute(f"SELECT * FROM ({sql}) q")
    names = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert list(df.columns) == names, f"{label}: columns {df.columns} vs {names}"
    assert_same_rows(df.collect(), expected, label)
