"""End-to-end jobs: each reads the exports under one folder and returns a report.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet file per
table, plus keyword parameters with defaults that cover the whole history.
Reference SQL for DuckDB sits beside the jobs as ``<report>.sql`` files and is
read with :func:`reference_sql`.
"""

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name):
    """DuckDB SQL stating the result of report ``name`` over views named after tables.

    A ``{{other}}`` marker stands for the text of ``other.sql``, so a report can
    build on the relation it reads.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)
