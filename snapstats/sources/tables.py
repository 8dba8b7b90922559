"""Read the raw snapshot exports with their declared schemas.

Exports are Parquet files named after their table (``<root>/<table>.parquet``),
read by column name with the declared types, so a column an export lacks is NULL
and a type mismatch fails at read time instead of deep inside a report.
"""

import os

from snapstats.functions import select_servers
from snapstats.schemas import SCHEMAS


EXPORT_LAYOUT = "{name}.parquet"
HISTORY_LAYOUT = "{name}"


def table_path(root, name, layout=EXPORT_LAYOUT):
    return os.path.join(root, layout.format(name=name))


def read_table(spark, root, name, layout=EXPORT_LAYOUT):
    """One table as a DataFrame with its declared schema (extra columns dropped)."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name, layout))
    return df.select(*schema.fieldNames())


class Tables:
    """Lazy accessor for the exports under one folder: ``tables.snaps`` etc.

    Every attribute is a fresh lazy DataFrame; nothing is read until an action.
    ``only`` restricts all tables with a server column to one or several servers.
    """

    def __init__(self, spark, root, layout=EXPORT_LAYOUT, only=None):
        self.spark = spark
        self.root = root
        self.layout = layout
        self.only = only

    def __getattr__(self, name):
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def __getitem__(self, name):
        rows = read_table(self.spark, self.root, name, self.layout)
        return select_servers(rows, self.only) if "server" in rows.columns else rows
