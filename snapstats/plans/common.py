"""Shared job helpers: table access and defaults derived from the data."""

from pyspark.sql import functions as F

from snapstats.sources.tables import Tables


def tables(spark, root, servers=None):
    """The exports under ``root``, of one, several or all servers."""
    return Tables(spark, root, only=servers)


def latest(df, column):
    """Largest value of ``column``: one aggregate, a single value to the driver."""
    return df.agg(F.max(column)).first()[0]
