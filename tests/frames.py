"""Small hand-built export tables for worked examples."""

import datetime as dt

from snapstats.schemas import SCHEMAS


def ts(text):
    return dt.datetime.fromisoformat(text)


def frame(spark, table, rows):
    """A DataFrame of ``table``'s declared schema from dicts (missing keys are NULL)."""
    names = SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])
