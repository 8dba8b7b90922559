"""Tables that are published together, as versions that readers see whole or not at all.

Every publication writes folders of its own.  It counts from the moment when its row is in
the list of publications, which is one small file that appears at once.  A run that stops
before leaves the former publication in place, and what it wrote is never read.  One job at
a time may publish to a folder.  Former versions stay until an operator removes them, as
somebody may still be reading.
"""

import os
import uuid

from pyspark.sql import functions as F

from snapstats.sources.merge import _exists, run_concurrently


def _latest(spark, target):
    path = os.path.join(target, "publications")
    return spark.read.parquet(path).orderBy(F.desc("number")).first() if _exists(spark, path) else None


def publish_version(spark, target, tables):
    """Write ``{name: DataFrame}`` as a new version and switch readers to it."""
    version = uuid.uuid4().hex

    def write(item):
        name, rows = item
        rows.write.parquet(os.path.join(target, "versions", version, name))

    run_concurrently(write, list(tables.items()))
    before = _latest(spark, target)
    row = (before.number + 1 if before else 1, version, list(tables))
    spark.createDataFrame([row], "number bigint, version string, tables array<string>").coalesce(1).write.mode(
        "append").parquet(os.path.join(target, "publications"))


def read_version(spark, target):
    """``{name: DataFrame}`` of the latest publication; empty before the first.

    All tables are of one version, also when another is published while they are in use.
    """
    found = _latest(spark, target)
    return {} if found is None else {
        name: spark.read.parquet(os.path.join(target, "versions", found.version, name)) for name in found.tables}


def register_views(spark, target):
    """Make the latest publication's tables views of this session, and return their names."""
    tables = read_version(spark, target)
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
    return list(tables)
