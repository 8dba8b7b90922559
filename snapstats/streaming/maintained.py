"""Tables kept current by streams of raw exports.

The exports of a job are unioned into one stream of tagged rows, so that one query with one
checkpoint orders every batch.  ``maintain_deltas`` and ``restate_deltas`` keep the last
counter values of every series: new rows are compared with those, and only late rows look
into the history of their series.

Every batch writes its own ``batch=<id>`` folders.  After a stop, the query resumes from its
checkpoint; a batch that was cut off runs again with the same id and writes the same files.
"""

import os

from pyspark import StorageLevel
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from snapstats.functions import drop_repeats
from snapstats.schemas import SCHEMAS
from snapstats.sources.merge import _exists


def table_stream(spark, folder, name, max_files=None):
    """A file stream of one export: ``<name>*.parquet`` in ``folder``, files or folders."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(folder, f"{name}*.parquet"))


def tagged_union(streams):
    """One stream of ``(tbl, server, <one struct column per table>)`` rows."""
    parts = []
    for name, df in streams.items():
        cols = [F.lit(name).alias("tbl"), F.col("server")]
        for other in streams:
            if other == name:
                cols.append(F.struct(*SCHEMAS[other].fieldNames()).alias(other))
            else:
                cols.append(F.lit(None).cast(SCHEMAS[other]).alias(other))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_batches(spark, schema, path, name="batch"):
    """The rows that all batches wrote under ``path``, with the batch's number as ``name``."""
    return spark.read.schema(StructType([*schema.fields, StructField(name, LongType())])).parquet(path)


def maintain_deltas(stream, keys, counters, state, order="snap_id", trigger_once=True):
    """Start a query keeping each counter's increase since the series' previous row.

    ``keys`` (never NULL) identify a series, ``order`` its rows; rows equal in both are
    copies.  See ``restate_deltas`` for what a micro-batch costs.
    """
    schema = stream.schema

    def process(batch, batch_id):
        batch.write.mode("overwrite").parquet(os.path.join(state, "raw", f"batch={batch_id}"))
        restate_deltas(batch.sparkSession, schema, keys, counters, state, batch_id, order)

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", os.path.join(state, "checkpoint")))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def slot(state, name, batch_id):
    """One of two folders in turn, so that a batch that runs again finds what it started from."""
    return os.path.join(state, name, f"slot={batch_id % 2}")


def changed_deltas(rows, columns, keys, counters, order):
    """Rows marked ``_new`` and the row after each, with their counters' increase as ``*_delta``."""
    series = Window.partitionBy(*keys).orderBy(order)
    deltas = drop_repeats(rows, keys, [order]).select(
        *columns, "_new", F.lag("_new").over(series).alias("_after_new"),
        *[(F.col(c) - F.lag(c).over(series)).alias(f"{c}_delta") for c in counters])
    return deltas.filter("_new OR _after_new").drop("_new", "_after_new")


def restate_deltas(spark, schema, keys, counters, state, batch_id, order="snap_id"):
    """Write the deltas of the rows in ``state/raw/batch=<batch_id>`` and of those after them.

    New rows that follow the last known one of their series are compared with its stored
    values, so the work follows the new data and the number of series.  A series with a
    late row is read from the raw history again, and the late row and the one after it are
    restated.  Every batch writes its own folder of results, so a batch that was cut off
    and runs again replaces what it had written.
    """
    raw, output = os.path.join(state, "raw"), os.path.join(state, "output")
    values = [*keys, order, *counters]
    new = spark.read.schema(schema).parquet(os.path.join(raw, f"batch={batch_id}")).withColumn(
        "_new", F.lit(True))
    before = slot(state, "last", batch_id - 1)
    known = spark.read.parquet(before) if _exists(spark, before) else new.select(*values).limit(0)
    late = new.join(known.select(*keys, F.col(order).alias("_last")), keys).filter(
        F.col(order) <= F.col("_last")).select(*keys).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = known.withColumn("_new", F.lit(False)).unionByName(new, allowMissingColumns=True)
        if not late.isEmpty():
            history = stored_batches(spark, schema, raw).withColumn(
                "_new", F.col("batch") == batch_id).drop("batch")
            rows = rows.join(late, keys, "left_anti").unionByName(
                history.join(late, keys, "left_semi"), allowMissingColumns=True)
        changed_deltas(rows, schema.fieldNames(), keys, counters, order).write.mode(
            "overwrite").parquet(os.path.join(output, f"batch={batch_id}"))
        known.unionByName(new.select(*values)).groupBy(*keys).agg(
            F.max(F.struct(order, *counters)).alias("_last")).select(*keys, "_last.*").write.mode(
            "overwrite").parquet(slot(state, "last", batch_id))
    finally:
        late.unpersist()


def read_deltas(spark, state, row_key, columns):
    """The table of a ``maintain_deltas`` job: each row as the latest batch stated it."""
    rows = spark.read.parquet(os.path.join(state, "output"))
    latest = F.max_by(F.struct(*[c for c in columns if c not in row_key]), "batch")
    return rows.groupBy(*row_key).agg(latest.alias("_row")).select(*row_key, "_row.*").select(*columns)
