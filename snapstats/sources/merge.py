"""Merge batches of raw exports into keyed, append-only history tables.

Each export is read with its declared schema.  Exact repeats are stored once;
rows that share a key with a different row, or leave a required column empty,
go to a quarantine table instead, none of them stored.  History is append-only:
every run adds its new rows as one ``batch=<run id>`` folder per table, so a run
that is repeated, or stopped and started again, stores nothing twice.

Most rows are the only ones with their key.  They are told by a hash of the key, and go
from the export to history as they are.  Only rows whose key occurs again are shuffled
whole, to be compared with one another and with what is stored.
"""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapstats.schemas import KEYS, REQUIRED, SCHEMAS
from snapstats.sources.tables import HISTORY_LAYOUT, read_table

HISTORY_TABLES = ["servers", "db_instances", "current_instances", "snaps", "event_names",
                  "sys_events", "sys_stats", "sql_stats", "command_types", "sql_text_pieces",
                  "plan_usage", "plan_lines"]

# Up to this many hashes of repeated keys (some 50 MB) are sent to every executor; with more,
# the batch is shuffled to find its rows.
BROADCAST_KEYS = 1_000_000


def _exists(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _stored(spark, folder, name):
    if _exists(spark, os.path.join(folder, name)):
        return read_table(spark, folder, name, HISTORY_LAYOUT)
    return spark.createDataFrame([], SCHEMAS[name])


def classify(batch, history, quarantine, name):
    """Distinct batch rows with their copy count and fate: store, repeat or quarantine.

    ``repeat``: already in history or in quarantine.  ``quarantine``: a required column
    is empty, or a different row with its key is in the batch, in history or in
    quarantine.  ``store``: everything else.
    """
    places = {"_copies": batch, "_known": history, "_parked": quarantine}
    rows = reduce(lambda a, b: a.unionByName(b), [
        df.select(*SCHEMAS[name].fieldNames(), *[F.lit(int(p == place)).alias(p) for p in places])
        for place, df in places.items()])
    rows = rows.groupBy(*SCHEMAS[name].fieldNames()).agg(*[F.sum(p).alias(p) for p in places])
    same_key = Window.partitionBy(*KEYS[name])
    rows = rows.withColumns({
        "_variants": F.count_if(F.col("_copies") > 0).over(same_key),
        "_elsewhere": F.sum(F.col("_known") + F.col("_parked")).over(same_key)}).filter("_copies > 0")
    conflict = (F.col("_variants") > 1) | (F.col("_elsewhere") > 0)
    fate = (F.when(F.col("_known") + F.col("_parked") > 0, "repeat")
             .when(~_complete(name) | conflict, "quarantine")
             .otherwise("store"))
    return rows.withColumn("_fate", fate)


def _complete(name):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED[name]])


def _key_hash(name):
    return F.xxhash64(*KEYS[name]).alias("_key")


def shared_keys(batch, history, quarantine, name):
    """Hashes of the batch's keys that more than one row has, here or in what is stored."""
    seen = [df.select(_key_hash(name), F.lit(new).alias("_new"))
            for df, new in ((batch, True), (history, False), (quarantine, False))]
    keys = reduce(lambda a, b: a.unionByName(b), seen).groupBy("_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("_new").alias("_new"))
    return keys.filter("_new AND _rows > 1").select("_key")


def with_keys(df, keys, name, how="left_semi"):
    """Rows of ``df`` whose key is among the hashes ``keys``; with ``left_anti`` the others."""
    return df.withColumn("_key", _key_hash(name)).join(keys, "_key", how).drop("_key")


def run_concurrently(fn, items, workers=4):
    """``[fn(item) for item in items]``, with up to ``workers`` Spark jobs in flight."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def merge_batch(spark, batch_frames, target, run_id=None):
    """Merge ``{table: DataFrame}`` into history under ``target``; one count row per table.

    Columns: table_name, rows_read, repeats_dropped, quarantined, rows_stored.
    Rows already in history or quarantine count as repeats, so a repeated run stores
    and quarantines nothing new.
    """
    run_id = run_id or uuid.uuid4().hex
    history_root = os.path.join(target, "history")
    quarantine_root = os.path.join(target, "quarantine")

    def merge_one(item):
        name, batch = item
        batch = batch.select(*SCHEMAS[name].fieldNames())
        stored = [_stored(spark, root, name) for root in (history_root, quarantine_root)]
        keys = shared_keys(batch, *stored, name).persist(StorageLevel.MEMORY_AND_DISK)
        checked = None
        try:
            few = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
            checked = classify(*[with_keys(df, few, name) for df in (batch, *stored)], name).persist(
                StorageLevel.MEMORY_AND_DISK)
            alone = with_keys(batch, few, name, "left_anti")

            def write(root, rows, fate):
                path = os.path.join(root, name, f"batch={run_id}")
                rows.unionByName(checked.filter(F.col("_fate") == fate).select(*batch.columns)).write.mode(
                    "overwrite").parquet(path)
                return spark.read.schema(SCHEMAS[name]).parquet(path).count()

            kept = write(history_root, alone.filter(_complete(name)), "store")
            parked = write(quarantine_root, alone.filter(~_complete(name)), "quarantine")
        finally:
            keys.unpersist()
            if checked is not None:
                checked.unpersist()
        read = batch.count()
        return name, read, read - kept - parked, parked, kept

    # The tables are independent, so their jobs are submitted concurrently and the
    # scheduler overlaps small tables' stages with the large ones.
    results = run_concurrently(merge_one, list(batch_frames.items()))
    return spark.createDataFrame(
        results, "table_name string, rows_read bigint, repeats_dropped bigint, "
                 "quarantined bigint, rows_stored bigint")
