"""A random order for training data that doesn't fit in memory, in two passes.

The first pass scatters records over buckets by a seeded hash, each small enough for one
task's memory. The second shuffles every bucket by Fisher-Yates and writes it. As each
record's bucket is uniformly random and so is its place there, so is the whole order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from snapstats.llm.tables import unused
from snapstats.session import shared_dir

BUCKET_BYTES = 32 << 20
SEED = 42
#: Buckets whose starts are broadcast; with more, they are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def record_size() -> Column:
    """Bytes of a record: those of its text, and 16 for the rest."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")


def shard_of(shards: int, seed: int) -> Column:
    """The shard of a doc_id: the one of ``shards`` whose seeded hash with it is largest.

    An additional shard wins only the records that it takes over; no other one moves.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), "doc_id"), F.lit(i).alias("shard")) for i in range(shards)]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def shuffled_shards(
    documents: DataFrame, shards: int, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write documents into shards in random order, and return them as stored.

    The doc_id and the number of shards decide the shard; null ids share one. Within it, a
    seeded hash of the record's place in the input picks one of several buckets of about
    ``bucket_bytes``. Each shard has as many as its size asks for, so that a doc_id with very
    many rows makes more buckets, not larger ones. The rows must come in the same order if a
    task is run again, as those of files do. The files
    lie in a new folder under ``spark.checkpoint.dir``, partitioned by shard and bucket.
    Adds ``size`` (bytes, see ``record_size``), ``shard``, and ``slot``, the place in the
    shard from 0 without gaps; columns of these names are replaced. Every row is kept,
    repeated ones too; an empty table gives an empty one.
    """
    spark = documents.sparkSession
    documents = documents.drop("size", "shard", "slot")
    bucket, place = unused(documents, "bucket"), unused(documents, "place")
    rows = documents.withColumns(
        {"size": record_size(), "shard": shard_of(shards, seed)}
    )
    sizes = dict(rows.groupBy("shard").agg(F.sum("size")).collect())
    buckets = [max(1, round(sizes.get(shard, 0) / bucket_bytes)) for shard in range(shards)]
    own_buckets = F.get(F.array(*map(F.lit, buckets)), F.col("shard"))
    rows = rows.withColumn(
        bucket, F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), own_buckets).cast("int")
    )
    schema = rows.withColumn(place, F.lit(0).cast("long")).schema

    def shuffle(records: pa.Table) -> pa.Table:
        n = len(records)
        own = [seed, records["shard"][0].as_py(), records[bucket][0].as_py()] if n else [seed]
        order = np.random.default_rng(own).permutation(n)  # Fisher-Yates
        return records.take(pa.array(order)).append_column(place, pa.array(np.arange(n)))

    path = shared_dir(spark, "shards")
    rows.groupBy("shard", bucket).applyInArrow(shuffle, schema).write.partitionBy("shard", bucket).parquet(path)
    written = spark.read.schema(schema).parquet(path)
    # one number for each bucket: where it starts in its shard
    earlier = Window.partitionBy("shard").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    begin = unused(written, "before")
    before = written.groupBy("shard", bucket).count().select(
        "shard", bucket, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(begin)
    )
    if sum(buckets) <= MOST_BROADCAST:
        before = F.broadcast(before)
    return written.join(before, ["shard", bucket]).select(
        *documents.columns, "size", "shard", (F.col(begin) + F.col(place)).alias("slot")
    )
