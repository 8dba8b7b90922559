"""Fixity audit of web archives: find damaged records by comparing Merkle trees.

The leaves of an archive's tree are digests of its records; a node above has the digest of
the places and digests in its range of offsets, and the root stands for the whole archive. Replicas
with equal roots are equal. Where roots differ, only the ranges below them that differ are
looked at, level by level, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from snapstats.llm.tables import stored

#: Bytes of an archive, about, and the bits by which offsets are cut into ranges, from the
#: ranges right above the records to those right below the root.
ARCHIVE_BYTES = 1 << 28
RANGE_BITS = (16, 20, 24)


def warc_record(url: Column, body: Column, record_id: Column, date: str = "1970-01-01T00:00:00Z") -> Column:
    """A WARC resource record of a web page captured at ``date``; null parts are empty."""
    body = F.coalesce(body, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"),
    )


def record_digest(record: Column) -> Column:
    """SHA-256 of a record's bytes, as hexadecimal digits."""
    return F.sha2(record.cast("binary"), 256)


def laid_out(records: DataFrame, order: list[str], archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Records with ``archive`` and ``offset``, their place one after the other.

    ``length`` has each record's bytes. Archives get about ``archive_bytes`` each, dealt by a
    hash of the ``order`` columns; these also sort the records, and should tell them apart.
    """
    total = records.agg(F.sum("length")).first()[0] or 0
    archives = max(1, round(total / archive_bytes))
    before = Window.partitionBy("archive").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    dealt = records.withColumn("archive", F.pmod(F.xxhash64(*order), F.lit(archives)))
    return dealt.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """Tables (archive, node, digest), from the records up to the roots.

    ``records`` has archive, offset and digest. The node of a record is its offset, that of a
    range the offset without its low bits. Records at one offset count in digest order.
    """
    levels = [stored(records.select("archive", F.col("offset").alias("node"), F.coalesce("digest", F.lit("")).alias("digest")))]
    for bits in (*RANGE_BITS, 63):
        node = F.shiftright("node", bits) * (1 << bits) if bits < 63 else F.lit(0).cast("long")
        part = F.concat_ws(":", F.coalesce(F.col("node").cast("string"), F.lit("none")), "digest")
        parts = F.sort_array(F.collect_list(F.struct(F.col("node").alias("at"), part.alias("digest"))))
        levels.append(stored(
            levels[-1].groupBy("archive", node.alias("range")).agg(F.sha2(F.array_join(parts["digest"], ","), 256).alias("digest"))
            .withColumnRenamed("range", "node")
        ))
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """(archive, offset, problem) for every record in which a replica differs.

    Both have archive, offset and digest (other columns are not read). ``problem`` is
    ``changed``, ``missing`` (only the original has it) or ``added``. Records at one offset
    are compared as a set. Null archives, offsets and digests are values like any other.
    Equal replicas, empty ones too, give no rows.
    """
    pairs = list(zip(merkle_levels(original), merkle_levels(replica)))[::-1]
    wrong = None
    for level, (a, b) in enumerate(pairs):
        if wrong is not None:
            bits = (63, *RANGE_BITS[::-1])[level - 1]
            node = F.shiftright("node", bits) * (1 << bits) if bits < 63 else F.lit(0).cast("long")
            above = wrong.select(F.col("archive").alias("_archive"), F.col("node").alias("_node"))
            on = F.col("archive").eqNullSafe(F.col("_archive")) & node.eqNullSafe(F.col("_node"))
            a, b = (side.join(above, on, "left_semi") for side in (a, b))
        if level == len(pairs) - 1:  # several records may claim one offset
            a, b = (
                side.groupBy("archive", "node").agg(F.array_join(F.sort_array(F.collect_list("digest")), "").alias("digest"))
                for side in (a, b)
            )
        a = a.select(F.struct("archive", "node").alias("at"), F.col("digest").alias("was"))
        b = b.select(F.struct("archive", "node").alias("at_b"), F.col("digest").alias("now"))
        both = a.join(b, F.col("at").eqNullSafe(F.col("at_b")), "full").where(~F.col("was").eqNullSafe(F.col("now")))
        wrong = both.select(F.coalesce("at", "at_b").alias("at"), "was", "now").select("at.archive", "at.node", "was", "now")
    problem = F.when(F.col("now").isNull(), "missing").when(F.col("was").isNull(), "added").otherwise("changed")
    return wrong.select("archive", F.col("node").alias("offset"), problem.alias("problem"))
