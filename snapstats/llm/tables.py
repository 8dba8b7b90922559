"""Intermediate tables in storage that all executors share, and keys of document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from snapstats.session import shared_dir


def stored(rows: DataFrame) -> DataFrame:
    """Write rows once and read them back: lineage ends, and a lost executor costs no rework."""
    path = shared_dir(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def text_key() -> Column:
    """64 bits that tell the texts of one doc_id apart: (doc_id, text_key) refers to a row."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def unused(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``rows`` is called so."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def match_rows(documents: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join ``found``, stored rows of (doc_id, text_key, ...), to the rows of documents.

    A null doc_id matches itself. As ``found`` is a table of known size, Spark broadcasts it
    if it is below the session's threshold, and shuffles both sides otherwise.
    """
    key, found_id, found_key = (unused(documents, name) for name in ("_key", "_doc_id", "_text_key"))
    found = found.withColumnsRenamed({"doc_id": found_id, "text_key": found_key})
    keyed = documents.withColumn(key, text_key())
    on = F.col("doc_id").eqNullSafe(F.col(found_id)) & (F.col(key) == F.col(found_key))
    return keyed.join(found, on, how).drop(key, found_id, found_key)


#: Numbers of 64 bits in the filter of ``possible_matches``: about 8 MB, whatever the tables hold.
FILTER_SIZE = 1 << 19


def possible_matches(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Documents without most of those that ``match_rows`` would not find, to spare their shuffle.

    ``found`` sets a bit for each text_key in a filter of fixed size. With up to some million
    rows in it, few others pass; with very many, the filter is full and leaves nothing out.
    """
    def place(key: Column) -> Column:
        return F.pmod(F.shiftright(key, 6), F.lit(FILTER_SIZE))

    def bit(key: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(key, F.lit(64)).cast("int"))

    key = F.col("text_key")
    known = found.groupBy(place(key).alias("_place")).agg(F.bit_or(bit(key)).alias("_bits"))
    return documents.join(F.broadcast(known), place(text_key()) == F.col("_place")).where(
        F.col("_bits").bitwiseAND(bit(text_key())) != 0
    ).select(*documents.columns)
