"""Reports of the training-data operators over a folder of tables, one row for each document
(or piece, record, conversation part), with digests in place of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from snapstats.llm import (
    chat, decontaminate, licences, minhash, near_duplicates, packing, quality_model, quality_rules, shuffling, substrings,
)
from snapstats.llm.text_statistics import SPACE

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    documents = _table(spark, folder, "documents")
    pieces = packing.token_pieces(documents, packing.default_vocabulary())
    return packing.pack(pieces, packing.groups_for(documents)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, repaired at the least cost and rendered."""
    return chat.repaired_chats(_table(spark, folder, "conversations"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    held_out = F.expr("coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 3 = 1, false)")
    scores = quality_model.score_quality(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), learn_from=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    marked = decontaminate.mark_contamination(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark")
    )
    items = F.array_join(F.array_sort(F.transform("hit_items", lambda i: i.cast("string"))), ",")
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document after a full shuffle into 40 shards."""
    rows = shuffling.shuffled_shards(_table(spark, folder, "documents"), SHARDS)
    return rows.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shuffling.shard_of(SHARDS + 1, shuffling.SEED).alias("grown_shard"),
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    left = substrings.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE), "")
    return left.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " ").cast("binary"), 256).alias("kept_sha256")
    )


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements found in every document."""
    return licences.find_licences(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licences")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document, and whether the learned quality rules keep it."""
    judged = quality_rules.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document among those that share most of their word pairs, and whether it stays."""
    groups = minhash.similar_documents(_table(spark, folder, "documents"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
