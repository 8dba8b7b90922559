"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and gets all documents that the stage before
it kept. It returns documents again; the last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from snapstats.llm import decontaminate, near_duplicates, packing, quality_rules, substrings
from snapstats.llm.tables import match_rows, stored
from snapstats.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, learned from the labels, don't reject."""
    judged = quality_rules.judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return match_rows(docs, stored(judged.where("NOT kept").select("doc_id", "text_key")), "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs, near_duplicates.near_duplicate_groups(docs))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; n_chars follows the text.

    Those of which nothing is left go.
    """
    left = substrings.without_repeats(docs).where("n_removed = 0 OR n_removed < n_words").drop("n_words", "n_removed")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else left


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that benchmark passages don't contaminate."""
    marked = decontaminate.mark_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where(~decontaminate.is_contaminated()).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece, with its sequence and its place there.

    At most 32 pieces share a sequence, so that none is made up of scraps only.
    """
    pieces = packing.token_pieces(docs, packing.default_vocabulary())
    return packing.pack(pieces, packing.groups_for(docs), packing.Capacity(documents=32))


STAGES = [
    ("quality rules", keep_good),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("substring dedup", remove_repeated_passages),
    ("benchmark decontamination", remove_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing and rereading each result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = shared_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
