"""Learned quality rules close in on rare texts and decide as they read."""

from pyspark.sql import functions as F

from snapstats.llm import quality_rules
from snapstats.llm.text_statistics import RATIOS


def counted(spark, n, bad):
    """Made-up text counts: bad texts are told by the share of symbols alone."""
    return spark.range(n).select(
        F.col("id").alias("doc_id"), F.expr(bad).alias("bad"), (100 + F.col("id") % 200).alias("n_words"),
        (500 + F.col("id") % 900).alias("word_chars"), F.lit(10).alias("n_lines"), (F.col("id") % 3).alias("n_dup_lines"),
        (F.col("id") % 11).alias("n_repeat_words"),
    ).withColumn("n_symbols", F.when(F.col("bad"), F.col("n_words") * 2 + F.col("doc_id") % 50).otherwise(F.col("doc_id") % 97))


def test_rare_extreme_texts_are_isolated(spark):
    rows = counted(spark, 9000, "id % 150 = 0").cache()  # 0.7 % are bad
    rules = quality_rules.learn_rules(rows)
    wrong = rows.where(quality_rules.verdict(rules) == F.col("bad")).count()
    assert rules and wrong == 0


def test_verdicts_equal_a_plain_evaluation(spark):
    rows = counted(spark, 3000, "id % 5 = 0 OR id % 97 = 96").withColumn("bad", F.expr("bad OR n_repeat_words > 8")).cache()
    rules = quality_rules.learn_rules(rows)
    values = rows.select("doc_id", quality_rules.verdict(rules).alias("kept"), *[
        F.expr(e).cast("double").alias(name) for name, e in RATIOS.items()]).collect()
    assert len(rules) > 1
    for r in values:
        hit = any(all((r[c.statistic] > c.threshold) == c.above for c in rule) for rule in rules)
        assert r.kept != hit


def test_chance_makes_no_rules(spark):
    rows = counted(spark, 3000, "false").withColumn("bad", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    assert quality_rules.learn_rules(rows) == []
