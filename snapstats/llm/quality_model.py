"""A quality score as a sparse ensemble of rules.

Shallow trees are grown on labelled documents. Every path from a root down is a conjunction
of thresholds on text statistics. A lasso logistic regression weighs these rules and drops
most of them; what is left is compiled into one Spark expression, which scores any number
of documents without a model object.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from snapstats.llm.tables import stored
from snapstats.llm.text_statistics import RATIOS, with_counts

#: Measures of a text that the rules compare with thresholds.
MEASURES = RATIOS | {
    "capitals_per_word": "n_capitals / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}
Rule = frozenset  # of (index of a measure, "<=" or ">", threshold)


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights, and the score's value where none holds."""

    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1, over the array ``x`` of measures."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(F.expr(_sql(rule)), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _sql(rule: Rule) -> str:
    return " AND ".join(f"x[{i}] {sign} {cut!r}D" for i, sign, cut in sorted(rule))


def measured(documents: DataFrame) -> DataFrame:
    """Documents with the array ``x`` of MEASURES in place of ``text``; 0s for null texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = with_counts(documents.withColumns({
        "n_capitals": F.regexp_count(text, F.lit("[A-Z]")), "n_marks": F.regexp_count(text, F.lit("[!?]")),
    }))
    x = F.array(*(F.expr(f"cast({e} AS double)") for e in MEASURES.values()))
    return counts.select(*(c for c in documents.columns if c != "text"), x.alias("x"))


def tree_paths(description: str) -> set[Rule]:
    """Every path from a root of a forest, as Spark describes its trees in text."""
    rules, above = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            above = [(d, c) for d, c in above if d < depth]
            above.append((depth, (int(found[2]), found[3], float(found[4]))))
            rules.add(frozenset(c for _, c in above))
    return rules


def learn(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.003, seed: int = 42) -> RuleEnsemble:
    """Fit an ensemble on all rows of ``labelled``: the array ``x`` and ``label``, 0 or 1.

    With labels of one kind only, every score is that label; without any, it is 0.5.
    """
    kinds = [r[0] for r in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        return RuleEnsemble((), {0: -20.0, 1: 20.0}[int(kinds[0])] if kinds else 0.0)
    rows = labelled.select(F.col("label").cast("double"), "x", array_to_vector("x").alias("features"))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="3", minInstancesPerNode=5
    ).fit(rows)
    rules = sorted(tree_paths(forest.toDebugString), key=lambda r: (len(r), sorted(r)))
    held = F.array(*(F.expr(_sql(rule)).cast("double") for rule in rules)) if rules else F.array(F.lit(0.0))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=50, featuresCol="held").fit(
        stored(rows.select("label", held.alias("held"))).withColumn("held", array_to_vector("held"))
    )
    weights = zip(rules, fit.coefficients.toArray().tolist())
    return RuleEnsemble(tuple((r, w) for r, w in weights if w), float(fit.intercept))


def score_quality(documents: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """(doc_id, score) of every row of documents.

    Only labels of rows for which ``learn_from``, an expression over doc_id, holds are
    used. Several labels of one doc_id count as their minimum; null labels and ids are left
    out. Null and empty texts are scored by their statistics, which are 0.
    """
    rows = stored(measured(documents.select("doc_id", "text")))
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").where(learn_from).groupBy("doc_id").agg(
        F.min("quality").alias("label")
    )
    ensemble = learn(stored(rows.join(known, "doc_id")))
    return rows.select("doc_id", ensemble.score().alias("score"))
