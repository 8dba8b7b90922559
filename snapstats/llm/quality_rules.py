"""Learned decision lists for text quality, by sequential covering.

Rules are grown one after the other on labelled documents. A rule is a conjunction of
thresholds on text statistics: it starts empty and takes the condition that raises the share
of bad documents most for the number it still covers, until no good ones are left or no
condition tells more than it takes to name it. Thresholds are found again among the documents
that the rule still covers, so that it can close in on any value, however rare. The rule is
then pruned on documents it hasn't seen, and what it covers is set aside before the next one.
Each step takes two Spark aggregations over the labelled rows; the driver sees only thresholds
and counts by statistic and threshold. The list becomes one conditional Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from snapstats.llm.tables import stored, text_key
from snapstats.llm.text_statistics import RATIOS, with_counts

#: Candidate thresholds of a statistic, at equally frequent values.
THRESHOLDS = 32


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool  # > threshold, else <=
    threshold: float

    def sql(self) -> str:
        return f"({RATIOS[self.statistic]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return F.expr(" AND ".join(c.sql() for c in rule) if rule else "true")


def thresholds(rows: DataFrame, n: int = THRESHOLDS) -> dict[str, list[float]]:
    """Distinct candidate thresholds of every statistic."""
    at = [i / n for i in range(1, n)]
    found = rows.agg(*(F.percentile_approx(F.expr(e).cast("double"), at).alias(name) for name, e in RATIOS.items()))
    return {name: sorted(set(found.first()[name] or [])) for name in RATIOS}


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[tuple[str, int], tuple[int, int]]:
    """(bad, good) documents by statistic and number of thresholds below its value."""
    at = F.array(*(
        F.struct(F.lit(name).alias("name"), sum((F.expr(RATIOS[name]) > cut).cast("int") for cut in values).alias("at"))
        for name, values in cuts.items() if values
    ))
    found = rows.select("bad", F.inline(at)).groupBy("name", "at").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    )
    return {(r.name, r["at"]): (r.bad, r.good) for r in found.collect()}


def grow(rows: DataFrame) -> Rule:
    """The conjunction with the best information gain at each step.

    A condition has to save more bits in telling bad documents from good ones than it takes
    to pick it among all candidates, so chance alone seldom adds one. To move a threshold
    that the rule has already, one bit is enough.
    """
    rule: Rule = ()
    while True:
        covered = rows.where(_holds(rule))
        cuts = thresholds(covered)
        name = next((n for n in cuts if cuts[n]), None)
        if name is None:
            break
        counts = _counts(covered, cuts)
        bad, good = (sum(v[i] for k, v in counts.items() if k[0] == name) for i in (0, 1))
        if not bad or not good:
            break
        best, gain = None, 0.0
        cost = math.log2(2 * sum(map(len, cuts.values())))
        known = {(c.statistic, c.above) for c in rule}
        for name, values in cuts.items():
            for i, cut in enumerate(values):
                for above in (False, True):
                    side = [v for (n, at), v in counts.items() if n == name and (at > i) == above]
                    b, g = sum(v[0] for v in side), sum(v[1] for v in side)
                    new = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0
                    new -= 1 if (name, above) in known else cost
                    if new > gain:
                        best, gain = Condition(name, above, cut), new
        if best is None:
            break
        rule += (best,)
    return rule


def prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The start of the rule that judges unseen rows best, and the (bad, good) it covers."""
    lengths = range(1, len(rule) + 1)
    counts = rows.agg(*(
        F.count_if(_holds(rule[:n]) & (F.col("bad") == bad)).alias(f"{bad}{n}")
        for n in lengths for bad in (True, False)
    )).first()
    worth = {n: (counts[f"True{n}"], counts[f"False{n}"]) for n in lengths}
    n = max(lengths, key=lambda n: ((worth[n][0] - worth[n][1]) / (sum(worth[n]) or 1), worth[n][0]))
    return rule[:n], *worth[n]


def shortened(rule: Rule) -> Rule:
    """The same rule with one threshold for each statistic and side: the last, which is the strictest."""
    return tuple({(c.statistic, c.above): c for c in rule}.values())


def learn_rules(labelled: DataFrame, precision: float = 0.9) -> list[Rule]:
    """An ordered list of rules for bad documents.

    ``labelled`` has the counts of ``with_counts``, ``bad`` (boolean) and ``doc_id``, whose
    hash deals rows to growing (two thirds) and pruning. Learning ends with the first rule
    that isn't shown to be right for ``precision`` of the unseen documents it covers, so good
    documents are safe rather than all bad ones found. A rule that covers few has little to
    show: one good and one bad document are added to what it covers. Without rows of both
    kinds the list is empty.
    """
    rows = labelled.where("bad IS NOT NULL")
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules: list[Rule] = []
    while True:
        rule = grow(rows.where(~unseen))
        if not rule:
            break
        rule, bad, good = prune(rows.where(unseen), rule)
        if bad + 1 < precision * (bad + good + 2):
            break
        rule = shortened(rule)
        rules.append(rule)
        rows = rows.where(~_holds(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The list as one expression over the counts: true to keep a document."""
    cases = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN false" for rule in rules)
    return F.expr(f"CASE {cases} ELSE true END") if rules else F.lit(True)


def base_failed() -> Column:
    """Texts that no learned rule can save: too short, or mostly repeating themselves."""
    return F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text_key, the counts of ``with_counts``, base_failed, kept) of every row.

    ``kept`` is false for texts that fail the base checks, null and empty ones among them;
    else the learned rules decide. They are learned from all labelled documents that pass
    the base checks; one with several labels counts as bad if any has quality 0, and null
    labels or ids are left out. Repeated rows get the same verdict.
    """
    counts = stored(
        with_counts(documents.select("doc_id", "text", text_key().alias("text_key"))).drop("text")
        .withColumn("base_failed", base_failed())
    )
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    rules = learn_rules(stored(counts.where("NOT base_failed").join(known, "doc_id")))
    return counts.withColumn("kept", ~F.col("base_failed") & verdict(rules))
