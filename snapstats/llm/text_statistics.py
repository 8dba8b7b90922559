"""Statistics of whole texts as Spark columns, for the quality rules and the classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WORDS = 5

#: Measures that are comparable between texts of any length, from the counts below.
RATIOS = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def _run_hashes(words: Column, n_words: Column) -> Column:
    """A hash of every run of REPEAT_WORDS words; null if there is one at most."""
    k = REPEAT_WORDS
    return F.when(
        n_words > k,
        F.transform(F.sequence(F.lit(1), n_words - k + 1), lambda i: F.xxhash64(F.slice(words, i, k))),
    )


def with_counts(documents: DataFrame) -> DataFrame:
    """Documents with counts over the whole text, as further long columns.

    Words stand between white space. ``n_words``; ``word_chars``, the characters in words;
    ``n_symbols``, the characters among ``# * $ % & | < >``; ``n_lines`` with a word, and
    ``n_dup_lines`` of them equal to an earlier line; ``n_repeat_words``, the words in runs
    of five words that occur twice or more in the text. All are 0 for a null or empty text.
    Columns of these names are replaced; other columns stay.
    """
    own = documents.drop("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = own.withColumns({
        "_words": F.array_remove(F.split(text, SPACE), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
    })
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_runs": _run_hashes(F.col("_words"), F.size("_words")),
    }).drop("_lines", "_words")
    # only texts with an equal pair of runs need them sorted to find which
    rows = rows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_runs")) < F.size("_runs"),
        F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at")))),
    )).drop("_runs")
    rows = rows.withColumn("_at", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: (
            F.coalesce(F.get("_sorted", i - 1)["run"] == x.run, F.lit(False))
            | F.coalesce(F.get("_sorted", i + 1)["run"] == x.run, F.lit(False))
        )),
        lambda x: x["at"],
    ))).drop("_sorted")
    # each run adds the words up to the next one, five at most
    covered = F.aggregate(
        F.transform("_at", lambda at, i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get("_at", i + 1) - at, F.lit(REPEAT_WORDS)))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_at")
