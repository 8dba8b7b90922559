"""Groups of spelling variants: words one letter apart, found over a reduced alphabet.

Letters are hashed to a few symbols, so that a word has few one-edit neighbours: all its
reduced forms with one symbol less, another or one more. Words one edit apart meet where a
neighbour of one is the reduced form of the other. As different words can share a reduced
form, the words themselves decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from snapstats.llm.tables import stored
from snapstats.llm.words import BYTE_BASE, WORD64, mix

#: Runs of Latin letters, with those of the Latin-1 block.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
LEAST_LETTERS, LEAST_COUNT = 5, 3
SYMBOLS = 4
#: Different runs that a task counts before it passes them on, and letters handled at once.
RUNS_AT_ONCE, LETTERS_AT_ONCE = 500_000, 200_000


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the texts' runs of letters, A to Z in lower case, that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            runs = [run for run in seen if len(run) >= least_letters]
            for i in range(0, len(runs), 10_000):
                part = runs[i : i + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run.translate(LOWER) for run in part]), pa.array([seen[run] for run in part])], ["word", "n"]
                )
            seen.clear()

        for batch in batches:
            for text in batch["text"]:
                seen.update(RUN.findall(text.as_py() or ""))
                if len(seen) > RUNS_AT_ONCE:
                    yield from rows()
        yield from rows()

    found = documents.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _distinct(row: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return row[new], key[new]


def reduced_forms(words: list[str], symbols: int, neighbours: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the words' reduced forms, or of those and all their one-edit neighbours.

    Returns the word's position and the code of each form, and for every word the letters
    (low half) and letter pairs (high half) that it has an odd number of, as a bit set. One
    edit changes two bits of the low half at most, and four of the high half.
    """
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words))
    first = np.concatenate([[0], np.cumsum(size)])
    hashed = mix(letters)
    odd = np.zeros(len(words), np.uint64)
    if len(letters):
        bits = np.uint64(1) << (hashed >> np.uint64(59))
        pair = np.uint64(1) << (np.uint64(32) + (mix(hashed[:-1] + letters[1:]) >> np.uint64(59)))
        pair[first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(letters))] - 1] = 0  # not across words
        bits[:-1] ^= pair
        odd[size > 0] = np.bitwise_xor.reduceat(bits, first[:-1][size > 0])
    codes = mix(np.arange(1, symbols + 1, dtype=np.uint64))
    row = np.repeat(np.arange(len(words)), size)
    place = np.arange(len(letters)) - first[row]
    scale = np.ones(int(size.max(initial=0)) + 1, np.uint64)
    scale[1:] = np.multiply.accumulate(np.full(len(scale) - 1, BYTE_BASE, np.uint64))
    # a form's code is the sum of its symbols' codes, each times a power that tells its place
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[hashed % np.uint64(symbols)] * scale[place])])
    whole = sums[first[1:]] - sums[first[:-1]]
    if not neighbours:
        return np.arange(len(words)), mix(whole), odd
    before, after = sums[:-1] - sums[first[row]], sums[first[row + 1]] - sums[1:]
    up, down = np.uint64(BYTE_BASE), np.uint64(pow(BYTE_BASE, -1, WORD64))
    from_here = sums[first[row + 1]] - sums[:-1]
    rows, forms = [np.arange(len(words)), row], [whole, before + after * down]
    for code in codes:
        rows += [row, row, np.arange(len(words))]
        forms += [before + code * scale[place] + after, before + code * scale[place] + from_here * up, whole + code * scale[size]]
    return *_distinct(np.concatenate(rows), mix(np.concatenate(forms))), odd


def _forms(words: DataFrame, symbols: int, neighbours: bool) -> DataFrame:
    """(form, code, odd) of every word's reduced form, or of its neighbours too."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, codes = batch["word"].to_pylist(), batch["code"].to_numpy()
            ends = np.cumsum([len(text) for text in texts])
            at = 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LETTERS_AT_ONCE, side="right")))
                row, form, odd = reduced_forms(texts[at:to], symbols, neighbours)
                out = pa.RecordBatch.from_arrays(
                    [pa.array(form.view(np.int64)), pa.array(codes[at:to][row]), pa.array(odd.view(np.int64)[row])],
                    ["form", "code", "odd"],
                )
                yield from (out.slice(i, 100_000) for i in range(0, len(row), 100_000))
                at = to

    return words.select("word", "code").mapInArrow(reduce, "form long, code long, odd long")


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """(word, near, near_n) for every ordered pair of words exactly one edit apart.

    ``words`` has distinct words, their counts n and a column ``code`` that stands for the
    word while candidates are sought.
    """
    own = _forms(words, symbols, False).select("form", F.col("code").alias("near_code"), F.col("odd").alias("near_odd"))
    changed = F.col("odd").bitwiseXOR(F.col("near_odd"))
    few = (F.bit_count(changed.bitwiseAND(2**32 - 1)) <= 2) & (F.bit_count(F.shiftrightunsigned(changed, 32)) <= 4)
    met = _forms(words, symbols, True).join(own, "form").where(few & (F.col("code") != F.col("near_code")))
    near = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("code").alias("near_code"))
    pairs = met.select("code", "near_code").join(words.select("word", "code"), "code").join(near, "near_code")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): where following the forms ends.

    Every round doubles the steps taken at once, so their number grows with the logarithm
    of the longest chain.
    """
    known = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        known = stored(known.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if known.where("next IS NOT NULL").isEmpty():
            return known.select("word", "root")
        known = known.select("word", "root")


def spelling_variants(
    documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
    times: int = 2, symbols: int = SYMBOLS,
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts.

    A word is a run of Latin letters, with A to Z in lower case, that has ``least_letters``
    and occurs ``least_count`` times. ``n_near`` counts the words that one inserted, deleted
    or replaced letter turns it into. The most frequent of them (ties: the first in
    code-point order) is its ``form`` if it is ``times`` as frequent, else that is null;
    ``root`` is where the forms of forms end, the word itself if it has none. Null and empty
    texts have no words; repeated rows count each time. Only the column ``text`` is read.
    """
    words = stored(word_counts(documents, least_letters, least_count).withColumn("code", F.xxhash64("word")))
    best = F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))
    near = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), F.min(best).alias("best"))
    frequent = F.expr(f"-best.less >= {times} * n")
    judged = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    ))
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
