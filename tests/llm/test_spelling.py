"""Spelling variants, against a plain version that edits every word."""

from collections import Counter, defaultdict

import pytest

from snapstats.llm import spelling


def _variants(texts, letters=5, count=3):
    n = Counter(run.translate(spelling.LOWER) for text in texts for run in spelling.RUN.findall(text or ""))
    n = {word: c for word, c in n.items() if len(word) >= letters and c >= count}
    near = defaultdict(set)
    for word in n:
        for other in n:
            if len(word) == len(other):
                one = sum(a != b for a, b in zip(word, other)) == 1
            else:
                short, long = sorted((word, other), key=len)
                one = len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
            if one:
                near[word].add(other)
    form = {}
    for word in n:
        best = min(near[word], key=lambda x: (-n[x], x), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


@pytest.mark.parametrize("symbols", [2, 4])
def test_variants_equal_the_plain_version(spark, symbols):
    # made-up words with made-up misspellings, in chains of falling frequency
    words = ["colour", "color", "colors", "kolor", "Über", "überall", "übrall", "uberall", "straße", "straÿe", "abcde", "bacde"]
    texts = [" ".join([word, word.upper()]) for i, word in enumerate(words) for _ in range(3 * 2 ** (i % 5))]
    texts += [None, "", "  ", "123 !?", "colour-colour,colour", "a" * 4, "x" * 3000, "x" * 3000, "x" * 3001, "x" * 3000, "x" * 3001, "x" * 3001]
    rows = [(text, "clashes", 1) for text in texts]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "text string, word string, n int"), symbols=symbols)
    got = sorted((tuple(r) for r in found.collect()))
    assert got == _variants(texts)
    assert any(form for _, form, *_ in got)


def test_chain_of_forms_is_followed_to_its_end(spark):
    # made-up words: each is one letter from the next, which is twice as frequent
    chain = ["aaaaa" + "b" * i for i in range(9)]
    texts = [word for i, word in enumerate(chain) for _ in range(3 * 2**i)]
    found = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.root for r in found} == {chain[-1]} and len(found) == 9


def test_without_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).isEmpty()
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).isEmpty()
