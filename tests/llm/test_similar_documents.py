"""Near duplicates by shared word pairs, against a plain version that looks at all pairs."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from snapstats.llm import minhash, queries
from tests.llm.texts import SCHEMA, SPACED, lower, made_up


def _sets(text, shingle=2):
    words = SPACED.findall(lower(text))
    return {tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()


def _groups(rows, percent=80):
    """(doc_id, size of its set, smallest doc_id reachable) of each row."""
    sets, root = [_sets(text) for _, text in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min((x for x in (least.get(find(i)), doc_id) if x is not None), default=None)
    return sorted(((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)), key=str)


def _found(groups):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in groups.collect()), key=str)


def test_groups_equal_all_pairs_on_sample_data(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = queries.similar_documents(spark, folder).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == _groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and not all(r.kept for r in got)


def test_groups_of_odd_rows(spark):
    rows = made_up() + [(None, "one word pair here", "en", ""), (None, None, "en", ""), (950, "w1", "en", ""), (951, "W1", "en", "")]
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit("clashes"))
    assert _found(minhash.similar_documents(documents)) == _groups([r[:2] for r in rows])


def test_large_group_of_near_copies_whose_ends_differ(spark):
    # each text changes one more word of the first: neighbours are similar, the ends aren't
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(f"x{k}" if k < i else w for k, w in enumerate(words))) for i in range(60)]
    rows += [(100 + i, " ".join(f"y{(i * 7 + k) % 90}" for k in range(60))) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert _found(minhash.similar_documents(documents)) == _groups(rows)


def test_empty_table_and_a_very_long_text(spark):
    assert minhash.similar_documents(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    long = " ".join(f"w{i}" for i in range(200_000)) + " " + "z" * 300_000
    rows = [(2, long), (1, long + " end"), (3, "w1 w2")]
    assert _found(minhash.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))) == _groups(rows)


def test_signatures_agree_as_often_as_the_sets_overlap():
    texts = [" ".join(f"w{i}" for i in range(a, a + 2000)) for a in (0, 200, 500)]
    values = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    for i, j in ((0, 1), (0, 2), (1, 2)):
        a, b = _sets(texts[i]), _sets(texts[j])
        assert abs((values[i] == values[j]).mean() - len(a & b) / len(a | b)) < 0.15


def test_pairs_are_given_up_at_the_chosen_chance():
    draw = np.random.default_rng(1)
    n, one, other = 20_000, np.zeros(20_000, np.int64), np.arange(1, 20_001)
    same = np.where(draw.random((n + 1, 160)) < 0.8, 0, 1).astype(np.uint8)  # pairs of the least similarity
    same[0] = 0
    assert len(minhash.still_possible(same, one, other, 0.8, 1e-3)[0]) > 0.98 * n
    apart = np.where(draw.random((n + 1, 160)) < 0.5, 0, 1).astype(np.uint8)
    apart[0] = 0
    assert len(minhash.still_possible(apart, one, other, 0.8)[0]) < 0.01 * n


def test_clusters_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 7)
    rows = [(i, " ".join(f"x{k}" if k < i else f"w{k}" for k in range(100))) for i in range(50)]
    assert _found(minhash.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))) == _groups(rows)
