"""Near duplicates and repeated passages, against plain versions that look at all pairs."""

import hashlib
import os

import numpy as np
import pytest

from snapstats.llm import near_duplicates, queries, substrings
from snapstats.llm.components import components
from tests.llm.texts import SCHEMA, SPACED, made_up, simhash, without_windows


def _smallest_reachable(rows, most=3):
    prints = [simhash(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= most:
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, f"{prints[i]:016x}", least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def test_near_duplicates_equal_all_pairs_on_sample_data(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(tuple(r) for r in queries.near_duplicate_components(spark, folder).collect())
    assert got == _smallest_reachable(rows)
    assert any(a != c for a, _, c in got)


def test_near_duplicates_of_odd_rows(spark):
    rows = made_up()
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA))
    got = sorted((r.doc_id, f"{r.fingerprint % 2**64:016x}", r.component_id) for r in groups.collect())
    assert got == _smallest_reachable([r[:2] for r in rows])


@pytest.mark.parametrize("shard_size", [1, 10**6])
def test_close_fingerprints_whether_shards_are_split_or_not(spark, shard_size):
    draw = np.random.default_rng(3)
    values = draw.integers(-(2**63), 2**63 - 1, 60).tolist()
    for v in values[:40]:
        values.append(v ^ sum(1 << int(b) for b in draw.choice(63, draw.integers(1, 5), replace=False)))
    values = sorted(set(values))
    links = near_duplicates.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3, shard_size)
    got = {r.node: r.root for r in components(links).collect()}
    want = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) % 2**64).bit_count() <= 3 and want[a] != want[b]:
                    want[a] = want[b] = min(want[a], want[b])
                    changed = True
    assert {v: got.get(v, v) for v in values} == want


def test_one_document_of_each_group_stays(spark):
    rows = made_up() + [(None, "a text without an id", "en", ""), (None, "a text without an id", "en", "")]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = near_duplicates.one_of_each(documents, near_duplicates.near_duplicate_groups(documents))
    assert kept.columns == documents.columns
    got = sorted(str((r.doc_id, r.text)) for r in kept.collect())
    first = {}
    for doc_id, _, group in _smallest_reachable([r[:2] for r in rows[:-2]]):
        first[group] = min(first.get(group, doc_id), doc_id)
    assert len(got) == len(first) + 1 and len(set(got)) == len(got)


def test_components_of_chains_loops_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100)] + [(200 + i, 200) for i in range(9)] + [(7, 7), (5, 6)]
    got = sorted(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == [(i, 0) for i in range(1, 41)] + [(200 + i, 200) for i in range(1, 9)]
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages_equal_all_windows_on_sample_data(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(tuple(r) for r in queries.repeated_passages(spark, folder).collect())
    assert got == sorted(without_windows(rows, 50))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_repeated_passages_of_odd_rows(spark, seed):
    rows = made_up(seed=seed, vocabulary=30 if seed == 3 else 400)
    left = substrings.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    got = sorted(
        (r.doc_id, r.n_words, r.n_removed, hashlib.sha256(" ".join(SPACED.findall(r.text or "")).encode()).hexdigest())
        for r in left
    )
    assert got == sorted(without_windows([r[:2] for r in rows], 50))
    assert sum(r.n_removed > 0 for r in left) > 5
    untouched = {(r[0], r[1]) for r in rows}
    assert all((r.doc_id, r.text) in untouched for r in left if not r.n_removed)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert substrings.without_repeats(none).count() == 0
