"""Contamination, text counts, packing, shuffling and licences, against plain versions."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapstats.llm import decontaminate, licences, packing, queries, quality_rules, shuffling
from snapstats.llm.text_statistics import with_counts
from tests.llm.texts import SCHEMA, SPACED, WORD, contamination, lower, made_up

def test_contamination_on_sample_data(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]
    want = []
    for doc_id, n, hit, items in contamination(read("documents"), read("benchmark")):
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        want.append((doc_id, n, hit, len(items), digest, hit > 0 and 20 * hit >= n))
    got = sorted(tuple(r) for r in queries.benchmark_contamination(spark, folder).collect())
    assert got == want and any(r[5] for r in got)


@pytest.mark.parametrize("block", [200, 10**6])
def test_contamination_in_one_block_or_many(spark, block):
    rows = made_up(seed=5)
    pick = random.Random(2)
    items = [(i, " ".join(WORD.findall(lower(pick.choice(rows)[1]))[i : i + pick.choice([1, 4, 12, 13, 40])])) for i in range(40)]
    items += [(50, None), (51, "..."), (None, "w1 w2"), (52, items[3][1])]
    marked = decontaminate.mark_contamination(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), block_windows=block
    )
    got = sorted((r.doc_id, r.n_words, r.n_hit, sorted(r.hit_items)) for r in marked.collect())
    assert got == contamination([r[:2] for r in rows], [i for i in items if i[0] is not None])


def _counts(text):
    words = SPACED.findall(text or "")
    lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    again = {j for i, run in enumerate(runs) if often[run] > 1 for j in range(i, i + 5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(again),
    )


def test_text_counts(spark):
    texts = [r[1] for r in made_up(seed=7, vocabulary=12)] + ["a\na\n\na b\na b", "# | <b>", "x y z v w x y z v w", "a b c d e", "\x00 \x1c b"]
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    texts += [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()]
    rows = with_counts(spark.createDataFrame(list(enumerate(texts)), "i int, text string"))
    for r in rows.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(texts[r.i]), texts[r.i]


def test_quality_rules_tell_good_from_bad(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    judged = queries.quality_verdicts(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    seen = {(r.quality, r.kept): r["count"] for r in judged.where("NOT base_failed").groupBy("quality", "kept").count().collect()}
    assert seen[1, True] / (seen[1, True] + seen.get((1, False), 0)) > 0.98
    assert seen[0, False] / (seen[0, False] + seen.get((0, True), 0)) > 0.6


def test_quality_rules_without_labels_keep_what_passes_the_base_checks(spark):
    documents = spark.createDataFrame(made_up(), SCHEMA)
    for labels in ([], [(0, None), (None, 1)], [(0, 1), (1, 1)]):
        judged = quality_rules.judge(documents, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert judged.where("kept = base_failed").count() == 0 and judged.count() == documents.count()


def test_quality_scores_on_held_out_labels(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scores = queries.quality_scores(spark, folder)
    held = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scores.limit(50).collect())
    bad, good = ([r.score for r in held if r.quality == q] for q in (0, 1))
    above = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert above > 0.9 and np.mean([s >= 0.5 for s in good]) > 0.97


def test_token_ids_equal_the_tokenizer(spark):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = made_up(seed=4) + [(2000, "a  b <|endoftext|>c  \n\n it's 'll 12 3  x　  y  z", "", ""), (2001, "long " * 3000, "", "")]
    pieces = packing.pack(packing.token_pieces(spark.createDataFrame(rows, SCHEMA), packing.default_vocabulary()), 3).collect()
    texts = defaultdict(list)
    for doc_id, text, *_ in rows:
        texts[doc_id].append([*whole.encode(text or "", add_special_tokens=False).ids, 2])
    got = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.piece):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length <= 1024 and (p.piece == 0 or p.length == 1024)
        got[p.doc_id].append((p.start, ids))
    for doc_id, (whole_ids, *others) in texts.items():
        if not others:
            assert [i for _, part in got[doc_id] for i in part] == whole_ids
            assert [s for s, _ in got[doc_id]] == np.cumsum([0, *(len(part) for _, part in got[doc_id])])[:-1].tolist()
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for place in places.values():
        ends = np.cumsum([n for _, n in sorted(place)]).tolist()
        assert [o for o, _ in sorted(place)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_packed_sequences_hold_their_token_ids(spark, monkeypatch):
    packed, pack = [], packing.pack
    monkeypatch.setattr(packing, "pack", lambda *args: packed.append(pack(*args)) or packed[0])
    places = queries.best_fit_packing(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").collect()
    ids = {(r.sequence_id, r.offset): zlib.crc32(r.ids) for r in packed[0].select("sequence_id", "offset", "ids").collect()}
    assert {(r.sequence_id, r.offset): r.ids_crc32 for r in places} == ids and len(ids) == len(places)
    lengths = np.array([r.length for r in places])
    least = max(-(-lengths.sum() // 1024), (lengths > 512).sum())  # no two pieces above half go together
    assert len({r.sequence_id for r in places}) <= 1.01 * least + 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(0).integers(1, 1025, 3000)
    capacity = packing.Capacity(documents=3, attention=600_000, weights=(1, 1, 1), rule=rule)
    short = np.minimum(lengths, 700)
    sequence, offset = packing.best_fit(short, capacity)
    for s in np.unique(sequence):
        own = short[sequence == s]
        assert own.sum() <= 1024 and len(own) <= 3 and (own**2).sum() <= 600_000
    free, _ = packing.best_fit(lengths, packing.Capacity(rule=rule))
    alone = (lengths > 512).sum()  # no two of these go together
    assert len(np.unique(free)) <= 1.01 * max(lengths.sum() / 1024, alone) + 1


def test_shuffled_shards(spark):
    rows = made_up(n=400)
    done = shuffling.shuffled_shards(spark.createDataFrame(rows, SCHEMA), 5, bucket_bytes=4000).collect()
    assert sorted(str(tuple(r)[:4]) for r in done) == sorted(map(str, rows))
    by_shard, home = defaultdict(list), defaultdict(set)
    for r in done:
        by_shard[r.shard].append(r)
        home[r.doc_id].add(r.shard)
        assert r["size"] == 16 + len((r.text or "").encode())
    assert all(len(s) == 1 for s in home.values()) and set(by_shard) == set(range(5))
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in by_shard.values())
    ids = spark.range(3000).select(F.col("id").alias("doc_id"))
    moved = ids.select(shuffling.shard_of(5, 42).alias("a"), shuffling.shard_of(6, 42).alias("b")).collect()
    assert all(r.b in (r.a, 5) for r in moved) and 350 < sum(r.b == 5 for r in moved) < 650


def test_a_doc_id_with_many_rows_makes_more_buckets(spark):
    rows = [(i if i % 3 else None, "x" * 84, i, "clashes") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, bucket long, place string")
    done = shuffling.shuffled_shards(table, 10, bucket_bytes=10_000)
    assert sorted(r.bucket for r in done.where("place = 'clashes'").collect()) == list(range(3000))
    written = spark.read.parquet(done.inputFiles()[0].split("/shard=")[0])
    sizes = [r["sum(size)"] for r in written.groupBy("shard", "_bucket").sum("size").collect()]
    assert sum(sizes) == 300_000 and max(sizes) < 25_000


def test_shards_hold_all_columns(spark, monkeypatch):
    written, shuffle = [], shuffling.shuffled_shards
    monkeypatch.setattr(shuffling, "shuffled_shards", lambda *a: written.append(shuffle(*a)) or written[0])
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    queries.shuffled_shards(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert written[0].select(documents.columns).exceptAll(documents).count() == 0 and written[0].count() == documents.count()


def test_licences(spark):
    texts = [
        "Some prose here.\nReleased under the MIT license", "LICENSED UNDER THE APACHE LICENSE -- version 2.0", None, "",
        "We talked about the license of the film at length and nothing else.", "x\nThis work is licensed under the GNU General Public License, version 3.\nReleased under the MIT License.",
    ]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    got = {r.doc_id: [(m.licence, round(m.similarity, 3)) for m in r.licences] for r in found}
    assert got == {0: [("MIT", 1.0)], 1: [("Apache-2.0", 1.0)], 2: [], 3: [], 4: [], 5: [("GPL-3.0", 1.0), ("MIT", 1.0)]}


def test_licence_similarity_equals_plain_dice(spark):
    pick = random.Random(3)
    words = sorted({w for t in licences.STATEMENTS.values() for w in re.findall(r"[a-z0-9]+", t.lower())})
    texts = []
    for template in licences.STATEMENTS.values():
        for _ in range(6):
            own = template.split()
            own[pick.randrange(len(own))] = pick.choice(words)
            texts.append(" ".join(own[: pick.choice([None, -1])]))
    pairs = lambda t: {p for w in [re.findall(r"[a-z0-9]+", t.lower())] for p in zip(w, w[1:])}
    found = licences.find_licences(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")).collect()
    for r in found:
        own = pairs(r.text)
        best = min((-2 * len(own & pairs(t)) / (len(own) + len(pairs(t))), name) for name, t in licences.STATEMENTS.items())
        assert [(m.licence, m.similarity) for m in r.licences] == ([(best[1], -best[0])] if -best[0] >= 0.8 else [])


def test_licence_passages_at_the_least_similarity_and_repeated_ones(spark):
    lines = ["CC BY-SA 4.0", "CC BY-NC 4.0", "the 3-clause BSD License", "Released under the MIT License. " * 12]
    found = licences.find_licences(spark.createDataFrame([(i, f"Some prose.\n{x}\nx") for i, x in enumerate(lines)], "i int, text string"))
    got = {r.i: [(m.licence, m.similarity) for m in r.licences] for r in found.collect()}
    assert got == {0: [("CC-BY-SA-4.0", 0.8)], 1: [("CC-BY-NC-4.0", 0.8)], 2: [("BSD-3-Clause", 0.8)], 3: [("MIT", 1.0)] * 12}


def test_licence_texts_and_statements_anywhere_in_a_text(spark):
    prose = " ".join(f"w{i}" for i in range(300))
    texts = [(name, f"{prose} {text}\n{prose}") for name, text in licences.known_templates()]
    found = licences.find_licences(spark.createDataFrame(texts, "name string, text string")).collect()
    assert len(found) == len(texts) > 25
    for r in found:
        assert [(m.licence, m.similarity) for m in r.licences] == [(r.name, 1.0)]
        assert r.licences[0].passage in r.text


def test_licence_runs_equal_plain_windows(spark):
    pick = random.Random(5)
    template = "a b c a b d e f a c"
    pairs = lambda words: set(zip(words, words[1:]))
    own, texts = pairs(template.split()), []
    for _ in range(150):
        words = [pick.choice("xyab") for _ in range(6)] + template.split() * pick.choice([1, 2]) + [pick.choice("xyab") for _ in range(6)]
        words[pick.randrange(len(words))] = pick.choice("abcx")
        texts.append(" ".join(words))
    for r in licences.find_licences(spark.createDataFrame([(x,) for x in texts], "text string"), [("T", template)]).collect():
        words = r.text.split()
        runs = [pairs(words[i : i + 10]) for i in range(len(words) - 9)]
        best = max(2 * len(own & run) / (len(own) + len(run)) for run in runs)
        assert max((m.similarity for m in r.licences), default=0) == (best if best >= 0.8 else 0)


def test_empty_tables(spark):
    none, labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.mark_contamination(none, items).count() == 0
    assert quality_rules.judge(none, labels).count() == 0
    assert packing.pack(packing.token_pieces(none, packing.default_vocabulary()), packing.groups_for(none)).count() == 0
    assert shuffling.shuffled_shards(none, 3).count() == 0
    assert licences.find_licences(none).count() == 0
