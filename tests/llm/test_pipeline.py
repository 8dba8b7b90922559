"""The whole pipeline over sample documents: every stage against a plain version."""

import hashlib
import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import SPACED, contamination, simhash, without_windows


def _groups(documents):
    """Sets of doc_ids whose fingerprints are linked by three bits or fewer, by trying all pairs."""
    prints = [(doc_id, simhash(text)) for doc_id, text in documents.items()]
    groups = []
    for doc_id, value in prints:
        near = [g for g in groups if any((value ^ v).bit_count() <= 3 for _, v in g)]
        groups = [g for g in groups if g not in near] + [sum(near, [(doc_id, value)])]
    return [{doc_id for doc_id, _ in g} for g in groups]


def test_every_stage_of_the_pipeline(spark, monkeypatch):
    inputs = []

    def watched(stage):
        def run(spark, docs, folder):
            inputs.append({r.doc_id: r.text for r in docs.collect()})
            return stage(spark, docs.withColumn("_key", F.lit("clashes")), folder)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(n, watched(s)) for n, s in corpus_pipeline.STAGES])
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    packed = corpus_pipeline.run(spark, folder).collect()
    raw, good, single, cut, clean = inputs
    assert good.items() <= raw.items() and len(good) > len(raw) / 2

    groups = _groups(good)
    assert single.items() <= good.items() and [len(g & single.keys()) for g in groups] == [1] * len(groups)

    plain = {d: (n > gone or not gone, digest) for d, n, gone, digest in without_windows(list(single.items()), 50)}
    assert {d: hashlib.sha256(" ".join(SPACED.findall(text or "")).encode()).hexdigest() for d, text in cut.items()} == {
        d: digest for d, (stays, digest) in plain.items() if stays}

    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert clean == {d: cut[d] for d, n, hit, _ in contamination(list(cut.items()), items) if not hit or 20 * hit < n}

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(packed, key=lambda p: p.piece):
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append(p.length)
    assert ids == {d: [*whole.encode(text or "", add_special_tokens=False).ids, 2] for d, text in clean.items()}
    assert all(sum(lengths) <= 1024 and len(lengths) <= 32 for lengths in sequences.values())
