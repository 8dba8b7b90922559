"""Benchmark decontamination by winnowing.

A text keeps, in every run of consecutive k-word hashes, the smallest hash. Two texts that
share enough consecutive words share such a run, and so a kept hash: looking up the kept
hashes of a document among those of the benchmark finds every shared span. Around each hit
the whole windows are then compared, which extends it to exactly the words that match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from snapstats.llm.tables import stored
from snapstats.llm.words import (
    ALPHANUMERIC, Words, scan, slices, whole_windows, window_codes, windows,
)

WINDOW_WORDS = 13
FINGERPRINT_WORDS = 5
#: Benchmark windows that one task holds at a time: about 100 MB. A larger benchmark is
#: compared in several blocks, one after the other.
BLOCK_WINDOWS = 4_000_000


@dataclass
class Passages:
    """Windows of one length in a block of benchmark items, looked up by hash."""

    length: int
    fingerprints: np.ndarray  # kept k-word hashes, sorted
    codes: np.ndarray  # hashes of whole windows, sorted
    first: np.ndarray  # items of window i: items[first[i]:first[i + 1]]
    items: np.ndarray


def kept_hashes(hashes: np.ndarray, run: int) -> np.ndarray:
    """True for hashes that are the smallest of some ``run`` consecutive ones (ties: all)."""
    if len(hashes) < run or run == 1:
        return np.ones(len(hashes), bool)
    n = len(hashes) - run + 1
    low = hashes[:n].copy()
    for i in range(1, run):
        np.minimum(low, hashes[i : i + n], out=low)
    most = np.zeros(len(hashes), np.uint64)
    for i in range(run):
        np.maximum(most[i : i + n], low, out=most[i : i + n])
    return hashes == most


def found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Index of each value in a sorted array, -1 where it is absent."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, length, code, kept): every window of every item (kept false), and the
    fingerprints that winnowing keeps of it (kept true).

    An item with fewer than ``window`` words is one window of its own length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part["text"], ALPHANUMERIC, lower=True)
                codes = words.codes()
                for i, item in enumerate(part["item_id"]):
                    own = codes[words.first[i] : words.first[i + 1]]
                    if not len(own):
                        continue
                    length = min(window, len(own))
                    k = min(FINGERPRINT_WORDS, length)
                    grams = windows(own, k)
                    whole = np.unique(windows(own, length))
                    marks = np.unique(grams[kept_hashes(grams, length - k + 1)])
                    n = len(whole) + len(marks)
                    yield pa.RecordBatch.from_pydict({
                        "item_id": pa.array([item.as_py()] * n, pa.int64()),
                        "length": pa.array(np.full(n, length, np.int32)),
                        "code": pa.array(np.concatenate([whole, marks]).view(np.int64)),
                        "kept": pa.array(np.arange(n) >= len(whole)),
                    })

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        cut, "item_id long, length int, code long, kept boolean"
    )


def passages(rows: pd.DataFrame) -> list[Passages]:
    """Look-up tables, one for each window length, of rows from ``item_windows``."""
    out = []
    for length, own in rows.groupby("length"):
        kept = own["kept"].to_numpy(bool)
        code = own["code"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(code[~kept], kind="stable")
        codes, first = np.unique(code[~kept][order], return_index=True)
        items = own["item_id"].to_numpy()[~kept][order]
        out.append(Passages(
            int(length), np.unique(code[kept]), codes, np.append(first, len(items)), items,
        ))
    return out


def find_passages(
    words: Words, codes: np.ndarray, known: list[Passages]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end) in words of every benchmark window in a slice of documents, then the
    document and the item of every pair of them that share a window."""
    starts, lengths, documents, items = [], [], [], []
    for table in known:
        k = min(FINGERPRINT_WORDS, table.length)
        run = table.length - k + 1
        whole = whole_windows(words, table.length)
        if not whole.any():
            continue
        grams = windows(codes, k)
        # the largest value keeps word groups that cross a document's end out of the minima
        grams[~whole_windows(words, k)] = np.iinfo(np.uint64).max
        marks = np.flatnonzero(kept_hashes(grams, run))
        marks = marks[found(grams[marks], table.fingerprints) >= 0]
        near = np.unique(marks[:, None] - np.arange(run))
        near = near[(near >= 0) & (near < len(whole))]
        near = near[whole[near]]
        at = found(window_codes(codes, near, table.length), table.codes)
        near, at = near[at >= 0], at[at >= 0]
        shared = table.first[at + 1] - table.first[at]
        pick = np.repeat(table.first[at] - np.cumsum(shared) + shared, shared)
        starts.append(near)
        lengths.append(np.full(len(near), table.length))
        documents.append(np.repeat(words.owner[near], shared))
        items.append(table.items[pick + np.arange(len(pick))])
    if not starts:
        return (np.empty(0, np.int64),) * 4
    begin = np.concatenate(starts)
    return begin, begin + np.concatenate(lengths), np.concatenate(documents), np.concatenate(items)


def merged_spans(words: Words, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, first word and end of every run of words covered by the given spans."""
    steps = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(steps, begin, 1)
    np.add.at(steps, end, -1)
    inside = np.concatenate([[False], np.cumsum(steps[:-1]) > 0, [False]])
    inside = inside.astype(np.int8)
    # runs of neighbouring documents that touch are cut at the boundary
    low, high = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    inner = words.first[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(words.starts))])
    inner = inner[(inside[inner] == 1) & (inside[inner + 1] == 1)]
    low, high = np.sort(np.concatenate([low, inner])), np.sort(np.concatenate([high, inner]))
    owner = words.owner[low]
    return owner, low - words.first[owner], high - words.first[owner]


def as_lists(owner: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """One list for each of n documents, of values sorted by their owner."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values
    )


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Documents with the benchmark passages found in them, as four more columns.

    ``n_words`` (long) counts the words: runs of ASCII letters, digits and non-ASCII
    characters, ASCII letters in lower case. ``hit_spans`` lists, as (start, end) word
    positions without overlap, every word inside ``window`` consecutive words of an item;
    an item with fewer words is matched as a whole. ``hit_items`` has the item_ids found,
    sorted; ``n_hit`` counts the words in the spans. Columns of the same names are
    replaced; other columns stay.

    Null and empty texts have no words and no hits; items without words or without an
    item_id match nothing. Repeated rows are each marked. The benchmark is held in memory
    in blocks of ``block_windows`` windows, so any number of items is compared in full.
    """
    known = item_windows(benchmark.where("item_id IS NOT NULL"), window)
    blocks = -(-known.count() // block_windows)
    own = [c for c in documents.columns if c not in ("n_words", "hit_spans", "hit_items", "n_hit")]
    marked = documents.select(
        *own, F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() AS array<struct<start: int, end: int>>)").alias("hit_spans"),
        F.expr("cast(array() AS array<long>)").alias("hit_items"),
    )
    for i in range(max(1, blocks)):
        block = known.where(F.pmod(F.xxhash64("item_id"), F.lit(max(1, blocks))) == i).toPandas()
        shared = documents.sparkSession.sparkContext.broadcast(passages(block))
        # written in between, as each further pass in one task would keep a Python process
        marked = (stored(marked) if i else marked).mapInArrow(_marker(shared), marked.schema)
    return marked.withColumn(
        "n_hit", F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    )


def _marker(shared):
    """Adds the hits of one block of the benchmark to those found so far."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n = len(part)
                words = scan(part["text"], ALPHANUMERIC, lower=True)
                begin, end, owner, items = find_passages(words, words.codes(), shared.value)
                spans, before = part["hit_spans"], part["hit_items"]
                if len(spans.flatten()):
                    old = words.first[:-1][spans.value_parent_indices().to_numpy()]
                    begin = np.append(begin, old + spans.flatten().field("start").to_numpy())
                    end = np.append(end, old + spans.flatten().field("end").to_numpy())
                    owner = np.append(owner, before.value_parent_indices().to_numpy())
                    items = np.append(items, before.flatten().to_numpy())
                pairs = np.unique(np.stack([owner, items], axis=1), axis=0)
                holder, low, high = merged_spans(words, begin, end)
                span = pa.StructArray.from_arrays(
                    [pa.array(low, pa.int32()), pa.array(high, pa.int32())], ["start", "end"]
                )
                new = {
                    "n_words": pa.array(words.counts, pa.int64()),
                    "hit_spans": as_lists(holder, span, n),
                    "hit_items": as_lists(pairs[:, 0], pa.array(pairs[:, 1], pa.int64()), n),
                }
                yield pa.RecordBatch.from_arrays(
                    [new.get(c, part[c]) for c in part.schema.names], part.schema.names
                )

    return mark


def is_contaminated(share: int = 20) -> F.Column:
    """Whether at least one in ``share`` words of a marked document is in the benchmark."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
