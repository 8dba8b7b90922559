"""Removal of long passages that an earlier document already has, by recompression.

Recompression rewrites a text in rounds: runs of one symbol, then pairs of neighbouring
symbols, become a single new symbol. Names are hashes of what they stand for, so every task
gives the same name to the same run or pair and no name table is needed. Equal passages
thus get equal symbols, except near their ends, where the surroundings have a say. Each
symbol carries the range of words that decided it: if that range lies in a passage, every
copy of the passage has the symbol. A long window whose inner symbols occur in one document
only can therefore not be a repeat; the windows that remain are compared by 64-bit hashes of
their words. Two different windows with one hash would count as a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from snapstats.llm.tables import match_rows, stored, text_key, unused
from snapstats.llm.words import SPACED, WORD_BASE, Words, mix, scan, slices, whole_windows, windows

WINDOW_WORDS = 50
ROUNDS = 8
#: Symbols that stand for this many words are not joined to others any more.
LONGEST_SYMBOL = 12


@dataclass
class Symbols:
    """Symbols of a slice of documents, each with its document and three word ranges."""

    name: np.ndarray
    owner: np.ndarray
    size: np.ndarray  # words it stands for
    low: np.ndarray  # words low to high decided that it is there
    high: np.ndarray


def _merge(s: Symbols, head: np.ndarray, name: np.ndarray, low: np.ndarray, high: np.ndarray) -> Symbols:
    """One symbol for each head and what follows it up to the next head."""
    at = np.flatnonzero(head)
    return Symbols(name[at], s.owner[at], np.add.reduceat(s.size, at), low[at], np.maximum.reduceat(high, at))


def recompress(words: Words, codes: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    """The symbols of every document after the given rounds of naming runs and pairs."""
    n = len(codes)
    at = np.arange(n)
    s = Symbols(codes, words.owner, np.ones(n, np.int64), at, at + 1)
    # a document's end is a neighbour that no window within the document can hold
    before, after = words.first[:-1] - 1, words.first[1:] + 1
    for turn in range(rounds):
        if not len(s.name):
            break
        if turn == 0:  # runs: the neighbours on both sides decide how long a run is
            new = np.ones(len(s.name), bool)
            new[1:] = (s.name[1:] != s.name[:-1]) | (s.owner[1:] != s.owner[:-1])
            ends = np.append(new[1:], True)
            length = np.diff(np.append(np.flatnonzero(new), len(new)))
            low, high = _with_neighbours(s, before, after)
            name = s.name.copy()
            long = np.flatnonzero(new)[length > 1]
            name[long] = mix(name[long] + length[length > 1].astype(np.uint64))
            s = _merge(s, new, name, np.where(new, low, s.low), np.where(ends, high, s.high))
        side = (mix(s.name + np.uint64(turn)) & np.uint64(1)).astype(np.int8)
        side[s.size >= LONGEST_SYMBOL] = 2
        together = np.zeros(len(s.name) + 1, bool)  # i is the second of a pair
        together[1:-1] = (side[:-1] == 0) & (side[1:] == 1) & (s.owner[1:] == s.owner[:-1])
        second, first = together[:-1], together[1:]
        low, high = _with_neighbours(s, before, after)
        # a left symbol stays single because of what follows it, a right one of what precedes
        high = np.where((side == 0) & ~first, high, s.high)
        low = np.where((side == 1) & ~second, low, s.low)
        name = s.name.copy()
        pair = np.flatnonzero(first)
        name[pair] = mix(s.name[pair] * np.uint64(WORD_BASE) + s.name[pair + 1])
        s = _merge(s, ~second, name, low, high)
    return s


def _with_neighbours(s: Symbols, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of words that decide a symbol and the ones next to it."""
    low, high = before[s.owner], after[s.owner]
    same = s.owner[1:] == s.owner[:-1]
    low[1:] = np.where(same, np.minimum(s.low[:-1], s.low[1:]), low[1:])
    high[:-1] = np.where(same, np.maximum(s.high[1:], s.high[:-1]), high[:-1])
    return low, high


def anchors(words: Words, codes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(owner, name, low, high): symbols that lie in windows together with all that decided
    them. A window without any is its own anchor, so that every window has one."""
    s = recompress(words, codes)
    inner = (s.high - s.low <= window) & (s.low >= words.first[s.owner]) & (s.high <= words.first[s.owner + 1])
    owner, name, low, high = s.owner[inner], s.name[inner], s.low[inner], s.high[inner]
    whole = whole_windows(words, window)
    bare = np.flatnonzero(whole & ~_windows_holding(len(whole), low, high, window))
    own = windows(codes, window)[bare] if len(bare) else np.empty(0, np.uint64)
    return (
        np.concatenate([owner, words.owner[bare]]), np.concatenate([name, own]),
        np.concatenate([low, bare]), np.concatenate([high, bare + window]),
    )


def _windows_holding(n: int, low: np.ndarray, high: np.ndarray, window: int) -> np.ndarray:
    """True for each of n window starts if one of the ranges lies in the window."""
    steps = np.zeros(n + 1, np.int64)
    first = np.clip(high - window, 0, n)
    np.add.at(steps, first, 1)
    np.add.at(steps, np.maximum(np.clip(low + 1, 0, n), first), -1)
    return np.cumsum(steps[:-1]) > 0


def _lists(owner: np.ndarray, values: np.ndarray, n: int, kind: pa.DataType) -> pa.ListArray:
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[order], kind))


def _symbol_table(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, check, symbols) of every row with at least one whole window."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part["text"], SPACED)
                owner, name, _, _ = anchors(words, words.codes(), window)
                found = pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], part["check"],
                     _lists(owner, name.view(np.int64), len(part), pa.int64())],
                    ["doc_id", "text_key", "check", "symbols"],
                )
                yield found.filter(pa.array(words.counts >= window))

    check = F.hash("text").cast("long") * 2**31 + F.octet_length("text")
    return documents.select(
        F.col("doc_id").cast("long"), text_key().alias("text_key"), check.alias("check"), "text"
    ).mapInArrow(read, "doc_id long, text_key long, check long, symbols array<long>")


def _window_table(candidates: DataFrame, window: int) -> DataFrame:
    """(doc_id, text_key, starts, codes) of windows without a symbol known from one document.

    ``shared`` lists a row's symbols that other documents have too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part["text"], SPACED)
                codes = words.codes()
                owner, name, low, high = anchors(words, codes, window)
                shared = part["shared"]
                known = np.unique(_with_owner(
                    shared.value_parent_indices().to_numpy(), shared.flatten().to_numpy().view(np.uint64)
                ))
                only = ~np.isin(_with_owner(owner, name), known)
                whole = whole_windows(words, window)
                left = np.flatnonzero(whole & ~_windows_holding(len(whole), low[only], high[only], window))
                holder = words.owner[left]
                code = windows(codes, window)[left] if len(left) else np.empty(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"],
                     _lists(holder, left - words.first[holder], len(part), pa.int32()),
                     _lists(holder, code.view(np.int64), len(part), pa.int64())],
                    ["doc_id", "text_key", "starts", "codes"],
                )

    return candidates.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text", "shared").mapInArrow(
        read, "doc_id long, text_key long, starts array<int>, codes array<long>"
    )


def _with_owner(owner: np.ndarray, name: np.ndarray) -> np.ndarray:
    return mix(name + mix(owner.astype(np.uint64)))


def _in_several(rows: DataFrame, column: str) -> DataFrame:
    """Values that several documents have, each with the smallest doc_id."""
    found = rows.groupBy(column).agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    return found.where("least < most").select(column, "least")


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, text_key, starts): the windows of each row that also start in a document with
    a smaller doc_id; ``starts`` is null if the whole text is a copy of such a document's.

    Rows without such windows are left out.
    """
    symbols = stored(_symbol_table(documents, window))
    text = ["text_key", "check"]
    first = symbols.groupBy(text).agg(F.min("doc_id").alias("least"))
    rows = symbols.select("doc_id", *text).distinct()
    copies = rows.join(first, text).where("doc_id > least").select(
        "doc_id", "text_key", F.lit(None).cast("array<int>").alias("starts")
    )
    # a text that many documents share is compared once, under its smallest doc_id
    single = symbols.join(first.withColumnRenamed("least", "doc_id"), [*text, "doc_id"], "left_semi")
    each = single.select("doc_id", "text_key", F.explode(F.array_distinct("symbols")).alias("symbol"))
    # stored before each join, so that Spark can split the rows of a very common symbol
    common = stored(_in_several(each, "symbol").select("symbol"))
    shared = stored(
        each.join(common, "symbol", "left_semi")
        .groupBy("doc_id", "text_key").agg(F.collect_set("symbol").alias("shared"))
    )
    candidates = match_rows(documents.select("doc_id", "text"), shared, "inner")
    compared = stored(_window_table(candidates, window).where("size(starts) > 0"))
    at = compared.select("doc_id", "text_key", F.explode(F.arrays_zip("starts", "codes")).alias("w")).select(
        "doc_id", "text_key", F.col("w.starts").alias("start"), F.col("w.codes").alias("code")
    )
    least = stored(_in_several(at, "code"))
    later = at.join(least, "code").where("doc_id > least")
    return later.groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("starts")).unionByName(copies)


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents whose text has lost every word in ``window`` consecutive words that also
    stand, in this order, in a document with a smaller doc_id.

    Words are what stands between white space, compared as they are. All windows are judged
    on the input, so the first document to have a passage keeps it. A word goes together
    with the white space after it; texts without repeats stay as they are, null ones too.
    Adds ``n_words`` and ``n_removed`` (long), replacing columns of these names; other
    columns stay. A row with a null doc_id neither loses words nor takes them from others.
    Repeated rows and rows with the same doc_id do not count as earlier for each other.
    """
    known = documents.where("doc_id IS NOT NULL AND text IS NOT NULL")
    found = stored(repeated_windows(known, window))
    own = documents.drop("n_words", "n_removed")
    copy, starts = unused(own, "_copy"), unused(own, "_starts")
    marked = match_rows(own, found.withColumn(copy, F.lit(True)).withColumnRenamed("starts", starts), "left")
    schema = own.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _cut(part, part[copy], part[starts], window, schema.names)

    return marked.mapInArrow(cut, schema)


def _cut(part: pa.RecordBatch, copy: pa.Array, repeats: pa.Array, window: int, names: list[str]) -> pa.RecordBatch:
    """Take the words of the windows that start at ``repeats`` out of the marked documents."""
    words = scan(part["text"], SPACED)
    removed = np.zeros(len(part), np.int64)
    texts = part["text"]
    marked = np.flatnonzero(copy.fill_null(False).to_numpy(False))
    if len(marked):
        texts = texts.to_pylist()
        for i in marked:
            first, last = words.first[i], words.first[i + 1]
            starts = repeats[int(i)].as_py()
            if starts is None:
                texts[i], removed[i] = "", last - first
                continue
            steps = np.zeros(last - first + 1, np.int64)
            np.add.at(steps, starts, 1)
            np.add.at(steps, np.asarray(starts) + window, -1)
            gone = np.cumsum(steps[:-1]) > 0
            removed[i] = gone.sum()
            begin = words.starts[first:last]
            until = np.append(begin[1:], words.ends[last - 1])
            edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]).astype(np.int8)))
            texts[i] = b"".join(
                words.data[begin[a] : until[b - 1]].tobytes() for a, b in edges.reshape(-1, 2)
            ).decode("utf-8", "replace").rstrip(" \t\n\v\f\r")
        texts = pa.array(texts, part["text"].type)
    new = {"text": texts, "n_words": pa.array(words.counts), "n_removed": pa.array(removed)}
    return pa.RecordBatch.from_arrays([new[c] if c in new else part[c] for c in names], names)
