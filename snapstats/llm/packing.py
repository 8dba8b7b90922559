"""Packing of tokenized documents into training sequences by vector best fit.

A sequence has room for so many tokens, so many documents and so much attention cost (the
sum of squared lengths, as attention stays within a document). Pieces go in from long to
short. Among the sequences with room for a piece in every respect, the best one is that
whose room is closest to what the piece needs (``norm``), or points most in its direction
(``dot``), each respect counted by its weight.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from snapstats.llm.words import Words, slices, text_bytes

#: How the vocabulary's tokenizer splits a text before it joins bytes to tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Pieces that one task packs together; only its last few sequences stay part empty.
GROUP_PIECES = 20_000
#: Bytes of text for a token, roughly.
TOKEN_BYTES = 3


@dataclass(frozen=True)
class Capacity:
    """Room of one sequence, and the weight of each kind of room in the choice."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file with one base64 token and id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _segments(texts: pa.Array) -> Words:
    """Stretches of text whose tokens don't depend on their surroundings.

    The split pattern always starts a new token at a blank after a visible character.
    """
    data, offsets = text_bytes(texts)
    begins = np.zeros(len(data), bool)
    begins[1:] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    # a blank after a non-ASCII space is left alone: C2 85, C2 A0, E1 9A 80, E2 80/81 .., E3 80 80
    begins[2:] &= ~((data[1:-1] >= 0x80) & np.isin(data[:-2], [0xC2, 0x80, 0x81, 0x9A]))
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets))


class Encoder:
    """Token ids of texts; stretches of text met before are looked up, not encoded again."""

    def __init__(self, ranks: dict[bytes, int], remember: int = 1_000_000):
        self.encoding = tiktoken.Encoding(
            "documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
        self.remember = remember
        self._forget()

    def _forget(self) -> None:
        self.codes = np.empty(0, np.uint64)  # sorted
        self.first, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, codes: np.ndarray, texts: list[str]) -> None:
        plain, special = self.encoding.encode_ordinary, self.encoding.encode
        ids = [special(x, allowed_special="all") if END_OF_TEXT in x else plain(x) for x in texts]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        new = np.fromiter(itertools.chain.from_iterable(ids), np.uint32, int(sizes.sum()))
        first = np.cumsum(sizes) - sizes + len(self.ids)
        order = np.argsort(joined := np.concatenate([self.codes, codes]), kind="stable")
        self.codes = joined[order]
        self.first = np.concatenate([self.first, first])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, new])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start (the last: end)."""
        parts = _segments(texts)
        if not len(parts.starts):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        if len(self.codes) > self.remember:
            self._forget()
        codes = parts.codes()
        at = np.searchsorted(self.codes, codes)
        unseen = np.flatnonzero(np.append(self.codes, np.uint64(0))[at] != codes)
        if len(unseen):
            fresh, example = np.unique(codes[unseen], return_index=True)
            data, example = parts.data.tobytes(), unseen[example]
            spans = zip(parts.starts[example].tolist(), parts.ends[example].tolist())
            self._learn(fresh, [data[a:b].decode("utf-8", "replace") for a, b in spans])
            at = np.searchsorted(self.codes, codes)
        count = self.sizes[at]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(self.first[at] - ends + count, count) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[parts.first]


@functools.lru_cache(1)
def _encoder(ranks: frozenset) -> Encoder:
    """One encoder for all tasks of a worker process, so that it keeps what it has learnt."""
    return Encoder(dict(ranks))


def token_pieces(documents: DataFrame, vocabulary: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every row of documents, in pieces of at most
    ``length`` token ids.

    A document's ids are those of its whole text, then ``end_id``; a null text is empty and
    yields that id only. A longer document is cut so that every piece but the first is
    full. ``start`` counts the document's ids before the piece; ``ids`` has them as
    little-endian unsigned 32-bit numbers. Repeated rows are each cut, and other columns
    are not read. ``vocabulary`` is the path of a byte-pair vocabulary on the driver.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(frozenset(load_ranks(vocabulary).items()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, first = encoder.encode(part["text"])
                ids = np.insert(ids, first[1:], end_id)
                first = first + np.arange(len(first))
                size = np.diff(first)
                count = -(-size // length)
                row = np.repeat(np.arange(len(part)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                end = size[row] - (count[row] - 1 - piece) * length
                start = np.maximum(end - length, 0)
                bounds = np.append(first[row] + start, len(ids)) * 4
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(row), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
                )
                pieces = pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(end - start), data.cast(pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )
                yield from (pieces.slice(i, 10_000) for i in range(0, len(row), 10_000))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and its offset there in tokens."""
    room = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weight = np.asarray(capacity.weights) / room**2
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int((lengths >= capacity.tokens).sum())
    sequence[order[:full]] = np.arange(full)
    least = lengths[order[-1]] if len(order) else 0
    left = np.empty((3, len(lengths) - full))  # room left in the open sequences
    number = np.empty(len(lengths) - full, np.int64)
    opened, made = 0, full
    for i in order[full:].tolist():
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        now = left[:, :opened]
        fits = (now >= need[:, None]).all(axis=0)
        if capacity.rule == "norm":
            score = weight @ (now - need[:, None]) ** 2
        else:
            score = -(weight * need) @ now
        at = int(np.where(fits, score, np.inf).argmin()) if opened else 0
        if not opened or not fits[at]:
            at, opened, made = opened, opened + 1, made + 1
            left[:, at], number[at] = room, made - 1
        sequence[i], offset[i] = number[at], capacity.tokens - left[0, at]
        left[:, at] -= need
        if left[0, at] < least or left[1, at] < 1:  # closed: the last open one takes its place
            opened -= 1
            left[:, at], number[at] = left[:, opened], number[opened]
    return sequence, offset


def groups_for(documents: DataFrame, length: int = 1024, group_pieces: int = GROUP_PIECES) -> int:
    """About how many groups the pieces of documents make, by the size of their texts."""
    rows, size = documents.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return max(1, round((rows + (size or 0) / (TOKEN_BYTES * length)) / group_pieces))


def pack(pieces: DataFrame, groups: int, capacity: Capacity = Capacity()) -> DataFrame:
    """Pieces with the sequence that each belongs to and its place there, as two columns.

    ``pieces`` has a column ``length``, from 1 to ``capacity.tokens``; all columns stay.
    ``sequence_id`` is unique over all groups, ``offset`` counts tokens from 0 without
    gaps. Pieces are dealt at random into ``groups``, whatever their document, and each is
    packed by itself: ``groups_for`` gives a number that fits a task's memory. The rows must
    come in the same order if a task is run again, as those of files do. An empty table
    gives an empty one.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    dealt = pieces.select(place.alias("group"), F.struct(*names).alias("piece"))

    def fill(rows: pa.Table) -> pa.Table:
        pieces = pa.Table.from_struct_array(rows["piece"])
        sequence, offset = best_fit(pieces["length"].to_numpy(), capacity)
        first = rows["group"][0].as_py() << 32
        return pieces.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return dealt.groupBy("group").applyInArrow(fill, schema)
