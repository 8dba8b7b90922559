"""Words and word-sequence hashes of many texts at once, as numpy arrays inside tasks.

Texts stay in their Arrow buffers; words are byte spans and 64-bit codes, so that work on
hundreds of millions of words needs no Python object for each. Memory follows the size of
a slice (``slices``), which holds about a megabyte of text or one longer document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers of the polynomial hashes over bytes and over words, and of the mixer.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
MIX_1, MIX_2 = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
WORD64 = 2**64
BLOCK = 1 << 18


def byte_class(separators: list[tuple[int, int]]) -> np.ndarray:
    """True for every byte of a word, given the inclusive byte ranges between words."""
    inside = np.ones(256, bool)
    for low, high in separators:
        inside[low : high + 1] = False
    return inside


#: Words between white space, and runs of digits, letters a-z and non-ASCII characters.
SPACED = byte_class([(0x20, 0x20), (0x09, 0x0D)])
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX_1)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX_2)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
POWERS = np.multiply.accumulate(np.full(BLOCK, BYTE_BASE, np.uint64))
INVERSES = np.multiply.accumulate(np.full(BLOCK, pow(BYTE_BASE, -1, WORD64), np.uint64))


@dataclass
class Words:
    """Words of a slice of documents; those of document i are first[i] to first[i + 1]."""

    data: np.ndarray  # the slice's bytes, lower-cased where asked for
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Index of each word's document."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def codes(self) -> np.ndarray:
        """A 64-bit code for each word; equal words have equal codes."""
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            low = self.starts[i]
            j = int(np.searchsorted(self.ends, low + BLOCK, side="right"))
            if j <= i:  # one word longer than a block
                out[i] = _long_code(self.data[low : self.ends[i]])
                i += 1
                continue
            size = int(self.ends[j - 1] - low)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(BYTE_CODES[self.data[low : low + size]] * POWERS[:size], out=sums[1:])
            begin = self.starts[i:j] - low
            out[i:j] = (sums[self.ends[i:j] - low] - sums[begin]) * INVERSES[begin]
            i = j
        return mix(out)


def _long_code(data: np.ndarray) -> np.uint64:
    total, scale = 0, pow(BYTE_BASE, -1, WORD64)
    for at in range(0, len(data), BLOCK):
        part = data[at : at + BLOCK]
        total += scale * int((BYTE_CODES[part] * POWERS[: len(part)]).sum(dtype=np.uint64))
        scale = scale * int(POWERS[-1]) % WORD64
    return np.uint64(total % WORD64)


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, one row at least."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of texts and the offsets of each; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def scan(texts: pa.Array, inside: np.ndarray, lower: bool = False) -> Words:
    """Find the words of every text; ``inside`` tells which bytes belong to words."""
    data, offsets = text_bytes(texts)
    if lower:
        fold = np.arange(256, dtype=np.uint8)
        fold[65:91] += 32
        data = fold[data]
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = inside[data]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    cut = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends with its document
    begins[cut] = word[cut]
    stops[:-1] &= ~word[1:]
    stops[cut - 1] = word[cut - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def windows(codes: np.ndarray, k: int) -> np.ndarray:
    """A code for every k consecutive codes, in order; empty where there are fewer."""
    if len(codes) < k:
        return np.empty(0, np.uint64)

    def joined(size: int) -> np.ndarray:
        if size == 1:
            return codes
        half = size // 2
        part = joined(half)
        out = part[:-half] * np.uint64(pow(WORD_BASE, half, WORD64)) + part[half:]
        return out[:-1] * np.uint64(WORD_BASE) + codes[size - 1 :] if size % 2 else out

    return mix(joined(k))


def window_codes(codes: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """The same codes as ``windows``, for the k words from each given start only."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(k):
        out = out * np.uint64(WORD_BASE) + codes[starts + i]
    return mix(out)


def whole_windows(words: Words, k: int) -> np.ndarray:
    """True for every start of k consecutive words that lie in one document."""
    last = np.repeat(words.first[1:], words.counts)
    n = max(0, len(last) - k + 1)
    return np.arange(n) + k <= last[:n]
