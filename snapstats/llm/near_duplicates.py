"""Near-duplicate documents by SimHash, with BK-trees to find close fingerprints.

Fingerprints that differ in at most r bits agree in at least one of r + 1 parts, so they
meet in the shard of that part's value. Every shard is indexed by a BK-tree: a child hangs
under its parent by their integer Hamming distance, and a search follows only the edges
within r of its own distance to the parent. A shard with very many fingerprints is dealt out
again by the parts of the remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from snapstats.llm.components import components
from snapstats.llm.tables import match_rows, stored, text_key, unused
from snapstats.llm.words import SPACED, Words, scan, slices

#: Constants of the XXH64 hash function.
XXH64_PRIMES = (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579,
    2870177450012600261,
)
SHINGLE_WORDS = 3
MOST_BITS = 3
#: A shard with more fingerprints is split further, as long as bits are left to split by.
SHARD_SIZE = 2_000
#: Pairs of a search and a tree node that one task looks at together.
PAIRS_AT_ONCE = 2_000_000


def single_spaced(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words with one blank between neighbours, and where each now starts and ends."""
    lengths = words.ends - words.starts
    begin = np.cumsum(lengths + 1) - lengths - 1
    out = np.full(int(lengths.sum()) + len(lengths), 32, np.uint8)
    inside = np.ones(len(out), bool)
    inside[begin + lengths] = False
    out[inside] = words.data[SPACED[words.data]]
    return out.tobytes(), begin, begin + lengths


def xxh64(data: bytes, begin: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of data[begin:end] for many spans; those of 32 bytes or more go one by one."""
    p1, p2, p3, p4, p5 = map(np.uint64, XXH64_PRIMES)

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    padded = data + bytes(8)
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the value at every byte
    length = end - begin
    out = np.uint64(seed) + p5 + length.astype(np.uint64)
    for lane in range(3):
        at = np.flatnonzero(length >= 8 * lane + 8)
        value = turned(eight[begin[at] + 8 * lane] * p2, 31) * p1
        out[at] = turned(out[at] ^ value, 27) * p1 + p4
    rest = begin + (length & ~7)
    at = np.flatnonzero(end - rest >= 4)
    out[at] = turned(out[at] ^ ((eight[rest[at]] & np.uint64(0xFFFFFFFF)) * p1), 23) * p2 + p3
    rest[at] += 4
    for _ in range(3):
        at = np.flatnonzero(rest < end)
        out[at] = turned(out[at] ^ ((eight[rest[at]] & np.uint64(0xFF)) * p5), 11) * p1
        rest[at] += 1
    out = (out ^ (out >> np.uint64(33))) * p2
    out = (out ^ (out >> np.uint64(29))) * p3
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(length >= 32).tolist():
        out[i] = xxhash.xxh64_intdigest(data[begin[i] : end[i]], seed)
    return out


def set_in_most(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits that are 1 in over half of them."""
    out = np.zeros((len(counts), 8), np.uint8)
    full = np.flatnonzero(counts)
    if not len(full):
        return out.view(np.uint64)[:, 0]
    # byte lanes count up to 255 hashes at a time without running into each other
    size = counts[full]
    blocks = -(-size // 255)
    first = np.cumsum(blocks) - blocks
    begin = np.repeat(np.cumsum(size) - size - 255 * first, blocks) + 255 * np.arange(blocks.sum())
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), begin)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        out[full] |= (2 * ones > size[:, None]).astype(np.uint8) << np.uint8(bit)
    return out.view(np.uint64)[:, 0]


def _runs(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions begin, begin + 1, ... of every run, one after the other."""
    return np.repeat(begin - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """SimHash of every text: a bit is 1 if it is set in over half the shingles' XXH64."""
    words = scan(texts, SPACED, lower=True)
    data, begin, end = single_spaced(words)
    counts = np.where(words.counts > 0, np.maximum(words.counts - shingle + 1, 1), 0)
    first = _runs(words.first[:-1], counts)
    last = np.minimum(first + shingle, np.repeat(words.first[1:], counts)) - 1
    return set_in_most(xxh64(data, begin[first], end[last]), counts)


def with_fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint as long) of every row of documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = pa.array(fingerprints(part["text"], shingle).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], prints], ["doc_id", "text_key", "fingerprint"]
                )

    return documents.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text").mapInArrow(
        read, "doc_id long, text_key long, fingerprint long"
    )


class Forest:
    """BK-trees of many shards at once; a tree's nodes are the shard's distinct values."""

    def __init__(self, shard: np.ndarray, value: np.ndarray):
        """``shard`` numbers the tree of each value."""
        self.value = value
        n = len(value)
        self.root = np.full(int(shard.max()) + 1 if n else 0, -1)
        parents, edges, nodes = [], [], []
        group, rest, above = shard.copy(), np.arange(n), None
        while len(rest):
            order = np.argsort(group, kind="stable")
            group, rest = group[order], rest[order]
            head = np.concatenate([[True], group[1:] != group[:-1]])
            top = rest[head]  # the first value of each group becomes the node
            if above is None:
                self.root[group[head]] = top
            else:
                above = above[order]
                parents.append(above[head, 0])
                edges.append(above[head, 1])
                nodes.append(top)
            parent = top[np.cumsum(head) - 1][~head]
            rest = rest[~head]
            distance = np.bitwise_count(value[rest] ^ value[parent]).astype(np.int64)
            above = np.stack([parent, distance], axis=1)
            group = parent * 65 + distance
        parent = np.concatenate(parents) if parents else np.empty(0, np.int64)
        edge = np.concatenate(edges) if edges else np.empty(0, np.int64)
        node = np.concatenate(nodes) if nodes else np.empty(0, np.int64)
        order = np.argsort(parent * 65 + edge)
        self.edges, self.nodes = (parent * 65 + edge)[order], node[order]

    def within(self, shard: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (i, j), i > j, of values of one shard that differ in at most ``most`` bits."""
        waiting = [(np.arange(len(shard)), self.root[shard])]
        while waiting:
            search, node = waiting.pop()
            if len(search) > PAIRS_AT_ONCE:
                half = len(search) // 2
                waiting += [(search[:half], node[:half]), (search[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.value[search] ^ self.value[node]).astype(np.int64)
            close = (distance <= most) & (search > node)
            if close.any():
                yield search[close], node[close]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - most, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + most, 64), side="right")
            count = high - low
            if count.sum():
                waiting.append((np.repeat(search, count), self.nodes[_runs(low, count)]))


def smallest_reachable(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index connected to each of n, through pairs that come in parts."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            while (root[root] != root).any():
                root = root[root]
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
    return root


def close_fingerprints(prints: DataFrame, most: int = MOST_BITS, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``most`` bits of each other.

    ``prints`` has distinct values in a column ``fingerprint``. Within a shard, each value
    is linked only to the smallest that it is connected to, so the output stays linear.
    """
    rest, width = F.col("rest"), 64
    dealt = prints.select("fingerprint", F.col("fingerprint").alias("rest"), F.lit(0).cast("long").alias("shard"))
    for level in range(2):
        part = width // (most + 1)
        dealt = dealt.select("fingerprint", "rest", "shard", F.explode(F.array(*map(F.lit, range(most + 1)))).alias("at"))
        value = F.expr(f"shiftrightunsigned(rest, at * {part}) & {(1 << part) - 1}L")
        # the bits above and below the part move together
        above = F.expr(f"IF(at = {most}, 0L, shiftleft(shiftrightunsigned(rest, (at + 1) * {part}), at * {part}))")
        below = F.expr(f"rest & (shiftleft(1L, at * {part}) - 1L)")
        dealt = dealt.select(
            "fingerprint", above.bitwiseOR(below).alias("rest"), F.xxhash64("shard", "at", value).alias("shard")
        )
        width -= part
        if level == 0:
            large = dealt.groupBy("shard").count().where(F.col("count") > shard_size).select("shard")
            small = dealt.join(large, "shard", "left_anti").select("fingerprint", "shard")
            ready = small
            dealt = dealt.join(large, "shard", "left_semi").select("fingerprint", "rest", "shard")
        else:
            ready = ready.unionByName(dealt.select("fingerprint", "shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts)
        shard = np.unique(rows["shard"].to_numpy(), return_inverse=True)[1]
        value = rows["fingerprint"].to_numpy()
        order = np.lexsort((value, shard))
        shard, value = shard[order], value[order]
        forest = Forest(shard, value.view(np.uint64))
        root = smallest_reachable(len(value), forest.within(shard, most))
        linked = root != np.arange(len(root))
        yield pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[root[linked]])], ["a", "b"])

    return ready.repartition("shard").mapInArrow(search, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MOST_BITS
) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id), one row for each row of documents.

    Words are what stands between white space, with ASCII letters in lower case; a text
    with fewer than ``shingle`` words is one shingle, and one without words (null texts
    too) has fingerprint 0, linked like any other. Documents are in one component if a
    chain of fingerprints connects them, each within ``most`` bits of the next.
    ``component_id`` is the smallest doc_id in the component, null only if all are null.
    Repeated rows and repeated doc_ids keep their rows. Other columns are not read.
    """
    rows = stored(with_fingerprints(documents, shingle))
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = components(close_fingerprints(prints.select("fingerprint"), most))
    member = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = member.groupBy("root").agg(F.min("least").alias("component_id"))
    known = member.join(least, "root").select("fingerprint", "component_id")
    return rows.join(known, "fingerprint", "left").select("doc_id", "text_key", "fingerprint", "component_id")


def one_of_each(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents without all but one of every near-duplicate group, all columns kept.

    The row with the smallest doc_id stays (null ids last; ties: the smallest text_key, and
    any one of rows repeated in full). A group whose doc_ids are all null counts by its
    fingerprint, so distinct texts of such rows stay apart.
    """
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("print"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    rows = groups.groupBy(group.alias("group"), place.alias("place")).count()
    first = rows.groupBy(F.col("group").alias("_group")).agg(F.min("place").alias("first"))
    rows = stored(rows.join(first, F.col("group").eqNullSafe(F.col("_group"))).select(
        "place.doc_id", "place.text_key", (F.col("place") == F.col("first")).alias("stays"), "count"
    ))
    # the lists of rows to leave out are short, unlike that of all which stay
    single = match_rows(documents, rows.where("NOT stays OR count > 1").select("doc_id", "text_key"), "left_anti")
    repeated = match_rows(documents, rows.where("stays AND count > 1").select("doc_id", "text_key"), "left_semi")
    key = unused(documents, "_key")
    repeated = repeated.withColumn(key, text_key()).dropDuplicates(["doc_id", key]).drop(key)
    return single.unionByName(repeated)
