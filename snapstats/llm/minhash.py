"""Near-duplicate documents by the overlap of their word pairs, with sequential verification.

Documents whose MinHash signatures agree in a whole band are candidates. A candidate pair's
signatures are compared batch by batch: it is given up as soon as the chance that the sets
are similar enough, given the matches so far, falls below a chosen bound. Pairs that survive
all batches join documents to clusters, and within a cluster the sets themselves decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, functions as F

from snapstats.llm.components import components
from snapstats.llm.near_duplicates import smallest_reachable
from snapstats.llm.tables import match_rows, possible_matches, stored, text_key
from snapstats.llm.words import SPACED, mix, scan, slices, whole_windows, windows

SHINGLE_WORDS = 2
#: Least similarity of linked documents, in percent of the union of their sets.
LEAST_PERCENT = 80
#: A pair of the least similarity agrees in no band with a chance of 3 in a million.
BANDS, BAND_SIZE = 32, 5
#: Signature values compared at a time, and the chance at which a pair is given up.
BATCH, MISS = 16, 1e-6
#: What one task compares with each other or with as much again: bytes, documents, and pairs at a time.
BLOCK_BYTES, BLOCK_SETS, PAIRS_AT_ONCE = 16 << 20, 1000, 1_000_000

SEEDS = mix(np.arange(1, 2 * BANDS * BAND_SIZE + 1, dtype=np.uint64)).reshape(2, -1)


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct codes of every text's word sequences, and where each text's start.

    A text with fewer words than ``shingle`` has its whole sequence as the only member, and
    one without words has none.
    """
    words = scan(texts, SPACED, lower=True)
    codes, owner = words.codes(), words.owner
    at = np.flatnonzero(whole_windows(words, shingle))
    found, whose = windows(codes, shingle)[at], owner[at]
    for few in range(1, shingle):
        short = np.flatnonzero(words.counts == few)
        own = np.zeros(len(short), np.uint64)
        for i in range(few):
            own = mix(own + codes[words.first[short] + i] + np.uint64(few))
        found, whose = np.concatenate([found, own]), np.concatenate([whose, short])
    order = np.lexsort((found, whose))
    found, whose = found[order], whose[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (whose[1:] != whose[:-1])
    return found[new], np.searchsorted(whose[new], np.arange(len(texts) + 1))


def signatures(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set that isn't empty, the smallest of its members under many hash functions."""
    begin = first[:-1][np.diff(first) > 0]
    out = np.empty((len(begin), SEEDS.shape[1]), np.uint32)
    if len(begin):
        for i, (add, times) in enumerate(SEEDS.T):
            values = (codes ^ add) * (times | np.uint64(1))
            out[:, i] = np.minimum.reduceat(values, begin) >> np.uint64(32)
    return out


def with_signatures(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, n_shingles, node, buckets, signature) of every row of documents.

    ``node`` is a 64-bit digest of the set: documents with equal sets share it. ``buckets``
    has a number for each band, equal where the band's values are. ``signature`` keeps a byte
    of every value, which is enough to count matches. An empty set has none of the three.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, first = shingle_sets(part["text"], shingle)
                sizes = np.diff(first)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(1)))])
                node = mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                values = signatures(codes, first)
                bucket = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(values), BANDS))
                for i in range(BAND_SIZE):
                    bucket = mix(bucket + values[:, i::BAND_SIZE])
                row = np.where(sizes > 0, np.cumsum(sizes > 0) - 1, -1)
                row = pa.array(row, mask=row < 0)
                buckets = pa.FixedSizeListArray.from_arrays(pa.array(bucket.reshape(-1).view(np.int64)), BANDS)
                signature = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(values.shape[1]), len(values), [None, pa.py_buffer(values.astype(np.uint8).tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_key"], pa.array(sizes), pa.array(node, mask=sizes == 0),
                     buckets.cast(pa.list_(pa.int64())).take(row), signature.cast(pa.binary()).take(row)],
                    ["doc_id", "text_key", "n_shingles", "node", "buckets", "signature"],
                )

    return documents.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text").mapInArrow(
        read, "doc_id long, text_key long, n_shingles long, node long, buckets array<long>, signature binary"
    )


def fewest_matches(compared: int, least: float, miss: float) -> int:
    """Matches among ``compared`` signature values below which a pair is given up.

    With every similarity equally likely beforehand, the chance that it is ``least`` or more
    after m matches of n is that of at most m successes in n + 1 draws of chance ``least``.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * least**m * (1 - least) ** (compared + 1 - m)
        if chance >= miss:
            return m
    return compared


def still_possible(
    values: np.ndarray, a: np.ndarray, b: np.ndarray, least: float, miss: float = MISS
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs (a, b) of signatures that no batch rules out, and their matches."""
    left, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
    for at in range(0, values.shape[1], BATCH):
        batch = np.ascontiguousarray(values[:, at : at + BATCH])
        matches = matches + (batch[a[left]] == batch[b[left]]).sum(axis=1)
        stay = matches >= fewest_matches(min(at + BATCH, values.shape[1]), least, miss)
        left, matches = left[stay], matches[stay]
    return left, matches


def _numbers(values: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in an array of binary values, and where each value's start."""
    values = values.cast(pa.large_binary())
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    size = np.dtype(kind).itemsize
    data = values.buffers()[2]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.empty(0, np.uint8)
    return data.view(kind), (ends - ends[0]) // size


def in_blocks(rows: DataFrame, key: str, blocks: DataFrame, groups: int) -> GroupedData:
    """Group (key, node, ...) so that rows of one key meet, and no group grows with a key.

    ``blocks`` has the number of blocks that each key's rows are cut into; keys without a
    row in it are left out. Any two blocks of a key meet in a group of theirs, and whole keys
    of one block share ``groups`` groups. The column ``block`` tells a key's blocks apart.
    """
    rows = rows.join(blocks, key).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    alone = F.pmod(F.xxhash64(key), F.lit(groups))
    return rows.withColumns({
        "group": F.when(F.col("blocks") > 1, F.xxhash64(key)).otherwise(alone),
        "low": F.least("block", "other"), "high": F.greatest("block", "other"),
    }).drop("blocks", "other").groupBy("group", "low", "high")


def possible_pairs(
    key: np.ndarray, block: np.ndarray, values: np.ndarray, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of one key whose signatures leave it possible that they are similar.

    ``key`` is sorted. If there are two blocks, only rows of different ones are compared.
    Gives the pairs' positions and matches, some pairs at a time.
    """
    n, two = len(key), block.min(initial=0) != block.max(initial=0)
    later = np.searchsorted(key, key, side="right") - np.arange(n) - 1
    total = np.cumsum(later)
    at = 0
    while at < n:
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, side="right")))
        count = later[at:to]
        a = np.repeat(np.arange(at, to), count)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
        if two:
            across = block[a] != block[b]
            a, b = a[across], b[across]
        left, matches = still_possible(values, a, b, percent / 100)
        yield a[left], b[left], matches
        at = to


def likely_clusters(nodes: DataFrame, percent: int) -> DataFrame:
    """(node, cluster) of all nodes that likely pairs connect to others.

    Nodes that share a bucket are compared in the tasks that hold it. These return, for each
    node, one link to the smallest that it is connected to there, not all pairs.
    """
    dealt = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = stored(dealt.groupBy("bucket").count().where("count > 1"))
    blocks = shared.select("bucket", F.ceil(F.col("count") / BLOCK_SETS).cast("int").alias("blocks"))
    groups = max(1, (shared.agg(F.sum("count")).first()[0] or 0) // (20 * BLOCK_SETS))
    met = dealt.join(shared, "bucket", "left_semi").join(nodes.select("node", "signature"), "node")

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("bucket", "ascending"), ("node", "ascending")])
        node = group["node"].to_numpy()
        values = _numbers(group["signature"].combine_chunks(), "u1")[0].reshape(len(node), -1)
        pairs = possible_pairs(group["bucket"].to_numpy(), group["block"].to_numpy(), values, percent)
        root = smallest_reachable(len(node), ((a, b) for a, b, _ in pairs))
        linked = np.flatnonzero(root != np.arange(len(node)))
        return pa.table({"a": node[linked], "b": node[root[linked]]})

    clusters = components(in_blocks(met, "bucket", blocks, groups).applyInArrow(link, "a long, b long"))
    clusters = clusters.withColumnRenamed("root", "cluster")
    return clusters.unionByName(clusters.select(F.col("cluster").alias("node"), "cluster").distinct())


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def confirmed_links(documents: DataFrame, rows: DataFrame, clusters: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Links (a, b) of similar sets that connect all nodes of each cluster that links connect."""
    place = F.struct("doc_id", "text_key")
    chosen = rows.join(clusters, "node").groupBy("node", "cluster").agg(
        F.min(place).alias("place"), F.max("n_shingles").alias("size")
    )
    chosen = stored(chosen.select("place.doc_id", "place.text_key", "node", "cluster", "size"))
    bytes_, sets = F.sum("size") * 8 / BLOCK_BYTES, F.count("*") / BLOCK_SETS
    blocks = chosen.groupBy("cluster").agg(F.ceil(F.greatest(bytes_, sets)).cast("int").alias("blocks"))
    groups = max(1, math.ceil((chosen.agg(F.sum("size")).first()[0] or 0) * 8 / BLOCK_BYTES))
    # rows repeated in full all match: one text of each node is enough
    texts = possible_matches(documents.select(F.col("doc_id").cast("long"), "text"), chosen)
    texts = match_rows(texts, chosen, "inner")
    texts = texts.groupBy("node", "cluster").agg(F.any_value("text").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                codes, first = shingle_sets(part["text"], shingle)
                values = signatures(codes, first).astype(np.uint8)
                members, signature = (
                    pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                    for ends, data in ((first * 8, codes), (np.arange(len(part) + 1) * values.shape[1], values))
                )
                yield pa.RecordBatch.from_arrays(
                    [part["node"], part["cluster"], members.cast(pa.binary()), signature.cast(pa.binary())],
                    ["node", "cluster", "members", "signature"],
                )

    def confirm(group: pa.Table) -> pa.Table:
        """Links that connect all similar sets; the likeliest are tried first, needless ones never."""
        group = group.combine_chunks().sort_by("cluster")
        node = group["node"].to_numpy()
        members, first = _numbers(group["members"].combine_chunks(), "<u8")
        values = _numbers(group["signature"].combine_chunks(), "u1")[0].reshape(len(node), -1)
        root, links = np.arange(len(node)), []
        for a, b, matches in possible_pairs(group["cluster"].to_numpy(), group["block"].to_numpy(), values, percent):
            order = np.argsort(-matches, kind="stable")
            for at in range(0, len(order), 5000):
                i, j = a[order[at : at + 5000]], b[order[at : at + 5000]]
                apart = root[i] != root[j]
                for x, y in zip(i[apart].tolist(), j[apart].tolist()):
                    if root[x] != root[y] and _similar(
                        members[first[x] : first[x + 1]], members[first[y] : first[y + 1]], percent
                    ):
                        links.append((node[x], node[y]))
                        root[root == root[y]] = root[x]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    rows = texts.mapInArrow(read, "node long, cluster long, members binary, signature binary")
    return in_blocks(rows, "cluster", blocks, groups).applyInArrow(confirm, "a long, b long")


def similar_documents(
    documents: DataFrame, percent: int = LEAST_PERCENT, shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id), one row for each row of documents.

    Words stand between white space, with ASCII letters in lower case. A document's set has
    its distinct sequences of ``shingle`` words, or the whole text's if it has fewer; those
    of two linked documents share at least ``percent`` of their union. ``component_id`` is
    the smallest doc_id that a chain of links reaches, null only if all are null. Null and
    empty texts have an empty set and no links: their component is their own doc_id.
    Repeated rows and repeated doc_ids keep their rows. Other columns are not read. A link
    of the least similarity is missed with a chance of about one in a million.
    """
    rows = stored(with_signatures(documents, shingle))
    nodes = rows.where("node IS NOT NULL").dropDuplicates(["node"])
    clusters = likely_clusters(stored(nodes.select("node", "buckets", "signature")), percent)
    roots = components(confirmed_links(documents, rows, clusters, percent, shingle)).withColumnRenamed("node", "linked")
    least = rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"))
    member = stored(least.join(roots, F.col("node") == F.col("linked"), "left").select(
        F.col("node").alias("set"), "least", F.coalesce("root", "node").alias("root")
    ))
    group = member.groupBy("root").agg(F.min("least").alias("component_id"))
    known = member.join(group, "root").select("set", "component_id")
    return rows.join(known, F.col("node") == F.col("set"), "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )
