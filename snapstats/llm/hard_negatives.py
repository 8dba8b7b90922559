"""Hard negatives: rows of another label that an embedding model takes for almost as close.

Anchors meet all rows in tiles. A tile's inner products are those of whole numbers, by
Strassen's recursive multiplication, so that every score is exact. Each tile keeps only its
best few rows for an anchor; merging such short lists gives the best of all tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from snapstats.llm.tables import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Bytes of anchors and of other vectors in a tile, and scores computed at a time.
ANCHOR_BYTES, ROW_BYTES, SCORES_AT_ONCE = 16 << 20, 8 << 20, 4_000_000
#: Matrices with a side up to this are multiplied directly.
LEAF = 32
#: Stands for no score; unlike the smallest number, it can be negated.
NONE = -np.iinfo(np.int64).max


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of int64 matrices; floating point does it where it has enough digits."""
    most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def product(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The product of two int64 matrices by seven products of their quarters.

    Odd sides are padded with zeros. Sums on the way may pass 64 bits: as they wrap around,
    the result is exact whenever it fits itself.
    """
    n, k, m = a.shape[0], a.shape[1], b.shape[1]
    if min(n, k, m) <= leaf:
        return _direct(a, b)
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    out = np.zeros((2 * i, 2 * l), np.int64)
    c11, c12, c21, c22 = out[:i, :l], out[:i, l:], out[i:, :l], out[i:, l:]
    for left, right, added, taken in (
        (a11 + a22, b11 + b22, (c11, c22), ()),
        (a21 + a22, b11, (c21,), (c22,)),
        (a11, b12 - b22, (c12, c22), ()),
        (a22, b21 - b11, (c11, c21), ()),
        (a11 + a12, b22, (c12,), (c11,)),
        (a21 - a11, b11 + b12, (c22,), ()),
        (a12 - a22, b21 + b22, (c11,), ()),
    ):
        part = product(left, right, leaf)
        for quarter in added:
            quarter += part
        for quarter in taken:
            quarter -= part
    return out[:n, :m]


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """The scaled vectors of all rows; short ones end in zeros."""
    lists = rows["embedding"].combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), width), np.int64)
    values = np.floor(SCALE * lists.flatten().to_numpy().astype(float)).astype(np.int64)
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = values
    return out


def _blocks(anchors: pa.Table, rows: pa.Table, width: int):
    """Scores of all anchors with some rows at a time, as (first row, scores)."""
    a = _matrix(anchors, width)
    step = max(1, SCORES_AT_ONCE // max(1, len(a)))
    for at in range(0, len(rows), step):
        yield at, product(a, _matrix(rows.slice(at, step), width).T)


def _best(group: np.ndarray, score: np.ndarray, row: np.ndarray, most: int) -> np.ndarray:
    """Positions of the first ``most`` of every group, by falling score and then by row."""
    order = np.lexsort((row, -score, group))
    ordered = group[order]
    head = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - head < most]


def _positives(anchors: pa.Table, rows: pa.Table, width: int, most: int) -> pa.Table:
    """Each anchor's best rows of its own label in a tile."""
    rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    labels, own = rows["label"].to_numpy(), anchors["label"].to_numpy()
    kept = (np.empty(0, np.int64),) * 3
    for label in np.unique(own):
        few, same = np.flatnonzero(own == label), np.flatnonzero(labels == label)
        names, itself = rows["row"].to_numpy()[same], anchors["row"].to_numpy()[few]
        for at, scores in _blocks(anchors.take(few), rows.take(same), width):
            scores[itself[:, None] == names[at : at + scores.shape[1]]] = NONE
            first = np.argsort(-scores, axis=1, kind="stable")[:, :most] if most < scores.shape[1] else (
                np.broadcast_to(np.arange(scores.shape[1]), scores.shape))
            best = np.take_along_axis(scores, first, axis=1).ravel()
            found = np.repeat(few, first.shape[1]), best, same[at + first.ravel()]
            kept = tuple(np.concatenate([old, new[best != NONE]]) for old, new in zip(kept, found))
            stay = _best(*kept, most)
            kept = tuple(values[stay] for values in kept)
    anchor, score, row = kept
    return pa.table({
        "anchor": anchors["row"].take(pa.array(anchor)), "anchor_id": anchors["vec_id"].take(pa.array(anchor)),
        "row": rows["row"].take(pa.array(row)), "vec_id": rows["vec_id"].take(pa.array(row)), "score": pa.array(score),
    })


def _negatives(anchors: pa.Table, rows: pa.Table, width: int, most: int, low: int, high: int) -> pa.Table:
    """For each anchor and positive, the best rows of other labels in the window below it."""
    rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")])
    labels, own = rows["label"].to_numpy(), anchors["label"].to_numpy()
    lists = anchors["positives"].combine_chunks()
    owner = np.repeat(np.arange(len(anchors)), np.diff(lists.offsets.to_numpy()))
    positive = lists.flatten().field("score").to_numpy()
    # whole bounds of low/100 and high/100 of the positive's score, in 64 bits
    least = low * (positive // 100) - (-low * (positive % 100)) // 100
    greatest = high * (positive // 100) + high * (positive % 100) // 100
    floor, top = np.full(len(anchors), np.iinfo(np.int64).max), np.full(len(anchors), NONE)
    np.minimum.at(floor, owner, least)
    np.maximum.at(top, owner, greatest)
    kept = (np.empty(0, np.int64),) * 3
    for at, scores in _blocks(anchors, rows, width):
        other = own[:, None] != labels[at : at + scores.shape[1]]
        anchor, row = np.nonzero(other & (scores >= floor[:, None]) & (scores <= top[:, None]))
        score = scores[anchor, row]
        order = np.lexsort((row, -score, anchor))
        anchor, score, row = anchor[order], score[order], row[order] + at
        # a window's rows stand together: the first is found by halving
        begin, end = np.searchsorted(anchor, owner), np.searchsorted(anchor, owner, side="right")
        low_at, high_at = begin.copy(), end.copy()
        while (low_at < high_at).any():
            middle = (low_at + high_at) // 2
            above = (low_at < high_at) & (score[np.minimum(middle, len(score) - 1)] > greatest)
            high_at = np.where((low_at < high_at) & ~above, middle, high_at)
            low_at = np.where(above, middle + 1, low_at)
        for step in range(most):
            place = low_at + step
            inside = np.flatnonzero(place < end)
            inside = inside[score[place[inside]] >= least[inside]]
            found = inside, score[place[inside]], row[place[inside]]
            kept = tuple(np.concatenate([old, new]) for old, new in zip(kept, found))
        stay = _best(*kept, most)
        kept = tuple(values[stay] for values in kept)
    which, score, row = kept
    anchor, which, row = pa.array(owner[which]), pa.array(which), pa.array(row)
    chosen = lists.flatten().take(which)
    return pa.table({
        "anchor": anchors["row"].take(anchor), "anchor_id": anchors["vec_id"].take(anchor),
        "positive": chosen.field("row"), "positive_id": chosen.field("vec_id"), "positive_score": chosen.field("score"),
        "row": rows["row"].take(row), "vec_id": rows["vec_id"].take(row), "score": pa.array(score),
    })


def _first(found: DataFrame, of: list[str], most: int) -> DataFrame:
    """Merge the tiles' short lists: the first ``most`` rows of each, numbered from 1."""
    order = Window.partitionBy(*of).orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; rows for which ``anchors`` holds are the
    anchors. Components count as whole 256ths, rounded down, and a score is an inner product
    with the anchor; a shorter vector ends in zeros. Higher scores come first, equal ones by
    vec_id. An anchor's positives are the first other rows of its label. Their negatives are
    the first rows of other labels that score from ``low`` to ``high`` percent of the
    positive's score. An anchor, or a positive, without any gives no row.

    Rows with a null vec_id, label, vector or component take no part, nor those with a
    component that isn't finite or so large that scores could pass 64 bits. Rows repeated in
    full count once; different rows with one vec_id each count. Other columns are not read.
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + SCALE * x.cast("double") * SCALE * x.cast("double"))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (norm < 2.0**60))
    known = known.select(F.col("vec_id").cast("long"), "label", "embedding", anchors.alias("anchors")).distinct()
    known = stored(known.withColumn("row", F.xxhash64("vec_id", "label", "embedding")))
    n, n_anchors, width = known.agg(F.count("*"), F.count_if("anchors"), F.max(F.size("embedding"))).first()
    width = width or 0
    across = max(1, -(-n_anchors * 8 * width // ANCHOR_BYTES))
    down = max(1, -(-n * 8 * width // ROW_BYTES))

    def dealt(rows: DataFrame, own: str, tiles: int, other: str, others: int) -> DataFrame:
        """Rows in random tiles, each copied for all tiles of the other side."""
        rows = rows.select(*(F.col(name).alias(name) for name in rows.columns))  # both sides have their own columns
        place = F.pmod(F.xxhash64(F.lit(own), "row"), F.lit(tiles)).cast("int")
        return rows.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    tile = ["across", "down"]
    all_rows = dealt(known.drop("anchors"), "down", down, "across", across).groupBy(*tile)
    chosen = known.where("anchors").drop("anchors")
    found = dealt(chosen, "across", across, "down", down).groupBy(*tile).cogroup(all_rows).applyInArrow(
        lambda a, b: _positives(a, b, width, positives),
        "anchor long, anchor_id long, row long, vec_id long, score long",
    )
    best = _first(found, ["anchor"], positives).groupBy("anchor").agg(
        F.collect_list(F.struct("row", "vec_id", "score")).alias("positives")
    )
    chosen = stored(chosen.join(best, F.col("row") == F.col("anchor")).drop("anchor"))
    found = dealt(chosen, "across", across, "down", down).groupBy(*tile).cogroup(all_rows).applyInArrow(
        lambda a, b: _negatives(a, b, width, negatives, low, high),
        "anchor long, anchor_id long, positive long, positive_id long, positive_score long, row long, vec_id long, score long",
    )
    return _first(found, ["anchor", "positive"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
