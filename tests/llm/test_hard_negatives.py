"""Hard negatives, against a plain version that scores every row for every anchor."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapstats.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def _mined(rows, is_anchor, positives=5, negatives=3):
    known = {
        (i, label, tuple(math.floor(256 * x) for x in vector))
        for i, label, vector, _ in rows
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)
    }
    out = []
    for anchor in known:
        if not is_anchor(anchor[0]):
            continue
        near = sorted((-sum(x * y for x, y in zip(anchor[2], row[2])), row[0], row[1]) for row in known if row != anchor)
        for p, i, _ in [row for row in near if row[2] == anchor[1]][:positives]:
            window = [row for row in near if row[2] != anchor[1] and 50 * -p <= 100 * -row[0] <= 95 * -p]
            out += [(anchor[0], i, rank, j, -p, -s) for rank, (s, j, _) in enumerate(window[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("small_tiles", [False, True])
def test_negatives_equal_the_plain_version(spark, monkeypatch, small_tiles):
    if small_tiles:
        for name, value in {"ANCHOR_BYTES": 500, "ROW_BYTES": 3000, "SCORES_AT_ONCE": 40}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    draw = random.Random(2)
    vector = lambda: [round(draw.random() + 0.2, 1) for _ in range(6)]  # coarse, so that scores tie
    rows = [(i, i % 3, vector(), "clashes") for i in range(150)]
    rows += [(200 + i, 1, [0.5] * 6, None) for i in range(20)]
    rows += [rows[0], rows[7], (300, None, vector(), ""), (301, 1, None, ""), (None, 1, vector(), ""), (302, 1, [], "")]
    rows += [(310, 1, [math.nan] + vector()[1:], ""), (311, 2, [None] + vector()[1:], ""), (312, 0, [math.inf], ""), (313, 0, [0.9, 0.9], "")]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    got = sorted(tuple(r) for r in got.collect())
    assert got == _mined(rows, lambda i: i % 10 == 0) and got


def test_without_rows_or_anchors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()
    one = spark.createDataFrame([(1, 1, [0.5], "")], SCHEMA)
    assert hard_negatives.hard_negatives(one, F.lit(True)).isEmpty()
    assert hard_negatives.hard_negatives(one, F.lit(False)).isEmpty()


@pytest.mark.parametrize("sides", [(1, 1, 1), (70, 65, 33), (0, 5, 4), (129, 64, 200), (40, 0, 40)])
@pytest.mark.parametrize("most", [300, 2**30])
def test_product_is_exact(sides, most):
    draw = np.random.default_rng(4)
    n, k, m = sides
    a, b = draw.integers(-most, most, (n, k)), draw.integers(-most, most, (k, m))
    assert (hard_negatives.product(a, b, leaf=8) == a @ b).all()
