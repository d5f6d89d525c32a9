"""Hard negatives against a plain search over every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonecast.llm.hard_negatives import bit_planes, hard_negatives, scores, subset_sums


def searched(rows, anchors, positives=5, negatives=10):
    """Score every pair with Python integers."""
    usable = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, of, v in usable:
        if a not in anchors:
            continue
        found = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, label) for i, label, w in usable)
        for p, positive, _ in [x for x in found if x[2] == of and x[1] != a][:positives]:
            inside = [x for x in found if x[2] != of and 30 * -p <= 100 * -x[0] <= 90 * -p][:negatives]
            out += [(a, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(inside, 1)]
    return sorted(out)


def random_rows(seed, n, width):
    rng = random.Random(seed)
    rows = [(i, rng.randrange(4), [rng.choice((-0.5, 0.25, rng.gauss(0, 0.3))) for _ in range(width)]) for i in range(n)]
    return rows + [(n + i, i % 4, rows[0][2]) for i in range(30)]  # ties


@pytest.mark.parametrize("width", [3, 16, 21])
def test_equals_a_search_over_all_pairs(spark, width):
    rows = random_rows(width, 150, width)
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(5)
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, piece=8)
    assert sorted(map(tuple, got.collect())) == searched(rows, set(range(0, 200, 10)))


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.9]), (2, 2, [0.5, 0.5]), (3, 2, [nan, 1.0]), (4, 2, [1.0, inf]),
        (5, None, [1.0, 1.0]), (6, 2, None), (7, 2, [None, 0.5]), (None, 2, [0.5, 0.5]), (8, 2, []), (9, 2, [0.9]), (2, 2, [0.5, 0.5]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "'own' AS id", "0 AS score", "0 AS anchor")
    got = sorted(map(tuple, hard_negatives(df, F.col("vec_id") == 0).collect()))
    usable = [r for r in rows if r[0] not in (3, 4, 5, 6, 7, None)]
    assert got == searched(usable, {0})
    assert [r[3] for r in got] == [2, 2, 9]
    assert hard_negatives(df.where("false"), F.col("vec_id") == 0).count() == 0
    assert hard_negatives(df, F.lit(None).cast("boolean")).count() == 0


def test_scores_are_exact_inner_products():
    rng = np.random.default_rng(1)
    for width, top in ((1, 1), (8, 130), (13, 1 << 25)):
        a, b = rng.integers(-top, top + 1, (5, width)), rng.integers(-top, top + 1, (40, width))
        assert (scores(bit_planes(b), subset_sums(a)) == a @ b.T).all()


def test_scores_take_no_more_room_than_their_bounds_need():
    for top, side, kind in ((1, 1, np.int16), (63, 63, np.int32), (127, 1 << 20, np.int64), (1 << 25, 1 << 25, np.int64)):
        # The largest and the smallest scores there can be.
        a, b = np.full((3, 16), top), np.full((5, 16), side)
        a[1], b[1] = -top, -side
        a[2, ::2], b[2, 1::2] = -top, -side
        got = scores(bit_planes(b), subset_sums(a))
        assert got.dtype == kind and (got == a @ b.T).all()


def test_every_row_an_anchor(spark):
    rows = [(i, i % 10 // 9, v) for i, _, v in random_rows(4, 100, 9)]  # most rows have one label
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3)
    assert sorted(map(tuple, hard_negatives(df, F.lit(True)).collect())) == searched(rows, {i for i, *_ in rows})
