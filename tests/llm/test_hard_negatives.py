"""Hard negatives against a comparison of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from varzea.llm import hard_negatives as hn

ROWS = "vec_id long, label int, embedding array<float>, rank string, anchor string"


def brute_force(rows, is_anchor, positives=5, negatives=5, percent=80):
    held = {}
    for vec_id, label, vector in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0), reverse=True):
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            held[vec_id] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    found = []
    for anchor in filter(is_anchor, held):
        label, vector = held[anchor]
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other)), i, kind) for i, (kind, other) in held.items() if i != anchor
        )
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            close = [(i, -n) for n, i, kind in scored if kind != label and percent * -score <= -100 * n <= -100 * score]
            found += [(anchor, positive, rank, i, -score, n) for rank, (i, n) in enumerate(close[:negatives], 1)]
    return sorted(found)


def vectors(seed: int, count: int, size: int, kinds: int = 3):
    pick = np.random.default_rng(seed)
    centres = pick.standard_normal((6, size))
    held = centres[pick.integers(0, 6, count)] + 0.5 * pick.standard_normal((count, size))
    held /= np.linalg.norm(held, axis=1)[:, None]
    return [(i, int(pick.integers(0, kinds)), [float(x) for x in v]) for i, v in enumerate(held)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS)


@pytest.mark.parametrize("size", [3, 64, 100])
def test_negatives_equal_brute_force(spark, size):
    rows = vectors(size, 600, size)
    rows += [(1000 + i, 1, rows[7][2]) for i in range(12)]  # equal scores
    rows += [
        (None, 1, rows[0][2]), (2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [None] * size), (2030, 1, []),
        (2040, 1, [math.nan] * size), (2050, 1, [math.inf] * size), (2060, 1, [0.0] * size), (0, 2, rows[5][2]),
        rows[10], (2070, 0, [0.5, 0.5]),
    ]
    got = hn.hard_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 10 == 0)
    assert len(got) > 300


def test_several_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 7)
    rows = vectors(5, 300, 16)
    got = hn.hard_negatives(frame(spark, rows), F.col("vec_id") % 5 == 0, 3, 2, 60).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, lambda i: i % 5 == 0, 3, 2, 60)


def test_no_rows_no_negatives(spark):
    assert hn.hard_negatives(frame(spark, []), F.lit(True)).collect() == []
    assert hn.hard_negatives(frame(spark, vectors(1, 5, 4)), F.lit(None).cast("boolean")).collect() == []


def test_bounds_hold_and_leave_out_most_rows():
    held = np.floor(256 * np.array([v for _, _, v in vectors(3, 2000, 64)]))
    codes = hn.Codes(held)
    for anchor in held[:20]:
        scores = held @ anchor
        reach = codes.bounds(hn.Planes(anchor), slice(None))
        assert (reach.low <= scores).all() and (scores <= reach.high).all()
        assert (reach.high >= np.sort(scores)[-5]).mean() < 0.5
