"""Hard negatives against a plain search over all pairs of small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import negatives

VECTORS = "vec_id long, embedding array<float>, label int, norm double, id string"


def _expected(rows, positives=5, count=10):
    usable = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a in (i for i in usable if i % 10 == 0):
        own, label = usable[a]
        scored = sorted(((-sum(x * y for x, y in zip(own, v)), i, other) for i, (v, other) in usable.items() if i != a))
        for goal, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, s) for s, n, other in scored if other != label and -30 * goal <= -100 * s <= -90 * goal][:count]
            found += [(a, p, rank, n, -goal, -s) for rank, (n, s) in enumerate(fits, 1)]
    return sorted(found)


def _rows(seed: int, dim: int = 6, n: int = 300):
    rng = np.random.default_rng(seed)
    v = rng.normal(size=(n, dim)) * rng.choice([0.1, 1, 20], (n, 1))
    v[::7] = v[3] + rng.normal(size=(len(v[::7]), dim)) * 0.01
    v[5::11] = v[5]
    rows = [(i, v[i].astype("f4").tolist(), int(rng.integers(0, 3))) for i in range(n)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * dim, [nan] * dim, [1.0, None, 1.0], [inf] * dim, [1.0, 2.0]]
    return [*rows, *((1000 + i, x, 1) for i, x in enumerate(odd)), (2000, [1.0] * dim, None)]


@pytest.mark.parametrize("block", [64, 4096])
def test_hard_negatives_match_a_search_over_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "WINDOW_ROWS", 8)
    rows = _rows(block)
    df = spark.createDataFrame([(*r, 0.5, "x") for r in [*rows, *rows[:20], (None, [1.0] * 6, 1)]], VECTORS)
    found = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    want = _expected(rows)
    assert want and sorted(map(tuple, found)) == want


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(1)
    a, b = np.floor(rng.normal(size=(40, 5)) * 300), np.floor(rng.normal(size=(64, 5)) * 300)
    b[:8] = a[:8] * 2
    directions = np.eye(5)[:3]
    starts = np.arange(0, 64, 4)
    low, high = negatives.score_bounds(np.linalg.norm(a, axis=1), negatives.angles_to(a, directions), np.linalg.norm(b, axis=1), negatives.angles_to(b, directions), starts)
    scores = a @ b.T
    assert (np.minimum.reduceat(scores, starts, axis=1) >= low).all() and (np.maximum.reduceat(scores, starts, axis=1) <= high).all()


def test_large_components_keep_exact_scores(spark):
    rows = [(0, [2.0**20, 1.0], 1), (1, [2.0**20, 2.0], 1), (2, [2.0**19, 3.0], 2), (3, [2.0**60, 1.0], 2)]
    df = spark.createDataFrame([(*r, 0.5, "x") for r in rows], VECTORS)
    found = negatives.hard_negatives(df, F.col("vec_id") == 0).collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 2, 2**56 + 2 * 2**16, 2**55 + 3 * 2**16)]


def test_empty_tables_and_no_anchors_give_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0], 1, 0.5, "x")], VECTORS)
    assert not negatives.hard_negatives(df, F.lit(False)).count() and not negatives.hard_negatives(df.limit(0), F.lit(True)).count()
