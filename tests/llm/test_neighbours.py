"""Near-duplicate vectors against a comparison of all pairs of small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from txnrisk.llm import neighbours

VECTORS = "vec_id long, embedding array<float>, label int, id string, center double"


def _expected(rows, least=0.9):
    usable = {i: np.array(v, "f4").astype(float) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    ids, dim = list(usable), max(map(len, usable.values()))
    u = np.array([np.pad(v, (0, dim - len(v))) for v in usable.values()])
    u /= np.linalg.norm(u, axis=1)[:, None]
    near = u @ u.T >= least
    group = np.array(ids)
    while True:
        least_group = np.where(near, group, np.iinfo(np.int64).max).min(axis=1)
        if (least_group == group).all():
            break
        group = least_group
    found = {i: (int(n) - 1, int(g)) for i, n, g in zip(ids, near.sum(axis=1), group)}
    return {i: found.get(i, (0, i)) for i, _ in rows if i is not None}


def _run(spark, rows):
    df = spark.createDataFrame([(i, v, 1, "x", 0.5) for i, v in rows], VECTORS)
    found = neighbours.near_vectors(df).collect()
    assert len(found) == len({i for i, _ in rows if i is not None})
    return {r.id: (r.n_links, r.component_id) for r in found}


def test_copies_chains_and_odd_vectors_match_all_pairs(spark, monkeypatch):
    """Vectors on a circle form long chains, in which bundles touch and only some members are linked."""
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(1)
    turn = np.r_[rng.uniform(0, 1.5, 150), rng.uniform(3, 3.05, 120), 5.0]
    vectors = np.stack([np.cos(turn), np.sin(turn)], axis=1) * rng.uniform(0.1, 9, (len(turn), 1))
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(len(turn)), vectors.astype("f4"))]
    rows += [(1000 + i, v) for i, v in enumerate([None, [], [0.0, 0.0], [float("nan"), 1.0], [None, 1.0], [float("inf"), 0.0], [1.0]])]
    assert _run(spark, [*rows, *rows[:9], (None, [1.0, 0.0])]) == _expected(rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(7, [1.0, 2.0])]])
def test_tables_with_at_most_one_vector(spark, rows):
    assert _run(spark, rows) == {i: (0, i) for i, _ in rows}


def test_graph_search_finds_the_links_between_many_shards(spark, monkeypatch):
    """Pairs whose cosine is near 0.93, too far apart for a bundle, among unrelated vectors."""
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 100)
    rng = np.random.default_rng(2)
    v = neighbours.units(rng.normal(size=(1200, 32)))
    v[600:] = neighbours.units(v[:600] + 0.4 * neighbours.units(rng.normal(size=(600, 32))))
    rows = [(i, x.tolist()) for i, x in enumerate(v.astype("f4"))]
    found, want = _run(spark, rows), _expected(rows)
    links = sum(n for n, _ in want.values())
    assert links > 1000 and sum(min(found[i][0], n) for i, (n, _) in want.items()) >= 0.95 * links
    assert all(found[i][0] <= n for i, (n, _) in want.items())


def test_pruned_links_keep_the_nearest_row():
    rng = np.random.default_rng(3)
    rows = neighbours.units(rng.normal(size=(200, 8)))
    near = rows @ rows.T - 2 * np.eye(200)
    assert (neighbours.pruned_links(rows)[:, 0] == near.argmax(axis=1)).all()
