"""Clusters against plain rounds over all distances, on vectors made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tickwarden.llm import centroids


def _plain(rows, clusters, rounds):
    rows = [(i, np.array(v)) for i, v in rows if v is not None]
    order = sorted((r for r in rows if r[0] is not None), key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1].tolist()))
    goals = [v for _, v in order[:clusters]]
    choose = lambda v: min((int(((v - g) ** 2).sum()), c) for c, g in enumerate(goals))
    for _ in range(rounds):
        members = [[v for _, v in rows if choose(v)[1] == c] for c in range(len(goals))]
        goals = [np.sum(m, axis=0) // len(m) if m else g for m, g in zip(members, goals, strict=True)]
    found = [(i, *choose(v)) for i, v in rows]
    total = lambda c: sum(d for _, d, k in found if c in (k, None))
    return sorted(((i, c, d, total(c), total(None), goals[c].tolist()) for i, d, c in found), key=str)


def _check(spark, rows, clusters=6, rounds=3):
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, vector array<int>, cluster int")
    found = centroids.cluster_vectors(frame, clusters, rounds).collect()
    assert sorted(map(tuple, found), key=str) == _plain(rows, clusters, rounds)


def test_clusters_with_ties_copies_and_odd_rows(spark):
    random = np.random.default_rng(2)
    grid = [[int(x), int(y), int(x) - int(y)] for x, y in random.integers(-6, 7, (300, 2))]
    _check(spark, [*enumerate(grid), *enumerate([[50, 50, 50]] * 80, 400), (3, grid[3]), (None, [1, 2, 3]), (900, None)])


@pytest.mark.parametrize("rows", [[], [(1, [5])], [(1, [5, 5]), (2, [5, 5])], [(4, None)]])
def test_few_vectors(spark, rows):
    _check(spark, rows)


def test_large_components(spark):
    _check(spark, [(i, [(-1) ** i * 2**27, 2**27 - i]) for i in range(20)], clusters=3)


@pytest.mark.parametrize("size", [1, 64])
def test_nearest_equals_all_distances(size):
    random = np.random.default_rng(6)
    vectors, goals = (random.integers(-20, 20, (n, size)).astype(float) for n in (2000, 16))
    goals[9] = goals[4]
    distances = ((vectors[:, None] - goals) ** 2).sum(2)
    cluster, distance = centroids.nearest(vectors, goals)
    assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()
