"""Near-duplicate vectors against all pairs of vectors."""

from __future__ import annotations

import numpy as np

from tickwarden.llm import near_vectors


def _all_pairs(rows):
    """Links and smallest reachable id of each vector, by comparing every pair."""
    links, root = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    usable = []
    for i, v, label in rows:
        x = np.array([np.nan if c is None else c for c in v or []], np.float64)
        if label is not None and len(x) and np.isfinite(x).all() and x.any():
            usable.append((i, x / np.linalg.norm(x), label))
    for a, x, la in usable:
        for b, y, lb in usable:
            if a < b and la == lb and len(x) == len(y) and x @ y >= 0.93:
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()} if low != high else root
    return {(i, links[i], root[i], root[i] == i) for i in links}


def _check(spark, rows):
    frame = spark.createDataFrame([(i, v, label, 0) for i, v, label in rows], "vec_id long, embedding array<float>, label int, part int")
    rows = [tuple(r)[:3] for r in frame.collect()]
    assert {tuple(r) for r in near_vectors.near_vector_groups(frame).collect()} == _all_pairs(rows)


def test_groups_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 16)
    random = np.random.default_rng(4)
    base = random.normal(size=(6, 64))
    near = [base[i % 6] + random.normal(size=64) * random.choice([0.1, 0.3, 0.4]) for i in range(200)]
    vectors = [v.tolist() for v in [*base, *near, *(near[:20] * 3), *random.normal(size=(60, 64))]]
    vectors += [None, [], [0.0] * 64, [0.0] * 64, [None] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1.0, 2.0, 0.5], [1.0, 2.0, 0.5], [3e38] * 64, [1e-30] * 64]
    _check(spark, [(i + 7, v, None if i % 40 == 39 else i % 3 // 2) for i, v in enumerate(vectors)])


def test_real_vectors(spark, data_dir):
    _check(spark, [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").select("vec_id", "embedding", "label").collect()])


def test_no_vectors(spark):
    assert near_vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
