"""Highest inner products against all products, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from tickwarden.llm import inner_products
from tickwarden.llm.tasks import whole_components

SCHEMA = "vec_id long, embedding array<double>, rank int, block int"


def _search(spark, rows, k=5):
    frame = spark.createDataFrame([(i, v, 0, 0) for i, v in rows], SCHEMA)
    found = inner_products.highest_products(frame.select("*", whole_components("embedding", 256).alias("vector")), "vec_id % 5 = 0", k)
    return sorted(tuple(r) for r in found.collect())


def _all_products(rows, k=5):
    whole = [(i, [int(np.floor(256 * c)) for c in v]) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    found = []
    for q, x in {i: v for i, v in whole if i % 5 == 0}.items():
        scores = sorted((-sum(a * b for a, b in zip(x, y, strict=True)), i) for i, y in whole if i != q and len(x) == len(y))
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_lengths_copies_and_odd_vectors(spark, monkeypatch):
    for name, value in (("BLOCK", 32), ("SEEDS", 40), ("QUERIES", 8)):
        monkeypatch.setattr(inner_products, name, value)
    random = np.random.default_rng(3)
    base = random.normal(size=(8, 6))
    near = [base[i % 8] * random.choice([0.1, 1, 1, 30]) + random.normal(size=6) * 0.01 for i in range(300)]
    vectors = [v.tolist() for v in [*near, *near[:30], *[near[0]] * 60, *random.normal(size=(60, 6))]]
    vectors += [[0.0] * 6, None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [3.0, 1.0], [1e5] * 6, [-1e5] * 6]
    rows = [*enumerate(vectors), (None, [1.0] * 6)]
    assert _search(spark, rows) == _all_products(rows)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [1.0]), (5, [2.0]), (7, [0.0])], [(0, None)]])
def test_few_vectors(spark, rows):
    assert _search(spark, rows) == _all_products(rows)


def test_huge_components_count_as_the_largest(spark):
    assert _search(spark, [(0, [1e300]), (1, [1.0])]) == [(0, 1, 1, 2**27 * 256)]


@pytest.mark.parametrize("middle", [None, [1.0, 0.3, 0.0], [-1.0, 0.1, 0.2], [0.05, 1.0]])
def test_coordinate_pruning_keeps_all_close_vectors(middle):
    random = np.random.default_rng(5)
    middle = random.normal(size=8) if middle is None else np.array(middle)
    vectors = np.floor(1000 * (middle + random.normal(size=(3000, len(middle))) * 0.5))
    block = inner_products.Block(np.arange(3000), vectors)
    for cosine in (0.9, 0.99):
        for query in block.units[::100]:
            assert set(np.flatnonzero(block.units @ query >= cosine)) <= set(block.near(query, cosine, 3000))
