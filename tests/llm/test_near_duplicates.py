"""Near-duplicate groups against a brute-force comparison of all pairs, and connected components."""

from __future__ import annotations

import random
import re

from tickwarden.llm.components import connected_components
from tickwarden.llm.near_duplicates import near_duplicate_groups


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _groups(rows):
    """Smallest reachable id of each document, by comparing all pairs."""
    sets = {i: _set(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


def _corpus():
    """Made-up documents: unrelated ones, exact copies, chains of ever more edited copies, and odd texts."""
    rnd = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([3, 5, 30, 200]))) for _ in range(40)]
    for _ in range(80):
        copy = rnd.choice(texts).split(" ")
        for _ in range(rnd.choice([0, 1, 1, 2, 4])):
            copy[rnd.randrange(len(copy))] = rnd.choice(words)
        texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "One two", "ONE\x0btwo", "one two three four five", "É", "é", "!", "long " * 30_000, "long " * 29_000]
    return list(enumerate(texts, start=5))


def test_groups_equal_brute_force(spark):
    rows = _corpus()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, part int, component_id string")
    got = near_duplicate_groups(docs)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r) for r in got.collect()} == _groups(rows)


def test_groups_of_real_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert {tuple(r) for r in near_duplicate_groups(docs).collect()} == _groups(
        [(r.doc_id, r.text) for r in docs.collect()]
    )


def test_empty_repeated_and_null_ids(spark):
    schema = "id long, body string"
    assert near_duplicate_groups(spark.createDataFrame([], schema), "id", "body").count() == 0
    rows = [(4, "a b"), (4, "a b"), (None, "a b"), (7, "A B"), (2, "c")]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema), "id", "body").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(4, 1, 4, True), (4, 1, 4, True), (None, 1, None, True), (7, 1, 4, False), (2, 1, 2, True)], key=str
    )


def test_components_of_paths_loops_and_stars(spark):
    edges = [(i + 1, i) for i in range(10, 40)] + [(50, 50), (60, 61), (61, 60), (None, 3)] + [(99, i) for i in range(70, 90)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got if r.node != r.component} == (
        {i: 10 for i in range(11, 41)} | {61: 60} | {i: 70 for i in [*range(71, 90), 99]}
    )
