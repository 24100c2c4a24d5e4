"""Benchmark passages in documents against a search through all windows of all items."""

from __future__ import annotations

import random
import re

import pytest

from tickwarden.llm import contamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _search(text, items):
    words, hit, found = _words(text), set(), set()
    for item, item_text in items:
        passage = _words(item_text)
        size = min(10, len(passage))
        windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if size and item is not None else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), sorted(hit), sorted(found)


def _check(spark, docs, items):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], "id int, body string, N_WORDS string")
    found = contamination.find_benchmark_passages(rows, spark.createDataFrame(items, "item_id long, text string"), "body")
    assert found.columns == ["id", "body", "n_words", "hit_words", "items"]
    got = {r.id: (r.n_words, r.hit_words, r.items) for r in found.collect()}
    assert got == {i: _search(t, items) for i, t in enumerate(docs)}


@pytest.mark.parametrize("pass_windows", [500_000, 40])
def test_passages_equal_brute_force(spark, monkeypatch, pass_windows):
    monkeypatch.setattr(contamination, "PASS_WINDOWS", pass_windows)
    rnd = random.Random(5)
    words = ["the", "of", "É", "a1", "x", "漢字", "Zeta"]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    items = [(i, text(rnd.choice([1, 4, 10, 14, 25]) + 3 * i)) for i in range(12)]
    items += [(100, None), (101, ""), (102, "-- !"), (None, "the of x"), (3, items[3][1]), (103, items[3][1])]
    docs = [text(30) for _ in range(20)] + [None, "", "...", "the"]
    for _ in range(30):
        passage = rnd.choice(items[:12])[1].split(" ")
        cut = rnd.randrange(len(passage))
        docs.append(f"{text(5)}, {'; '.join(passage[cut // 2 :]).upper()} {text(5)}")
    _check(spark, [*docs, "the " * 60_000], items)


def test_no_items_and_no_documents(spark):
    _check(spark, ["a b c"], [])
    empty = spark.createDataFrame([], "text string")
    assert contamination.find_benchmark_passages(empty, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0


def test_real_documents(spark, data_dir):
    docs = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").select("item_id", "text").collect()]
    _check(spark, docs, items)
