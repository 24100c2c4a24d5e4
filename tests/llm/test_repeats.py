"""Repeated passages against a count of every 200-byte string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tickwarden.llm import repeats


def _expected(rows):
    texts = {i: (t or "").encode() for i, t in rows}
    count = Counter(t[s : s + 200] for t in texts.values() for s in range(len(t) - 199))
    result = {}
    for i, t in texts.items():
        spans: list[list[int]] = []
        for s in range(len(t) - 199):
            if count[t[s : s + 200]] > 1:
                if spans and s <= spans[-1][1]:
                    spans[-1][1] = s + 200
                else:
                    spans.append([s, s + 200])
        at, kept = 0, b""
        for a, b in spans:
            kept, at = kept + t[at:a], b
        result[i] = ([tuple(s) for s in spans], kept + t[at:])
    return result


def _check(spark, rows):
    frame = spark.createDataFrame([(i, t, 0) for i, t in rows], "id long, body string, size int")
    got = {r.doc_id: ([tuple(s) for s in r.removed], bytes(r.kept)) for r in repeats.remove_repeats(frame, "id", "body").collect()}
    assert got == _expected(rows)


@pytest.mark.parametrize("group_phrases", [20_000, 1])
def test_passages_in_changing_surroundings(spark, monkeypatch, group_phrases):
    monkeypatch.setattr(repeats, "GROUP_PHRASES", group_phrases)
    rnd = random.Random(6)
    text = lambda n: "".join(rnd.choices("abcdefgh é\nXx", k=n))
    passages = [text(n) for n in (150, 199, 200, 201, 260, 700, 1500)]
    docs = [text(rnd.randrange(300)) + rnd.choice(passages) + text(rnd.randrange(300)) + rnd.choice(passages)[rnd.randrange(90) :] for _ in range(60)]
    docs += [docs[0], docs[0].upper(), None, "", "a" * 199, "b" * 200, "c" * 201, "d" * 900, "ab" * 500 + "x", passages[5] * 3, text(30_000) * 2]
    _check(spark, list(enumerate(docs, start=3)))


def test_real_documents(spark, data_dir):
    _check(spark, [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()])


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
