"""Secrets found by rules and by the network. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from tickwarden.llm import secrets

HEX = "0123456789abcdef" * 2
ODD = [
    None, "", "token=", "token=abcde", "PassWord': \"abc.def\"", "api_key = 'x1' apikey:  abcdef/+=", "ſecret=abcdefg",
    f"é🙂 secret = {HEX} {HEX[:23]} {HEX[:24]}g", "AKIA" + "A" * 16 + " AKIA" + "B" * 15, "token=secret=abcdefgh", "a" * 200_000,
]


def _expected(text):
    """The rules as stated, without the short cuts of the operator."""
    found = []
    for m in re.finditer(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        found += [(m.start(), 0, m.end(), "assign")] * (len(m[2]) >= 6)
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_rules(spark, data_dir):
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").collect()]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "id int, body string, SECRETS int")
    got = secrets.find_secrets(rows, secrets.CharNetwork(), "body").collect()
    assert {r.id: [(s.start, s.end, s.kind) for s in r.secrets] for r in got} == {i: _expected(t or "") for i, t in enumerate(texts)}


def _made_up(rnd):
    return "".join(rnd.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=32))


def test_network_recall_on_held_out_findings(spark):
    rnd = random.Random(2)
    plain = lambda: "-".join(rnd.choices(["section", "chapter", "page2", "volume", "part10", "index", "draft"], k=4))
    rows = [(f"some words {_made_up(rnd) if y else plain()} and more", 11, y) for y in (0, 1) for _ in range(400)]
    network = secrets.train(spark.createDataFrame(rows, "text string, start int, secret int"))
    fresh = [(f"see {_made_up(rnd)} here", 1) for _ in range(100)] + [(f"see {plain()} here", 0) for _ in range(100)]
    got = secrets.find_secrets(spark.createDataFrame(fresh, "text string, secret int"), network).collect()
    assert sum(bool(r.secrets) for r in got if r.secret) >= 90 and sum(bool(r.secrets) for r in got if not r.secret) <= 5

    path = lambda: "-".join(plain() for _ in range(5))
    long = {"end": lambda: f"{path()}-{_made_up(rnd)}", "middle": lambda: f"{path()}-{_made_up(rnd)}-{path()}", "none": path}
    rows = [(f"see {make()} here", place) for place, make in long.items() for _ in range(100)]
    got = secrets.find_secrets(spark.createDataFrame(rows, "text string, place string"), network).collect()
    found = {place: sum(bool(r.secrets) for r in got if r.place == place) for place in long}
    assert found["end"] >= 90 and found["middle"] >= 90 and found["none"] <= 5


def test_threshold_keeps_recall_of_findings_hard_to_tell_apart():
    rnd = random.Random(3)
    # Three in four of the made-up strings are harmless; all else is plain words.
    texts = [_made_up(rnd) if i % 5 < 2 else "-".join(rnd.choices(["section", "chapter", "page2", "index"], k=5)) for i in range(4000)]
    network = secrets.CharNetwork()
    network.fit(secrets.windows([(t, 0) for t in texts]), np.array([i % 10 == 0 for i in range(4000)], float))
    fresh = network.probability(secrets.windows([(_made_up(rnd), 0) for _ in range(1000)]))
    assert (fresh >= network.threshold).mean() >= 0.95


def test_counter_examples_from_the_whole_text(spark):
    text = " ".join(f"paragraph{i:04} {HEX}" for i in range(1000))
    found = secrets.rule_findings(spark.createDataFrame([(1, text), (2, "one-single-word"), (3, None)], "doc_id long, text string"))
    words = [r.text[r.start :] for r in found.where("secret = 0").collect()]
    places = sorted(int(w[9:13]) for w in words if w.startswith("paragraph"))
    assert len(places) == secrets.COUNTER_EXAMPLES == 8 and len(words) == 9
    assert places[0] < 500 <= places[-1]


def test_training_findings_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(secrets, "TRAINING_FINDINGS", 500)
    sums = "\n".join([f"{HEX}  file-number-{i}" for i in range(2000)])  # a made-up checksum list
    found = secrets.rule_findings(spark.createDataFrame([(i, sums) for i in range(5)], "doc_id long, text string"))
    counts = {r.secret: r["count"] for r in found.groupBy("secret").count().collect()}
    assert 400 < counts[1] < 600 and counts[0] == 5 * secrets.COUNTER_EXAMPLES


def test_redaction(spark):
    rows = [("abcdefgh", [(1, 4, "a"), (2, 3, "b"), (3, 5, "b")]), ("é🙂x", [(1, 2, "a")]), ("ab", []), ("abcd", [(0, 2, "a"), (2, 4, "b")])]
    assert [secrets.redact(*row) for row in rows] == ["a[SECRET]fgh", "é[SECRET]x", "ab", "[SECRET][SECRET]"]
    docs = spark.createDataFrame([(f"see {HEX} here", 1), (None, 2), ("", 3)], "text string, Redacted int")
    found = secrets.find_secrets(docs, secrets.CharNetwork(), redacted=True)
    assert [r.redacted for r in found.collect()] == ["see [SECRET] here", None, ""]


def test_candidates_beside_many_spans():
    text = "\n".join(f"{HEX}  name-of-file-number-{i}" for i in range(40_000))  # a made-up checksum list
    spans = secrets.rule_spans(text)
    found = secrets.candidates(text, spans)
    assert len(spans) == len(found) == 40_000 and text[slice(*found[7])] == "name-of-file-number-7"
    assert secrets.candidates("x1" * 20, [(5, 9, "hex")]) == [] and secrets.candidates("x1" * 20, [(0, 0, "hex"), (40, 50, "hex")]) == [(0, 40)]


def test_no_findings(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    network = secrets.train(secrets.rule_findings(docs))
    assert secrets.find_secrets(docs, network).count() == 0
    assert secrets.find_secrets(docs.union(spark.range(1).select("id", F.lit(f"x {HEX[:20]}"))), network).first().secrets == []
