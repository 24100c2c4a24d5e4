"""Revisits and the responses they resolve to. All records are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tickwarden.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id string, url string, date timestamp, kind string, status int, headers string, outcome int"
T = datetime(2026, 3, 1, 12)


def _resolve(spark, rows):
    frame = spark.createDataFrame([(i, u, t if t is None else T + timedelta(hours=t), k, s, h, 0) for i, u, t, k, s, h in rows], SCHEMA)
    return sorted((r.record_id, r.response_id, r.outcome, r.headers) for r in resolve_revisits(frame).collect())


def test_latest_earlier_response(spark):
    page, tag = "http://a.example/x", 'ETag: "1"'
    rows = [
        ("r1", page, 0, "response", 200, f"Server: s\r\nContent-Type: text/html\r\n{tag}\r\nAge: 1"),
        ("r2", "https://www.A.example:443/x/#top", 30, "response", 200, 'etag: W/"2"\r\nLast-Modified: Mon'),
        ("r3", page, 31, "response", 206, tag),
        ("v0", page, 0, "revisit", 304, tag),
        ("v1", page, 1, "revisit", 304, f"{tag}\r\nContent-Type: none\r\nAge: 9\r\nX-New: y"),
        ("v1", page, 1, "revisit", 304, f"{tag}\r\nContent-Type: none\r\nAge: 9\r\nX-New: y"),
        ("v2", page, 29, "revisit", 304, 'ETag: "2"'),
        ("v3", page, 300, "revisit", 304, 'ETag: "2"'),
        ("v4", page, 301, "revisit", 304, "Last-Modified: Mon"),
        ("v5", page, 302, "revisit", 304, "Last-Modified: Tue"),
        ("v6", page, 303, "revisit", 304, None),
        ("v7", "http://a.example/y", 303, "revisit", 304, tag),
        ("v8", None, 303, "revisit", 304, tag),
        ("v9", page, None, "revisit", 304, tag),
    ]
    merged = f"Server: s\r\nContent-Type: text/html\r\n{tag}\r\nAge: 9\r\nX-New: y"
    got = _resolve(spark, rows)
    assert [(a, b, c) for a, b, c, _ in got] == [
        ("v0", None, "missing"), ("v1", "r1", "resolved"), ("v1", "r1", "resolved"), ("v2", "r1", "changed"), ("v3", "r2", "resolved"),
        ("v4", "r2", "resolved"), ("v5", "r2", "changed"), ("v6", "r2", "unvalidated"), ("v7", None, "missing"), ("v8", None, "missing"), ("v9", None, "missing"),
    ]
    assert sorted(got[1][3].split("\r\n")) == sorted(merged.split("\r\n")) and got[3][3] is None


def test_many_records_of_one_page(spark):
    rows = [(f"{i:04}", "http://a.example", i / 3, *(("response", 200) if i % 7 == 0 else ("revisit", 304)), "ETag: e") for i in range(700)]
    assert [(int(a), int(b), c) for a, b, c, _ in _resolve(spark, rows)] == [(i, i - i % 7, "resolved") for i in range(700) if i % 7]
    assert _resolve(spark, []) == []


def test_every_earlier_response_searched(spark):
    rng = random.Random(5)
    rows = [
        (f"{i:04}", f"http://{rng.choice('aab')}.example", rng.randrange(400), *rng.choice([("response", 200), ("response", 404), ("revisit", 304)]), f"ETag: {rng.randrange(2)}")
        for i in range(900)
    ]
    expected = []
    for i, url, hour, kind, _, tag in rows:
        if kind == "revisit":
            stored = max(((r[2], r[0], r[5]) for r in rows if r[1] == url and r[4] == 200 and r[2] < hour), default=None)
            expected.append((i, stored and stored[1], "missing" if stored is None else "resolved" if stored[2] == tag else "changed"))
    assert [row[:3] for row in _resolve(spark, rows)] == expected


def test_canonical_urls(spark):
    same = ["http://www.b.example/p?b=2&a=1", "HTTPS://B.example:443/p/?a=1&utm_source=x&b=2#f", " http://b.example:80/p?a=1&b=2 "]
    other = ["http://b.example/P?a=1&b=2", "http://b.example/p", "", "http://b.example:8080/p?a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in same + other], "u string").select(canonical_url(F.col("u")).alias("c")).collect()
    assert len({r.c for r in rows[:3]}) == 1 and len({r.c for r in rows}) == 5
