"""Fields and value types of landed lines. All lines are made up for the test."""

from __future__ import annotations

from datetime import datetime

from tickwarden.operators.audits import schema_drift
from tickwarden.session import configure


def test_types_copies_and_damaged_lines(spark):
    configure(spark)
    day = lambda n: datetime(2026, 1, n)
    rows = [
        ("a", 0, '{"p": 1.5, "s": "x", "\\u0073 ": true}', day(2)),
        ("a", 0, '{"p": 1.5, "s": "x", "\\u0073 ": true}', day(1)),
        ("a", 1, '{"s": "1", "p": NaN, "p": 2}', day(3)),
        ("b", 0, '{"p": "1.5", "s": null, "o": {"k": 1}, "l": []}', day(4)),
        ("b", 1, '{"p": 1', day(5)),
        ("b", 2, "[1]", day(6)),
        ("c", 0, "{}", day(7)),
    ]
    landed = spark.createDataFrame(rows, "run_id string, seq bigint, payload string, landed_at timestamp")
    got = {(r.key, r.type): (r.n_lines, r.n_runs, r.first_landed.day, r.last_landed.day) for r in schema_drift(landed, "events").collect()}
    assert got == {
        ("p", "number"): (2, 1, 1, 3), ("p", "string"): (1, 1, 4, 4), ("s", "string"): (2, 1, 1, 3), ("s", "null"): (1, 1, 4, 4),
        ("s ", "boolean"): (1, 1, 1, 1), ("o", "object"): (1, 1, 4, 4), ("l", "array"): (1, 1, 4, 4), ("", "corrupt"): (2, 1, 5, 6),
    }
