"""Zone writes: replacing runs rewrites only those runs; named run files are replaced, not added."""

from __future__ import annotations

import os
import tempfile

from tickwarden.plans import jobs


def _landing(spark, price):
    """A landing folder with two runs of one made-up event each; the second has the given price."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    event = '{"symbol": "ABC", "price": %s, "currency": "USD", "ts_market": "2026-01-01T00:00:00Z", "ts_ingest": "2026-01-01T00:00:01Z", "source": "x"}'
    rows = [("20260101T000000Z-e00", 0, event % '"abc"', "2026-01-01"), ("20260102T000000Z-e00", 0, event % price, "2026-01-02")]
    frame = spark.createDataFrame(rows, "run_id string, seq bigint, payload string, landed_at string")
    frame.selectExpr("run_id", "seq", "payload", "cast(landed_at AS timestamp) AS landed_at").write.parquet(f"{root}/price_events.parquet")
    return root


def test_routing_when_every_run_fails_and_again_after_a_correction(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    zone = lambda price: {r.run_id[:8]: r.zone for r in jobs.route_prices(spark, _landing(spark, price), out).collect()}
    assert zone("-5") == {"20260101": "quarantine", "20260102": "quarantine"}
    assert zone("5") == {"20260101": "quarantine", "20260102": "curated"}
    assert zone("-5") == {"20260101": "quarantine", "20260102": "quarantine"}
