"""Price events: scan, normalise, gate, route and serve, on small hand-built landings."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from tickwarden.operators import quality, serving
from tickwarden.operators.audits import audit_price_contract
from tickwarden.operators.normalize import normalize_prices
from tickwarden.sources.landing import raw_price_lines, scan_price_zone

LANDED = dt.datetime(2026, 1, 19, 14, 31)
BASE = {
    "symbol": "QVXR",
    "price": 87.35,
    "currency": "USD",
    "ts_market": "2025-11-03T10:15:00Z",
    "ts_ingest": "2025-11-03T10:15:04Z",
    "source": "feed",
}


def line(**change) -> str:
    row = {**BASE, **change}
    return json.dumps({k: v for k, v in row.items() if v is not ...})


def landed(spark, runs: dict[str, list[str]]):
    rows = [(run, seq, payload, LANDED) for run, lines in runs.items() for seq, payload in enumerate(lines)]
    return spark.createDataFrame(rows, "run_id string, seq bigint, payload string, landed_at timestamp")


def verdicts(spark, runs):
    norm = normalize_prices(scan_price_zone(landed(spark, runs)))
    return {r.run_id: r.message for r in quality.price_quality_gate(norm).collect()}


@pytest.mark.parametrize(
    "lines, message",
    [
        ([line()], "PASS"),
        ([line(symbol=" \tbrk.b  ", currency="usd", price="87.35")], "PASS"),
        ([line(currency=..., source=..., ts_market="")], "PASS"),
        ([line(price=0)], "FAIL: 1 expectations failed"),
        ([line(price=-1)], "FAIL: 1 expectations failed"),
        ([line(), line(price=-1), line(price=-1)], "FAIL: 1 expectations failed"),
        ([line(price=-1, currency="EUR")], "FAIL: 2 expectations failed"),
        ([line(symbol="BAD1")], "FAIL: 1 expectations failed"),
        ([line(symbol="")], "FAIL: 1 expectations failed"),
        ([line(symbol="ABCDEFGHIJK")], "FAIL: 1 expectations failed"),
        ([line(currency="")], "FAIL: 1 expectations failed"),
        ([line(price="abc")], "FAIL: 1 expectations failed"),
        ([line(symbol=None)], "FAIL: 1 expectations failed"),
        ([line(currency=None)], "PASS"),
        ([line(), line(ts_market="2025-11-03T10:15:00.123456Z")], "PASS"),
        ([line(ts_market="not-a-time", ts_ingest="not-a-time", price=-1)], "ts_market contains unparseable timestamps"),
        ([line(ts_ingest="01/19/2026 14:30:05")], "ts_ingest contains unparseable timestamps"),
        ([line(ts_market="2026-02-30T10:00:00Z")], "ts_market contains unparseable timestamps"),
        ([line(ts_market="2025-11-03T10:15:00+00:00")], "PASS"),
    ],
)
def test_price_gate_messages(spark, lines, message):
    assert verdicts(spark, {"r1": lines})["r1"] == message


def test_nan_and_infinity_tokens_fail_one_rule(spark):
    # Payloads made up for the test: bare NaN / Infinity tokens as some feeds emit them.
    nan = line().replace("87.35", "NaN")
    inf = line().replace("87.35", "Infinity")
    got = verdicts(spark, {"nan": [nan], "inf": [inf]})
    assert got == {"nan": "FAIL: 1 expectations failed", "inf": "FAIL: 1 expectations failed"}


def test_corrupt_lines_count_and_fail(spark):
    # Deliberately corrupted lines made up for the test: truncated, empty and an array.
    got = verdicts(spark, {"r": [line(), '{"symbol": "QVXR", "price": 1', "", "[1, 2]"]})
    assert got["r"] == "FAIL: 2 expectations failed"  # symbol null and price null


def test_empty_run_has_no_records(spark):
    norm = normalize_prices(scan_price_zone(landed(spark, {"r": [line()]})))
    runs = spark.createDataFrame([("r",), ("empty",)], "run_id string")
    got = {r.run_id: (r.n_rows, r.message) for r in quality.price_quality_gate(norm, runs).collect()}
    assert got["empty"] == (0, "No records to validate")
    assert got["r"] == (1, "PASS")


def test_scan_keeps_text_and_price_type(spark):
    # Made-up lines, the last one deliberately not a JSON object.
    lines = [line(price="87.35"), line(price=4.11917e2), line(symbol="café"), '{"price": null}', "[1]"]
    rows = {r.seq: r for r in scan_price_zone(landed(spark, {"r": lines})).collect()}
    assert rows[0].price == "87.35" and rows[0].price_is_text is True
    assert float(rows[1].price) == 411.917 and rows[1].price_is_text is False
    assert rows[2].symbol == "café"
    assert rows[3].price is None and rows[3].price_is_text is None and rows[3].corrupt is False
    assert rows[4].corrupt is True and rows[4].symbol is None


def test_copies_collapse_to_one_line(spark):
    df = spark.createDataFrame(
        [("r", 0, line(), LANDED), ("r", 0, line(), LANDED + dt.timedelta(hours=5)), ("r", 1, line(price=2), LANDED)],
        "run_id string, seq bigint, payload string, landed_at timestamp",
    )
    rows = scan_price_zone(df).collect()
    assert len(rows) == 2
    assert min(r.landed_at for r in rows) == LANDED


def test_normalize_is_idempotent(spark):
    lines = [line(symbol="　qvxr\u001f", currency=" usd ", price=" 19.5 ", ts_market=None)]
    once = normalize_prices(scan_price_zone(landed(spark, {"r": lines})))
    twice = normalize_prices(once)
    assert once.collect() == twice.collect()
    r = once.collect()[0]
    assert (r.symbol, r.currency, r.price, r.ts_market) == ("QVXR", "USD", 19.5, "2026-01-01T00:00:00.000000Z")


def test_route_keeps_runs_whole(spark):
    runs = {"good": [line(), line(symbol="MSFT")], "bad": [line(), line(price=-1)]}
    norm = normalize_prices(scan_price_zone(landed(spark, runs)))
    routed = serving.route(norm, quality.price_quality_gate(norm), "curated", "quarantine").collect()
    zones = {(r.run_id, r.zone) for r in routed}
    assert zones == {("good", "curated"), ("bad", "quarantine")}
    assert len(routed) == 4


def test_latest_price_replay_changes_nothing(spark):
    # Run 1 passes (A=10, B=20); run 2 fails (A=11, B=-1); run 3 passes with A=9 and an older market time.
    runs = {
        "20260101T000001Z-e00": [line(symbol="A", price=10), line(symbol="B", price=20)],
        "20260101T000002Z-e00": [line(symbol="A", price=11), line(symbol="B", price=-1)],
        "20260101T000003Z-e00": [line(symbol="A", price=9, ts_market="2025-01-01T00:00:00Z")],
    }
    norm = normalize_prices(scan_price_zone(landed(spark, runs)))
    passing = serving.passing_rows(norm, quality.price_quality_gate(norm))
    latest = {r.symbol: r.price for r in serving.latest_trusted_prices(passing).collect()}
    assert latest == {"A": 9.0, "B": 20.0}
    again = passing.unionByName(passing.filter("run_id = '20260101T000001Z-e00'"))
    assert {r.symbol: r.price for r in serving.latest_trusted_prices(again).collect()} == latest


def test_served_decimal_and_timestamps(spark):
    snap = spark.createDataFrame(
        [("OLD", Decimal("1.5"), "USD", LANDED, LANDED, "x", "20250101T000000Z-e00", 0)],
        "symbol string, price decimal(38,18), currency string, ts_market timestamp, ts_ingest timestamp, "
        "source string, run_id string, seq bigint",
    )
    norm = normalize_prices(scan_price_zone(landed(spark, {"20260101T000000Z-e00": [line(ts_market="2025-11-03T12:15:00.1234567+02:00")]})))
    served = {r.symbol: r for r in serving.upsert_latest(snap, norm).collect()}
    assert served["QVXR"].price == Decimal("87.350000000000000000")
    assert served["QVXR"].ts_market == dt.datetime(2025, 11, 3, 10, 15, 0, 123456)
    assert served["OLD"].price == Decimal("1.5")


def test_contract_audit(spark):
    lines = [line(), line(symbol="qvxr", currency="EUR", ts_market="not-a-time"), line(price="87.35"),
             line(currency="US", source=...), "[]", line(price=-3, symbol=None)]
    got = {r.seq: r.breaches for r in audit_price_contract(raw_price_lines(landed(spark, {"r": lines}))).collect()}
    assert got[0] == [] and got[1] == []
    assert got[2] == ["type:price"]
    assert got[3] == ["missing:source", "currency_length"]
    assert got[4] == ["not_object"]
    assert got[5] == ["type:symbol", "price_range"]


def test_violations_list_rules_in_order(spark):
    lines = [line(), line(symbol=None, price=-1, currency="eur", ts_ingest="bad")]
    norm = normalize_prices(scan_price_zone(landed(spark, {"r": lines})))
    rows = quality.price_violations(norm).collect()
    assert [(r.seq, r.violations) for r in rows] == [(1, ["symbol_null", "price_range", "currency_set", "ts_ingest_unparseable"])]
