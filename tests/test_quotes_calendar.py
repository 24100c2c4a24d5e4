"""Quote responses, the trading calendar and replay of a JSON-lines zone."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from tickwarden.operators.calendar import trading_calendar
from tickwarden.sources.quotes import classify_quote_responses, extract_quotes

QUOTE = {"01. symbol": "AAPL", "05. price": "190.1200", "07. latest trading day": "2026-01-19"}
SCHEMA = (
    "request_id bigint, run_id string, seq int, symbol string, http_status int, body string, ts_ingest string, "
    "source string, landed_at timestamp"
)
LANDED = dt.datetime(2026, 1, 19, 20, 0, 5)


def body(**quote_change) -> str:
    q = {**QUOTE, **quote_change}
    return json.dumps({"Global Quote": {k: v for k, v in q.items() if v is not ...}})


# Made-up provider responses covering every outcome.
CASES = [
    (200, body(), "ok"),
    (200, body(**{"07. latest trading day": ...}), "ok"),
    (200, body(**{"05. price": "0.0000"}), "ok"),
    (200, json.dumps({"Global Quote": {}}), "empty"),
    (200, json.dumps({}), "empty"),
    (200, json.dumps({"Global Quote": "n/a"}), "empty"),
    (200, body(**{"05. price": ""}), "no_price"),
    (200, body(**{"05. price": ...}), "no_price"),
    (200, json.dumps({"Note": "call frequency", "Global Quote": QUOTE}), "throttled"),
    (200, json.dumps({"Error Message": "bad symbol"}), "provider_error"),
    (503, body(), "http_error"),
    (None, None, "http_error"),
    (200, "<html>gateway</html>", "malformed"),
    (200, '{"Global Quote": {"05. price": "1', "malformed"),
    (200, None, "malformed"),
]


@pytest.fixture()
def responses(spark):
    rows = [(i, "r1", i, " aapl\t", st, b, "2026-01-19T20:00:00Z", "quotesvc", LANDED) for i, (st, b, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, SCHEMA)


def test_statuses(responses):
    got = {r.seq: r.status for r in classify_quote_responses(responses).collect()}
    assert got == {i: want for i, (_, _, want) in enumerate(CASES)}


def test_extract(responses):
    rows = {r.seq: r for r in extract_quotes(responses).collect()}
    assert sorted(rows) == [0, 1, 2]
    assert (rows[0].symbol, rows[0].price, rows[0].ts_market) == ("AAPL", 190.12, "2026-01-19T00:00:00Z")
    assert rows[1].ts_market == "2026-01-19T20:00:00Z"
    assert rows[2].price == 0.0 and rows[2].currency == "USD"


def test_trading_calendar(spark):
    ranges = spark.createDataFrame(
        [("a", dt.date(2026, 2, 19), dt.date(2026, 2, 24)), ("b", dt.date(2026, 2, 24), dt.date(2026, 2, 19))],
        "name string, start date, end date",
    )
    got = [(r.name, r.date) for r in trading_calendar(ranges).orderBy("date").collect()]
    assert got == [("a", dt.date(2026, 2, d)) for d in (19, 20, 23, 24)]
