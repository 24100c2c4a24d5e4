"""Daily bars: curation, the bar gate, load windows, merge, gaps and the tick roll-up."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tickwarden.operators import bars, calendar, quality
from tickwarden.operators.normalize import curate_daily_prices
from tickwarden.sources.landing import scan_bar_zone

LANDED = dt.datetime(2026, 2, 25, 1, 0)
BASE = {
    "symbol": "AAPL",
    "date": "2026-02-24",
    "open": 100,
    "high": 110,
    "low": 95,
    "close": 105,
    "volume": 1000,
    "currency": "USD",
    "ts_market": "2026-02-24T21:00:00Z",
    "ts_ingest": "2026-02-25T00:00:00Z",
    "source": "demo",
}


def bar(**change) -> str:
    row = {**BASE, **change}
    return json.dumps({k: v for k, v in row.items() if v is not ...})


def landed(spark, runs):
    rows = [(run, seq, payload, LANDED) for run, lines in runs.items() for seq, payload in enumerate(lines)]
    return spark.createDataFrame(rows, "run_id string, seq bigint, payload string, landed_at timestamp")


def gate(spark, lines):
    curated = curate_daily_prices(scan_bar_zone(landed(spark, {"r": lines})), keep_keys=True)
    return quality.ohlc_quality_gate(curated).collect()[0].message


@pytest.mark.parametrize(
    "lines, message",
    [
        ([bar()], "PASS"),
        ([bar(open=100, high=100, low=100, close=100)], "PASS"),
        ([bar(volume=-5, currency="EUR"), bar(volume=-5)], "PASS"),
        ([bar(high=..., low=...)], "Missing columns: ['high', 'low']"),
        ([bar(open="abc")], "OHLC contains non-numeric values"),
        ([bar(open=None)], "OHLC contains non-numeric values"),
        ([bar(high=90)], "OHLC invariant failed for 1 rows"),
        ([bar(high=90, date="not-a-date")], "OHLC invariant failed for 1 rows"),
        ([bar(date="2026-02-30")], "date contains unparseable timestamps"),
        ([bar(low=0)], "FAIL: 1 expectations failed"),
        ([bar(open=0, high=0, low=0, close=0)], "FAIL: 4 expectations failed"),
        ([bar(volume=None)], "volume or timestamps missing or invalid"),
        ([bar(volume="12.7")], "PASS"),
        ([bar(open="105.5", high=" 111 ")], "PASS"),
    ],
)
def test_bar_gate_messages(spark, lines, message):
    assert gate(spark, lines) == message


def test_nan_price_is_non_numeric(spark):
    # A made-up provider line with a bare NaN token.
    assert gate(spark, [bar().replace('"open": 100', '"open": NaN')]) == "OHLC contains non-numeric values"


def test_required_fields_present_in_any_line(spark):
    # Made-up runs; "{truncated" and "[]" are deliberately corrupted lines.
    runs = {"one": [bar(high=..., low=...), bar(high=None)], "none": [bar(high=..., low=...), "{truncated"], "bad": ["[]"]}
    curated = curate_daily_prices(scan_bar_zone(landed(spark, runs)), keep_keys=True)
    got = {r.run_id: r.missing for r in quality.check_required_columns(curated).collect()}
    assert got == {"one": [], "none": ["high", "low"], "bad": ["symbol", "date", "open", "high", "low", "close"]}


def test_volume_truncates(spark):
    rows = curate_daily_prices(scan_bar_zone(landed(spark, {"r": [bar(volume="12.7"), bar(volume=-5), bar(volume="1e30")]}))).collect()
    assert [r.volume for r in sorted(rows, key=lambda r: r.seq)] == [12, -5, None]


def test_load_windows(spark):
    loads = spark.createDataFrame(
        [
            ("b", " Backfill\n", dt.date(2026, 2, 24), ["aapl", "MSFT", " aapl"], 252, 10),
            ("i", "incremental", dt.date(2026, 2, 24), ["AAPL", "MSFT"], 252, 10),
            ("s", None, dt.date(2026, 2, 22), ["AAPL"], 2, 10),
            ("x", "weekly", dt.date(2026, 2, 24), ["AAPL"], 252, 10),
            ("y", "incremental", dt.date(2026, 2, 24), ["AAPL"], 252, 1),
        ],
        "run_id string, mode string, as_of date, symbols array<string>, backfill_days int, lookback_days int",
    )
    v = {r.run_id: r for r in calendar.validate_load_requests(loads).collect()}
    assert (v["b"].mode, v["b"].window_start, v["b"].window_end) == ("backfill", dt.date(2025, 3, 10), dt.date(2026, 2, 24))
    assert v["i"].window_start == dt.date(2026, 2, 11)
    assert (v["s"].window_start, v["s"].window_end) == (dt.date(2026, 2, 19), dt.date(2026, 2, 20))
    assert v["x"].error == "BATCH_MODE must be one of ['backfill', 'incremental']. Got: 'weekly'"
    assert v["y"].error == "days must be >= 2" and v["y"].valid is False
    grid = calendar.symbol_day_grid(calendar.valid_loads(loads))
    counts = {r.run_id: r["count"] for r in grid.groupBy("run_id").count().collect()}
    assert counts == {"b": 504, "i": 20, "s": 2}


def test_candidates_keep_bad_dates(spark):
    loads = spark.createDataFrame(
        [("r", "incremental", dt.date(2026, 2, 24), ["AAPL"], 252, 10)],
        "run_id string, mode string, as_of date, symbols array<string>, backfill_days int, lookback_days int",
    )
    lines = [bar(), bar(date="not-a-date"), bar(date="2026-02-21"), bar(date="2026-01-02"), bar(symbol="MSFT"), bar(symbol=None)]
    curated = curate_daily_prices(scan_bar_zone(landed(spark, {"r": lines})), keep_keys=True)
    cands = calendar.load_candidates(curated, calendar.valid_loads(loads))
    assert sorted(r.seq for r in cands.collect()) == [0, 1]
    assert quality.ohlc_quality_gate(cands).collect()[0].message == "date contains unparseable timestamps"


def test_merge_newest_passing_run_wins(spark):
    pub = spark.createDataFrame(
        [("A", dt.date(2026, 2, 23), 1.0, 2.0, 0.5, 1.5, 10, "USD", LANDED, LANDED, "p", "20250101T000000Z-w00")],
        "symbol string, date date, open double, high double, low double, close double, volume bigint, currency string, "
        "ts_market timestamp, ts_ingest timestamp, source string, run_id string",
    )
    lines = {"20260225T000000Z-b00": [bar(symbol="A", date="2026-02-23", close=106), bar(symbol="A", date="2026-02-23", close=107)]}
    curated = curate_daily_prices(scan_bar_zone(landed(spark, lines)))
    versions = bars.bar_versions(pub, curated)
    merged = bars.merge_daily_bars(versions).collect()
    assert len(merged) == 1 and merged[0].close == 107.0
    rev = bars.bar_revisions(versions).collect()[0]
    assert (rev.n_versions, rev.first_close, rev.last_close) == (3, 1.5, 107.0)
    again = bars.merge_daily_bars(versions.unionByName(versions)).collect()
    assert again == merged


def test_gaps_between_first_and_last_bar(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2026, 2, 16)), ("A", dt.date(2026, 2, 20)), ("A", dt.date(2026, 2, 23)), ("B", dt.date(2026, 2, 16))],
        "symbol string, date date",
    )
    got = sorted((r.symbol, r.date) for r in bars.bar_gaps(df).collect())
    assert got == [("A", dt.date(2026, 2, 17)), ("A", dt.date(2026, 2, 18)), ("A", dt.date(2026, 2, 19))]


def test_tick_bars_match_brute_force(spark):
    events = [
        ("QV", 10.0, "2026-01-05T10:00:00Z", "r1", 0),
        ("QV", 12.0, "2026-01-05T12:00:00+01:00", "r1", 1),
        ("QV", 9.0, "2026-01-05T23:59:59Z", "r2", 0),
        ("QV", 11.0, "2026-01-05T10:00:00Z", "r0", 5),
        ("QV", 30.0, "2026-01-06T00:00:00Z", "r2", 1),
    ]
    df = spark.createDataFrame(events, "symbol string, price double, ts_market string, run_id string, seq bigint")
    got = {(r.symbol, r.day): (r.open, r.high, r.low, r.close, r.n_ticks) for r in bars.ticks_to_daily_bars(df).collect()}
    assert got[("QV", dt.date(2026, 1, 5))] == (11.0, 12.0, 9.0, 9.0, 4)
    assert got[("QV", dt.date(2026, 1, 6))] == (30.0, 30.0, 30.0, 30.0, 1)
    partial = bars.combine_daily_bars(bars.partial_daily_bars(df.limit(2)).unionByName(bars.partial_daily_bars(df.subtract(df.limit(2)))))
    assert {(r.symbol, r.day): (r.open, r.high, r.low, r.close, r.n_ticks) for r in partial.collect()} == got


def test_forecast_matches_pandas(spark):
    import numpy as np

    closes = [100, 101, 99, 102, 104, 103]
    days = [dt.date(2026, 2, 16) + dt.timedelta(days=i) for i in range(6)]
    df = spark.createDataFrame([("A", d, float(c)) for d, c in zip(days, closes)], "symbol string, date date, close double")
    r = bars.forecast_next_close(df, half_life=2).collect()[0]
    drift = np.average(np.diff(np.log(closes)), weights=0.5 ** (np.arange(5)[::-1] / 2))
    assert r.predicted_close == pytest.approx(closes[-1] * np.exp(drift))
    assert r.next_date == dt.date(2026, 2, 23)
    assert r.n_returns == 5


def test_forecast_uses_the_whole_history(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    frame = lambda first: spark.createDataFrame([("A", d, first if i == 0 else 100.0 + i % 3) for i, d in enumerate(days)], "symbol string, date date, close double")
    a, b = (bars.forecast_next_close(frame(first)).first() for first in (100.0, 150.0))
    assert a.n_returns == b.n_returns == 119 and a.predicted_close > b.predicted_close


def test_backtest_holds_out_last_bar(spark):
    import numpy as np

    closes = [100.0, 101.0, 99.0, 102.0, 104.0, 103.0, 110.0]
    days = [dt.date(2026, 2, 2) + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([("A", d, c) for d, c in zip(days, closes)], "symbol string, date date, close double")
    r = bars.forecast_backtest(df).collect()[0]
    drift = np.average(np.diff(np.log(closes[:-1])), weights=0.5 ** (np.arange(5)[::-1] / 20))
    predicted = closes[-2] * np.exp(drift)
    assert r.held_date == days[-1] and r.actual_close == 110.0
    assert r.predicted_close == pytest.approx(predicted)
    assert r.abs_pct_error == pytest.approx(abs(predicted - 110.0) / 110.0)


def test_sort_positions(spark):
    from tickwarden.operators.normalize import sort_daily_prices

    # Made-up raw lines: one large run, odd symbols and null keys included.
    rows = []
    for seq in range(300):
        sym = None if seq % 37 == 0 else ("abc" if seq % 5 == 0 else f"S{seq % 11:02d}")
        date = None if seq % 41 == 0 else f"2026-02-{(seq * 7) % 28 + 1:02d}"
        rows.append(("big", seq, sym, date))
    rows += [("small", 0, "B", "2026-01-01"), ("small", 1, "A", "2026-01-02"), ("small", 2, "A", "2026-01-01")]
    df = spark.createDataFrame(rows, "run_id string, seq bigint, symbol string, date string")
    got = {(r.run_id, r.seq): r.pos for r in sort_daily_prices(df).collect()}

    def key(r):
        return (r[2] is not None, r[2] or "", r[3] is not None, r[3] or "", r[1])

    for run in ("big", "small"):
        ordered = sorted((r for r in rows if r[0] == run), key=key)
        assert [got[(run, r[1])] for r in ordered] == list(range(1, len(ordered) + 1))
