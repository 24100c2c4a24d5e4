"""Alarms, metrics and replayed file names, with results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from tickwarden.operators import monitoring, quality, serving
from tickwarden.sources.landing import scan_zone

START, END = "2026-01-01T00:00:00Z", "2026-01-01T00:20:00Z"


def _at(minute, second=0):
    return datetime(2026, 1, 1, 0, minute, second)


def _times(spark, *times):
    return spark.createDataFrame([(t,) for t in times], "ts timestamp")


def _states(df):
    return [(r.window_start.minute, r.value, r.state) for r in df.orderBy("window_start").collect()]


def test_failures_alarm_and_silence_does_not(spark):
    times = _times(spark, _at(4, 59), _at(5), _at(9, 59), _at(20))
    assert _states(monitoring.tumbling_alarm(spark, times, 300, START, END)) == [(0, 1, "ALARM"), (5, 2, "ALARM"), (10, 0, "OK"), (15, 0, "OK")]


def test_silence_alarms_where_data_is_expected(spark):
    states = monitoring.tumbling_alarm(spark, _times(spark, _at(3), _at(9, 59)), 600, START, END, alarm_below_one=True)
    assert _states(states) == [(0, 2, "OK"), (10, 0, "ALARM")]


def test_a_failure_counts_for_five_minutes(spark):
    states = _states(monitoring.sliding_alarm(spark, _times(spark, _at(7, 30)), 300, 60, START, END))
    assert [minute for minute, value, state in states if (value, state) == (1, "ALARM")] == [3, 4, 5, 6, 7] and len(states) == 20


def test_changes_of_state(spark):
    states = monitoring.tumbling_alarm(spark, _times(spark, _at(6), _at(11)), 300, START, END)
    rows = monitoring.alarm_transitions({"fails": (states, 300)}).orderBy("window_start").collect()
    assert [(r.window_start.minute, r.from_state, r.to_state) for r in rows] == [(0, None, "OK"), (5, "OK", "ALARM"), (15, "ALARM", "OK")]


def test_counters_of_runs(spark):
    log = [("quote_ingest", "a", "pass"), ("quote_ingest", "b", "fail"), ("quote_ingest", None, "throttled"), ("daily_ohlc", "c", "fail")]
    rows = spark.createDataFrame([(*r, _at(1)) for r in log], "job string, run_id string, outcome string, ts timestamp")
    got = sorted((r.run_id, r.metric, r.value) for r in monitoring.run_metrics(rows).collect())
    assert got == sorted([("a", monitoring.RAW_WRITE, 1), ("b", monitoring.RAW_WRITE, 1), ("b", monitoring.QUALITY_FAIL, 1)])


def test_runs_without_rows(spark):
    rows = spark.createDataFrame([("bars", "a", 0), ("bars", "b", 3)], "dataset string, run_id string, n_rows int")
    assert [tuple(r)[2:] for r in quality.check_non_empty(rows).orderBy("run_id").collect()] == [(0, 1, False), (3, 0, True)]


def test_lookup_of_served_symbols(spark):
    served = spark.createDataFrame([("AB",), ("CD",), ("EF",)], "symbol string")
    assert [r.symbol for r in serving.serve_decimal_prices(served, [" ab", "EF\t", "XX"]).orderBy("symbol").collect()] == ["AB", "EF"]


def test_run_from_file_name(spark, tmp_path):
    for name in ("prices_20260101T000000Z-e1.jsonl", "prices_daily_20260102T000000Z.jsonl"):
        (tmp_path / name).write_text('{"symbol": "AB"}\n{"symbol": "CD", "run_id": "own"}\n')
    rows = scan_zone(spark, str(tmp_path), "run_id string, symbol string", run_id_from_file=True).collect()
    assert sorted((r.run_id, r.symbol) for r in rows) == [("20260101T000000Z-e1", "AB"), ("20260102T000000Z", "AB"), ("own", "CD"), ("own", "CD")]
