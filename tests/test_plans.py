"""Plan checks: no Python in the hot path, pruned scans, one JSON parse per line."""

from __future__ import annotations

import pytest

from tickwarden.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["latest_trusted_prices", "price_quality_gate", "ohlc_quality_gate", "ticks_to_daily_bars", "run_summary", "price_violations"],
)
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.price_quality_gate(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<run_id:string,seq:bigint,payload:string>" in plan


def test_json_parsed_once_under_filters(spark, data_dir):
    plan = _plan(jobs.price_violations(spark, f"{data_dir}/sf0.001"))
    filters = [line for line in plan.split("\n") if "Filter" in line]
    assert filters and not any("from_json" in line for line in filters)


def test_late_arrivals_prunes_payload(spark, data_dir):
    plan = _plan(jobs.late_arrivals(spark, f"{data_dir}/sf0.001"))
    assert "payload" not in plan.split("ReadSchema:")[1].split("\n")[0]
