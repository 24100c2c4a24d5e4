"""Work that must not grow with more than the input: texts read once, lines shuffled once."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickwarden.operators import bars
from tickwarden.plans.flows import PriceFlow


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_market_times_are_read_once_per_event(spark):
    events = spark.createDataFrame(
        [("ABC", 1.5, "r1", 0, "2026-01-02T00:00:00Z"), ("ABC", 2.5, "r1", 1, "2026-01-03T00:00:00Z"), ("ABC", 3.5, "r1", 2, "no time")],
        "symbol string, price double, run_id string, seq bigint, ts_market string",
    )
    weekdays = bars.ticks_to_daily_bars(events).filter(F.weekday("day") < 5)
    assert [(str(r.day), r.open, r.close, r.n_ticks) for r in weekdays.collect()] == [("2026-01-02", 1.5, 1.5, 1)]
    assert _plan(weekdays).count("RLIKE") == 1


def test_lines_of_a_raw_zone_are_not_shuffled_again(spark):
    # A made-up event.
    lines = spark.createDataFrame([("r1", 0, '{"symbol": "abc", "price": "2.5"}')], "run_id string, seq bigint, payload string")
    flow = PriceFlow(spark, "", landed=lines.withColumn("landed_at", F.lit("2026-01-02").cast("timestamp")), distinct=True)
    assert [(r.symbol, r.price, r.currency) for r in flow.normalized.collect()] == [("ABC", 2.5, "USD")]
    assert "Aggregate" not in _plan(flow.normalized)


def test_chosen_runs_are_taken_before_their_lines_are_parsed(spark):
    lines = spark.createDataFrame([("r1", 0, "{}"), ("r2", 0, "{}")], "run_id string, seq bigint, payload string")
    flow = PriceFlow(spark, "", landed=lines.withColumn("landed_at", F.lit("2026-01-02").cast("timestamp")))
    chosen = spark.createDataFrame([("r1",)], "run_id string")
    assert [r.run_id for r in flow.only(chosen).normalized.collect()] == ["r1"]
    assert [r.run_id for r in flow.only(chosen, "left_anti").normalized.collect()] == ["r2"]
    plan = _plan(flow.only(chosen).normalized)
    assert plan.index("Generate") < plan.index("LeftSemi")
