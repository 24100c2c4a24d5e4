"""Alarms watched live, and the incidents that they form.

An incident is an unbroken series of periods in which an alarm is on. The watch follows the registries that the
two ingest streams keep and the job runtime's log, which it reads as a stream of its own. It judges on a timer
rather than when data arrives: a period without any raw write is over when its time is up, so silence opens an
incident, too. Each judgement covers every period so far, because a run that gets further lines can change the
verdict on an earlier one. Opened and closed incidents are noted once each, together with the new list.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwarden.operators import monitoring
from tickwarden.plans.versions import Store
from tickwarden.streaming import state
from tickwarden.streaming.prices import PriceEventStream, start_file_stream
from tickwarden.streaming.quotes import RUN_LOG_SCHEMA, QuoteStream

INVOCATIONS_SCHEMA = (
    "invocation_id bigint, job string, run_id string, requested_at timestamp, started_at timestamp, ended_at timestamp, "
    "status string, error_text string, attempt int"
)
CALLS_SCHEMA = "run_id string, job string, requested_at timestamp, status string"
INCIDENTS_SCHEMA = (
    "alarm string, started_at timestamp, ended_at timestamp, n_windows bigint, peak_value bigint, total_value bigint"
)
NOTICES_SCHEMA = "alarm string, started_at timestamp, event string, noticed_at timestamp"


def incidents(states: DataFrame, period_seconds: int) -> DataFrame:
    """Unbroken series of periods in state ALARM: start, end, number of periods, greatest value and sum.

    ``states`` has window_start, value and state for each period. An incident that reaches the last period is
    still open and has no end.
    """
    last = states.agg(F.max("window_start").alias("_last"))
    # Neighbouring periods start exactly one period apart, which must lie within the session's gap.
    series = states.filter(F.col("state") == "ALARM").groupBy(F.session_window("window_start", f"{period_seconds + 1} seconds")).agg(
        F.min("window_start").alias("started_at"),
        F.max("window_start").alias("_end"),
        F.count(F.lit(1)).alias("n_windows"),
        F.max("value").alias("peak_value"),
        F.sum("value").alias("total_value"),
    )
    ended = F.when(F.col("_end") < F.col("_last"), F.col("_end") + F.make_interval(secs=F.lit(period_seconds)))
    return series.join(F.broadcast(last)).select("started_at", ended.alias("ended_at"), "n_windows", "peak_value", "total_value")


class AlarmWatch:
    """Keeps the incidents of four alarms under ``out_dir``, from ``start`` (ISO-8601) on.

    ``failures_seconds`` is the period of the alarms on failed, crashed and refused runs, ``silence_seconds``
    that of the alarm on missing raw writes.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, prices: PriceEventStream, quotes: QuoteStream, start: str,
        failures_seconds: int = 300, silence_seconds: int = 600,
    ):
        self.spark, self.out, self.prices, self.quotes, self.begin = spark, out_dir.rstrip("/"), prices, quotes, start
        self.failures_seconds, self.silence_seconds = failures_seconds, silence_seconds

    def _log_calls(self, batch: DataFrame, batch_id: int) -> None:
        store = state.fresh_batch(self.spark, f"{self.out}/calls", batch_id)
        if store is None:
            return
        calls = batch.select("run_id", "job", "requested_at", "status")
        day = F.date_format("requested_at", "yyyyMMdd")
        days = [r.day for r in calls.select(day.alias("day")).distinct().collect()]
        change = store.change()
        change.add_runs("calls", calls, day, days, calls.select("run_id").limit(0), set())
        change.commit(batch=batch_id)

    def follow_invocations(self, landing_dir: str, interval: str | None = None, max_files_per_trigger: int = 1000) -> StreamingQuery:
        """Read the job runtime's log as a stream: what has landed, or with an ``interval`` for good."""
        checkpoint = f"{self.out}/calls/_checkpoint"
        return start_file_stream(self.spark, landing_dir, INVOCATIONS_SCHEMA, self._log_calls, checkpoint, max_files_per_trigger, interval)

    def _states(self, now: str) -> list[tuple[str, int, DataFrame]]:
        polled = Store(self.spark, self.quotes.out).read("run_log", RUN_LOG_SCHEMA)
        pushed = self.prices.runs(self.spark)
        log = polled.unionByName(monitoring.event_run_log(pushed.drop("first_landed"), pushed.select("run_id", "first_landed")))
        metrics = monitoring.run_metrics(log)
        calls = Store(self.spark, f"{self.out}/calls").read("calls", CALLS_SCHEMA).filter(F.col("job") == "quote_ingest")
        called = lambda *statuses: calls.filter(F.col("status").isin(*statuses)).select(F.col("requested_at").alias("ts"))
        wrote = lambda metric: metrics.filter(F.col("metric") == metric).select("ts")
        alarms = (
            ("quality_fail_alarm", self.failures_seconds, wrote(monitoring.QUALITY_FAIL), False),
            ("raw_freshness_alarm", self.silence_seconds, wrote(monitoring.RAW_WRITE), True),
            ("run_error_alarm", self.failures_seconds, called("error", "timeout"), False),
            ("run_throttle_alarm", self.failures_seconds, called("throttled"), False),
        )
        judged = []
        for name, period, times, below_one in alarms:
            seconds = int(datetime.fromisoformat(now).timestamp()) // period * period  # only periods whose time is up
            end = datetime.fromtimestamp(seconds, timezone.utc).isoformat()
            judged.append((name, period, monitoring.tumbling_alarm(self.spark, times, period, self.begin, end, below_one)))
        return judged

    def judge(self, now: str) -> None:
        """Bring the incidents up to the instant ``now`` (ISO-8601) and note which opened and closed since the last time."""
        store = Store(self.spark, f"{self.out}/incidents")
        found = None
        for name, period, states in self._states(now):
            rows = incidents(states, period).select(F.lit(name).alias("alarm"), "*")
            found = rows if found is None else found.unionByName(rows)
        change = store.change()
        change.replace("incidents", found, F.lit("all"))
        found = change.read("incidents", INCIDENTS_SCHEMA)
        noted = store.read("notices", NOTICES_SCHEMA)
        events = found.select("alarm", "started_at", F.explode(F.expr("if(ended_at is null, array('opened'), array('opened', 'closed'))")).alias("event"))
        news = events.join(noted, ["alarm", "started_at", "event"], "left_anti").withColumn("noticed_at", F.lit(now).cast("timestamp"))
        change.replace("notices", news, F.lit(f"{store.version:012}"), parts=[])
        change.commit()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Judge the alarms every ``interval``, whether anything lands or not, until the query is stopped."""
        ticks = self.spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        judge = lambda _batch, _id: self.judge(state.clock())
        return ticks.writeStream.foreachBatch(judge).option("checkpointLocation", f"{self.out}/_ticks").trigger(processingTime=interval).start()

    def incidents(self) -> DataFrame:
        return Store(self.spark, f"{self.out}/incidents").read("incidents", INCIDENTS_SCHEMA)

    def notices(self) -> DataFrame:
        return Store(self.spark, f"{self.out}/incidents").read("notices", NOTICES_SCHEMA)
