"""Run summaries, the run log, per-run metrics and alarm evaluation.

Alarms are evaluated on a complete grid of evaluation periods generated with
``spark.range`` (distributed, sized by the time range, not by the data), left
joined to period sums; so silence is visible, which a streaming aggregate
cannot show. State changes are found by joining each period to its
predecessor on ``window_start - period``, an equi-join instead of a
single-partition ordered window.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.functions.text import clean_upper
from tickwarden.sources.quotes import ERROR_STATUSES

RAW_WRITE = "StorageRawWriteCount"
QUALITY_FAIL = "QualityFailCount"


def run_errors(classified: DataFrame) -> DataFrame:
    """One row per poller run: ``_err`` is (seq, status) of its lowest-seq error response, or null.

    One aggregation (partial on the map side) from which the error runs, the
    gated runs and the run summary are all derived.
    """
    is_err = F.col("status").isin(*ERROR_STATUSES)
    return classified.groupBy("run_id").agg(F.min(F.when(is_err, F.struct("seq", "status"))).alias("_err"))


def run_summary(errors: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per quote poller run: quality, message, output keys and item count.

    ``errors`` is ``run_errors`` of the classified responses; ``verdicts`` is
    the price gate over the extracted events of every non-error run (runs
    without events included). A run with any error response reports the status
    of its lowest-seq such response.
    """
    df = errors.join(verdicts, "run_id", "left")
    err = F.col("_err").isNotNull()
    quality = F.when(err, "ERROR").when(F.col("ok"), "PASS").otherwise("FAIL")
    message = F.when(err, F.concat(F.lit("error: "), F.col("_err.status"))).otherwise(F.col("message"))
    raw_key = F.when(~err, F.concat(F.lit("raw/prices/prices_"), F.col("run_id"), F.lit(".jsonl")))
    out_prefix = F.when(F.col("ok"), F.lit("curated/prices/prices_")).otherwise(F.lit("quarantine/streaming/prices_"))
    output_key = F.when(~err, F.concat(out_prefix, F.col("run_id"), F.lit(".jsonl")))
    n_items = F.when(err, F.lit(0)).otherwise(F.coalesce(F.col("n_rows"), F.lit(0))).cast("bigint")
    return df.select(
        "run_id",
        quality.alias("quality"),
        message.alias("message"),
        raw_key.alias("raw_key"),
        output_key.alias("output_key"),
        n_items.alias("n_items"),
    )


def quote_run_log(summary: DataFrame, first_landed: DataFrame) -> DataFrame:
    return summary.join(first_landed, "run_id").select(
        F.lit("quote_ingest").alias("job"),
        "run_id",
        F.col("first_landed").alias("ts"),
        F.lower("quality").alias("outcome"),
        "message",
        F.col("n_items").alias("n_rows"),
    )


def event_run_log(verdicts: DataFrame, first_landed: DataFrame) -> DataFrame:
    return verdicts.join(first_landed, "run_id").select(
        F.lit("event_ingest").alias("job"),
        "run_id",
        F.col("first_landed").alias("ts"),
        F.when(F.col("ok"), "pass").otherwise("fail").alias("outcome"),
        "message",
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def load_run_log(validated: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Bar loads: invalid requests end in error; valid ones carry their candidate gate verdict."""
    df = validated.select("run_id", "requested_at", "valid", "error").join(verdicts, "run_id", "left")
    valid = F.col("valid")
    return df.select(
        F.lit("daily_ohlc").alias("job"),
        "run_id",
        F.col("requested_at").alias("ts"),
        F.when(~valid, "error").when(F.col("ok"), "pass").otherwise("fail").alias("outcome"),
        F.when(~valid, F.col("error")).otherwise(F.col("message")).alias("message"),
        F.when(~valid, F.lit(0)).otherwise(F.col("n_rows")).cast("bigint").alias("n_rows"),
    )


def refusal_log(invocations: DataFrame) -> DataFrame:
    """Invocations refused for concurrency: no run, no rows."""
    return invocations.filter(F.col("status") == "throttled").select(
        "job",
        F.lit(None).cast("string").alias("run_id"),
        F.col("requested_at").alias("ts"),
        F.lit("throttled").alias("outcome"),
        F.lit(None).cast("string").alias("message"),
        F.lit(0).cast("bigint").alias("n_rows"),
    )


def run_metrics(run_log: DataFrame, jobs: tuple[str, ...] = ("quote_ingest", "event_ingest")) -> DataFrame:
    """One raw-write count per landed run and one quality-fail count per failed run."""
    runs = run_log.filter(F.col("job").isin(*jobs) & F.col("outcome").isin("pass", "fail"))
    names = F.array(F.lit(RAW_WRITE), F.when(F.col("outcome") == "fail", F.lit(QUALITY_FAIL)))
    return runs.select(
        "job", "run_id", "ts", F.explode(F.filter(names, lambda x: x.isNotNull())).alias("metric"), F.lit(1).cast("bigint").alias("value")
    )


def quarantine_summary(run_log: DataFrame) -> DataFrame:
    """Failed runs per job, UTC day and message, with the rows they quarantined."""
    return (
        run_log.filter(F.col("outcome") == "fail")
        .groupBy("job", F.to_date("ts").alias("day"), "message")
        .agg(F.count(F.lit(1)).alias("n_runs"), F.sum("n_rows").cast("bigint").alias("n_rows"))
    )


def poll_coverage(polls: DataFrame, classified: DataFrame, summary: DataFrame) -> DataFrame:
    """What each poller run delivered of the symbols it was configured for.

    ``polls`` has run_id and symbols, ``classified`` the responses with run_id, symbol, seq and status. A symbol's
    ``outcome`` is 'ok' if any response was, else that of its first response, or 'missing'. It was ``published``
    only if its whole run passed, and must be polled again unless this or a later run published it.
    """
    asked = polls.select("run_id", F.explode("symbols").alias("symbol")).select("run_id", clean_upper(F.col("symbol")).alias("symbol"))
    asked = asked.filter(F.col("symbol") != "").distinct()
    first = F.min_by("status", F.struct((F.col("status") != "ok").alias("failed"), "seq"))
    answers = classified.groupBy("run_id", "symbol").agg(first.alias("outcome"))
    passed = summary.filter(F.col("quality") == "PASS").select("run_id", F.lit(True).alias("_passed"))
    rows = asked.join(answers, ["run_id", "symbol"], "left").join(passed, "run_id", "left").select(
        "run_id",
        "symbol",
        F.coalesce("outcome", F.lit("missing")).alias("outcome"),
        (F.col("outcome").eqNullSafe("ok") & F.col("_passed").isNotNull()).alias("published"),
    )
    last = rows.filter("published").groupBy("symbol").agg(F.max("run_id").alias("_last"))
    again = F.coalesce(F.col("_last") < F.col("run_id"), F.lit(True))
    return rows.join(last, "symbol", "left").select("run_id", "symbol", "outcome", "published", again.alias("poll_again"))


def _epoch_seconds(ts: str) -> int:
    return int(datetime.fromisoformat(ts.replace("Z", "+00:00")).astimezone(timezone.utc).timestamp())


def period_grid(spark: SparkSession, start: str, end: str, step_seconds: int) -> DataFrame:
    """window_start for every step from ``start`` (inclusive) to ``end`` (exclusive)."""
    lo, hi = _epoch_seconds(start), _epoch_seconds(end)
    first = -(-lo // step_seconds) * step_seconds
    return spark.range(first, hi, step_seconds).select(F.timestamp_seconds("id").alias("window_start"))


def tumbling_alarm(
    spark: SparkSession,
    times: DataFrame,
    period_seconds: int,
    start: str,
    end: str,
    alarm_below_one: bool = False,
) -> DataFrame:
    """Alarm state per period: value is the number of ``times.ts`` rows in [start, start + period).

    By default a period alarms when value > 0 and silence is fine; with
    ``alarm_below_one`` it alarms when value < 1, so silence is a breach.
    """
    secs = F.unix_seconds("ts")
    sums = times.select(F.timestamp_seconds(F.floor(secs / period_seconds) * period_seconds).alias("window_start")).groupBy(
        "window_start"
    ).agg(F.count(F.lit(1)).alias("value"))
    return _states(period_grid(spark, start, end, period_seconds), sums, alarm_below_one)


def sliding_alarm(
    spark: SparkSession, times: DataFrame, period_seconds: int, slide_seconds: int, start: str, end: str
) -> DataFrame:
    """Alarm re-evaluated every ``slide_seconds`` over the trailing ``period_seconds``.

    Each row counts in the period/slide windows that contain it; the row is
    expanded to those few window starts instead of joining on a time range.
    """
    n = period_seconds // slide_seconds
    base = F.floor(F.unix_seconds("ts") / slide_seconds) * slide_seconds
    starts = times.select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"), base.alias("_b")).select(
        F.timestamp_seconds(F.col("_b") - F.col("_k") * slide_seconds).alias("window_start")
    )
    sums = starts.groupBy("window_start").agg(F.count(F.lit(1)).alias("value"))
    return _states(period_grid(spark, start, end, slide_seconds), sums, False)


def _states(grid: DataFrame, sums: DataFrame, alarm_below_one: bool) -> DataFrame:
    value = F.coalesce(F.col("value"), F.lit(0)).cast("bigint")
    breach = value < 1 if alarm_below_one else value > 0
    return grid.join(sums, "window_start", "left").select(
        "window_start", value.alias("value"), F.when(breach, "ALARM").otherwise("OK").alias("state")
    )


def alarm_transitions(alarms: dict[str, tuple[DataFrame, int]]) -> DataFrame:
    """When each alarm changes state: the first period of each alarm and every change after it.

    ``alarms`` maps a name to (states, period_seconds).
    """
    parts = [
        df.select(F.lit(name).alias("alarm"), "window_start", "state", F.lit(period).alias("_period"))
        for name, (df, period) in alarms.items()
    ]
    allw = parts[0]
    for p in parts[1:]:
        allw = allw.unionByName(p)
    prev = allw.select(
        "alarm",
        F.timestamp_seconds(F.unix_seconds("window_start") + F.col("_period")).alias("window_start"),
        F.col("state").alias("from_state"),
    )
    joined = allw.join(prev, ["alarm", "window_start"], "left")
    changed = F.col("from_state").isNull() | (F.col("from_state") != F.col("state"))
    return joined.filter(changed).select("alarm", "window_start", "from_state", F.col("state").alias("to_state"))


def response_status_counts(classified_with_landing: DataFrame) -> DataFrame:
    """Provider responses per UTC hour of landing and outcome."""
    return classified_with_landing.groupBy(F.date_trunc("hour", "landed_at").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("n")
    )
