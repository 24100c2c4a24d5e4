"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Read-only jobs return their result DataFrame lazily. Jobs that land data
(zones, serving table, published bars) write under a fresh folder below the
session's checkpoint directory and return what they wrote, read back, which
also cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators import audits, bars, calendar, monitoring, quality, reports, serving
from tickwarden.operators.normalize import (
    CURATED_COLUMNS,
    NORMALIZED_COLUMNS,
    ohlc_daily as ohlc_daily_rows,
    sort_daily_prices as sort_positions,
)
from tickwarden.plans import runfiles, zones
from tickwarden.plans.flows import BarFlow, MonitorFlow, PriceFlow, QuoteFlow
from tickwarden.session import ensure_checkpoint_dir, work_dir
from tickwarden.sources.landing import distinct_lines
from tickwarden.sources.quotes import classify_quote_responses as classify_responses
from tickwarden.sources.tables import read_table

# Alarm evaluation range and the job parameters the reports use by default.
ALARM_START = "2025-11-03T00:00:00Z"
ALARM_END = "2026-01-01T00:00:00Z"
QUALITY_PERIOD = 300
FRESHNESS_PERIOD = 600
SLIDE = 60
LATE_AFTER_SECONDS = 600
AS_OF = "2025-12-15T00:00:00Z"
STALE_NOW = "2026-01-01T00:00:00Z"
STALE_AFTER_SECONDS = 86_400
LOOKUP_SYMBOLS = ["QVXR", " zent.b", "MOLK", "NOPE"]

ROUTED_PRICE_COLUMNS = ("run_id", "seq", "zone", "symbol", "price", "currency", "ts_market", "ts_ingest", "source")
RAW_LINES = "run_id string, seq bigint, landed_at timestamp, payload string"
ROUTED_BAR_COLUMNS = ("run_id", "seq", "zone", *CURATED_COLUMNS[2:])


# ---------------------------------------------------------------------------
# Scans and row-level transforms
# ---------------------------------------------------------------------------


def scan_price_zone(spark: SparkSession, root: str) -> DataFrame:
    return PriceFlow(spark, root).scanned


def scan_bar_zone(spark: SparkSession, root: str) -> DataFrame:
    return BarFlow(spark, root).scanned


def normalize_prices(spark: SparkSession, root: str) -> DataFrame:
    return PriceFlow(spark, root).normalized.select(*NORMALIZED_COLUMNS)


def curate_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    return BarFlow(spark, root).curated


def ohlc_daily(spark: SparkSession, root: str) -> DataFrame:
    return ohlc_daily_rows(BarFlow(spark, root).curated)


def sort_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    return sort_positions(BarFlow(spark, root).scanned)


def audit_price_contract(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_price_contract(PriceFlow(spark, root).lines)


def classify_quote_responses(spark: SparkSession, root: str) -> DataFrame:
    return classify_responses(QuoteFlow(spark, root).responses)


def extract_quotes(spark: SparkSession, root: str) -> DataFrame:
    return QuoteFlow(spark, root).extracted


# ---------------------------------------------------------------------------
# Quality rules and gates
# ---------------------------------------------------------------------------


def price_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return PriceFlow(spark, root).verdicts


def ohlc_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return BarFlow(spark, root).run_verdicts


def price_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_violations(PriceFlow(spark, root).normalized)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(PriceFlow(spark, root).normalized, BarFlow(spark, root).curated)


def check_price_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_price_range(PriceFlow(spark, root).normalized, BarFlow(spark, root).curated)


def check_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_timestamps(PriceFlow(spark, root).normalized, BarFlow(spark, root).curated)


def check_symbol_pattern(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_symbol_pattern(PriceFlow(spark, root).normalized, BarFlow(spark, root).curated)


def check_currency_set(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_currency_set(PriceFlow(spark, root).normalized)


def check_numeric(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_numeric(BarFlow(spark, root).curated)


def check_ohlc_invariants(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ohlc_invariants(BarFlow(spark, root).curated)


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_required_columns(BarFlow(spark, root).curated_with_keys)


def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Valid bar loads (rows = window candidates) and gated quote runs (rows = extracted quotes)."""
    b, q = BarFlow(spark, root), QuoteFlow(spark, root)
    loads = b.candidate_verdicts.select(F.lit("bars").alias("dataset"), "run_id", "n_rows")
    quote_runs = q.verdicts.select(F.lit("quotes").alias("dataset"), "run_id", "n_rows")
    return quality.check_non_empty(loads.unionByName(quote_runs))


# ---------------------------------------------------------------------------
# Routing and serving
# ---------------------------------------------------------------------------


def _write_verdicts(spark: SparkSession, verdicts: DataFrame, path: str) -> DataFrame:
    zones.write_table(verdicts, path)
    return spark.read.parquet(path)


def _lines_judged(landed: DataFrame, verdicts: DataFrame, ok: bool) -> DataFrame:
    """The landed lines of passing or of failing runs.

    Lines are filtered before they are parsed and deduplicated, so each zone's write handles the lines of its
    own runs, and only the verdicts have to be kept in between."""
    return landed.join(verdicts.filter(F.col("ok") == F.lit(ok)).select("run_id"), "run_id", "left_semi")


def route_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route events by their run's verdict; write curated (Parquet) and quarantine (JSON lines)
    zones per run, and return both zones read back. Zones under ``out`` outlive the call: a later
    one replaces the runs it routes, in whichever zone they were."""
    ensure_checkpoint_dir(spark)
    flow = PriceFlow(spark, root)
    out = out or work_dir(spark, "route_prices")
    _write_price_zones(flow, _write_verdicts(spark, flow.verdicts, work_dir(spark, "price_verdicts")), out)
    return _read_price_zones(spark, out)


def _write_price_zones(flow: PriceFlow, verdicts: DataFrame, out: str) -> None:
    runs = verdicts.select("run_id")
    cols = [c for c in ROUTED_PRICE_COLUMNS if c != "zone"]
    for ok, path, fmt in ((True, f"{out}/curated/prices", "parquet"), (False, f"{out}/quarantine/streaming", "json")):
        judged = flow.only(verdicts.filter(F.col("ok") == F.lit(ok)))
        zones.write_runs(flow.spark, judged.normalized.select(*cols), path, fmt=fmt, replaced=runs)


def _read_price_zones(spark: SparkSession, out: str) -> DataFrame:
    schema = "run_id string, seq bigint, symbol string, price double, currency string, ts_market string, ts_ingest string, source string"
    cur = zones.read_zone(spark, f"{out}/curated/prices", schema=schema).withColumn("zone", F.lit("curated"))
    qua = zones.read_zone(spark, f"{out}/quarantine/streaming", "json", schema).withColumn("zone", F.lit("quarantine"))
    return cur.unionByName(qua).select(*ROUTED_PRICE_COLUMNS)


def batch_price_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One batch pass over all landed events: re-land raw runs, gate, write curated and
    quarantine zones and one verdict per run. Replays give the same rows and zones."""
    ensure_checkpoint_dir(spark)
    flow = PriceFlow(spark, root)
    out = out or work_dir(spark, "batch_price_ingest")
    zones.write_runs(spark, flow.lines.select("run_id", "seq", "landed_at", "payload"), f"{out}/raw/prices", fmt="json")
    raw = zones.read_zone(spark, f"{out}/raw/prices", "json", RAW_LINES)
    replay = PriceFlow(spark, root, landed=raw, distinct=True)
    _write_price_zones(replay, _write_verdicts(spark, replay.verdicts, f"{out}/verdicts/prices"), out)
    return _read_price_zones(spark, out)


def take_up_landings(spark: SparkSession, landed: DataFrame, out: str) -> None:
    """One pass of the price ingest over the lines that landed since the pass before.

    All passes share the zones under ``out``. The raw zone tells how far the last pass
    came; lines of that last moment are taken up again, which changes nothing. A run
    that gets further lines is judged again on all its lines so far, and its new output
    replaces the old one in whichever zone that was.
    """
    path = f"{out}/raw/prices"
    landed = landed.select("run_id", "seq", "landed_at", "payload")
    lines = landed
    if zones.exists(spark, path):
        before = zones.read_zone(spark, path, "json", RAW_LINES)
        landed = landed.filter(F.col("landed_at") >= F.coalesce(F.lit(before.agg(F.max("landed_at")).first()[0]), F.col("landed_at")))
        lines = landed.unionByName(before.join(landed.select("run_id").distinct(), "run_id", "left_semi"))
    zones.write_runs(spark, distinct_lines(lines).select("run_id", "seq", "landed_at", "payload"), path, fmt="json")
    raw = zones.read_zone(spark, path, "json", RAW_LINES)
    flow = PriceFlow(spark, "", landed=raw, distinct=True).only(landed.select("run_id").distinct())
    _write_price_zones(flow, _write_verdicts(spark, flow.verdicts, work_dir(spark, "price_verdicts")), out)


def incremental_price_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take up the landed events in two passes, split in the middle of their landing times.

    Returns each run's events in the curated and the quarantine zone and the gate's last message."""
    ensure_checkpoint_dir(spark)
    out = out or work_dir(spark, "incremental_price_ingest")
    events = PriceFlow(spark, root).landed
    micros = F.unix_micros("landed_at")
    middle = events.agg(F.timestamp_micros(F.floor((F.min(micros) + F.max(micros)) / 2))).first()[0]
    for landed in (events.filter(F.col("landed_at") <= F.lit(middle)), events):
        take_up_landings(spark, landed, out)
    counts = _read_price_zones(spark, out).groupBy("run_id").agg(
        F.count_if(F.col("zone") == "curated").alias("n_curated"), F.count_if(F.col("zone") == "quarantine").alias("n_quarantined")
    )
    verdicts = PriceFlow(spark, "", landed=zones.read_zone(spark, f"{out}/raw/prices", "json", RAW_LINES), distinct=True).verdicts
    return counts.join(verdicts.select("run_id", "message"), "run_id")


def route_ohlc(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route bars by their run's verdict; analytics for passing runs only, quarantine as JSON lines."""
    ensure_checkpoint_dir(spark)
    flow = BarFlow(spark, root)
    out = out or work_dir(spark, "route_ohlc")
    verdicts = _write_verdicts(spark, flow.run_verdicts, work_dir(spark, "bar_verdicts"))
    for ok, path, fmt in ((True, f"{out}/analytics/ohlc_daily", "parquet"), (False, f"{out}/quarantine/batch/ohlc_daily", "json")):
        judged = BarFlow(spark, root, landed=_lines_judged(flow.landed, verdicts, ok))
        zones.write_runs(spark, judged.curated, path, fmt=fmt, replaced=verdicts.select("run_id"))
    schema = (
        "run_id string, seq bigint, symbol string, date string, open double, high double, low double, close double, "
        "volume bigint, currency string, ts_market string, ts_ingest string, source string"
    )
    ana = zones.read_zone(spark, f"{out}/analytics/ohlc_daily", schema=schema).withColumn("zone", F.lit("analytics"))
    qua = zones.read_zone(spark, f"{out}/quarantine/batch/ohlc_daily", "json", schema).withColumn(
        "zone", F.lit("quarantine")
    )
    return ana.unionByName(qua).select(*ROUTED_BAR_COLUMNS)


def latest_trusted_prices(spark: SparkSession, root: str) -> DataFrame:
    return serving.latest_trusted_prices(PriceFlow(spark, root).passing)


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Upsert passing events into the serving snapshot and write the new serving table version."""
    ensure_checkpoint_dir(spark)
    flow = PriceFlow(spark, root)
    out = work_dir(spark, "latest_prices")
    zones.write_table(flow.served, f"{out}/serving/latest_prices")
    return spark.read.parquet(f"{out}/serving/latest_prices")


def serve_decimal_prices(spark: SparkSession, root: str) -> DataFrame:
    return serving.serve_decimal_prices(PriceFlow(spark, root).served, LOOKUP_SYMBOLS)


def latest_price_history(spark: SparkSession, root: str) -> DataFrame:
    flow = PriceFlow(spark, root)
    snap = flow.snapshot.select("symbol", "run_id", "seq", F.col("price").cast("double").alias("price"))
    events = flow.passing.select("symbol", "run_id", "seq", "price")
    return serving.latest_price_history(snap.unionByName(events))


def price_as_of(spark: SparkSession, root: str) -> DataFrame:
    flow = PriceFlow(spark, root)
    return serving.price_as_of(flow.snapshot, flow.passing, flow.first_landed, AS_OF)


def lookup_audit(spark: SparkSession, root: str) -> DataFrame:
    """For every past price lookup the price that was being served at that moment, and its age."""
    flow = PriceFlow(spark, root)
    return serving.prices_at(read_table(spark, root, "price_lookups"), flow.snapshot, flow.passing, flow.first_landed)


def symbol_staleness(spark: SparkSession, root: str) -> DataFrame:
    return serving.symbol_staleness(PriceFlow(spark, root).served, STALE_NOW, STALE_AFTER_SECONDS)


# ---------------------------------------------------------------------------
# Daily bars
# ---------------------------------------------------------------------------


def validate_load_requests(spark: SparkSession, root: str) -> DataFrame:
    return BarFlow(spark, root).validated.select(*calendar.VALIDATION_COLUMNS)


def symbol_day_grid(spark: SparkSession, root: str) -> DataFrame:
    return BarFlow(spark, root).grid


def backfill_window(spark: SparkSession, root: str) -> DataFrame:
    return BarFlow(spark, root).candidates.filter(F.col("mode") == "backfill").select(*CURATED_COLUMNS)


def incremental_window(spark: SparkSession, root: str) -> DataFrame:
    return BarFlow(spark, root).candidates.filter(F.col("mode") == "incremental").select(*CURATED_COLUMNS)


def load_coverage(spark: SparkSession, root: str) -> DataFrame:
    b = BarFlow(spark, root)
    return calendar.load_coverage(b.valid_loads, b.grid, b.candidates)


def zone_row_counts(spark: SparkSession, root: str) -> DataFrame:
    b = BarFlow(spark, root)
    return _zone_counts(b.scanned, b.valid_loads, b.candidate_verdicts)


def _zone_counts(scanned: DataFrame, loads: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows per valid load in the raw, curated, analytics and quarantine zones."""
    raw = scanned.groupBy("run_id").agg(F.count(F.lit(1)).alias("raw"))
    v = loads.select("run_id").join(raw, "run_id", "left").join(verdicts, "run_id", "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    counts = v.select(
        "run_id",
        F.coalesce(F.col("raw"), F.lit(0)).alias("raw"),
        n.alias("curated"),
        F.when(F.col("ok"), n).otherwise(0).alias("analytics"),
        F.when(F.col("ok"), 0).otherwise(n).alias("quarantine"),
    )
    return counts.select(
        "run_id",
        F.stack(
            F.lit(4),
            F.lit("raw"), "raw", F.lit("curated"), "curated",
            F.lit("analytics"), "analytics", F.lit("quarantine"), "quarantine",
        ).alias("zone", "n_rows"),
    ).select("run_id", "zone", F.col("n_rows").cast("bigint").alias("n_rows"))


def ticks_to_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.ticks_to_daily_bars(PriceFlow(spark, root).passing)


def merge_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Merge passing runs into the published bars and write the merged table, partitioned by month."""
    ensure_checkpoint_dir(spark)
    out = work_dir(spark, "merge_daily_bars")
    return _write_published(spark, BarFlow(spark, root).merged, f"{out}/analytics/ohlc_daily")


def _write_published(spark: SparkSession, merged: DataFrame, path: str) -> DataFrame:
    zones.write_table(merged.withColumn("month", F.date_format("date", "yyyy-MM")), path, ["month"])
    return spark.read.parquet(path).select(*bars.PUBLISHED_COLUMNS)


def rebuild_bars_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Land each bar run as raw/prices_daily/prices_daily_<run_id>.jsonl and rebuild the bars from these files."""
    ensure_checkpoint_dir(spark)
    out = work_dir(spark, "rebuild_bars_from_files")
    lines = distinct_lines(BarFlow(spark, root).landed)
    runfiles.write_run_files(lines, f"{out}/raw/prices_daily", "prices_daily_").count()
    return rebuild_bars(spark, f"{out}/raw/prices_daily", out)


def rebuild_bars(spark: SparkSession, raw: str, out: str) -> DataFrame:
    """The published bars that follow from a folder of raw bar files alone.

    A file's name gives its run, a line's place its seq. Passing runs are merged and
    written below ``out``, bars of failing runs go to quarantine there."""
    landed = runfiles.read_run_files(spark, raw, raw).select(
        F.regexp_extract("path", r"^prices_daily_(.+)\.jsonl$", 1).alias("run_id"),
        F.col("line_no").alias("seq"),
        F.col("line").alias("payload"),
        F.lit(None).cast("timestamp").alias("landed_at"),
    )
    b = BarFlow(spark, "", landed=landed)
    failing = b.curated.join(b.run_verdicts.filter(~F.col("ok")).select("run_id"), "run_id")
    zones.write_runs(spark, failing, f"{out}/quarantine/batch/ohlc_daily", fmt="json")
    return _write_published(spark, bars.merge_daily_bars(bars.typed_bar_versions(b.passing)), f"{out}/analytics/ohlc_daily")


def bar_features(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature table for price prediction from the published bars."""
    ensure_checkpoint_dir(spark)
    path = f"{work_dir(spark, 'bar_features')}/features/ohlc_daily"
    zones.write_table(reports.bar_features(BarFlow(spark, root).merged), path)
    return spark.read.parquet(path)


def symbol_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.symbol_overview(PriceFlow(spark, root).served, BarFlow(spark, root).merged)


def complete_bar_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the bar history with its gaps filled from trusted price events, partitioned by month."""
    ensure_checkpoint_dir(spark)
    history = bars.complete_history(BarFlow(spark, root).merged, bars.ticks_to_daily_bars(PriceFlow(spark, root).passing))
    path = f"{work_dir(spark, 'complete_bar_history')}/analytics/complete_history"
    zones.write_table(history.withColumn("month", F.date_format("date", "yyyy-MM")), path, ["month"])
    return spark.read.parquet(path).drop("month")


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    return bars.bar_revisions(BarFlow(spark, root).versions)


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    return bars.bar_gaps(BarFlow(spark, root).merged)


def reconcile_ticks_with_bars(spark: SparkSession, root: str) -> DataFrame:
    tick_bars = bars.ticks_to_daily_bars(PriceFlow(spark, root).passing)
    return bars.reconcile_ticks_with_bars(tick_bars, BarFlow(spark, root).merged)


def forecast_next_close(spark: SparkSession, root: str) -> DataFrame:
    return bars.forecast_next_close(BarFlow(spark, root).merged)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the next-close forecast on each symbol's last published bar."""
    return bars.forecast_backtest(BarFlow(spark, root).merged)


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The weekday calendar (holidays included) of each valid bar load's window."""
    loads = BarFlow(spark, root).valid_loads.select(
        "run_id", F.col("window_start").alias("start"), F.col("window_end").alias("end")
    )
    return calendar.trading_calendar(loads).select("run_id", "date")


def daily_ohlc_load(spark: SparkSession, root: str) -> DataFrame:
    """The daily-bar job for every load request.

    Lands each valid load's raw lines, writes its window candidates to the
    curated zone, gates the curated rows read back, quarantines failing loads,
    merges passing loads into the published table, and logs each load's outcome
    and zone counts. Returns the published table after all loads.
    """
    ensure_checkpoint_dir(spark)
    b = BarFlow(spark, root)
    out = work_dir(spark, "daily_ohlc_load")
    loads = b.valid_loads.persist()
    zones.write_runs(
        spark,
        distinct_lines(b.landed).select("run_id", "seq", "landed_at", "payload").join(loads.select("run_id"), "run_id", "left_semi"),
        f"{out}/raw/prices_daily",
        fmt="json",
    )
    candidates = b.candidates_with_keys.drop("mode")
    zones.write_runs(spark, candidates, f"{out}/curated/prices_daily")
    curated = zones.read_zone(spark, f"{out}/curated/prices_daily", schema=candidates.schema)
    verdicts_path = f"{out}/verdicts/ohlc_daily"
    zones.write_table(quality.ohlc_quality_gate(curated, runs=loads), verdicts_path)
    verdicts = spark.read.parquet(verdicts_path)
    rows = curated.select(*CURATED_COLUMNS)
    failing = rows.join(verdicts.filter(~F.col("ok")).select("run_id"), "run_id", "left_semi")
    zones.write_runs(spark, failing, f"{out}/quarantine/batch/ohlc_daily", fmt="json")
    passing = serving.passing_rows(rows, verdicts)
    merged = bars.merge_daily_bars(bars.bar_versions(b.published, passing))
    result = _write_published(spark, merged, f"{out}/analytics/ohlc_daily")
    run_log = monitoring.load_run_log(b.validated, verdicts)
    zones.write_table(run_log, f"{out}/logs/run_log")
    zones.write_table(_zone_counts(b.scanned, loads, verdicts), f"{out}/logs/zone_row_counts")
    loads.unpersist()
    return result


def ohlc_sql_table(spark: SparkSession, root: str) -> DataFrame:
    """Register the merged published bars for SQL, run a monthly summary on them,
    save the result as Parquet and CSV, and return it read back."""
    return _report_on_bars(spark, root, MONTHLY_BARS_SQL, "ohlc_sql_table")


def monthly_bars_report(spark: SparkSession, root: str) -> DataFrame:
    """The monthly bars of each symbol and currency, by SQL on the registered published bars."""
    return _report_on_bars(spark, root, MONTHLY_BARS_BY_CURRENCY_SQL, "monthly_bars_report")


def _report_on_bars(spark: SparkSession, root: str, sql: str, job: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    out = work_dir(spark, job)
    zones.write_table(BarFlow(spark, root).merged, f"{out}/analytics/ohlc_daily")
    table = zones.register_table(spark, "ohlc_daily", f"{out}/analytics/ohlc_daily")
    return run_bar_sql(spark, table, sql, f"{out}/results/monthly_bars")


# An analysts' report over the published bars: one row per symbol and month
# with the month's open, high, low, close, total volume and trading days.
MONTHLY_BARS_SQL = """
SELECT symbol,
       date_format(date, 'yyyy-MM') AS month,
       count(*) AS n_days,
       min_by(open, date) AS open,
       max(high) AS high,
       min(low) AS low,
       max_by(close, date) AS close,
       sum(volume) AS volume
FROM {bars}
GROUP BY symbol, date_format(date, 'yyyy-MM')
"""

# The same by currency, with the month as its first day and volumes summed exactly.
MONTHLY_BARS_BY_CURRENCY_SQL = """
SELECT symbol,
       currency,
       to_date(date_trunc('month', date)) AS month,
       count(*) AS n_days,
       min_by(open, date) AS open,
       max(high) AS high,
       min(low) AS low,
       max_by(close, date) AS close,
       sum(cast(volume AS decimal(28, 0))) AS volume
FROM {bars}
GROUP BY symbol, currency, to_date(date_trunc('month', date))
"""


def run_bar_sql(spark: SparkSession, table: str, sql: str, result_path: str) -> DataFrame:
    """Run ``sql``, in which {bars} stands for the published table's name; save the result and read it back."""
    result = spark.sql(sql.replace("{bars}", table))
    result.write.mode("overwrite").parquet(result_path)
    spark.read.parquet(result_path).write.mode("overwrite").option("header", "true").csv(result_path + "_csv")
    return spark.read.parquet(result_path)


# ---------------------------------------------------------------------------
# Quotes and monitoring
# ---------------------------------------------------------------------------


def response_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.response_status_counts(QuoteFlow(spark, root).classified)


def poll_coverage(spark: SparkSession, root: str) -> DataFrame:
    """What poller runs failed to deliver; also writes the list of symbols to poll again."""
    ensure_checkpoint_dir(spark)
    flow, out = QuoteFlow(spark, root), work_dir(spark, "poll_coverage")
    coverage = monitoring.poll_coverage(read_table(spark, root, "quote_polls"), flow.classified, flow.summary)
    zones.write_table(coverage, f"{out}/coverage")
    coverage = spark.read.parquet(f"{out}/coverage")
    zones.write_table(coverage.filter("poll_again").select("symbol").distinct(), f"{out}/poll_again")
    return coverage


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    return QuoteFlow(spark, root).summary


def run_log(spark: SparkSession, root: str) -> DataFrame:
    return MonitorFlow(spark, root).run_log


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return MonitorFlow(spark, root).metrics


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.quarantine_summary(MonitorFlow(spark, root).run_log)


def _metric_times(m: MonitorFlow, metric: str) -> DataFrame:
    return m.metrics.filter(F.col("metric") == metric).select("ts")


def _quote_invocations(m: MonitorFlow, statuses: tuple[str, ...]) -> DataFrame:
    inv = m.invocations
    return inv.filter((F.col("job") == "quote_ingest") & F.col("status").isin(*statuses)).select(
        F.col("requested_at").alias("ts")
    )


def _alarm_quality(m: MonitorFlow) -> DataFrame:
    return monitoring.tumbling_alarm(
        m.spark, _metric_times(m, monitoring.QUALITY_FAIL), QUALITY_PERIOD, ALARM_START, ALARM_END
    )


def _alarm_freshness(m: MonitorFlow) -> DataFrame:
    return monitoring.tumbling_alarm(
        m.spark, _metric_times(m, monitoring.RAW_WRITE), FRESHNESS_PERIOD, ALARM_START, ALARM_END, alarm_below_one=True
    )


def _alarm_errors(m: MonitorFlow) -> DataFrame:
    return monitoring.tumbling_alarm(
        m.spark, _quote_invocations(m, ("error", "timeout")), QUALITY_PERIOD, ALARM_START, ALARM_END
    )


def _alarm_throttles(m: MonitorFlow) -> DataFrame:
    return monitoring.tumbling_alarm(m.spark, _quote_invocations(m, ("throttled",)), QUALITY_PERIOD, ALARM_START, ALARM_END)


def quality_fail_alarm(spark: SparkSession, root: str) -> DataFrame:
    return _alarm_quality(MonitorFlow(spark, root))


def raw_freshness_alarm(spark: SparkSession, root: str) -> DataFrame:
    return _alarm_freshness(MonitorFlow(spark, root))


def run_error_alarm(spark: SparkSession, root: str) -> DataFrame:
    return _alarm_errors(MonitorFlow(spark, root))


def run_throttle_alarm(spark: SparkSession, root: str) -> DataFrame:
    return _alarm_throttles(MonitorFlow(spark, root))


def quality_fail_alarm_sliding(spark: SparkSession, root: str) -> DataFrame:
    m = MonitorFlow(spark, root)
    return monitoring.sliding_alarm(
        spark, _metric_times(m, monitoring.QUALITY_FAIL), QUALITY_PERIOD, SLIDE, ALARM_START, ALARM_END
    )


def alarm_transitions(spark: SparkSession, root: str) -> DataFrame:
    m = MonitorFlow(spark, root)
    return monitoring.alarm_transitions(
        {
            "quality_fail_alarm": (_alarm_quality(m), QUALITY_PERIOD),
            "raw_freshness_alarm": (_alarm_freshness(m), FRESHNESS_PERIOD),
            "run_error_alarm": (_alarm_errors(m), QUALITY_PERIOD),
            "run_throttle_alarm": (_alarm_throttles(m), QUALITY_PERIOD),
        }
    )


# ---------------------------------------------------------------------------
# Landing audits
# ---------------------------------------------------------------------------


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_arrivals(PriceFlow(spark, root).landed.select("run_id", "landed_at"), LATE_AFTER_SECONDS)


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    p, b = PriceFlow(spark, root), BarFlow(spark, root)
    ev = audits.duplicate_landings(p.landed.select("run_id", "seq", "landed_at"), "events")
    return ev.unionByName(audits.duplicate_landings(b.landed.select("run_id", "seq", "landed_at"), "bars"))


def raw_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The keys and value types that raw price and bar lines carry, to notice format changes at the providers."""
    events = audits.schema_drift(PriceFlow(spark, root).landed, "events")
    return events.unionByName(audits.schema_drift(BarFlow(spark, root).landed, "bars"))


def ingest_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return audits.ingest_latency_quantiles(PriceFlow(spark, root).normalized_landed)


def distinct_symbols_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    return audits.distinct_symbols_daily_approx(PriceFlow(spark, root).normalized_landed)


def write_zone(spark: SparkSession, root: str) -> DataFrame:
    """Land each raw price run as raw/prices/prices_<run_id>.jsonl and read the files back."""
    ensure_checkpoint_dir(spark)
    out = work_dir(spark, "write_zone")
    zone = f"{out}/raw/prices"
    runfiles.write_run_files(PriceFlow(spark, root).lines, zone, "prices_").count()
    return runfiles.read_run_files(spark, zone, out)
