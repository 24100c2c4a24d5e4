"""Lazily built DataFrames shared by the jobs of each data flow.

Each flow reads its tables from one folder and exposes its intermediate
DataFrames as properties, so a job that needs, say, the price gate and the
routed events builds one plan in which Spark reuses the shared scan and
shuffle (exchange reuse) instead of recomputing them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators import audits, bars, calendar, monitoring, quality, serving
from tickwarden.operators.normalize import CURATED_COLUMNS, DEFAULT_NOW, curate_daily_prices, normalize_prices
from tickwarden.session import configure, ensure_checkpoint_dir
from tickwarden.sources import quotes
from tickwarden.sources.landing import raw_price_lines, scan_bar_zone, scan_price_zone
from tickwarden.sources.tables import read_table


class PriceFlow:
    """Pushed price events: scan, normalise, gate, route and serve.

    ``landed`` replaces the price_events table, for replays of a raw zone and
    for the micro-batches of a stream. ``distinct`` says that it holds no line twice.
    """

    def __init__(
        self, spark: SparkSession, root: str, now: str = DEFAULT_NOW, landed: DataFrame | None = None, distinct: bool = False
    ):
        self.spark = configure(spark)
        self.root = root
        self.now = now
        self.distinct = distinct
        if landed is not None:
            self.landed = landed

    @cached_property
    def landed(self) -> DataFrame:
        # run_id is never null in landed tables. Stating it once here keeps every branch
        # that reads the table identical, so Spark reuses one scan and dedup shuffle
        # instead of inferring the filter on some join sides only.
        return read_table(self.spark, self.root, "price_events").filter(F.col("run_id").isNotNull())

    @cached_property
    def scanned(self) -> DataFrame:
        return scan_price_zone(self.landed, self.distinct)

    @cached_property
    def lines(self) -> DataFrame:
        return raw_price_lines(self.landed)

    def only(self, runs: DataFrame, how: str = "left_semi") -> PriceFlow:
        """The flow of these runs' lines alone, or with ``left_anti`` of the others' lines.

        Lines are filtered before they are deduplicated and parsed."""
        return PriceFlow(self.spark, self.root, self.now, self.landed.join(runs.select("run_id"), "run_id", how), self.distinct)

    @cached_property
    def normalized_landed(self) -> DataFrame:
        """Normalised events with their landed_at (earliest copy)."""
        return normalize_prices(self.scanned, self.now, keep=("landed_at",))

    @cached_property
    def normalized(self) -> DataFrame:
        return self.normalized_landed.drop("landed_at")

    @cached_property
    def verdicts(self) -> DataFrame:
        return quality.price_quality_gate(self.normalized)

    @cached_property
    def passing(self) -> DataFrame:
        return serving.passing_rows(self.normalized, self.verdicts)

    @cached_property
    def first_landed(self) -> DataFrame:
        return audits.first_landings(self.landed.select("run_id", "landed_at"))

    @cached_property
    def snapshot(self) -> DataFrame:
        return read_table(self.spark, self.root, "latest_snapshot")

    @cached_property
    def served(self) -> DataFrame:
        return serving.upsert_latest(self.snapshot, self.passing)


class BarFlow:
    """Daily-bar loads: validate, window, curate, gate, publish and merge.

    ``landed`` replaces the daily_bars_raw table, for replays of a raw zone.
    """

    def __init__(self, spark: SparkSession, root: str, landed: DataFrame | None = None):
        self.spark = configure(spark)
        self.root = root
        if landed is not None:
            self.landed = landed

    @cached_property
    def landed(self) -> DataFrame:
        return read_table(self.spark, self.root, "daily_bars_raw").filter(F.col("run_id").isNotNull())

    @cached_property
    def loads(self) -> DataFrame:
        return read_table(self.spark, self.root, "bar_loads")

    @cached_property
    def published(self) -> DataFrame:
        return read_table(self.spark, self.root, "ohlc_published")

    @cached_property
    def scanned(self) -> DataFrame:
        return scan_bar_zone(self.landed)

    @cached_property
    def curated_with_keys(self) -> DataFrame:
        return curate_daily_prices(self.scanned, keep_keys=True)

    @cached_property
    def curated(self) -> DataFrame:
        return self.curated_with_keys.select(*CURATED_COLUMNS)

    @cached_property
    def run_verdicts(self) -> DataFrame:
        """The bar gate over every landed line of each run (no load window)."""
        return quality.ohlc_quality_gate(self.curated_with_keys)

    @cached_property
    def validated(self) -> DataFrame:
        return calendar.validate_load_requests(self.loads)

    @cached_property
    def valid_loads(self) -> DataFrame:
        return calendar.valid_loads(self.loads)

    @cached_property
    def candidates_with_keys(self) -> DataFrame:
        return calendar.load_candidates(self.curated_with_keys, self.valid_loads)

    @cached_property
    def candidates(self) -> DataFrame:
        return self.candidates_with_keys.select(*CURATED_COLUMNS, "mode")

    @cached_property
    def candidate_verdicts(self) -> DataFrame:
        """The bar gate over each valid load's candidates; loads without candidates fail."""
        return quality.ohlc_quality_gate(self.candidates_with_keys, runs=self.valid_loads)

    @cached_property
    def grid(self) -> DataFrame:
        return calendar.symbol_day_grid(self.valid_loads)

    @cached_property
    def passing(self) -> DataFrame:
        return serving.passing_rows(self.curated, self.run_verdicts)

    @cached_property
    def versions(self) -> DataFrame:
        return bars.bar_versions(self.published, self.passing)

    @cached_property
    def merged(self) -> DataFrame:
        return bars.merge_daily_bars(self.versions)


class QuoteFlow:
    """Polled quote responses: classify, extract, normalise and gate per poller run.

    ``responses`` replaces the quote_responses table, for stream micro-batches.
    """

    def __init__(self, spark: SparkSession, root: str, now: str = DEFAULT_NOW, responses: DataFrame | None = None):
        self.spark = configure(spark)
        self.root = root
        self.now = now
        if responses is not None:
            self.responses = responses

    @cached_property
    def responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "quote_responses").filter(F.col("run_id").isNotNull())

    @cached_property
    def classified(self) -> DataFrame:
        return quotes.classified_with_quote(self.responses)

    @cached_property
    def run_errors(self) -> DataFrame:
        return monitoring.run_errors(self.classified.select("run_id", "seq", "status"))

    @cached_property
    def error_runs(self) -> DataFrame:
        return self.run_errors.filter(F.col("_err").isNotNull()).select("run_id")

    @cached_property
    def gated_runs(self) -> DataFrame:
        """Runs with no error response; they go through the price gate."""
        return self.run_errors.filter(F.col("_err").isNull()).select("run_id")

    @cached_property
    def extracted(self) -> DataFrame:
        return self.classified.filter(F.col("status") == "ok").select(*quotes.EXTRACTED_COLUMNS)

    @cached_property
    def events(self) -> DataFrame:
        """Normalised events of the gated runs."""
        # gated_runs has one row per run, so the inner join keeps each quote once.
        return normalize_prices(self.extracted.join(self.gated_runs, "run_id", "inner"), self.now)

    @cached_property
    def verdicts(self) -> DataFrame:
        return quality.price_quality_gate(self.events, runs=self.gated_runs)

    @cached_property
    def summary(self) -> DataFrame:
        return monitoring.run_summary(self.run_errors, self.verdicts)

    @cached_property
    def first_landed(self) -> DataFrame:
        return audits.first_landings(self.responses.select("run_id", "landed_at"))


class MonitorFlow:
    """The run log of all jobs and the metrics and alarms derived from it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root
        self.prices = PriceFlow(spark, root)
        self.bars = BarFlow(spark, root)
        self.quotes = QuoteFlow(spark, root)

    @cached_property
    def invocations(self) -> DataFrame:
        return read_table(self.spark, self.root, "invocations")

    @cached_property
    def ingest_log(self) -> DataFrame:
        """One row per run of the two price ingests, all that metrics and their alarms need.

        Written once to the checkpoint folder (reliable checkpoint), because several
        alarms may read it, which also keeps their plans small."""
        ensure_checkpoint_dir(self.spark)
        polled = monitoring.quote_run_log(self.quotes.summary, self.quotes.first_landed)
        pushed = monitoring.event_run_log(self.prices.verdicts, self.prices.first_landed)
        return polled.unionByName(pushed).checkpoint(eager=True)

    @cached_property
    def run_log(self) -> DataFrame:
        """One row per run or refusal of every job."""
        loads = monitoring.load_run_log(self.bars.validated, self.bars.candidate_verdicts)
        return self.ingest_log.unionByName(loads).unionByName(monitoring.refusal_log(self.invocations))

    @cached_property
    def metrics(self) -> DataFrame:
        return monitoring.run_metrics(self.ingest_log)
