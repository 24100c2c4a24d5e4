"""Correcting what was published: releasing quarantined price runs, and withdrawing those of a wrong source.

Both zones, the serving table and the list of withdrawn runs lie in one store, so a run changes its zone in the
same step in which the serving table changes. Doing a correction again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators import quality, serving
from tickwarden.plans.flows import PriceFlow
from tickwarden.plans.runbatch import run_day
from tickwarden.plans.versions import Change, Store
from tickwarden.session import ensure_checkpoint_dir, work_dir

EVENTS_SCHEMA = (
    "run_id string, seq bigint, symbol string, price double, currency string, ts_market string, ts_ingest string, source string"
)
SERVED_SCHEMA = (
    "symbol string, price decimal(38,18), currency string, ts_market timestamp, ts_ingest timestamp, source string, run_id string, seq bigint"
)
WITHDRAWN_SCHEMA = "run_id string"
WRONG_SOURCE, WRONG_SINCE = "relay-7", "2025-12-01T00:00:00Z"


def publish(store: Store, flow: PriceFlow) -> Store:
    """Route all events to the two zones and serve the latest trusted prices; withdrawn runs stay in quarantine."""
    columns = [c.split()[0] for c in EVENTS_SCHEMA.split(", ")]
    verdicts = flow.verdicts.checkpoint()  # both zones need them
    passing = verdicts.filter("ok").select("run_id").join(store.read("withdrawn", WITHDRAWN_SCHEMA), "run_id", "left_anti")
    change = store.change()
    for zone, how in (("curated", "left_semi"), ("quarantine", "left_anti")):
        change.replace(zone, flow.only(passing, how).normalized.select(*columns), run_day())
    served = serving.upsert_latest(flow.snapshot, change.read("curated", EVENTS_SCHEMA))
    change.replace("serving", served, F.lit("all"))
    return change.commit()


def _move(change: Change, runs: DataFrame, source: str, target: str) -> None:
    """Move all events of some runs from one zone to the other, rewriting only the days of these runs."""
    days = [r.day for r in runs.select(run_day().alias("day")).distinct().collect()]
    old = change.store.read(source, EVENTS_SCHEMA, days)
    nothing = runs.select("run_id").limit(0)
    change.add_runs(target, old.join(runs, "run_id", "left_semi"), run_day(), days, nothing, set())
    change.replace(source, old.join(runs, "run_id", "left_anti"), run_day(), parts=days)


def release(store: Store, currencies: tuple[str, ...]) -> tuple[Store, DataFrame]:
    """Judge the quarantined runs again with other allowed currencies, and publish those that now pass.

    Returns the changed store and a row for each run that was in quarantine: whether it was released, the new
    verdict's message, its events and how many of these are served now. Withdrawn runs are left alone.
    """
    held = store.read("quarantine", EVENTS_SCHEMA).join(store.read("withdrawn", WITHDRAWN_SCHEMA), "run_id", "left_anti")
    verdicts = quality.price_quality_gate(held, currencies=currencies).checkpoint()
    passing = verdicts.filter("ok").select("run_id")
    change = store.change()
    _move(change, passing, "quarantine", "curated")
    served = serving.upsert_latest(store.read("serving", SERVED_SCHEMA), held.join(passing, "run_id", "left_semi"))
    change.replace("serving", served, F.lit("all"))
    store = change.commit()
    counts = store.read("serving", SERVED_SCHEMA).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_served"))
    report = verdicts.join(counts, "run_id", "left").select(
        "run_id", F.col("ok").alias("released"), "message", F.col("n_rows").alias("n_events"), F.when(F.col("ok"), F.coalesce("n_served", F.lit(0))).otherwise(0).alias("n_served")
    )
    return store, report


def withdraw(store: Store, snapshot: DataFrame, first_landed: DataFrame, source: str, since: str) -> tuple[Store, DataFrame]:
    """Take back the published runs that landed from ``since`` on and hold an event of a source found to be wrong.

    ``snapshot`` is what was served before any run. Returns the changed store and a row for each symbol that was
    served from a withdrawn run: what was served before, and what is served now, if anything.
    """
    late = first_landed.filter(F.col("first_landed") >= F.lit(since).cast("timestamp")).select("run_id")
    wrong = store.read("curated", EVENTS_SCHEMA).filter(F.col("source") == source).select("run_id").distinct()
    wrong = wrong.join(late, "run_id", "left_semi").checkpoint()
    before = store.read("serving", SERVED_SCHEMA)
    others = store.read("curated", EVENTS_SCHEMA).join(wrong, "run_id", "left_anti")
    change = store.change()
    _move(change, wrong, "curated", "quarantine")
    change.replace("withdrawn", wrong, F.lit(f"{store.version:012}"), parts=[])
    change.replace("serving", serving.serve_after_review(before, snapshot, others.limit(0), wrong, others), F.lit("all"))
    store = change.commit()
    after = store.read("serving", SERVED_SCHEMA).select("symbol", F.col("run_id").alias("new_run_id"), F.col("price").alias("new_price"))
    lost = before.join(wrong, "run_id", "left_semi").select("symbol", F.col("run_id").alias("old_run_id"), F.col("price").alias("old_price"))
    return store, lost.join(after, "symbol", "left")


def release_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Release the quarantined price runs that pass once euros are allowed, too."""
    ensure_checkpoint_dir(spark)
    store = publish(Store(spark, work_dir(spark, "release_quarantine")), PriceFlow(spark, root))
    return release(store, (*quality.ALLOWED_CURRENCIES, "EUR"))[1]


def withdraw_source(spark: SparkSession, root: str) -> DataFrame:
    """Withdraw the runs of a wrong source and serve again what would be served without them."""
    ensure_checkpoint_dir(spark)
    flow = PriceFlow(spark, root)
    store = publish(Store(spark, work_dir(spark, "withdraw_source")), flow)
    return withdraw(store, flow.snapshot, flow.first_landed, WRONG_SOURCE, WRONG_SINCE)[1]
