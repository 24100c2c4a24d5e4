"""Routing gated runs and maintaining the latest-price serving table.

The serving table holds one row per symbol: the version with the greatest
``(run_id, seq)``, run ids sorting in arrival order. Picking it is a
``max_by`` aggregation, which Spark computes partially on the map side, so a
symbol that carries a large share of all events does not pile up in one task.
Because the order is total and the pick is a maximum, replaying runs or
merging them in another order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.numbers import served_decimal
from tickwarden.functions.text import clean_upper
from tickwarden.functions.times import iso_to_timestamp

SERVED_COLUMNS = ("symbol", "price", "currency", "ts_market", "ts_ingest", "source", "run_id", "seq")
EVENT_COLUMNS = ("symbol", "price", "currency", "ts_market", "ts_ingest", "source", "run_id", "seq")


def route(rows: DataFrame, verdicts: DataFrame, pass_zone: str, fail_zone: str) -> DataFrame:
    """Each row with the zone of its run: ``pass_zone`` when the run passed, else ``fail_zone``.

    The verdict table has one small row per run. Adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and otherwise runs a
    shuffle join, splitting skewed runs.
    """
    v = verdicts.select("run_id", F.col("ok").alias("_ok"))
    zone = F.when(F.col("_ok"), F.lit(pass_zone)).otherwise(F.lit(fail_zone))
    return rows.join(v, "run_id", "left").withColumn("zone", zone).drop("_ok")


def passing_rows(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of runs whose verdict is ok.

    The verdict table has one row per run, so an inner join on run_id keeps each
    row at most once. It is written as an inner join rather than a semi join
    because Spark pushes semi joins below aggregations; here that would
    separate the branch from the gate's own scan and dedup shuffle, which are
    otherwise computed once and reused by both.
    """
    return rows.join(verdicts.filter("ok").select("run_id"), "run_id", "inner")


def latest_by_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all columns kept."""
    payload = [c for c in df.columns if c not in keys]
    pick = F.max_by(F.struct(*payload), F.struct(*order))
    return df.groupBy(*keys).agg(pick.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in payload])


def latest_trusted_prices(passing_events: DataFrame) -> DataFrame:
    """Latest event per symbol among events of passing runs, values as normalised."""
    return latest_by_key(passing_events.select(*EVENT_COLUMNS), ["symbol"], ["run_id", "seq"]).select(
        *EVENT_COLUMNS
    )


def typed_events(events: DataFrame) -> DataFrame:
    """Normalised events in served types: price decimal(38,18), timestamps as UTC instants."""
    return events.select(
        "symbol",
        served_decimal(F.col("price")).alias("price"),
        "currency",
        iso_to_timestamp(F.col("ts_market")).alias("ts_market"),
        iso_to_timestamp(F.col("ts_ingest")).alias("ts_ingest"),
        "source",
        "run_id",
        F.col("seq").cast("bigint").alias("seq"),
    )


def upsert_latest(snapshot: DataFrame, passing_events: DataFrame) -> DataFrame:
    """The serving table after upserting passing events into ``snapshot``.

    Snapshot rows are copied unchanged; each symbol keeps the candidate with the
    greatest (run_id, seq), so symbols without new events keep their row.
    """
    candidates = snapshot.select(*SERVED_COLUMNS).unionByName(typed_events(passing_events))
    return latest_by_key(candidates, ["symbol"], ["run_id", "seq"]).select(*SERVED_COLUMNS)


def serve_after_review(
    served: DataFrame, snapshot: DataFrame, passing_events: DataFrame, reviewed: DataFrame, others: DataFrame
) -> DataFrame:
    """The serving table after the runs in ``reviewed`` (run_id) were judged again.

    ``passing_events`` are those of newly judged runs, ``others`` the passing events of all runs that keep their
    verdict, and ``snapshot`` is what was served before any of them. Rows that came from a reviewed run go. Only
    if that leaves a symbol with nothing as new to serve, the other runs are searched for its next best event.
    """
    reviewed = reviewed.select("run_id").distinct()
    lost = served.join(reviewed, "run_id", "left_semi").select("symbol", F.col("run_id").alias("_lost"))
    table = upsert_latest(served.join(reviewed, "run_id", "left_anti"), passing_events)
    older = F.col("run_id").isNull() | (F.col("run_id") < F.col("_lost"))
    orphans = lost.join(table.select("symbol", "run_id"), "symbol", "left").filter(older).select("symbol")
    if orphans.isEmpty():
        return table
    found = others.join(orphans, "symbol", "left_semi")
    return upsert_latest(table.unionByName(snapshot.select(*SERVED_COLUMNS).join(orphans, "symbol", "left_semi").select(*SERVED_COLUMNS)), found)


def serve_decimal_prices(served: DataFrame, symbols: list[str]) -> DataFrame:
    """Served rows for a list of symbols; each is stripped and upper-cased first.

    The list is a lookup parameter, so it is a literal IN filter that Spark can
    push into the scan of a stored serving table.
    """
    wanted = F.array(*[clean_upper(F.lit(s)) for s in symbols]) if symbols else F.array().cast("array<string>")
    return served.filter(F.array_contains(wanted, F.col("symbol")))


def price_as_of(snapshot: DataFrame, passing_events: DataFrame, first_landed: DataFrame, at: str) -> DataFrame:
    """The serving table as it stood at ``at``: only runs whose first landing is at or before it.

    ``first_landed`` has one row per run: run_id, first_landed.
    """
    landed = first_landed.filter(F.col("first_landed") <= F.to_timestamp(F.lit(at))).select("run_id")
    # One row per run: an inner join keeps each event at most once (see passing_rows).
    return upsert_latest(snapshot, passing_events.join(landed, "run_id", "inner"))


def prices_at(lookups: DataFrame, snapshot: DataFrame, passing_events: DataFrame, first_landed: DataFrame) -> DataFrame:
    """What was served for each lookup's symbol when it asked: the row that ``price_as_of`` gives for that instant.

    ``lookups`` has lookup_id, symbol and asked_at; the other inputs are those of ``price_as_of``. All instants are
    answered in one pass: a run's newest event of a symbol counts from the run's landing, and the greatest one
    so far is served. The running maximum is taken within each hour of a symbol, and over the hours on a table of
    one row each, so no task holds the whole history of a symbol.
    """
    served = F.struct("run_id", "seq", "price", "ts_market", "ts_ingest")
    runs = passing_events.groupBy("run_id", "symbol").agg(F.max("seq").alias("seq"))
    newest = typed_events(passing_events.join(runs, ["run_id", "symbol", "seq"])).join(first_landed, "run_id")
    hour = lambda ts: F.date_trunc("hour", ts).alias("_hour")
    events = newest.select("symbol", F.col("first_landed").alias("_at"), hour("first_landed"), served.alias("_row"))
    asked = lookups.select(clean_upper(F.col("symbol")).alias("symbol"), F.col("asked_at").alias("_at"), hour("asked_at"), "lookup_id")

    both = events.unionByName(asked, allowMissingColumns=True)
    within = Window.partitionBy("symbol", "_hour").orderBy("_at")  # rows of the same instant see each other
    hours = both.groupBy("symbol", "_hour").agg(F.max("_row").alias("_last"))
    earlier = Window.partitionBy("symbol").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select(F.col("symbol").alias("_of"), F.col("_hour").alias("_in"), F.max("_last").over(earlier).alias("_before"))
    start = snapshot.select("symbol", served.alias("_start"))
    found = (
        both.withColumn("_now", F.max("_row").over(within))
        .filter(F.col("lookup_id").isNotNull())
        .join(before, F.col("symbol").eqNullSafe(F.col("_of")) & (F.col("_hour") == F.col("_in")))
        .join(start, "symbol", "left")
        .withColumn("_row", F.greatest("_now", "_before", "_start"))
    )
    age = F.floor((F.unix_micros("_at") - F.unix_micros("_row.ts_ingest")) / F.lit(1_000_000)).cast("bigint")
    return found.select("lookup_id", "symbol", "_row.price", "_row.ts_market", "_row.run_id", "_row.seq", age.alias("age_seconds"))


def symbol_staleness(served: DataFrame, now: str, max_age_seconds: int) -> DataFrame:
    """Age of each served symbol's latest ingest relative to ``now``; stale above ``max_age_seconds``."""
    micros = F.unix_micros(F.to_timestamp(F.lit(now))) - F.unix_micros(F.col("ts_ingest"))
    age = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return served.select("symbol", "ts_ingest", age.alias("age_seconds")).withColumn(
        "stale", F.col("age_seconds") > F.lit(max_age_seconds)
    )


def latest_price_history(versions: DataFrame) -> DataFrame:
    """Every served version per symbol with the version that replaced it.

    ``versions``: symbol, run_id, seq, price (double). A version's successor is
    the next one of its run; after a run's last one it is the first of the
    symbol's next run that day, and after a day's last run the first of the next
    day. Runs and days are ordered on tables of one row per (symbol, run) and
    (symbol, day), so no window holds more than one run's events of a symbol.
    """
    v = versions.select("symbol", "run_id", "seq", "price")
    # Run ids start with their yyyyMMdd stamp.
    runs = v.groupBy("symbol", "run_id").agg(F.min("seq").alias("seq")).withColumn("_day", F.substring("run_id", 1, 8))
    first = F.struct("run_id", "seq")
    days = runs.groupBy("symbol", "_day").agg(F.min(first).alias("_first"))
    next_days = days.select("symbol", "_day", F.lead("_first").over(Window.partitionBy("symbol").orderBy("_day")).alias("_next_day"))
    next_runs = runs.withColumn("_next_run", F.lead(first).over(Window.partitionBy("symbol", "_day").orderBy("run_id")))
    after = next_runs.join(next_days, ["symbol", "_day"]).select(
        "symbol", "run_id", F.coalesce("_next_run", "_next_day").alias("_after")
    )
    within = v.withColumn("_next", F.lead("seq").over(Window.partitionBy("symbol", "run_id").orderBy("seq")))
    last = F.col("_next").isNull()
    return within.join(after, ["symbol", "run_id"], "left").select(
        "symbol",
        "run_id",
        "seq",
        "price",
        F.when(last, F.col("_after.run_id")).otherwise(F.col("run_id")).alias("next_run_id"),
        F.when(last, F.col("_after.seq")).otherwise(F.col("_next")).alias("next_seq"),
        (last & F.col("_after").isNull()).alias("current"),
    )
