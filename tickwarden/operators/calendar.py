"""Daily-bar load requests: validation, trading-day windows and candidate selection.

A load asks for the last N weekdays (holidays count as trading days) on or
before ``as_of`` for a list of symbols. The window is computed with date
arithmetic per request row; the symbol-day grid is generated by exploding
each request's own arrays, so no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.text import clean_upper, strip_space
from tickwarden.functions.times import (
    first_of_last_n_weekdays,
    last_weekday_on_or_before,
    real_day,
    weekdays_between,
)

MODES = ("backfill", "incremental")
_MODE_ERROR = "BATCH_MODE must be one of ['backfill', 'incremental']. Got: '"
MIN_DAYS = 2


def validate_load_requests(bar_loads: DataFrame) -> DataFrame:
    """Each request with its normalised mode, day count, error and trading-day window.

    mode is stripped and lower-cased (null means backfill); an unknown mode or a
    window under two days is an error; valid requests get window_start and
    window_end.
    """
    mode = F.coalesce(F.lower(strip_space(F.col("mode"))), F.lit("backfill"))
    df = bar_loads.withColumn("mode", mode)
    days = (
        F.when(F.col("mode") == "backfill", F.col("backfill_days"))
        .when(F.col("mode") == "incremental", F.col("lookback_days"))
        .cast("int")
    )
    df = df.withColumn("days", days)
    error = F.when(
        ~F.col("mode").isin(*MODES), F.concat(F.lit(_MODE_ERROR), F.col("mode"), F.lit("'"))
    ).when(F.col("days") < MIN_DAYS, F.lit(f"days must be >= {MIN_DAYS}"))
    df = df.withColumn("error", error).withColumn("valid", F.col("error").isNull())
    end = F.when(F.col("valid"), last_weekday_on_or_before(F.col("as_of")))
    df = df.withColumn("window_end", end).withColumn(
        "window_start", F.when(F.col("valid"), first_of_last_n_weekdays(F.col("window_end"), F.col("days")))
    )
    return df


VALIDATION_COLUMNS = ("run_id", "mode", "days", "valid", "error", "window_start", "window_end")


def requested_symbols() -> F.Column:
    """A request's symbols stripped and upper-cased, empty ones dropped, repeats once."""
    cleaned = F.transform(F.coalesce(F.col("symbols"), F.array().cast("array<string>")), lambda s: clean_upper(s))
    return F.array_distinct(F.filter(cleaned, lambda s: s.isNotNull() & (s != "")))


def valid_loads(bar_loads: DataFrame) -> DataFrame:
    """Valid requests with their window and normalised symbol list (one small row per load)."""
    return (
        validate_load_requests(bar_loads)
        .filter("valid")
        .select("run_id", "mode", "days", "window_start", "window_end", requested_symbols().alias("req_symbols"))
    )


def symbol_day_grid(loads: DataFrame) -> DataFrame:
    """(run_id, symbol, date) for every requested symbol and window weekday of each valid load."""
    return loads.select(
        "run_id",
        F.explode("req_symbols").alias("symbol"),
        "window_start",
        "window_end",
    ).select("run_id", "symbol", F.explode(weekdays_between(F.col("window_start"), F.col("window_end"))).alias("date"))


def load_candidates(curated: DataFrame, loads: DataFrame) -> DataFrame:
    """Curated bars of each valid load inside its symbols and window, bad dates kept.

    A row is kept when its symbol is requested and its date is null, is not a
    real YYYY-MM-DD day, or is a weekday inside the window. The join is on run and
    symbol, against one small row for each requested symbol.
    """
    day = real_day(F.col("date"))
    in_window = (day >= F.col("window_start")) & (day <= F.col("window_end")) & (F.weekday(day) < 5)
    asked = loads.select("run_id", "mode", "window_start", "window_end", F.explode(F.array_distinct("req_symbols")).alias("symbol"))
    return curated.join(asked, ["run_id", "symbol"]).filter(day.isNull() | in_window).select(*curated.columns, "mode")


def load_coverage(loads: DataFrame, grid: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per valid load: requested symbol-days, those delivered inside the window, and the rest."""
    delivered_keys = candidates.select("run_id", "symbol", F.col("date").alias("_date_text")).distinct()
    g = grid.withColumn("_date_text", F.date_format("date", "yyyy-MM-dd"))
    hit = g.join(delivered_keys, ["run_id", "symbol", "_date_text"], "left_semi")
    expected = grid.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_expected"))
    delivered = hit.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_delivered"))
    out = loads.select("run_id").join(expected, "run_id", "left").join(delivered, "run_id", "left").fillna(0)
    return out.select(
        "run_id",
        F.col("n_expected").cast("bigint").alias("n_expected"),
        F.col("n_delivered").cast("bigint").alias("n_delivered"),
        (F.col("n_expected") - F.col("n_delivered")).cast("bigint").alias("n_missing"),
    )


def trading_calendar(ranges: DataFrame) -> DataFrame:
    """The Monday-to-Friday dates of each inclusive (start, end) range; holidays count as
    trading days and a range with start after end gives no dates."""
    return ranges.select("*", F.explode(weekdays_between(F.col("start"), F.col("end"))).alias("date"))
