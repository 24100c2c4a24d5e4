"""Daily bars: roll-up from ticks, merge into the published table, revisions, gaps,
reconciliation and a next-close forecast.

Bars are keyed by (symbol, date), a fine-grained key, so merges are hash
aggregations with map-side partial aggregation and never hold one symbol's
history in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.times import iso_to_timestamp, real_day, weekdays_between
from tickwarden.operators.normalize import CATALOG_COLUMNS
from tickwarden.operators.serving import latest_by_key

PUBLISHED_COLUMNS = (*CATALOG_COLUMNS, "run_id")


def _timed(events: DataFrame, name: str) -> DataFrame:
    """Events that have a market time, with it as the timestamp column ``name``.

    The time comes out of a one-element explode, so it is read once per event: filters on it or on its day stay
    above, where the optimizer would otherwise repeat all of its parsing for each mention of the text.
    """
    return events.withColumn(name, F.explode(F.array(iso_to_timestamp(F.col("ts_market"))))).filter(F.col(name).isNotNull())


def ticks_to_daily_bars(passing_events: DataFrame) -> DataFrame:
    """Open, high, low, close and tick count per symbol and UTC day of ts_market.

    Open and close are the prices of the least and greatest (time, run_id, seq);
    events carry no size, so volume is 0.
    """
    ev = _timed(passing_events.select("symbol", "price", "run_id", "seq", "ts_market"), "_t")
    order = F.struct("_t", "run_id", "seq")
    return ev.groupBy("symbol", F.to_date("_t").alias("day")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.lit(0).cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"),
    )


def typed_bar_versions(curated_passing: DataFrame) -> DataFrame:
    """Curated bars of passing runs in published types; rows without a real date are dropped."""
    return (
        curated_passing.select(
            "symbol",
            real_day(F.col("date")).alias("date"),
            "open",
            "high",
            "low",
            "close",
            "volume",
            "currency",
            iso_to_timestamp(F.col("ts_market")).alias("ts_market"),
            iso_to_timestamp(F.col("ts_ingest")).alias("ts_ingest"),
            "source",
            "run_id",
            F.col("seq").cast("bigint").alias("seq"),
        ).filter(F.col("date").isNotNull())
    )


def bar_versions(published: DataFrame, curated_passing: DataFrame) -> DataFrame:
    """All versions of each (symbol, date): published rows (seq -1) and typed passing bars."""
    pub = published.select(*PUBLISHED_COLUMNS, F.lit(-1).cast("bigint").alias("seq"))
    return pub.unionByName(typed_bar_versions(curated_passing))


def merge_daily_bars(versions: DataFrame) -> DataFrame:
    """One row per (symbol, date): the version of the greatest run_id, then greatest seq."""
    return latest_by_key(versions, ["symbol", "date"], ["run_id", "seq"]).select(*PUBLISHED_COLUMNS)


def bar_revisions(versions: DataFrame) -> DataFrame:
    """(symbol, date) keys whose versions hold more than one distinct OHLCV tuple."""
    tup = F.struct("open", "high", "low", "close", "volume")
    agg = versions.groupBy("symbol", "date").agg(
        F.count_distinct(tup).alias("n_versions"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.min_by("close", F.struct("run_id", (-F.col("seq")).alias("neg_seq"))).alias("first_close"),
        F.max_by("close", F.struct("run_id", "seq")).alias("last_close"),
    )
    return agg.filter(F.col("n_versions") > 1).select(
        "symbol", "date", F.col("n_versions").cast("bigint"), "first_run_id", "last_run_id", "first_close", "last_close"
    )


def bar_gaps(published: DataFrame) -> DataFrame:
    """Weekdays strictly between each symbol's first and last bar that have no bar."""
    span = published.groupBy("symbol").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = span.select(
        "symbol", F.explode(weekdays_between(F.date_add("_lo", 1), F.date_sub("_hi", 1))).alias("date")
    )
    return days.join(published.select("symbol", "date"), ["symbol", "date"], "left_anti")


def reconcile_ticks_with_bars(tick_bars: DataFrame, published: DataFrame) -> DataFrame:
    """Tick roll-ups beside the provider's merged bars for the same symbol and day."""
    t = tick_bars.select(
        "symbol",
        F.col("day").alias("date"),
        F.col("low").alias("tick_low"),
        F.col("high").alias("tick_high"),
        F.col("close").alias("tick_close"),
    )
    b = published.select(
        "symbol", "date", F.col("low").alias("bar_low"), F.col("high").alias("bar_high"), F.col("close").alias("bar_close")
    )
    out = t.join(b, ["symbol", "date"])
    return out.withColumn(
        "outside", F.coalesce((F.col("tick_low") < F.col("bar_low")) | (F.col("tick_high") > F.col("bar_high")), F.lit(False))
    )


def complete_history(published: DataFrame, tick_bars: DataFrame) -> DataFrame:
    """Published bars, and on weekdays without one the bar rolled up from ticks; ``origin`` tells them apart.

    Bars are taken whole. Tick bars have no volume, since events carry no size, and are in USD, the only
    currency that trusted events have.
    """
    columns = ("symbol", "date", "open", "high", "low", "close", "volume", "currency")
    provided = published.select(*columns, F.lit("provider").alias("origin"))
    ticks = tick_bars.filter(F.weekday("day") < 5).select(
        "symbol",
        F.col("day").alias("date"),
        "open",
        "high",
        "low",
        "close",
        F.lit(None).cast("bigint").alias("volume"),
        F.lit("USD").alias("currency"),
        F.lit("ticks").alias("origin"),
    )
    return provided.unionByName(ticks.join(published.select("symbol", "date"), ["symbol", "date"], "left_anti").select(*provided.columns))


def next_weekday(d: F.Column) -> F.Column:
    wd = F.weekday(d)
    return F.when(wd == 4, F.date_add(d, 3)).when(wd == 5, F.date_add(d, 2)).otherwise(F.date_add(d, 1))


def forecast_next_close(published: DataFrame, half_life: float = 20.0) -> DataFrame:
    """Next trading-day close per symbol from a drift model on all its daily log returns.

    A return weighs half as much as one ``half_life`` days later. The weighted mean is the drift and
    the weighted standard deviation the daily volatility; the prediction is last_close * exp(drift)
    with a band of +-1.96 volatilities. One symbol's bars are one row per trading day, so its
    window is bounded by the calendar.
    """
    symbol = Window.partitionBy("symbol")
    closes = published.select("symbol", "date", "close").filter(F.col("close") > 0)
    age = F.date_diff(F.max("date").over(symbol), F.col("date"))
    rets = closes.withColumns(
        {"_ret": F.log(F.col("close") / F.lag("close").over(symbol.orderBy("date"))), "_age": age}
    ).withColumn("_weight", F.when(F.col("_ret").isNotNull(), F.pow(F.lit(0.5), F.col("_age") / half_life)))
    mean = F.sum(F.col("_weight") * F.col("_ret")) / F.sum("_weight")
    square = F.sum(F.col("_weight") * F.col("_ret") * F.col("_ret")) / F.sum("_weight")
    agg = rets.groupBy("symbol").agg(
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
        F.count("_ret").alias("n_returns"),
        mean.alias("drift"),
        F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))).alias("volatility"),
    )
    drift = F.coalesce(F.col("drift"), F.lit(0.0))
    vol = F.coalesce(F.col("volatility"), F.lit(0.0))
    return agg.select(
        "symbol",
        "last_date",
        "last_close",
        next_weekday(F.col("last_date")).alias("next_date"),
        (F.col("last_close") * F.exp(drift)).alias("predicted_close"),
        (F.col("last_close") * F.exp(drift - 1.96 * vol)).alias("lower_close"),
        (F.col("last_close") * F.exp(drift + 1.96 * vol)).alias("upper_close"),
        F.col("n_returns").cast("bigint").alias("n_returns"),
    )


def partial_daily_bars(passing_events: DataFrame) -> DataFrame:
    """Mergeable daily-bar partials of each run: open/close with their ordering keys, high, low, count.

    Partials of disjoint event sets combine with ``combine_daily_bars`` to the
    same bars as ``ticks_to_daily_bars`` over their union.
    """
    ev = _timed(passing_events.select("symbol", "price", "run_id", F.col("seq").cast("bigint").alias("seq"), "ts_market"), "t")
    key = F.struct("t", "run_id", "seq")
    return ev.groupBy("run_id", "symbol", F.to_date("t").alias("day")).agg(
        F.min(key).alias("open_key"),
        F.min_by("price", key).alias("open"),
        F.max(key).alias("close_key"),
        F.max_by("price", key).alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("n_ticks"),
    )


def combine_daily_bars(partials: DataFrame) -> DataFrame:
    """Daily bars from partials: earliest open, latest close, extremes and summed counts."""
    return partials.groupBy("symbol", "day").agg(
        F.min_by("open", "open_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "close_key").alias("close"),
        F.lit(0).cast("bigint").alias("volume"),
        F.sum("n_ticks").cast("bigint").alias("n_ticks"),
    )


def forecast_backtest(published: DataFrame, half_life: float = 20.0) -> DataFrame:
    """Held-out check of ``forecast_next_close``: per symbol, hide its last bar, forecast it
    from the bars before, and report the prediction, the actual close and the error.

    Symbols need at least two earlier bars (one return). The latest-bar pick is a
    ``max_by`` aggregation and the history a semi-anti split on (symbol, date).
    """
    last = published.groupBy("symbol").agg(F.max("date").alias("held_date"), F.max_by("close", "date").alias("actual_close"))
    history = published.join(
        last.select("symbol", F.col("held_date").alias("date")), ["symbol", "date"], "left_anti"
    )
    fc = forecast_next_close(history, half_life).filter(F.col("n_returns") >= 1)
    out = fc.join(last, "symbol")
    err = F.col("predicted_close") - F.col("actual_close")
    return out.select(
        "symbol",
        "held_date",
        "actual_close",
        "predicted_close",
        err.alias("error"),
        (F.abs(err) / F.col("actual_close")).alias("abs_pct_error"),
        ((F.col("actual_close") >= F.col("lower_close")) & (F.col("actual_close") <= F.col("upper_close"))).alias("inside_band"),
        "n_returns",
    )
