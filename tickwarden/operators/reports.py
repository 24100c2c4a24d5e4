"""Tables that readers of published prices build on: features for prediction and a symbol overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREND_BARS = 20
YEAR_DAYS = 364


def bar_features(published: DataFrame) -> DataFrame:
    """Returns, trend, volatility and the next return (the label) of each published bar.

    A series is the bars of one symbol in one currency by date, one row per trading
    day at most, so its window is bounded by the calendar. Steps count bars. A value
    is null when a bar or return it needs is missing or it would divide by a close
    that isn't above 0. Only ``next_return`` looks ahead.
    """
    series = Window.partitionBy("symbol", "currency").orderBy("date")
    recent = series.rowsBetween(1 - TREND_BARS, 0)
    change = lambda later, earlier: F.when(earlier > 0, later / earlier - 1)
    close = F.col("close")
    whole = lambda column, value: F.when(F.count(column).over(recent) == TREND_BARS, value.over(recent))
    returns = published.select(
        "symbol",
        "date",
        "currency",
        "close",
        change(close, F.lag("close", 1).over(series)).alias("return_1"),
        change(close, F.lag("close", 5).over(series)).alias("return_5"),
        whole("close", F.avg("close")).alias("mean_close_20"),
        change(F.lead("close").over(series), close).alias("next_return"),
    )
    return returns.select(
        "symbol",
        "date",
        "currency",
        "close",
        "return_1",
        "return_5",
        "mean_close_20",
        whole("return_1", F.stddev_samp("return_1")).alias("volatility_20"),
        "next_return",
    )


def symbol_overview(served: DataFrame, published: DataFrame) -> DataFrame:
    """Each served price with the close before it and the range of the past year.

    Only bars of the same symbol and currency dated before the price's UTC day count.
    Symbols without such bars stay, with nulls.
    """
    bars = published.select("symbol", "currency", "date", "high", "low", "close")
    day = F.to_date("ts_market")
    in_year = F.col("date") >= F.date_sub(day, YEAR_DAYS)
    price = served.select("symbol", "price", "currency", "ts_market")
    earlier = price.join(bars, ["symbol", "currency"], "left").withColumn("date", F.when(F.col("date") < day, F.col("date")))
    found = earlier.groupBy("symbol", "price", "currency", "ts_market").agg(
        F.max("date").alias("prev_date"),
        F.max_by("close", "date").alias("prev_close"),
        F.max(F.when(in_year, F.col("high"))).alias("high_52w"),
        F.min(F.when(in_year, F.col("low"))).alias("low_52w"),
    )
    close = F.col("prev_close")
    change = F.when(close > 0, (F.col("price").cast("double") - close) / close * 100)
    return found.select(*price.columns, "prev_date", "prev_close", change.alias("change_pct"), "high_52w", "low_52w")
