"""Reading the landing and serving tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read, one Parquet dataset each under a common root.
TABLES = (
    "price_events",
    "quote_responses",
    "bar_loads",
    "daily_bars_raw",
    "invocations",
    "latest_snapshot",
    "ohlc_published",
    "quote_polls",
    "price_lookups",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table as a DataFrame; column pruning and filters reach the Parquet scan."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {TABLES}")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
