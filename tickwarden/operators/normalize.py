"""Normalising price events and curating daily bars.

Both are single projections over a scan: they keep one row per landed line,
so quarantined runs can be replayed exactly, and they never throw on bad
values; a value that cannot be read becomes null and fails the gate instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.numbers import to_finite_double, to_truncated_bigint
from tickwarden.functions.text import clean_upper

# Clock used for absent or empty event timestamps unless the caller passes one.
DEFAULT_NOW = "2026-01-01T00:00:00.000000Z"

NORMALIZED_COLUMNS = ("run_id", "seq", "symbol", "price", "currency", "ts_market", "ts_ingest", "source")
CURATED_COLUMNS = (
    "run_id",
    "seq",
    "symbol",
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "currency",
    "ts_market",
    "ts_ingest",
    "source",
)
# Column order of the published analytics table.
CATALOG_COLUMNS = (
    "symbol",
    "date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "currency",
    "ts_market",
    "ts_ingest",
    "source",
)


def normalize_prices(scanned: DataFrame, now: str = DEFAULT_NOW, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curated price records: clean symbol and currency, numeric price, defaults for absent fields.

    symbol upper(strip) with null kept; price read as decimal number text (NaN,
    infinities and other text give null); currency null -> 'USD'; timestamps
    null or empty -> ``now``; source null -> 'unknown'. Idempotent.
    ``keep`` names extra scan columns (such as landed_at) to carry along.
    """
    default_ts = F.lit(now)
    return scanned.select(
        "run_id",
        "seq",
        clean_upper(F.col("symbol")).alias("symbol"),
        to_finite_double(F.col("price").cast("string")).alias("price"),
        F.coalesce(clean_upper(F.col("currency")), F.lit("USD")).alias("currency"),
        F.coalesce(F.nullif(F.col("ts_market"), F.lit("")), default_ts).alias("ts_market"),
        F.coalesce(F.nullif(F.col("ts_ingest"), F.lit("")), default_ts).alias("ts_ingest"),
        F.coalesce(F.col("source"), F.lit("unknown")).alias("source"),
        *keep,
    )


def curate_daily_prices(scanned: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Curated bars: clean symbol and currency, numeric prices, integer volume.

    Prices are decimal number text as double (non-numbers, NaN and infinities
    give null); volume is truncated toward zero to bigint (null outside its
    range); only currency and source get defaults. With ``keep_keys`` the
    line's ``corrupt`` flag and ``keys`` travel along for the required-field rule.
    """
    extra = ["corrupt", "keys"] if keep_keys else []
    return scanned.select(
        "run_id",
        "seq",
        clean_upper(F.col("symbol")).alias("symbol"),
        "date",
        *[to_finite_double(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        to_truncated_bigint(F.col("volume")).alias("volume"),
        F.coalesce(clean_upper(F.col("currency")), F.lit("USD")).alias("currency"),
        "ts_market",
        "ts_ingest",
        F.coalesce(F.col("source"), F.lit("unknown")).alias("source"),
        *extra,
    )


def ohlc_daily(curated: DataFrame) -> DataFrame:
    """Analytics-layer bar rows: a one-to-one copy of curated bars in catalog column order."""
    return curated.select("run_id", "seq", *CATALOG_COLUMNS)


def sort_daily_prices(scanned: DataFrame) -> DataFrame:
    """Position of each raw bar line in its run after the stable sort on raw (symbol, date).

    Text compares in binary order with nulls first; seq breaks ties, which makes the sort stable.
    Lines are numbered within their run and symbol, and the line counts of the run's smaller symbols
    are added, so no task sorts a whole run.
    """
    keys = scanned.select("run_id", "seq", "symbol", "date")
    within = Window.partitionBy("run_id", "symbol").orderBy(F.col("date").asc_nulls_first(), "seq")
    before = Window.partitionBy("run_id").orderBy(F.col("symbol").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = keys.groupBy("run_id", "symbol").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("run_id").alias("_run"), F.col("symbol").alias("_symbol"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    same = F.col("run_id").eqNullSafe(F.col("_run")) & F.col("symbol").eqNullSafe(F.col("_symbol"))
    return keys.withColumn("_local", F.row_number().over(within)).join(offsets, same).select(
        "run_id", "seq", (F.col("_local") + F.col("_offset")).cast("bigint").alias("pos")
    )
