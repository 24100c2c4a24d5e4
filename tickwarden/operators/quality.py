"""Quality rules and the all-or-nothing gates.

Every rule is a boolean Column evaluated per row; every gate is one
``groupBy('run_id').agg(...)`` that computes all rule counts in a single pass
(with map-side partial aggregation), after which an ordered ``when`` chain
picks the message of the first failing step. A run's verdict applies to all
its rows: one bad row rejects the whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.text import symbol_breaks_pattern
from tickwarden.functions.times import iso_parses

PRICE_COLUMNS = ("open", "high", "low", "close")
REQUIRED_BAR_FIELDS = ("symbol", "date", "open", "high", "low", "close")
PRICE_NOT_NULL = ("symbol", "price", "currency", "ts_market", "ts_ingest")
BAR_NOT_NULL = ("symbol", "date", "open", "high", "low", "close")
ALLOWED_CURRENCIES = ("USD",)



def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


# ----------------------------------------------------------------------------
# Row rules
# ----------------------------------------------------------------------------


def price_rule_breaks() -> list[tuple[str, Column]]:
    """The per-row rules of the price gate, in gate order, as (name, breaks) pairs.

    Pattern, range and set rules skip nulls; the null rules catch those.
    """
    sym, price, cur = F.col("symbol"), F.col("price"), F.col("currency")
    return [
        ("symbol_null", sym.isNull()),
        ("symbol_pattern", sym.isNotNull() & symbol_breaks_pattern(sym)),
        ("price_null", price.isNull()),
        ("price_range", price.isNotNull() & (price <= 0)),
        ("currency_null", cur.isNull()),
        ("currency_set", cur.isNotNull() & ~cur.isin(*ALLOWED_CURRENCIES)),
        ("ts_market_unparseable", ~iso_parses(F.col("ts_market"))),
        ("ts_ingest_unparseable", ~iso_parses(F.col("ts_ingest"))),
    ]


def ohlc_invariant_breaks() -> Column:
    """True for a bar with all four prices whose ordering low <= open, close <= high fails."""
    o, h, l, c = (F.col(x) for x in PRICE_COLUMNS)
    all_present = o.isNotNull() & h.isNotNull() & l.isNotNull() & c.isNotNull()
    return all_present & ((l > h) | (o < l) | (o > h) | (c < l) | (c > h))


def any_price_null() -> Column:
    return F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()


def price_violations(normalized: DataFrame) -> DataFrame:
    """Each normalised event that breaks a gate rule, with the rules it breaks in gate order."""
    rules = price_rule_breaks()
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (
        normalized.select("run_id", "seq", F.filter(names, lambda x: x.isNotNull()).alias("violations"))
        .filter(F.size("violations") > 0)
    )


# ----------------------------------------------------------------------------
# Gates
# ----------------------------------------------------------------------------


def _with_runs(counts: DataFrame, runs: DataFrame | None) -> DataFrame:
    """Attach runs that have no rows; their counts are 0."""
    if runs is None:
        return counts
    return runs.select("run_id").distinct().join(counts, "run_id", "left")


def price_gate_counts(
    normalized: DataFrame, runs: DataFrame | None = None, currencies: tuple[str, ...] = ALLOWED_CURRENCIES
) -> DataFrame:
    """Per run: row count, unparseable timestamp counts and one count per expectation."""
    exps = {
        "e_symbol_null": F.col("symbol").isNull(),
        "e_symbol_pattern": F.col("symbol").isNotNull() & symbol_breaks_pattern(F.col("symbol")),
        "e_price_null": F.col("price").isNull(),
        "e_price_range": F.col("price").isNotNull() & (F.col("price") <= 0),
        "e_currency_null": F.col("currency").isNull(),
        "e_currency_set": F.col("currency").isNotNull() & ~F.col("currency").isin(*currencies),
        "e_ts_market_null": F.col("ts_market").isNull(),
        "e_ts_ingest_null": F.col("ts_ingest").isNull(),
    }
    counts = normalized.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count(~iso_parses(F.col("ts_market"))).alias("bad_ts_market"),
        _count(~iso_parses(F.col("ts_ingest"))).alias("bad_ts_ingest"),
        *[_count(cond).alias(name) for name, cond in exps.items()],
    )
    return _with_runs(counts, runs).fillna(0)


def price_verdict(counts: DataFrame) -> DataFrame:
    """The ordered guards and expectations of the price gate over ``price_gate_counts``."""
    exp_cols = [c for c in counts.columns if c.startswith("e_")]
    k = sum((F.col(c) > 0).cast("int") for c in exp_cols)
    n = F.col("n_rows")
    message = (
        F.when(n == 0, "No records to validate")
        .when(F.col("bad_ts_market") > 0, "ts_market contains unparseable timestamps")
        .when(F.col("bad_ts_ingest") > 0, "ts_ingest contains unparseable timestamps")
        .when(k > 0, F.format_string("FAIL: %d expectations failed", k))
        .otherwise("PASS")
    )
    return counts.select("run_id", n.cast("bigint").alias("n_rows"), (message == "PASS").alias("ok"), message.alias("message"))


def price_quality_gate(
    normalized: DataFrame, runs: DataFrame | None = None, currencies: tuple[str, ...] = ALLOWED_CURRENCIES
) -> DataFrame:
    """One verdict per price run: run_id, n_rows, ok, message.

    ``runs`` (a DataFrame with run_id) adds runs that delivered no rows, which
    fail with 'No records to validate'.
    """
    return price_verdict(price_gate_counts(normalized, runs, currencies))


def ohlc_gate_counts(curated: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Per bar run: row count, required-field presence and the counts behind every gate step.

    ``curated`` must carry ``corrupt`` and ``keys`` (curate_daily_prices with keep_keys).
    """
    present = {
        f"has_{k}": F.bool_or(~F.col("corrupt") & F.array_contains(F.col("keys"), k)) for k in REQUIRED_BAR_FIELDS
    }
    exps = {
        "e_symbol_null": F.col("symbol").isNull(),
        "e_symbol_pattern": F.col("symbol").isNotNull() & symbol_breaks_pattern(F.col("symbol")),
        "e_date_null": F.col("date").isNull(),
        **{f"e_{c}_null": F.col(c).isNull() for c in PRICE_COLUMNS},
        **{f"e_{c}_range": F.col(c).isNotNull() & (F.col(c) <= 0) for c in PRICE_COLUMNS},
    }
    counts = curated.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.coalesce(cond, F.lit(False)).alias(name) for name, cond in present.items()],
        _count(any_price_null()).alias("non_numeric"),
        _count(ohlc_invariant_breaks()).alias("invariant"),
        _count(~iso_parses(F.col("date"))).alias("bad_date"),
        _count(
            F.col("volume").isNull() | ~iso_parses(F.col("ts_market")) | ~iso_parses(F.col("ts_ingest"))
        ).alias("bad_volume_or_ts"),
        *[_count(cond).alias(name) for name, cond in exps.items()],
    )
    counts = _with_runs(counts, runs)
    return counts.fillna(0).fillna(False)


def missing_fields(counts: DataFrame) -> Column:
    """Required bar fields no line of the run carries, in required order."""
    names = F.array(*[F.when(~F.col(f"has_{k}"), F.lit(k)) for k in REQUIRED_BAR_FIELDS])
    return F.filter(names, lambda x: x.isNotNull())


def ohlc_verdict(counts: DataFrame) -> DataFrame:
    """The ordered guards and expectations of the bar gate over ``ohlc_gate_counts``."""
    exp_cols = [c for c in counts.columns if c.startswith("e_")]
    k = sum((F.col(c) > 0).cast("int") for c in exp_cols)
    missing = missing_fields(counts)
    quoted = F.array_join(F.transform(missing, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", ")
    n = F.col("n_rows")
    message = (
        F.when(n == 0, "No records to validate")
        .when(F.size(missing) > 0, F.concat(F.lit("Missing columns: ["), quoted, F.lit("]")))
        .when(F.col("non_numeric") > 0, "OHLC contains non-numeric values")
        .when(F.col("invariant") > 0, F.format_string("OHLC invariant failed for %d rows", F.col("invariant")))
        .when(F.col("bad_date") > 0, "date contains unparseable timestamps")
        .when(k > 0, F.format_string("FAIL: %d expectations failed", k))
        .when(F.col("bad_volume_or_ts") > 0, "volume or timestamps missing or invalid")
        .otherwise("PASS")
    )
    return counts.select("run_id", n.cast("bigint").alias("n_rows"), (message == "PASS").alias("ok"), message.alias("message"))


def ohlc_quality_gate(curated: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """One verdict per bar run: run_id, n_rows, ok, message."""
    return ohlc_verdict(ohlc_gate_counts(curated, runs))


# ----------------------------------------------------------------------------
# Rule reports (per run, and per run and column)
# ----------------------------------------------------------------------------


def _per_column(df: DataFrame, dataset: str, rules: dict[str, Column]) -> DataFrame:
    """Count rows and per-column breaks per run in one aggregation, then unpivot to long form."""
    agg = df.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[_count(cond).alias(f"v_{name}") for name, cond in rules.items()]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("column"), F.col(f"v_{name}").alias("n_violations")) for name in rules])
    )
    return agg.select(F.lit(dataset).alias("dataset"), "run_id", "n_rows", stacked.alias("_c")).select(
        "dataset",
        "run_id",
        F.col("_c.column").alias("column"),
        "n_rows",
        F.col("_c.n_violations").alias("n_violations"),
        (F.col("_c.n_violations") == 0).alias("success"),
    )


def check_not_null(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Nulls per (dataset, run_id, column) over normalised prices and curated bars."""
    return _per_column(prices, "prices", {c: F.col(c).isNull() for c in PRICE_NOT_NULL}).unionByName(
        _per_column(bars, "bars", {c: F.col(c).isNull() for c in BAR_NOT_NULL})
    )


def check_price_range(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Non-null prices at or below zero per (dataset, run_id, column)."""
    return _per_column(prices, "prices", {"price": F.col("price") <= 0}).unionByName(
        _per_column(bars, "bars", {c: F.col(c) <= 0 for c in PRICE_COLUMNS})
    )


def check_timestamps(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Missing or unparseable ISO-8601 values per (dataset, run_id, column)."""
    return _per_column(
        prices, "prices", {c: ~iso_parses(F.col(c)) for c in ("ts_market", "ts_ingest")}
    ).unionByName(_per_column(bars, "bars", {"date": ~iso_parses(F.col("date"))}))


def _per_run(df: DataFrame, breaks: Column) -> DataFrame:
    return df.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"), _count(breaks).alias("n_violations")).withColumn(
        "success", F.col("n_violations") == 0
    )


def check_symbol_pattern(prices: DataFrame, bars: DataFrame) -> DataFrame:
    """Non-null symbols outside the pattern per (dataset, run_id)."""
    breaks = F.col("symbol").isNotNull() & symbol_breaks_pattern(F.col("symbol"))
    return (
        _per_run(prices, breaks)
        .select(F.lit("prices").alias("dataset"), "*")
        .unionByName(_per_run(bars, breaks).select(F.lit("bars").alias("dataset"), "*"))
    )


def check_currency_set(prices: DataFrame) -> DataFrame:
    """Non-null normalised currencies outside the allowed set, per price run."""
    cur = F.col("currency")
    return _per_run(prices, cur.isNotNull() & ~cur.isin(*ALLOWED_CURRENCIES))


def check_numeric(bars: DataFrame) -> DataFrame:
    """Bars with any of the four prices missing or not finite, per bar run."""
    return _per_run(bars, any_price_null())


def check_ohlc_invariants(bars: DataFrame) -> DataFrame:
    """Bars breaking low <= open, close <= high (all prices present), per bar run."""
    return _per_run(bars, ohlc_invariant_breaks())


def check_required_columns(bars_with_keys: DataFrame) -> DataFrame:
    """Required bar fields absent from every non-corrupt line of a run."""
    present = [
        F.coalesce(F.bool_or(~F.col("corrupt") & F.array_contains(F.col("keys"), k)), F.lit(False)).alias(f"has_{k}")
        for k in REQUIRED_BAR_FIELDS
    ]
    agg = bars_with_keys.groupBy("run_id").agg(*present)
    missing = missing_fields(agg)
    return agg.select("run_id", missing.alias("missing"), (F.size(missing) == 0).alias("success"))


def check_non_empty(runs: DataFrame) -> DataFrame:
    """Per (dataset, run_id) with an ``n_rows`` column: fail runs that delivered no rows."""
    return runs.select(
        "dataset",
        "run_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.when(F.col("n_rows") == 0, 1).otherwise(0).cast("bigint").alias("n_violations"),
        (F.col("n_rows") > 0).alias("success"),
    )
