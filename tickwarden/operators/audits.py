"""Audits of the landing process: late and repeated landings, ingest latency,
daily symbol counts and the declared price-event contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.json import field_type, parse_object, sorted_keys
from tickwarden.functions.times import iso_parses, iso_to_timestamp, run_stamp_time
from tickwarden.sources.landing import parsed_lines

CONTRACT_KEYS = ("symbol", "price", "currency", "ts_market", "ts_ingest", "source")
_STRING_KEYS = ("symbol", "currency", "ts_market", "ts_ingest", "source")
_NUMBER_TYPES = r"\A(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))\z"


def first_landings(landed: DataFrame) -> DataFrame:
    """run_id and the earliest landed_at of each run."""
    return landed.groupBy("run_id").agg(F.min("landed_at").alias("first_landed"))


def late_arrivals(landed: DataFrame, max_delay_seconds: int = 600) -> DataFrame:
    """Runs whose first landing came more than ``max_delay_seconds`` after their run-id stamp."""
    runs = first_landings(landed).withColumn("run_time", run_stamp_time(F.col("run_id")))
    delay = F.floor((F.unix_micros("first_landed") - F.unix_micros("run_time")) / F.lit(1_000_000)).cast("bigint")
    return runs.select("run_id", "run_time", "first_landed", delay.alias("delay_seconds")).filter(
        F.col("delay_seconds") > max_delay_seconds
    )


def duplicate_landings(landed: DataFrame, dataset: str) -> DataFrame:
    """Runs that landed more than once or hold copied lines.

    Two small aggregations, each with map-side partial aggregation: copies per
    (run_id, seq) and distinct landings per (run_id, landed_at).
    """
    copies = (
        landed.groupBy("run_id", "seq")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("run_id")
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("n_copies"))
    )
    landings = (
        landed.select("run_id", "landed_at")
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("n_landings"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
    )
    return (
        copies.join(landings, "run_id")
        .filter((F.col("n_landings") > 1) | (F.col("n_copies") > 0))
        .select(
            F.lit(dataset).alias("dataset"),
            "run_id",
            F.col("n_landings").cast("bigint"),
            "n_copies",
            "first_landed",
            "last_landed",
        )
    )


def schema_drift(landed: DataFrame, dataset: str) -> DataFrame:
    """Which keys and JSON types the landed lines carry, in how many lines and runs, and since when.

    A line that isn't one JSON object counts under the empty key as 'corrupt'. The lines of a run
    mostly have the same fields, so they are first counted by run and whole list of fields; only these
    few lists are taken apart.
    """
    obj = F.col("_obj")
    spark_type = lambda key: F.coalesce(F.schema_of_variant(obj[key]), F.lit("VOID"))
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    json_type = lambda t: F.coalesce(F.create_map(*(F.lit(x) for pair in names.items() for x in pair))[F.substring_index(t, "<", 1)], F.lit("number"))
    field = lambda key, type: F.struct(key.alias("key"), type.alias("type"))
    fields = F.when(obj.isNull(), F.array(field(F.lit(""), F.lit("corrupt")))).otherwise(
        F.transform(sorted_keys(obj), lambda key: field(key, json_type(spark_type(key))))
    )
    seen = (F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed"))
    shapes = parsed_lines(landed).groupBy("run_id", fields.alias("fields")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")
    )
    in_runs = shapes.select("*", F.explode("fields").alias("field")).groupBy("field", "run_id").agg(F.sum("n_lines").alias("n_lines"), *seen)
    totals = in_runs.groupBy("field").agg(F.sum("n_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_runs"), *seen)
    return totals.select(F.lit(dataset).alias("dataset"), "field.key", "field.type", "n_lines", "n_runs", "first_landed", "last_landed")


def ingest_latency_quantiles(normalized_landed: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per source and UTC landing day: event count and approximate p50/p95/p99 of the delay
    from market time to landing, in seconds.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial on the map side and a hot source does not collect its
    latencies in one task.
    """
    ev = normalized_landed.filter(iso_parses(F.col("ts_market")))
    latency = (F.unix_micros("landed_at") - F.unix_micros(iso_to_timestamp(F.col("ts_market")))) / F.lit(1_000_000.0)
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy)
    agg = ev.groupBy("source", F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(
        "source", "day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def distinct_symbols_daily_approx(normalized_landed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC landing day: exact event count and a HyperLogLog++ estimate of distinct symbols."""
    ev = normalized_landed.filter(F.col("symbol").isNotNull())
    return ev.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"), F.approx_count_distinct("symbol", rsd).cast("bigint").alias("n_symbols")
    )


def audit_price_contract(lines: DataFrame) -> DataFrame:
    """Each landed price line judged against the declared price-event contract.

    Required keys; string types for symbol, currency, timestamps and source; a
    JSON number above 0 for price (null and the NaN/Infinity tokens are wrong
    types); symbol 1 to 10 characters and currency exactly 3, in code points.
    Extra keys are allowed. A line that is not a JSON object breaches 'not_object'.
    """
    obj = F.col("_obj")
    present = {k: F.map_contains_key(obj, k) for k in CONTRACT_KEYS}
    typ = {k: field_type(obj, k) for k in CONTRACT_KEYS}
    text = {k: F.variant_get(obj[k], "$", "string") for k in CONTRACT_KEYS}
    is_string = {k: F.coalesce(typ[k] == "STRING", F.lit(False)) for k in CONTRACT_KEYS}
    price_is_number = F.coalesce(
        typ["price"].rlike(_NUMBER_TYPES) & ~text["price"].isin("NaN", "Infinity", "-Infinity"), F.lit(False)
    )
    right_type = {**{k: is_string[k] for k in _STRING_KEYS}, "price": price_is_number}
    checks = (
        [F.when(~present[k], F.lit(f"missing:{k}")) for k in CONTRACT_KEYS]
        + [F.when(present[k] & ~right_type[k], F.lit(f"type:{k}")) for k in CONTRACT_KEYS]
        + [
            F.when(is_string["symbol"] & ~F.length(text["symbol"]).between(1, 10), F.lit("symbol_length")),
            F.when(is_string["currency"] & (F.length(text["currency"]) != 3), F.lit("currency_length")),
            F.when(price_is_number & (text["price"].try_cast("double") <= 0), F.lit("price_range")),
        ]
    )
    breaches = F.when(obj.isNull(), F.array(F.lit("not_object"))).otherwise(
        F.filter(F.array(*checks), lambda x: x.isNotNull())
    )
    parsed = lines.select("run_id", "seq", parse_object(F.col("payload")).alias("_obj"))
    return parsed.select("run_id", "seq", (F.size(breaches) == 0).alias("ok"), breaches.alias("breaches"))
