"""Provider quote responses: labelling each response and extracting usable quotes.

The poller lands one response per requested symbol and run. A response is
usable only when it holds a quote with a price; throttle notes, provider
errors, HTTP failures and unreadable bodies mark the whole run as an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.json import parse_object
from tickwarden.functions.numbers import to_finite_double
from tickwarden.functions.text import clean_upper

# Response outcomes, in the order they are tested.
STATUSES = ("http_error", "malformed", "throttled", "provider_error", "empty", "no_price", "ok")
# Outcomes that make the poller run fail as an error rather than go to the gate.
ERROR_STATUSES = ("http_error", "malformed", "throttled", "provider_error")

_QUOTE = "Global Quote"
_PRICE = "05. price"
_DAY = "07. latest trading day"


def _with_quote(responses: DataFrame) -> DataFrame:
    """Parse the body once; keep the quote's JSON type and its fields as a string map.

    The parsed body comes out of a one-element explode: filters on fields derived
    from it stay above the generator instead of being rewritten by the optimizer
    into one JSON parse per field reference.
    """
    quote = F.col("_obj")[_QUOTE]
    parsed = responses.select("*", F.explode(F.array(parse_object(F.col("body")))).alias("_obj"))
    return parsed.withColumns(
        {"_qtype": F.schema_of_variant(quote), "_quote": F.try_variant_get(quote, "$", "map<string,string>")}
    )


def _status() -> Column:
    obj, qtype, quote = F.col("_obj"), F.col("_qtype"), F.col("_quote")
    price = quote[_PRICE]
    return (
        F.when(F.col("http_status").isNull() | (F.col("http_status") >= 400), "http_error")
        .when(obj.isNull(), "malformed")
        .when(F.map_contains_key(obj, "Note"), "throttled")
        .when(F.map_contains_key(obj, "Error Message"), "provider_error")
        .when(qtype.isNull() | ~qtype.startswith("OBJECT<") | (qtype == "OBJECT<>"), "empty")
        .when(price.isNull() | (price == ""), "no_price")
        .otherwise("ok")
    )


def classify_quote_responses(quote_responses: DataFrame) -> DataFrame:
    """Each response with its outcome: request_id, run_id, seq, status."""
    df = _with_quote(quote_responses.select("request_id", "run_id", "seq", "http_status", "body"))
    return df.select("request_id", "run_id", "seq", _status().alias("status"))


def classified_with_quote(quote_responses: DataFrame) -> DataFrame:
    """Responses with status and the extracted price events' raw fields, in one pass."""
    df = _with_quote(quote_responses)
    day = F.col("_quote")[_DAY]
    return df.select(
        "request_id",
        "run_id",
        "seq",
        "landed_at",
        _status().alias("status"),
        clean_upper(F.col("symbol")).alias("symbol"),
        to_finite_double(F.col("_quote")[_PRICE]).alias("price"),
        F.lit("USD").alias("currency"),
        F.coalesce(F.concat(F.nullif(day, F.lit("")), F.lit("T00:00:00Z")), F.col("ts_ingest")).alias("ts_market"),
        "ts_ingest",
        "source",
    )


EXTRACTED_COLUMNS = ("run_id", "seq", "symbol", "price", "currency", "ts_market", "ts_ingest", "source")


def extract_quotes(quote_responses: DataFrame) -> DataFrame:
    """Usable responses as raw price events of the curated shape; empty and priceless
    responses are skipped."""
    return classified_with_quote(quote_responses).filter(F.col("status") == "ok").select(*EXTRACTED_COLUMNS)
