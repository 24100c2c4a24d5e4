"""Web-archive revisits: give each "not modified" record the response that it stands for.

A crawler that is told "304 Not Modified" stores only headers. The content is that of the latest
earlier full response for the same page, found by an as-of join on the canonical URL. It counts only if
the validators agree, and the headers sent with the 304 then replace the stored ones, as far as a 304 may.

The as-of join has two levels: within a day of one URL, and over the days of a URL, of which only the
last response counts. Each window thus holds at most the instants of a day or the days of a crawl,
however many records one URL has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 that never replace stored ones: they describe the connection or the missing body.
NOT_UPDATED = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
_LINES = "filter(split({}, '\\\\r?\\\\n'), x -> x rlike '^[^:\\\\s]+[ \\\\t]*:')"
_NAME = "lower(trim(substring_index(x, ':', 1)))"


def canonical_url(url: Column) -> Column:
    """One form for the addresses of a page.

    Scheme, "www.", default port, letter case of the host, fragment, trailing slash, order of query
    parameters and campaign parameters (utm_...) don't matter.
    """
    plain = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda x: ~x.rlike("^(utm_.*)?$")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _header(headers: str, name: str) -> Column:
    """A header's value, null if it is absent or empty."""
    return F.nullif(F.regexp_extract(headers, rf"(?im)^{name}[ \t]*:[ \t]*(.*?)[ \t]*\r?$", 1), F.lit(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The response behind each revisit record.

    `records` has `record_id` (unique), `url`, `date` (timestamp), `kind` ("response" or "revisit"),
    `status` and `headers` (the lines of the HTTP header block). Full responses have status 200.
    Returns per revisit `record_id`, `canonical_url`, `response_id`, `outcome` and `headers`. The outcome
    is "resolved", "changed" (an entity tag or else a modification date differs), "unvalidated" (none to
    compare), or "missing" (no earlier response, or a null URL or date); only resolved revisits have
    headers. Of several responses at one instant the one with the largest id counts; a response at the
    revisit's own instant isn't earlier. Repeated records give repeated rows; other columns are ignored.
    """
    rows = records.select("record_id", canonical_url(F.col("url")).alias("canonical_url"), "date", "kind", "status", "headers")
    known = rows.where("canonical_url is not null and date is not null")
    full = F.when((F.col("kind") == "response") & (F.col("status") == 200), F.col("record_id"))
    instants = known.groupBy("canonical_url", "date").agg(F.max(full).alias("response")).withColumn("day", F.to_date("date"))
    earlier = lambda window: F.last("response", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    same_day = instants.withColumn("same_day", earlier(Window.partitionBy("canonical_url", "day").orderBy("date")))
    days = instants.where("response is not null").groupBy("canonical_url", "day").agg(F.max_by("response", "date").alias("response"))
    every_day = instants.select("canonical_url", "day").distinct().join(days, ["canonical_url", "day"], "left")
    days_before = every_day.withColumn("days_before", earlier(Window.partitionBy("canonical_url").orderBy("day"))).drop("response")
    before = same_day.join(days_before, ["canonical_url", "day"]).select(
        "canonical_url", "date", F.coalesce("same_day", "days_before").alias("response_id")
    )
    stored = rows.where((F.col("kind") == "response") & (F.col("status") == 200)).groupBy("record_id").agg(F.min("headers").alias("stored"))
    tag = lambda headers: F.regexp_replace(_header(headers, "etag"), "^W/", "")
    day = lambda headers: _header(headers, "last-modified")
    same = F.coalesce(tag("headers") == tag("stored"), day("headers") == day("stored"))
    outcome = F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unvalidated")
    new = f"filter({_LINES.format('headers')}, x -> {_NAME} not in {NOT_UPDATED})"
    replaced = f"transform({new}, x -> {_NAME})"
    merged = F.expr(f"array_join(concat(filter({_LINES.format('stored')}, x -> not array_contains({replaced}, {_NAME})), {new}), '\\r\\n')")
    return (
        rows.where("kind = 'revisit'")
        .join(before, ["canonical_url", "date"], "left")
        # Revisits without a response get keys of their own; as nulls they would all meet in one task.
        .withColumn("key", F.coalesce("response_id", F.concat(F.lit("none "), "record_id")))
        .join(stored.withColumnRenamed("record_id", "key"), "key", "left")
        .withColumn("outcome", outcome)
        .select("record_id", "canonical_url", "response_id", "outcome", F.when(F.col("outcome") == "resolved", merged).alias("headers"))
    )
