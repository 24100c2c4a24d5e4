"""Comparing Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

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


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows, cols) -> list[tuple]:
    return sorted((tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows), key=repr)


def assert_same(spark_df, folder: str, sql: str) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows; return the row count."""
    cols, ddb = duckdb_rows(folder, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    a, b = normalized(got, cols), normalized(ddb, cols)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = sorted(sa - sb, key=repr)[:5]
        only_sql = sorted(sb - sa, key=repr)[:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} SQL rows; only in Spark: {only_spark}; only in SQL: {only_sql}"
        )
    return len(a)
