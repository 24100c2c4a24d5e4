"""Jobs without reference SQL, checked against brute-force pandas / Python versions."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

from tickwarden.plans import jobs


def _expected_scan(df: pd.DataFrame, fields: tuple[str, ...]) -> dict:
    df = df.sort_values(["run_id", "seq"])
    out = {}
    for (run_id, seq), g in df.groupby(["run_id", "seq"], sort=False):
        payload = max(g["payload"])  # binary order of UTF-8 equals code-point order
        try:
            obj = json.loads(payload)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            out[(run_id, seq)] = (True, {k: None for k in fields}, None, None)
            continue
        vals = {}
        for k in fields:
            v = obj.get(k)
            if v is None:
                vals[k] = None
            elif isinstance(v, str):
                vals[k] = v
            else:
                vals[k] = v  # a number; compared numerically below
        price_is_text = None if obj.get("price") is None else isinstance(obj.get("price"), str)
        out[(run_id, seq)] = (False, vals, price_is_text, sorted(set(obj)))
    return out


def _same_value(got, want) -> bool:
    if want is None or got is None:
        return got is None and want is None
    if isinstance(want, str):
        return got == want
    w = float(want)
    g = float(got)
    return (math.isnan(w) and math.isnan(g)) or g == w


@pytest.mark.parametrize("folder", ["odd"])
def test_scan_price_zone_matches_python_json(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    fields = ("symbol", "price", "currency", "ts_market", "ts_ingest", "source")
    want = _expected_scan(pd.read_parquet(f"{root}/price_events.parquet"), fields)
    got = jobs.scan_price_zone(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        corrupt, vals, price_is_text, _ = want[(r.run_id, r.seq)]
        assert r.corrupt == corrupt, (r.run_id, r.seq)
        for k in fields:
            assert _same_value(r[k], vals[k]), (r.run_id, r.seq, k, r[k], vals[k])
        if not corrupt:
            assert r.price_is_text == price_is_text


@pytest.mark.parametrize("folder", ["odd"])
def test_scan_bar_zone_matches_python_json(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    fields = ("symbol", "date", "open", "high", "low", "close", "volume", "currency", "ts_market", "ts_ingest", "source")
    want = _expected_scan(pd.read_parquet(f"{root}/daily_bars_raw.parquet"), fields)
    got = jobs.scan_bar_zone(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        corrupt, vals, _, keys = want[(r.run_id, r.seq)]
        assert r.corrupt == corrupt
        for k in fields:
            assert _same_value(r[k], vals[k]), (r.run_id, r.seq, k, r[k], vals[k])
        assert r["keys"] == keys


def test_latency_quantiles_within_one_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    flow_rows = jobs.normalize_prices(spark, root)
    scanned = jobs.scan_price_zone(spark, root).select("run_id", "seq", "landed_at")
    from tickwarden.functions.times import iso_parses, iso_to_timestamp
    from pyspark.sql import functions as F

    ev = flow_rows.join(scanned, ["run_id", "seq"]).filter(iso_parses(F.col("ts_market")))
    ev = ev.select(
        "source",
        F.to_date("landed_at").alias("day"),
        ((F.unix_micros("landed_at") - F.unix_micros(iso_to_timestamp(F.col("ts_market")))) / 1e6).alias("lat"),
    ).toPandas()
    got = {(r.source, r.day): r for r in jobs.ingest_latency_quantiles(spark, root).collect()}
    assert len(got) == ev.groupby(["source", "day"]).ngroups
    for (source, day), g in ev.groupby(["source", "day"]):
        lat = np.sort(g["lat"].to_numpy())
        r = got[(source, day)]
        assert r.n == len(lat)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            exact = lat[math.ceil(q * len(lat)) - 1]
            assert abs(v - exact) <= 0.01 * abs(exact) + 1e-9, (source, day, q, v, exact)


def test_distinct_symbols_within_two_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    from pyspark.sql import functions as F

    norm = jobs.normalize_prices(spark, root).join(
        jobs.scan_price_zone(spark, root).select("run_id", "seq", "landed_at"), ["run_id", "seq"]
    )
    exact = (
        norm.filter(F.col("symbol").isNotNull())
        .groupBy(F.to_date("landed_at").alias("day"))
        .agg(F.count_distinct("symbol").alias("n"), F.count(F.lit(1)).alias("e"))
        .toPandas()
        .set_index("day")
    )
    got = jobs.distinct_symbols_daily_approx(spark, root).toPandas().set_index("day")
    assert set(got.index) == set(exact.index)
    for day, row in exact.iterrows():
        assert got.loc[day, "n_events"] == row["e"]
        assert abs(got.loc[day, "n_symbols"] - row["n"]) <= 0.02 * row["n"]
