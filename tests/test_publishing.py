"""Publishing bars pass by pass equals merging everything landed so far, and leaves unchanged months alone."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickwarden.operators import bars
from tickwarden.plans import publishing
from tickwarden.plans.flows import BarFlow


def _merged(spark, published, landed):
    passing = BarFlow(spark, "", landed=landed).passing
    return {(r.symbol, r.date): tuple(r) for r in bars.merge_daily_bars(bars.bar_versions(published, passing)).collect()}


@pytest.mark.parametrize("folder", ["odd"])
def test_each_pass_equals_a_full_merge(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    published, landed = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("ohlc_published", "daily_bars_raw"))
    month = F.date_format("landed_at", "yyyy-MM-01")
    table, want = _merged(spark, published, landed.limit(0)), Counter()
    for start in sorted(r[0] for r in landed.select(month).distinct().collect()):
        after = _merged(spark, published, landed.where(month <= start))
        for key in table.keys() | after.keys():
            if table.get(key) != after.get(key):
                kind = "added" if key not in table else "changed" if key in after else "removed"
                want[start, f"{key[1]:%Y-%m-01}", kind] += 1
        table = after
    got = Counter()
    for r in publishing.incremental_bar_publish(spark, root).collect():
        got.update({(str(r["pass"]), str(r.month), kind): r[f"n_{kind}"] for kind in ("added", "changed", "removed") if r[f"n_{kind}"]})
    assert got == want and want
