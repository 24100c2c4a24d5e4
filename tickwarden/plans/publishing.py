"""The published bar table kept current pass by pass, rewriting only the months that change.

The table lies in a store with one part for each month of its bars, next to what its next pass needs: the landed
lines, and the versions that each passing run gives for its bars. All of it changes in one step, so readers see
whole passes only. What a pass changed is listed in the table ``changes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators import bars
from tickwarden.plans.flows import BarFlow
from tickwarden.plans.runbatch import RunBatch
from tickwarden.plans.versions import Store
from tickwarden.session import ensure_checkpoint_dir, work_dir

BARS_SCHEMA = (
    "symbol string, date date, open double, high double, low double, close double, volume bigint, currency string, "
    "ts_market timestamp, ts_ingest timestamp, source string, run_id string"
)
VERSIONS_SCHEMA = f"{BARS_SCHEMA}, seq bigint"
LINES_SCHEMA = "run_id string, seq bigint, payload string, landed_at timestamp"
RUNS_SCHEMA = "run_id string, months array<string>"
CHANGES_SCHEMA = "pass date, month date, n_added bigint, n_changed bigint, n_removed bigint"


def _month(day: str = "date") -> F.Column:
    return F.date_format(day, "yyyy-MM")


def start_table(store: Store, published: DataFrame) -> Store:
    """Begin with the bars published so far. They stay behind all versions of the same bar that runs bring later."""
    versions = published.select(*bars.PUBLISHED_COLUMNS).withColumn("seq", F.lit(-1).cast("bigint"))
    change = store.change()
    change.replace("versions", versions, _month())
    change.replace("published", bars.merge_daily_bars(versions), _month())
    return change.commit()


def publish_pass(store: Store, landed: DataFrame, day: str) -> Store:
    """Take up newly landed bar lines and list what changes in the published table under the pass's day.

    Runs that get further lines are judged again on all of them. Lines that were taken up before change nothing.
    """
    runs = RunBatch(store, landed.select("run_id", "seq", "payload", "landed_at"), "lines", LINES_SCHEMA)
    flow = BarFlow(store.spark, "", landed=runs.rows)
    new = bars.typed_bar_versions(flow.passing).checkpoint()
    months = new.groupBy("run_id").agg(F.collect_set(_month()).alias("months"))
    judged = flow.run_verdicts.select("run_id").join(months, "run_id", "left")

    listed = lambda rows: {r.month for r in rows.select(F.explode("months").alias("month")).distinct().collect()}
    earlier = listed(store.read("runs", RUNS_SCHEMA, runs.days_again).join(runs.again, "run_id", "left_semi"))
    touched = sorted(earlier | listed(months))

    change = store.change()
    runs.keep(change, "lines", runs.rows.distinct())
    runs.keep(change, "runs", judged)
    change.add_runs("versions", new, _month(), touched, runs.again, earlier)

    kept = store.read("versions", VERSIONS_SCHEMA, touched).filter("seq < 0").unionByName(
        store.read("versions", VERSIONS_SCHEMA, touched).filter("seq >= 0").join(runs.again, "run_id", "left_anti")
    )
    before = store.read("published", BARS_SCHEMA, touched).select("symbol", "date", F.struct(*bars.PUBLISHED_COLUMNS).alias("old"))
    after = bars.merge_daily_bars(kept.unionByName(new)).select("symbol", "date", F.struct(*bars.PUBLISHED_COLUMNS).alias("new"))
    compared = before.join(after, ["symbol", "date"], "full").checkpoint()
    differing = compared.filter(~F.col("old").eqNullSafe(F.col("new"))).groupBy(F.to_date(F.date_trunc("month", "date")).alias("month")).agg(
        F.count_if(F.col("old").isNull()).alias("n_added"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("n_changed"),
        F.count_if(F.col("new").isNull()).alias("n_removed"),
    )
    found = differing.collect()  # one row for each changed month
    changed = [f"{r.month:%Y-%m}" for r in found]
    if changed:
        table = compared.filter(F.col("new").isNotNull() & _month().isin(changed)).select("new.*")
        change.replace("published", table, _month(), parts=changed)
        report = differing.select(F.lit(day).cast("date").alias("pass"), "month", "n_added", "n_changed", "n_removed")
        change.replace("changes", report, F.lit(f"{day}-{store.version}"), parts=[])
    return change.commit()


def incremental_bar_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the landed bars in one pass for each calendar month of landing, and list the months that each changed."""
    ensure_checkpoint_dir(spark)
    flow = BarFlow(spark, root)
    store = start_table(Store(spark, work_dir(spark, "incremental_bar_publish")), flow.published)
    months = flow.landed.select(F.date_format("landed_at", "yyyy-MM-01").alias("start")).distinct()
    for start in sorted(r.start for r in months.collect()):
        first = F.lit(start).cast("timestamp")
        landed = flow.landed.filter((F.col("landed_at") >= first) & (F.col("landed_at") < first + F.expr("interval 1 month")))
        store = publish_pass(store, landed, start)
    return store.read("changes", CHANGES_SCHEMA)
