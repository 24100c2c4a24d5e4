"""Scans of the landed line tables: raw price events and raw daily-bar files.

Each landed line is identified by ``(run_id, seq)``. A run may land more than
once and single lines may be copied; copies are one line: the payload greatest
in binary order counts, with the earliest ``landed_at``. The dedup is one
aggregation on ``(run_id, seq)``, partial on the map side, so a hot run or
symbol does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.functions.json import OBJECT_SCHEMA, field_is_string, field_text, parse_object, sorted_keys

PRICE_FIELDS = ("symbol", "price", "currency", "ts_market", "ts_ingest", "source")
#: A price line's fields, all read in one go; the price keeps its JSON type.
PRICE_SCHEMA = f"struct<{','.join(f'{k}:variant' if k == 'price' else f'{k}:string' for k in PRICE_FIELDS)}>"
BAR_FIELDS = (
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


def distinct_lines(landed: DataFrame) -> DataFrame:
    """One row per (run_id, seq): the greatest payload and the earliest landed_at.

    The aggregation is partial on the map side, so even a line copied a great
    many times collapses to one row per map task before the shuffle.
    """
    return landed.groupBy("run_id", "seq").agg(F.max("payload").alias("payload"), F.min("landed_at").alias("landed_at"))


def parsed_lines(landed: DataFrame, schema: str = OBJECT_SCHEMA, distinct: bool = False) -> DataFrame:
    """Distinct lines with the chosen payload parsed once (see ``parse_object``).

    The parse comes out of a one-element explode, where filters cannot be pushed past it: a filter on a parsed
    field above a plain projection would be rewritten by the optimizer to re-parse the JSON for every field it
    names. ``distinct`` says that no line comes twice, as in a raw zone, which saves shuffling the lines.
    """
    lines = landed if distinct else distinct_lines(landed)
    return lines.withColumn("_obj", F.explode(F.array(parse_object(F.col("payload"), schema))))


def scan_price_zone(price_events: DataFrame, distinct: bool = False) -> DataFrame:
    """Landed price events with the fixed raw schema; unreadable lines are flagged, not dropped.

    Fields are text exactly as written (strings unescaped, numbers as decimal
    text, NaN/Infinity tokens by name); ``price_is_text`` tells a JSON string
    price from a number.
    """
    obj = F.col("_obj")
    return parsed_lines(price_events.select("run_id", "seq", "payload", "landed_at"), PRICE_SCHEMA, distinct).select(
        "run_id",
        "seq",
        "landed_at",
        obj.isNull().alias("corrupt"),
        obj["symbol"].alias("symbol"),
        field_text(obj, "price").alias("price"),
        field_is_string(obj, "price").alias("price_is_text"),
        *[obj[k].alias(k) for k in ("currency", "ts_market", "ts_ingest", "source")],
    )


def scan_bar_zone(daily_bars_raw: DataFrame) -> DataFrame:
    """Landed daily-bar lines with the fixed raw schema plus the keys each line carries."""
    obj = F.col("_obj")
    return parsed_lines(daily_bars_raw.select("run_id", "seq", "payload", "landed_at")).select(
        "run_id",
        "seq",
        "landed_at",
        obj.isNull().alias("corrupt"),
        *[field_text(obj, k).alias(k) for k in BAR_FIELDS],
        sorted_keys(obj).alias("keys"),
    )


def raw_price_lines(price_events: DataFrame) -> DataFrame:
    """Distinct landed price lines with their payload text, for re-landing and contract audits."""
    return distinct_lines(price_events.select("run_id", "seq", "payload", "landed_at"))


def scan_zone(spark, path: str, schema: str, run_id_from_file: bool = False) -> DataFrame:
    """Read every JSON-lines file under a zone folder with a fixed schema.

    Lines that do not parse are kept with their text in ``_corrupt_record``
    instead of failing the read. With ``run_id_from_file`` a missing run_id is
    taken from a ``<dataset>_<run_id>.jsonl`` file name, so files written one per
    run can be replayed. The dataset's name may hold underscores, a run_id doesn't.
    """
    df = (
        spark.read.schema(f"{schema}, _corrupt_record string")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("recursiveFileLookup", "true")
        .json(path)
    )
    if run_id_from_file:
        from_name = F.regexp_extract(F.col("_metadata.file_name"), r"_([^_]+)\.jsonl$", 1)
        df = df.withColumn("run_id", F.coalesce(F.col("run_id"), F.nullif(from_name, F.lit(""))))
    return df
