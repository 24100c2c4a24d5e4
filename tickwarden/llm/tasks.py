"""How the operators run array code inside tasks, and how they cut lineage."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwarden.llm.bytetext import blocks
from tickwarden.session import work_dir

#: Tables of at most so many narrow rows are sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write rows below the shared checkpoint folder and read them back, which cuts their lineage."""
    spark = rows.sparkSession
    path = work_dir(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def small_or_shuffled(rows: DataFrame) -> DataFrame:
    """Mark narrow rows for broadcast when a count shows that they are few; else leave the join to Spark."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def sent_to_tasks(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast a value and return the function that reads it inside tasks.

    The value's class travels along. A plain broadcast would only name it, and workers without a copy of
    this package couldn't read it.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def about(rows: DataFrame, most: int, key: str) -> DataFrame:
    """All rows if they are at most so many, else a pseudo-random choice of about that number by a key."""
    count = rows.count()
    return rows if count <= most else rows.where(F.pmod(F.xxhash64(key), F.lit(count)) < most)


#: Whole components beyond this size count as this, so that sums of their products stay exact.
LARGEST_COMPONENT = 2.0**27


def whole_components(vector: str, factor: int) -> Column:
    """floor(factor * x) for each component x, as array<int>; null for a null vector or one with a component that is null or not finite."""
    limited = f"greatest(least({factor} * double(x), {LARGEST_COMPONENT}D), -{LARGEST_COMPONENT}D)"
    return F.expr(f"if(forall({vector}, x -> x is not null and abs(x) < double('infinity')), transform({vector}, x -> int(floor({limited}))), null)")


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The rows of a list column, each of the given length, as an array of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)


def add_columns(
    rows: DataFrame, text: str, columns: str, start: Callable[[], Callable[[pa.Array], Sequence]], drop: Sequence[str] = ()
) -> DataFrame:
    """Append columns computed from a text column, block by block.

    `columns` is their DDL. `start` runs once in each task and returns the function that turns
    an array of texts into one array for each new column. Input columns of the same name (in any
    letter case) are replaced, and those in `drop` are left out.
    """
    added = StructType.fromDDL(columns)
    gone = {name.lower() for name in [*added.names, *drop]}
    kept = [field.name for field in rows.schema if field.name.lower() not in gone]
    schema = StructType([*(rows.schema[name] for name in kept), *added])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for block in blocks(batches, text):
            new = compute(block.column(text))
            yield pa.RecordBatch.from_arrays([*(block.column(name) for name in kept), *new], names=schema.names)

    return rows.mapInArrow(run, schema)


def map_groups(rows: DataFrame, key: str, function: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply a function to tables that each hold one or more whole groups, in the order of a numeric key.

    Groups must have a bounded size; many small ones share a call, which saves its fixed cost.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            last = int(np.searchsorted(keys, keys[-1]))
            if last or waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
                yield function(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield function(pa.Table.from_batches(waiting))

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def group_bounds(keys: np.ndarray) -> list[tuple[int, int]]:
    """First and end row of each run of equal keys."""
    cuts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, np.int64)
    return list(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True))
