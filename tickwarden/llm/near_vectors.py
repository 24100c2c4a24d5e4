"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and a vector passes it when it lies in the cap around it. Two vectors at a
small angle pass many filters together, unrelated ones hardly ever. The directions form random
product codes: space is turned at random and cut into two halves, each with a list of 1,024 random
directions, and every pair of one from either list is a filter. A vector's scores with the million
filters of a code are thus sums of two numbers, and the pairs whose sum exceeds the cap are read off
without trying all. Vectors that share a filter and a label are joined and compared exactly.

With eight codes, 1,500 random pairs of 64 dimensions and a cosine of exactly 0.93 all shared a filter;
each code alone misses about a third of them. Unrelated vectors share one in under 1 of 100 cases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwarden.llm.components import connected_components
from tickwarden.llm.tasks import group_bounds, map_groups, saved

SIMILAR = 0.93
CODES, CODE, CAP = 8, 1024, 4.2
#: Vectors of one filter that a task compares with as many others.
BLOCK = 512


def filters(vectors: np.ndarray) -> list[np.ndarray]:
    """The filters that each unit vector passes, as sorted numbers."""
    size = vectors.shape[1]
    half, random = size // 2, np.random.default_rng(8)
    passed: list[list[np.ndarray]] = [[] for _ in vectors]
    for code in range(CODES):
        turn = np.linalg.qr(random.normal(size=(size, size)))[0]
        left = vectors @ (turn[:, :half] @ random.normal(size=(half, CODE)))
        right = vectors @ (turn[:, half:] @ random.normal(size=(size - half, CODE)))
        for found, a, b in zip(passed, left, right, strict=True):
            first, second = np.flatnonzero(a >= CAP - b.max()), np.flatnonzero(b >= CAP - a.max())
            i, j = np.nonzero(a[first, None] + b[second] >= CAP)
            found.append((code * CODE + first[i]) * CODE + second[j])
    return [np.concatenate(found) for found in passed]


def _units(rows: np.ndarray) -> np.ndarray:
    """Vectors at length 1; dividing by the largest component first keeps squares in range."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's values start, then the end."""
    return column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()


def _passes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the filters that each vector passes."""
    for batch in batches:
        values, at = _lists(batch.column("embedding"))
        found: list = [[]] * batch.num_rows
        for size in np.unique(np.diff(at)):
            rows = np.flatnonzero(np.diff(at) == size)
            for row, passed in zip(rows, filters(_units(values[at[rows, None] + np.arange(size)])), strict=True):
                found[row] = passed
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], names=[*batch.schema.names, "filters"])


def _links(table: pa.Table) -> pa.RecordBatch:
    """Links within each part, every pair at the first filter that it shares: their number, and one local neighbour."""
    table = table.combine_chunks()
    keys, ids, weights, sides, own = (table.column(c).to_numpy() for c in ("part", "vec_id", "copies", "side", "filter"))
    values, at = _lists(table.column("embedding").chunk(0))
    passed, passed_at = _lists(table.column("filters").chunk(0))
    counts, near = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start, end in group_bounds(keys):
        if end - start < 2:
            continue
        units = _units(values[at[start] : at[end]].reshape(end - start, -1))
        linked = units @ units.T >= SIMILAR
        np.fill_diagonal(linked, False)
        if sides[start:end].any():
            linked &= sides[start:end, None] != sides[start:end]
        rows = np.flatnonzero(linked.any(1))
        if not len(rows):
            continue
        linked = linked[np.ix_(rows, rows)]
        earlier = [passed[passed_at[start + i] : passed_at[start + i + 1]] for i in rows]
        earlier = [fs[fs < own[start]] for fs in earlier]
        known, place = np.unique(np.concatenate(earlier), return_inverse=True)
        shared = np.zeros((len(rows), len(known)), np.float32)
        shared[np.repeat(np.arange(len(rows)), [len(fs) for fs in earlier]), place] = 1
        linked &= shared @ shared.T == 0
        counts[start + rows] = linked @ weights[start + rows]
        group, before = np.arange(len(rows)), None
        while before is None or (group != before).any():
            before, group = group, np.minimum(group, np.where(linked, group, len(rows)).min(1))
        near[start + rows] = start + rows[group]
    met = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(ids[met]), pa.array(counts[met]), pa.array(ids[near[met]])], names=["a", "n", "b"])


def near_vector_groups(vectors: DataFrame) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least 0.93, and the groups they form.

    `vectors` has `vec_id`, `embedding` (array of float or double) and `label`. Returns for each row `vec_id`,
    `n_links` (other vectors linked directly), `component_id` (the smallest id that links reach, itself
    included) and `kept` (whether it is that one). Vectors link with nothing if they or their label or
    id are null, if all components are 0, or if one is null or not finite; vectors of different length
    don't link. Equal vectors are compared once, as one vector with a number of copies.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    usable = rows.where("vec_id is not null and label is not null").where(
        "forall(embedding, x -> abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    )
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = saved(classes, "vectors")
    named = classes.withColumnRenamed("first", "vec_id")
    distinct = saved(named.mapInArrow(_passes, StructType([*named.schema, *StructType.fromDDL("filters array<int>")])), "vector-filters")

    members = distinct.select("vec_id", F.xxhash64("label", F.size("embedding")).alias("label"), F.explode("filters").alias("filter"))
    sizes = members.groupBy("label", "filter").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    placed = (
        members.join(sizes, ["label", "filter"])
        .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "vec_id",
            "filter",
            F.xxhash64("label", "filter", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
            (F.col("own") > F.col("other")).alias("side"),
        )
    )
    compared = placed.join(distinct.drop("label"), "vec_id")
    links = saved(map_groups(compared, "part", _links, "a long, n long, b long"), "vector-links")
    counts = links.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "first")
    groups = connected_components(links).toDF("first", "component")
    return (
        rows.join(classes, ["label", "embedding"], "left")
        .join(counts, "first", "left")
        .join(groups, "first", "left")
        .select(
            "vec_id",
            (F.coalesce("n", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
            F.coalesce("component", "first", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def embedding_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vector_groups(spark.read.parquet(f"{tables}/embeddings.parquet"))
