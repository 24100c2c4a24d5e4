"""Near-duplicate documents by MinHash: banded minima find candidates, full shingle sets confirm them.

A document is the set of its distinct runs of five words. Two documents are linked when their
sets have a Jaccard similarity of at least 0.75, and documents that links connect form a group.

1. Each set gets 200 minima under universal hash functions. Five minima make a band; two sets
   of similarity 0.75 share one of the 40 bands with a probability of 1 - 2e-5, more similar ones
   nearly always.
2. Documents with equal sets count as one from here on.
3. In each band's bucket the smallest document is the hub, and the members of all buckets of a
   hub form its cell. Each member is compared with the hub. Members that aren't linked to it are
   then compared with the whole cell, so that no link inside a bucket goes unseen. Big cells are
   cut into blocks of bounded size; what leaves a task are links to one document per
   locally connected group, never all pairs.
4. Links become groups by alternating large-star and small-star steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.bytetext import NOT_SPACE, blocks, mix, window_hashes, word_hashes
from tickwarden.llm.components import connected_components
from tickwarden.llm.tasks import add_columns, group_bounds, map_groups, saved, small_or_shuffled

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_ROWS = 40, 5
#: Share of equal minima below which a pair can't be similar enough: over five standard deviations under 0.75.
LEAST_ESTIMATE = 0.58
#: Members of a cell that one task compares with others, and how many others.
PROBE_BLOCK, MEMBER_BLOCK = 256, 1024

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**32, BANDS * BAND_ROWS, np.uint32) | np.uint32(1)
_TERMS = _RANDOM.integers(0, 2**32, BANDS * BAND_ROWS, np.uint32)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, (BANDS, BAND_ROWS), np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a text of fewer words is one shingle, an empty one has none."""
    hashes, first = word_hashes(texts, NOT_SPACE)
    shingles = window_hashes(hashes, SHINGLE_WORDS)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[start : end - SHINGLE_WORDS + 1]))
        else:
            sets.append(window_hashes(hashes[start:end], end - start) if end > start else hashes[:0])
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for i in range(0, len(values), 512):
        np.minimum(least, (values[i : i + 512, None] * _FACTORS + _TERMS).min(0), out=least)
    return least


def _describe():
    def describe(texts: pa.Array) -> list:
        sets = shingle_sets(texts)
        bands = [mix((minima(s).reshape(BANDS, BAND_ROWS) * _BAND_FACTORS).sum(1)) if len(s) else s for s in sets]
        return [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([int(s.sum().view(np.int64)) for s in sets], pa.int64()),
            pa.array([int(mix(s).sum().view(np.int64)) for s in sets], pa.int64()),
            pa.array([b.view(np.int64) for b in bands], pa.list_(pa.int64())),
        ]

    return describe


def _links(table: pa.Table) -> pa.RecordBatch:
    """Compare the probes of each cell part with all its members; link each document to one of its local group."""
    columns = table.select(["part", "doc_id", "probe", "text"]).combine_chunks()
    sets: list[np.ndarray] = []
    for batch in blocks(columns.to_batches(), "text"):
        sets += shingle_sets(batch.column("text"))
    signatures = np.stack([minima(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    part, ids, probes = (columns[c].to_numpy() for c in ("part", "doc_id", "probe"))
    local = np.arange(len(ids))
    for start, end in group_bounds(part):
        group, mine = local[start:end], signatures[start:end]
        for i in np.flatnonzero(probes[start:end]):
            near = (mine == mine[i]).mean(1) >= LEAST_ESTIMATE
            others = np.flatnonzero(near & (group != group[i]) & (ids[start:end] != ids[start + i]))
            if not len(others):
                continue
            wanted, theirs = sets[start + i], np.concatenate([sets[start + j] for j in others])
            at = np.minimum(np.searchsorted(wanted, theirs), len(wanted) - 1)
            lengths = sizes[start + others]
            common = np.add.reduceat((wanted[at] == theirs).astype(np.int64), np.cumsum(lengths) - lengths)
            linked = others[100 * common >= SIMILAR_PERCENT * (len(wanted) + lengths - common)]
            if len(linked):
                joined = np.isin(group, np.append(group[linked], group[i]))
                group[joined] = group[joined].min()
    linked = np.flatnonzero(ids != ids[local])
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[local[linked]])], names=["a", "b"])


def _compare(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Bring the texts of placed documents (part, doc_id, probe) together by part and link them."""
    rows = docs.join(small_or_shuffled(placed), "doc_id").select("part", "doc_id", "probe", "text")
    return saved(map_groups(rows, "part", _links, "a long, b long"), "near-links")


def _block(column: str, count: str) -> Column:
    """A document's block among `count` blocks."""
    return F.pmod(F.xxhash64(column), F.col(count))


def _every_block(count: str) -> Column:
    """One row for each of `count` blocks."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate group of each document.

    Returns one row per input row: `doc_id`, `n_shingles` (size of its set), `component_id` (the
    smallest id that links reach, itself included) and `kept` (whether it is that smallest one).
    Ids are whole numbers and name one document each; rows that repeat an id share its group.
    Documents with a null, empty or blank text have no shingles and link with nothing; rows with
    a null id link with nothing, get a null component and are kept. Other columns are ignored.
    """
    docs = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = saved(
        add_columns(docs, "text", "n_shingles long, low long, high long, bands array<long>", _describe, drop=["text"]),
        "shingle-sets",
    )
    full = described.where("n_shingles > 0 and doc_id is not null")
    # As a table of its own it leaves Spark free to split the joins where one set has very many copies.
    equal = saved(full.groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("first")), "equal-sets")
    buckets = full.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("bucket")
    )
    hubs = buckets.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    cells = saved(buckets.join(hubs, "bucket").where("doc_id <> hub").select("hub", "doc_id").distinct(), "cells")

    parts = F.ceil(F.col("n") / MEMBER_BLOCK)
    sized = cells.groupBy("hub").agg(F.count("*").alias("n")).withColumn("parts", parts)
    part = F.xxhash64("hub", "block").alias("part")
    stars = _compare(
        docs,
        cells.join(sized, "hub")
        .withColumn("block", _block("doc_id", "parts"))
        .select(part, "doc_id", F.lit(False).alias("probe"))
        .union(
            sized.withColumn("block", _every_block("parts")).select(
                part, F.col("hub").alias("doc_id"), F.lit(True).alias("probe")
            )
        ),
    )

    groups = connected_components(stars)
    member, hub = groups.toDF("doc_id", "of_doc"), groups.toDF("hub", "of_hub")
    apart = (
        cells.join(member, "doc_id", "left")
        .join(hub, "hub", "left")
        .withColumn("probe", ~F.coalesce(F.col("of_doc") == F.col("of_hub"), F.lit(False)))
        .select("hub", "doc_id", "probe")
    )
    open_cells = (
        apart.groupBy("hub")
        .agg(F.count("*").alias("n"), F.count_if("probe").alias("left"))
        .where("left > 0 and n > 1")
        .withColumn("parts", parts)
        .withColumn("probe_parts", F.ceil(F.col("left") / PROBE_BLOCK))
    )
    rows = apart.join(open_cells, "hub")
    part = F.xxhash64("hub", "block", "probe_block").alias("part")
    rest = _compare(
        docs,
        rows.withColumn("block", _block("doc_id", "parts"))
        .withColumn("probe_block", _every_block("probe_parts"))
        .select(part, "doc_id", F.lit(False).alias("probe"))
        .union(
            rows.where("probe")
            .withColumn("probe_block", _block("doc_id", "probe_parts"))
            .withColumn("block", _every_block("parts"))
            .select(part, "doc_id", "probe")
        ),
    )
    found = connected_components(stars.union(rest)).toDF("first", "component")
    return (
        described.join(equal, ["n_shingles", "low", "high"], "left")
        .join(found, "first", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first", "doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))
    )


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
