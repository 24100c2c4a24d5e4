"""Exact search for the vectors with the highest inner products, bucket by bucket of similar length.

An inner product is the product of two lengths and a cosine. Vectors are therefore grouped by length:
a query whose k-th best product so far is t can only gain from a bucket if t is at most its own length
times the bucket's greatest length, and in such a bucket only vectors at a cosine of at least the quotient
count. Where this local threshold is high, vectors are sought by their coordinates: at a small angle to
the query, each coordinate must lie in a narrow range. Where it is low, only the length decides. What
remains is multiplied out exactly.

The first threshold of each query comes from a fixed number of seed vectors. Buckets are cut into blocks of
bounded size, and a block's task holds its vectors while the queries stream past.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.llm.tasks import about, matrix, saved, sent_to_tasks, small_or_shuffled, whole_components

#: Buckets for each doubling of the length.
BUCKETS = 8
#: Vectors of a bucket that one task holds, about.
BLOCK = 8192
#: Vectors that give the queries their first threshold, about.
SEEDS = 4096
#: From this cosine on, vectors are sought by the query's COORDINATES largest coordinates.
CLOSE, COORDINATES = 0.9, 4
#: Allowance for rounding in lengths and cosines; the products themselves are exact.
SLACK = 1e-9
#: Queries that are multiplied with a block at once.
QUERIES = 256

_EXACT = 2.0**53
_ANSWER = "query_id long, vec_id long, score long"


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; doubles are exact as long as the product of the lengths is small."""
    if not len(queries) or not len(vectors):
        return np.zeros((len(queries), len(vectors)), np.int64)
    if np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max() < _EXACT / 2:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


class Block:
    """Vectors of one bucket, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.units = self.vectors / np.maximum(self.lengths, 1)[:, None]

    def near(self, unit: np.ndarray, cosine: float, n: int) -> np.ndarray:
        """Places among the n longest vectors that can have so high a cosine with a unit vector."""
        inside = np.ones(n, bool)
        spread = np.sqrt(max(0.0, 1 - cosine * cosine))
        for f in np.argsort(-np.abs(unit))[:COORDINATES]:
            middle, reach = unit[f] * cosine, spread * np.sqrt(max(0.0, 1 - unit[f] ** 2)) + SLACK
            # Where the axis itself is as close to the query as demanded, the range goes up to the axis.
            low = middle - reach if unit[f] > SLACK - cosine else -np.inf
            high = middle + reach if unit[f] < cosine - SLACK else np.inf
            inside &= (self.units[:n, f] >= low) & (self.units[:n, f] <= high)
        return np.flatnonzero(inside)

    def answers(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """Up to k best vectors of the block for each query, none that scores less than the query's threshold."""
        lengths = np.linalg.norm(queries, axis=1)
        needed = np.where(least > 0, least / np.maximum(lengths, 1) * (1 - SLACK), 0)
        reached = np.searchsorted(-self.lengths, -needed, "right")
        cosine = needed / max(self.lengths[0], 1)
        close = (cosine >= CLOSE) & (lengths > 0)
        wide = np.flatnonzero(~close & (reached > 0))
        wide = wide[np.argsort(reached[wide])]
        for start in range(0, len(wide), QUERIES):
            rows = wide[start : start + QUERIES]
            n = reached[rows[-1]]
            for row, scores in zip(rows, _products(queries[rows], self.vectors[:n]), strict=True):
                yield from self._kept(ids[row], scores, np.arange(n), least[row], k)
        for row in np.flatnonzero(close & (reached > 0)):
            places = self.near(queries[row] / lengths[row], min(cosine[row], 1.0), reached[row])
            yield from self._kept(ids[row], _products(queries[row : row + 1], self.vectors[places])[0], places, least[row], k)

    def _kept(self, query: int, scores: np.ndarray, places: np.ndarray, least: int, k: int) -> Iterator[tuple[int, int, int]]:
        use = np.flatnonzero((scores >= least) & (self.ids[places] != query))
        for i in use[_best(scores[use], self.ids[places[use]], k)]:
            yield int(query), int(self.ids[places[i]]), int(scores[i])


def _answer_batch(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])


def _visit(size: int, k: int):
    """Streams a partition sorted by block, vectors before queries, and answers the queries."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, block = None, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy()
            asks = ~batch.column("least").is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1])) + 1 if len(keys) else []
            for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if start == end:
                    continue
                if keys[start] != current:
                    current, waiting, block = keys[start], [], None
                part = batch.slice(start, end - start)
                ids, vectors = part.column("vec_id").to_numpy(), matrix(part.column("vector"), size)
                if not asks[start]:
                    waiting.append((ids, vectors))
                    continue
                block = block or Block(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
                yield _answer_batch(list(block.answers(ids, vectors, part.column("least").to_numpy(), k)))

    return run


def _thresholds(queries: DataFrame, seeds: DataFrame, size: int, k: int) -> DataFrame:
    """Add `least`: a score that the query's k best vectors reach for sure, judged by the seeds."""
    rows = seeds.select("vec_id", "vector").collect()
    ids, vectors = np.array([r.vec_id for r in rows], np.int64), np.array([r.vector for r in rows], np.float64).reshape(len(rows), size)
    seeds_sent = sent_to_tasks(queries.sparkSession, (ids, vectors))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = seeds_sent()
        for batch in batches:
            least = np.full(batch.num_rows, np.iinfo(np.int64).min)
            own, asked = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), size)
            for start in range(0, batch.num_rows if len(ids) > k else 0, QUERIES):
                scores = _products(asked[start : start + QUERIES], vectors)
                scores[own[start : start + QUERIES, None] == ids] = np.iinfo(np.int64).min
                least[start : start + QUERIES] = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least)], names=[*batch.schema.names, "least"])

    return queries.mapInArrow(run, "vec_id long, vector array<int>, length double, least long")


def highest_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank (from 1), vec_id and score.

    `vectors` has `vec_id` (long) and `vector` (array<int>); `is_query` is a condition on `vec_id` that marks the
    queries. Candidates are all rows whose id isn't the query's own; equal scores go to the smaller id. A query
    with fewer candidates gets them all. Rows with a null id or vector take no part, and vectors are only
    multiplied with those of the same number of components. A repeated row is a candidate each time;
    as queries, rows that share an id count as one, the greatest.
    """
    rows = saved(vectors.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "vector"), "vectors")
    answers = [_highest(rows.where(F.size("vector") == r.size), r.size, is_query, k) for r in rows.select(F.size("vector").alias("size")).distinct().collect()]
    found = rows.sparkSession.createDataFrame([], _ANSWER)
    for answer in answers:
        found = found.unionByName(answer)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _highest(rows: DataFrame, size: int, is_query: str, k: int) -> DataFrame:
    """Candidates for the k best vectors of each query, at most k from each block."""
    length = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    bucket = F.floor(F.log2(F.greatest("length", F.lit(1.0))) * BUCKETS).cast("int")
    measured = rows.withColumn("length", length).withColumn("bucket", bucket)
    blocks = measured.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.max("length").alias("longest"))
    blocks = saved(blocks, "length-buckets")  # a few for each doubling of the length
    placed = measured.join(F.broadcast(blocks), "bucket").select(
        F.struct("bucket", F.pmod(F.xxhash64("vec_id", "vector"), "blocks").alias("part")).alias("place"), "vec_id", "vector", F.lit(None).cast("long").alias("least")
    )
    queries = rows.where(is_query).groupBy("vec_id").agg(F.max("vector").alias("vector")).withColumn("length", length)
    queries = saved(_thresholds(queries, about(rows, SEEDS, "vec_id"), size, k), "queries")
    lowest = F.when(F.col("least") <= 0, 0).otherwise(
        F.floor(F.log2(F.greatest(F.col("least") / F.greatest("length", F.lit(1.0)) * (1 - SLACK), F.lit(1.0))) * BUCKETS)
    )
    top = blocks.agg(F.max("bucket")).first()[0]
    visits = (
        queries.withColumn("bucket", F.explode(F.sequence(lowest.cast("int"), F.greatest(F.lit(top), lowest.cast("int")))))
        .join(F.broadcast(blocks), "bucket")
        .where(F.col("least") <= F.col("length") * F.col("longest") * (1 + SLACK))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.struct("bucket", "part").alias("place"), "vec_id", "vector", "least")
    )
    both = placed.unionByName(visits).withColumn("block", F.xxhash64("place")).drop("place")
    return both.repartition("block").sortWithinPartitions("block", F.col("least").isNotNull()).mapInArrow(_visit(size, k), _ANSWER)


def embedding_products(spark: SparkSession, tables: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one, in steps of 1/256."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", whole_components("embedding", 256).alias("vector"))
    return highest_products(vectors, "vec_id % 50 = 0")
