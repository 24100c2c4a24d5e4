"""Clustering around centroids, with the nearest one found by means and deviations.

The squared distance between two vectors is at least that between their projections on the diagonal
(size times the squared difference of their means) plus the squared difference of their deviations from
the mean. Centroids are therefore sorted by mean, and each vector scans outward from its own mean: it
stops where the means alone are too far apart, skips centroids whose deviation rules them out, and
computes only the remaining distances. All components are whole numbers and all distances exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm.tasks import matrix, saved, sent_to_tasks, whole_components

#: Allowance for rounding in the bounds; distances themselves are whole numbers.
SLACK = 1e-9
#: Vectors that a task compares at once.
ROWS = 4096
_LARGEST = 2**63 - 1


def _means_and_deviations(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's mean and the length of what is left of it without the mean, both on the scale of distances."""
    size = max(vectors.shape[1], 1)
    mean = vectors.sum(1) / size
    return mean * np.sqrt(size), np.sqrt(((vectors - mean[:, None]) ** 2).sum(1))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of the nearest centroid (of equally near ones the smallest) and the squared distance."""
    mean, deviation = _means_and_deviations(centroids)
    order = np.argsort(mean, kind="stable")
    own_mean, own_deviation = _means_and_deviations(vectors)
    whole, goals = vectors.astype(np.int64), centroids.astype(np.int64)
    best, distance = np.full(len(vectors), len(centroids)), np.full(len(vectors), _LARGEST)
    right = np.searchsorted(mean[order], own_mean)
    left = right - 1
    open_rows = np.arange(len(vectors))
    while len(open_rows):
        below, above = left[open_rows], right[open_rows]
        to_left = np.where(below >= 0, own_mean[open_rows] - mean[order[np.maximum(below, 0)]], np.inf)
        to_right = np.where(above < len(order), mean[order[np.minimum(above, len(order) - 1)]] - own_mean[open_rows], np.inf)
        gap, go_left = np.minimum(to_left, to_right), to_left <= to_right
        within = gap * gap * (1 - SLACK) <= distance[open_rows]
        within &= np.isfinite(gap)
        open_rows, gap, go_left = open_rows[within], gap[within], go_left[within]
        tried = order[np.where(go_left, left[open_rows], right[open_rows])]
        left[open_rows] -= go_left
        right[open_rows] += ~go_left
        bound = gap**2 + (own_deviation[open_rows] - deviation[tried]) ** 2
        possible = bound * (1 - SLACK) - 1 <= distance[open_rows]
        rows, tried = open_rows[possible], tried[possible]
        apart = whole[rows] - goals[tried]
        apart = np.einsum("ij,ij->i", apart, apart)
        nearer = (apart < distance[rows]) | (apart == distance[rows]) & (tried < best[rows])
        best[rows[nearer]], distance[rows[nearer]] = tried[nearer], apart[nearer]
    return best, distance


def _chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, matrix(part.column("vector"), size)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each cluster, rounded down, or the old one if the cluster is empty."""
    read, size = sent_to_tasks(rows.sparkSession, centroids), centroids.shape[1]

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = read()
        totals, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, vectors in _chunks(batches, size):
            clusters = nearest(vectors, centroids)[0]
            np.add.at(totals, clusters, vectors.astype(np.int64))
            counts += np.bincount(clusters, minlength=len(centroids))
        met = np.flatnonzero(counts)
        columns = [pa.array(met), pa.array(counts[met]), pa.array(list(totals[met]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "totals"])

    parts = rows.select("vector").mapInArrow(sums, "cluster long, n long, totals array<long>")
    exact = lambda column: F.sum(F.col(column).cast("decimal(38,0)")).alias(column)
    means = parts.select("cluster", "n", F.posexplode("totals").alias("place", "total")).groupBy("cluster", "place").agg(exact("n"), exact("total"))
    centroids = centroids.copy()
    for r in means.collect():  # one row for each component of each centroid
        centroids[r.cluster, r.place] = int(r.total) // int(r.n)
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign each vector to one of a few centroids: vec_id, cluster, distance, cluster_inertia, inertia and centroid.

    `vectors` has `vec_id` and `vector` (array<int>), all of one length; rows with a null vector are left out.
    The first centroids are the vectors with the smallest SHA-256 of seed and id, in that order; with fewer
    vectors there are fewer clusters. In each round every vector goes to its nearest centroid, and each
    centroid moves to the mean of its vectors, rounded down; then they are assigned once more. `distance` is
    squared, `cluster_inertia` and `inertia` are its sums over the cluster and over all rows. Repeated rows count
    each time; rows with a null id are assigned, but don't start a cluster. Other columns are dropped.
    """
    spark = vectors.sparkSession
    rows = saved(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where("vector is not null"), "vectors")
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.where("vec_id is not null").orderBy(mark, "vector").limit(clusters).collect()
    if not first:
        first = rows.orderBy("vector").limit(1).collect()
    size = len(first[0].vector) if first else 0
    centroids = np.array([r.vector for r in first], np.float64).reshape(len(first), size)
    for _ in range(rounds if first else 0):
        centroids = _moved(rows, centroids)
    read = sent_to_tasks(spark, centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = read()
        for part, values in _chunks(batches, size):
            cluster, distance = nearest(values, centroids)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = saved(rows.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    limited = lambda total: min(total, _LARGEST)
    known = [(c, limited(total), limited(sum(inertia.values())), [int(x) for x in centroids[c]]) for c, total in inertia.items()]
    known = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Sixteen clusters of the embeddings with 64 components, in steps of 1/64, with a digest of each centroid."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").where("size(embedding) = 64")
    clustered = cluster_vectors(vectors.select("vec_id", whole_components("embedding", 64).alias("vector")))
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return clustered.withColumn("centroid_sha256", digest).drop("centroid")
