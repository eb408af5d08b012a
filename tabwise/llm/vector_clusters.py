"""Clusters of vectors around centroids, with exact whole-number distances and early elimination.

Vectors and centroids are taken as whole numbers and put through a Walsh-Hadamard
transform, which keeps squared distances up to a constant factor.  Its coefficients
are ordered from coarse to fine: the first tell block means apart, the last
neighbouring components.  A centroid whose sum over the coarse coefficients already
exceeds the full distance of the most promising one is dropped, so few of the
sums run to the end, and those that do are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.tables import in_batches, saved
from tabwise.sources.tables import table_path

CLUSTERS = 16
ROUNDS = 3
SCALE = 64
WIDTH = 64
_LARGEST = 2**63 - 1
_FAST = 2**24
"""Whole numbers below this keep every sum of squares within 64 bits; larger ones are added as Python integers."""


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    """floor(scale * x) of each component, as 64-bit integers where these are exact in all later sums."""
    scaled = np.floor(values.astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) < _FAST:
        return scaled.astype(np.int64)
    return np.array([int(x) for x in scaled.ravel()], object).reshape(scaled.shape)


def coarse_to_fine(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, coarsest first; rows are filled up with zeros to a power of two."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), width), vectors.dtype)
    padded[:, :vectors.shape[1]] = vectors
    groups = padded[:, None, :]
    while groups.shape[2] > 1:
        even, odd = groups[:, :, 0::2], groups[:, :, 1::2]
        groups = np.stack((even + odd, even - odd), 2).reshape(len(vectors), -1, even.shape[2])
    return groups[:, :, 0]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest centroid, ties to the smaller number, and the squared distance to it."""
    x, c = coarse_to_fine(vectors), coarse_to_fine(centroids)
    rows, width = np.arange(len(x)), x.shape[1]
    done = max(1, width // 8)
    sums = ((x[:, None, :done] - c[None, :, :done])**2).sum(2)
    leader = sums.argmin(1)
    bound = sums[rows, leader] + ((x[:, done:] - c[leader, done:])**2).sum(1)
    row, centroid = np.nonzero(sums <= bound[:, None])
    total = sums[row, centroid]
    while done < width:
        upto = min(2 * done, width)
        total = total + ((x[row, done:upto] - c[centroid, done:upto])**2).sum(1)
        able = total <= bound[row]
        row, centroid, total = row[able], centroid[able], total[able]
        done = upto
    table = np.full(sums.shape, total.max() + 1, total.dtype)
    table[row, centroid] = total
    best = table.argmin(1)
    return best, table[rows, best] // width


def _vectors(batch: pa.RecordBatch, width: int, scale: int) -> np.ndarray:
    return whole_numbers(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, width), scale)


def _sums(centroids: np.ndarray, scale: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, object)
        for batch in batches:
            if batch.num_rows:
                vectors = _vectors(batch, centroids.shape[1], scale)
                cluster, _ = nearest_centroids(vectors, centroids)
                for k in np.unique(cluster):
                    counts[k] += (cluster == k).sum()
                    sums[k] += vectors[cluster == k].sum(0)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array(counts[found]),
             pa.array([[Decimal(int(x)) for x in sums[k]] for k in found], pa.list_(pa.decimal128(38, 0)))], ["cluster", "n", "sums"])
    return add


def _assign(centroids: np.ndarray, scale: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest_centroids(_vectors(batch, centroids.shape[1], scale), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(np.minimum(distance, _LARGEST).astype(np.int64))],
                    ["vec_id", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE,
                    width: int = WIDTH, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` rounds of moving these to their means.

    ``vectors`` needs ``vec_id`` and ``embedding``; components x count as floor(scale * x), and means are rounded down.
    The first centroids are the vectors whose id has the smallest seeded SHA-256.  Returns ``vec_id``, ``cluster`` and the
    squared ``distance`` of every vector taken, and the centroids in order of their numbers.

    Vectors take part if they have exactly ``width`` components, none null or non-finite.  Every row counts for itself, also
    with a repeated id; rows without an id are assigned too but never start a cluster.  With fewer usable vectors than clusters
    each starts one, and with none the result is empty.  Distances beyond a 64-bit integer are given as the largest one.
    Only centroids and their sums reach the driver.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where((F.size(x) == width) & finite)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.where("vec_id is not null").orderBy(order, "embedding").limit(clusters).collect()
    centroids = whole_numbers(np.array([r["embedding"] for r in first], np.float64).reshape(-1, width), scale)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame([], f"vec_id {id_type}, cluster int, distance bigint"), centroids
    for _ in range(rounds):
        parts = in_batches(usable, _sums(centroids, scale), "cluster int, n bigint, sums array<decimal(38,0)>")
        totals = (parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
                  .groupBy("cluster", "place").agg(F.sum("part").alias("total"), F.sum("n").alias("n")).collect())
        moved = centroids.astype(object)
        for r in totals:
            moved[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
        centroids = moved.astype(np.int64) if max(map(abs, moved.flat)) < _FAST else moved
    return in_batches(usable, _assign(centroids, scale), f"vec_id {id_type}, cluster int, distance bigint"), centroids


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding with its squared distance, the summed distances and a digest of its centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
    assigned = saved(assigned)
    totals = {r["cluster"]: int(r["total"]) for r in
              assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    figures = spark.createDataFrame([(k, min(total, _LARGEST), min(sum(totals.values()), _LARGEST), digests[k]) for k, total in totals.items()],
                                    "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(figures), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
