"""Clusters of vectors, compared with plain distance tables."""

import hashlib
import math

import numpy as np

from tabwise.llm.vector_clusters import cluster_vectors, coarse_to_fine, nearest_centroids

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"


def test_transform_keeps_distances_and_tells_block_sums_first():
    rows = np.random.default_rng(0).integers(-90, 90, (7, 8))
    found = coarse_to_fine(rows)
    assert (found[:, 0] == rows.sum(1)).all()
    assert (found[:, 1] == rows[:, :4].sum(1) - rows[:, 4:].sum(1)).all()
    assert ((found**2).sum(1) == 8 * (rows**2).sum(1)).all()


def test_nearest_centroids_equal_a_full_table_with_ties_to_the_smaller_number():
    rng = np.random.default_rng(1)
    for width in (1, 5, 8, 64):
        vectors, centroids = rng.integers(-3, 4, (300, width)), rng.integers(-3, 4, (16, width))
        centroids[9] = centroids[2]
        table = ((vectors[:, None] - centroids[None])**2).sum(2)
        cluster, distance = nearest_centroids(vectors, centroids)
        assert (cluster == table.argmin(1)).all() and (distance == table.min(1)).all()


def plain_clusters(rows: list, clusters: int, rounds: int, scale: int) -> dict:
    vectors = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]

    def assign():
        return {i: min((sum((a - b)**2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in vectors.items()}
    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [vectors[i] for i, (_, c) in found.items() if c == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own)] if own else centroids[k]
    return {i: (c, d) for i, (d, c) in assign().items()}


def test_clusters_equal_a_plain_loop_and_unusable_vectors_are_left_out(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(i % 3, 0.4, 4).tolist()) for i in range(90)] + [(90, [1e7, -1e7, 3.0, 0.5])]
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [1.0, math.nan, 0.0, 0.0]), (203, [math.inf, 0.0, 0.0, 0.0]), (204, [1.0]), (205, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(5)
    found, centroids = cluster_vectors(table, clusters=5, rounds=2, width=4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == plain_clusters(rows, 5, 2, 64)
    assert centroids.shape == (5, 4)


def test_repeated_and_missing_ids_and_few_or_no_vectors(spark):
    rows = [(1, [0.0, 0.0], "x"), (1, [0.0, 0.0], "x"), (None, [5.0, 5.0], "x")]
    found, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=4, rounds=1, width=2)
    # Both equal vectors start a cluster; the smaller number wins the tie and takes all rows, so its mean lies between them.
    assert sorted((r.vec_id or 0, r.cluster) for r in found.collect()) == [(0, 0), (1, 1), (1, 1)]
    assert centroids.tolist() == [[106, 106], [0, 0]]
    none, centroids = cluster_vectors(spark.createDataFrame([], SCHEMA), width=2)
    assert none.count() == 0 and len(centroids) == 0
