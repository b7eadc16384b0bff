"""Clusters against plain k-means over all distances, in Python integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vicinity.llm import pivot_clusters


def _plain(vectors: list[list[int]], first: list[int], rounds: int) -> tuple[list[list[int]], list[tuple[int, int]]]:
    centroids = [vectors[i] for i in first]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for v in vectors]
        for i in range(len(centroids)):
            members = [v for v, o in zip(vectors, own, strict=True) if o == i]
            if members:
                centroids[i] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return centroids, [nearest(v) for v in vectors]


def test_matches_plain_clustering(spark):
    rng = np.random.default_rng(5)
    vectors = [(rng.normal(size=4) + 3 * (i % 5)).tolist() for i in range(300)] + [[1.0, 2.0, 3.0, 4.0]] * 40
    odd = [None, [], [1.0] * 3, [1.0] * 5, [None] * 4, [float("nan")] * 4, [float("-inf")] * 4, [1e30] * 4]
    rows = [(i, v, "extra") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, cluster string").repartition(5)
    members, centroids = pivot_clusters.cluster_vectors(table, lambda i: i * 37 % 101 * 1000 + i, k=12, rounds=4, size=4)
    whole = [[int(np.floor(256 * x)) for x in v] for v in vectors]
    first = sorted(range(len(vectors)), key=lambda i: i * 37 % 101 * 1000 + i)[:12]
    expected_centroids, expected = _plain(whole, first, 4)
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == expected_centroids
    assert {r.vec_id: (r.distance, r.cluster) for r in members.collect()} == dict(enumerate(expected))
    assert centroids.agg(F.sum("n"), F.sum("inertia")).first()[:] == (len(vectors), sum(d for d, _ in expected))


def test_bounds_never_exceed_distances_and_rule_some_out():
    rng = np.random.default_rng(6)
    vectors, centroids = (rng.integers(-(10**size), 10**size, (n, 3)) for size, n in ((6, 500), (6, 20)))
    pivots = pivot_clusters.choose_pivots(centroids)
    bounds = pivot_clusters.lower_bounds(pivot_clusters.to_pivots(vectors, pivots), centroids, pivots)
    exact = np.column_stack([pivot_clusters.squared(vectors, c) for c in centroids])
    assert (bounds <= exact).all()
    assert (bounds > exact.min(axis=1)[:, None]).mean() > 0.3


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5]), (1, [0.5]), (None, [2.0])], "vec_id bigint, embedding array<double>")
    members, centroids = pivot_clusters.cluster_vectors(table, lambda i: i, size=1)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in members.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert centroids.count() == 3
    members, centroids = pivot_clusters.cluster_vectors(table.limit(0), lambda i: i, size=1)
    assert (members.count(), centroids.count()) == (0, 0)
