"""Centroid clustering that skips distances by Ptolemy's inequality.

For a vector x, a centroid c and two pivots p and q,

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q).

The pivots stay the same in all rounds, so a vector's distances to them are
computed once and stored with it. In each round, they rule out the centroids that
cannot be the nearest one; the others are compared exactly, in integers.
Bounds are rounded down, so that rounding errors never rule out a centroid.

Only centroids and sums per cluster pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinity.sources.storage import stored

PIVOTS = 5
SLACK = 1e-9


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors to a point."""
    return ((vectors - point) ** 2).sum(axis=1)


def choose_pivots(points: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` different points, each the farthest from those before it."""
    chosen = [0]
    near = squared(points, points[0])
    while len(chosen) < count and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, squared(points, points[chosen[-1]]))
    return points[chosen]


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of every vector to every pivot."""
    return np.sqrt(np.column_stack([squared(vectors, p) for p in pivots]).astype(float))


def lower_bounds(near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared lower bounds of the distances of vectors (by their pivot distances ``near``) to centroids."""
    far = to_pivots(centroids, pivots)
    apart = to_pivots(pivots, pivots)
    bounds = np.zeros((len(near), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        one, other = np.outer(near[:, p], far[:, q]), np.outer(near[:, q], far[:, p])
        np.maximum(bounds, (np.abs(one - other) - SLACK * (one + other)) / apart[p, q], out=bounds)
    return bounds**2 * (1 - SLACK)


def nearest(vectors: np.ndarray, near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number) and the squared distance."""
    bounds = lower_bounds(near, centroids, pivots)
    cluster = bounds.argmin(axis=1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (cluster != number))
        exact = squared(vectors[rows], centroid)
        closer = (exact < distance[rows]) | ((exact == distance[rows]) & (number < cluster[rows]))
        cluster[rows[closer]], distance[rows[closer]] = number, exact[closer]
    return cluster, distance


def whole_vectors(vectors: DataFrame, id_column: str, vector: str, size: int, scale: int) -> DataFrame:
    """``(id, v)`` with each component as ``floor(scale * x)``, for vectors of ``size`` usable components.

    Usable is a component that is neither null nor non-finite, and so small that
    squared distances are sure to fit a BIGINT (below 2^19 for 64 components and a scale of 256).
    """
    limit = math.floor(math.sqrt(2**62 / size) / 2) / scale
    values = F.col(f"`{vector}`").cast("array<double>")
    usable = (F.size(values) == size) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < limit))
    return vectors.where(usable).select(F.col(f"`{id_column}`").alias("id"), F.transform(values, lambda x: F.floor(x * scale)).alias("v"))


def _matrix(lists: pa.Array, dtype: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(lists), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def _sums(members: Iterator[tuple[np.ndarray, np.ndarray]], k: int, size: int) -> pa.RecordBatch:
    """One task's number of vectors and their sum, per cluster."""
    counts, sums = np.zeros(k, dtype=np.int64), np.zeros((k, size), dtype=np.int64)
    for vectors, cluster in members:
        counts += np.bincount(cluster, minlength=k)
        np.add.at(sums, cluster, vectors)
    return pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), pa.array(counts), _lists(sums)], names=["cluster", "n", "sums"])


def cluster_vectors(
    vectors: DataFrame,
    order: Callable[[Column], Column],
    *,
    k: int = 40,
    rounds: int = 5,
    size: int = 64,
    scale: int = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """K-means over ``floor(scale * x)``: ``(members, centroids)``.

    The first centroids are the ``k`` vectors whose ``order(id)`` is smallest (all
    vectors, if fewer; ties: the smaller vector; a null comes last). ``members`` has
    ``(id, cluster, distance)`` with the squared distance, under the given id column's name, one
    row per usable vector; repeated rows each count. ``centroids`` has
    ``(cluster, centroid, n, inertia)``, also for clusters without members. Vectors that
    :func:`whole_vectors` finds unusable take no part. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ready = whole_vectors(vectors, id_column, vector, size, scale)
    first = ready.select("v", order(F.col("id")).alias("rank")).orderBy(F.asc_nulls_last("rank"), "v").limit(k).collect()
    id_type = ready.schema["id"].dataType.simpleString()
    if not first:
        empty = spark.createDataFrame([], f"`{id_column}` {id_type}, cluster int, distance bigint")
        return empty, spark.createDataFrame([], "cluster int, centroid array<bigint>, n bigint, inertia bigint")
    centroids = np.array([r.v for r in first], dtype=np.int64)
    pivots = choose_pivots(centroids)

    def add_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = to_pivots(_matrix(batch.column("v"), np.int64), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(near)], names=["id", "v", "near"])

    table = stored(ready.mapInArrow(add_pivots, f"id {id_type}, v array<bigint>, near array<double>"), "vectors")

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            def members() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for batch in batches:
                    values = _matrix(batch.column("v"), np.int64)
                    yield values, nearest(values, _matrix(batch.column("near"), float), centroids, pivots)[0]

            yield _sums(members(), len(centroids), size)

        parts = table.select("v", "near").mapInArrow(add_up, "cluster int, n bigint, sums array<bigint>")
        totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums"))
        centroids = centroids.copy()
        for row in totals.where("n > 0").collect():
            centroids[row.cluster] = [total // row.n for total in row.sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column("v"), np.int64), _matrix(batch.column("near"), float), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    members = stored(table.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint"), "clusters")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("inertia")).collect()
    found = {r.cluster: (r.n, r.inertia) for r in sizes}
    rows = [(i, c, *found.get(i, (0, 0))) for i, c in enumerate(centroids.tolist())]
    return members.withColumnRenamed("id", id_column), spark.createDataFrame(rows, "cluster int, centroid array<bigint>, n bigint, inertia bigint")
