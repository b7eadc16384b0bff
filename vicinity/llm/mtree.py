"""Exact top-k inner-product search with M-trees.

An inner product is no distance, so every vector gets one more coordinate that
brings all of them to the same length, and every query a zero there. Then the
nearest vectors by Euclidean distance are those with the largest inner product.

Vectors are dealt into shards of bounded size. A shard's M-tree is made of
pages: an inner page keeps, for each child, a routing vector, the radius that
covers the child's vectors and its distance to the page's own routing vector;
a leaf keeps vectors and their distances to its routing vector. Queries go
through a tree in groups, each to its nearest pages first, so one matrix product
compares a page with all queries that reach it. By the triangle inequality the
stored distances rule out children and vectors whose own distance is then never
computed.

Vectors that are null, empty or hold a null or non-finite value take no part,
nor do those so large that a score might not be exact (components of 2^15 and
more for 64 of them). Of rows that repeat a ``vec_id``, one counts. Only vectors of equal length are compared. Of equal vectors, only the
``k + 1`` smallest ids can be among a query's best, and only these are indexed.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinity.llm.batches import one_row_per_id
from vicinity.sources.storage import checkpointed

PAGE = 128
FANOUT = 16
SHARD = 16_384
QUERY_VALUES = 1_000_000
#: So many queries go through a tree together, which bounds the products held at once.
GROUP = 1_024


@dataclass
class Page:
    """One node. A leaf has ``ids``; an inner page has ``children`` and their ``radii``."""

    vectors: np.ndarray
    to_parent: np.ndarray
    ids: np.ndarray | None = None
    children: list[Page] | None = None
    radii: np.ndarray | None = None


def _distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - point) ** 2).sum(axis=1))


def build(vectors: np.ndarray, ids: np.ndarray, router: np.ndarray) -> Page:
    """The page whose routing vector is ``router``, with all pages below it."""
    if len(vectors) <= PAGE:
        return Page(vectors, _distances(vectors, router), ids=ids)
    # Routing vectors far from one another: each next one is the farthest from those so far.
    chosen = [int(_distances(vectors, router).argmax())]
    near = _distances(vectors, vectors[chosen[0]])
    owner = np.zeros(len(vectors), dtype=int)
    while len(chosen) < FANOUT and near.max() > 0:
        chosen.append(int(near.argmax()))
        other = _distances(vectors, vectors[chosen[-1]])
        owner[other < near] = len(chosen) - 1
        near = np.minimum(near, other)
    if len(chosen) == 1:  # all vectors are equal
        owner = np.arange(len(vectors)) * FANOUT // len(vectors)
        chosen = [0] * FANOUT
    groups = [np.flatnonzero(owner == i) for i in range(len(chosen))]
    routers = vectors[chosen]
    return Page(
        routers,
        _distances(routers, router),
        children=[build(vectors[g], ids[g], r) for g, r in zip(groups, routers, strict=True)],
        radii=np.array([near[g].max(initial=0.0) for g in groups]),
    )


def search(
    root: Page, router: np.ndarray, queries: np.ndarray, own_ids: np.ndarray, k: int, length: float
) -> tuple[np.ndarray, np.ndarray]:
    """The scores and ids of the ``k`` best of a tree, one row per query, ties to the smaller id.

    Where a tree has fewer than ``k`` other vectors, scores of minus infinity
    fill the row. ``length`` is the common length of the indexed vectors.
    """
    around = (queries**2).sum(axis=1) + length**2
    slack = 1e-6 * (1.0 + np.sqrt(around))
    scores = np.full((len(queries), k), -np.inf)
    ids = np.zeros((len(queries), k), dtype=np.int64)
    reach = np.full(len(queries), np.inf)

    def products(some: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return queries[some] @ vectors[:, :-1].T

    def to_distances(some: np.ndarray, product: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(around[some, None] - 2 * product, 0.0))

    def visit(page: Page, some: np.ndarray, to_router: np.ndarray) -> None:
        apart = np.abs(page.to_parent - to_router[:, None])
        if page.children is None:
            close = np.flatnonzero((apart <= reach[some, None]).any(axis=0))
            if len(close):
                merge(some, products(some, page.vectors[close]), page.ids[close])
            return
        likely = np.flatnonzero((apart - page.radii <= reach[some, None]).any(axis=0))
        if not len(likely):
            return
        distances = to_distances(some, products(some, page.vectors[likely]))
        least = distances - page.radii[likely]
        nearest = least.argmin(axis=1)
        # Each query takes its nearest child first, so that its reach is short for the others.
        for first in (True, False):
            for i, child in enumerate(likely):
                go = np.flatnonzero(((nearest == i) == first) & (least[:, i] <= reach[some]))
                if len(go):
                    visit(page.children[child], some[go], distances[go, i])

    def merge(some: np.ndarray, found: np.ndarray, found_ids: np.ndarray) -> None:
        better = np.flatnonzero(found.max(axis=1) >= scores[some, -1])
        if not len(better):
            return
        some, found = some[better], found[better]
        found[found_ids == own_ids[some, None]] = -np.inf
        all_scores = np.hstack((scores[some], found))
        all_ids = np.hstack((ids[some], np.broadcast_to(found_ids, found.shape)))
        best = np.lexsort((all_ids, -all_scores))[:, :k]
        scores[some] = np.take_along_axis(all_scores, best, axis=1)
        ids[some] = np.take_along_axis(all_ids, best, axis=1)
        reach[some] = to_distances(some, scores[some, -1:])[:, 0] + slack[some]

    everyone = np.arange(len(queries))
    visit(root, everyone, to_distances(everyone, products(everyone, router[None]))[:, 0])
    return scores, ids


def scaled(vectors: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, v)`` with each component as ``floor(scale * x)``, for usable vectors."""
    value = F.col("embedding").cast("array<double>")
    # Sums of products stay whole numbers below 2^53, which doubles hold exactly.
    largest = F.sqrt(F.try_divide(F.lit(2.0**52), F.size(value))) / scale - 1
    # NaN counts as larger than all numbers, and an empty array has no maximum, so both fail the comparison.
    usable = (F.array_max(value) <= largest) & (F.array_min(value) >= -largest) & F.forall(value, F.isnotnull)
    ready = vectors.where(F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(value, lambda x: F.floor(x * scale).cast("double")).alias("v")
    )
    return one_row_per_id(ready, "vec_id", "v")


def index(vectors: DataFrame, k: int) -> DataFrame:
    """``(size, length, tree)``: one pickled M-tree per shard of the vectors ``(vec_id, v)``."""
    # Rows are sorted to find copies. Hashes settle the order of unequal vectors, which are slow to compare.
    copies = Window.partitionBy(F.xxhash64("v"), "v").orderBy("vec_id")
    kept = vectors.withColumn("_rank", F.row_number().over(copies)).where(F.col("_rank") <= k + 1).drop("_rank")
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    sizes = kept.groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.max(norm)).alias("length"))
    shards = kept.withColumn("size", F.size("v")).join(F.broadcast(sizes), "size")
    shards = shards.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("n") / SHARD)))

    def to_tree(table: pa.Table) -> pa.Table:
        values = np.stack(table.column("v").to_numpy())
        length = table.column("length")[0].as_py()
        last = np.sqrt(np.maximum(length**2 - (values**2).sum(axis=1), 0.0))
        values = np.column_stack((values, last))
        router = values[0]
        tree = pickle.dumps((router, build(values, table.column("vec_id").to_numpy(), router)))
        return pa.table({"size": [values.shape[1] - 1], "length": [length], "tree": [tree]}, schema=schema)

    schema = pa.schema([("size", pa.int32()), ("length", pa.float64()), ("tree", pa.binary())])
    return shards.groupBy("size", "shard").applyInArrow(to_tree, "size int, length double, tree binary")


def query_blocks(queries: DataFrame) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The ids and vectors of the queries by vector size, in blocks of about ``QUERY_VALUES`` values."""
    total = queries.agg(F.sum(F.size("v"))).first()[0] or 0
    blocks = -(-total // QUERY_VALUES)
    for block in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        ids, vectors = part.column("vec_id").to_numpy(), part.column("v").to_numpy()
        sizes = np.array([len(v) for v in vectors])
        yield {int(n): (ids[sizes == n], np.stack(vectors[sizes == n])) for n in np.unique(sizes)}


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` other vectors with the largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; the column expression
    ``is_query`` picks the queries. Scores are sums over ``floor(scale * x)``.
    Each block of queries is held against all shards.
    """
    ready = scaled(vectors, scale)
    trees = checkpointed(index(ready, k))
    schema = "query_id bigint, vec_id bigint, score bigint"
    found = vectors.sparkSession.createDataFrame([], schema)
    for block in query_blocks(ready.where(is_query)):

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for size, length, tree in zip(*batch.columns, strict=True):
                    if size.as_py() not in block:
                        continue
                    router, root = pickle.loads(tree.as_buffer())
                    ids, queries = block[size.as_py()]
                    for start in range(0, len(ids), GROUP):
                        own = ids[start : start + GROUP]
                        scores, others = search(root, router, queries[start : start + GROUP], own, k, length.as_py())
                        query, place = np.nonzero(scores > -np.inf)
                        columns = own[query], others[query, place], scores[query, place].astype(np.int64)
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

        found = found.unionByName(trees.mapInArrow(run, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
