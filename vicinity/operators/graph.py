"""Exposure chains over the contact graph.

Both algorithms iterate DataFrame joins and cut the lineage after every round
with a checkpoint in the session's shared checkpoint folder, so a lost
executor recomputes at most one round and plans stay small.

* :func:`exposure_hops` is a breadth-first search at the level of positions:
  each round finds the distinct people positions within the radius of the
  frontier's positions (a grid join of distinct positions, bounded per cell),
  then the not yet reached people at those positions.
* :func:`connected_components` is the alternating large-star / small-star
  algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
  2014). Every round is a few aggregations and joins over the edge list; it
  needs O(log^2 n) rounds, not one per unit of graph diameter, and each node
  ends up linked to the smallest id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinity.operators.joins import splittable_join
from vicinity.operators.spatial import BROADCAST_MAX_ROWS, distance_join
from vicinity.sources.storage import checkpointed


def exposure_hops(people: DataFrame, infected: DataFrame, radius: float = 6, max_hops: int = 3) -> DataFrame:
    """Fewest contact steps from an infected row to each people id, up to ``max_hops``.

    Two rows are linked when within ``radius`` and their ids differ. Ids of
    infected rows are at hop 0 and are not returned. Returns ``(person_id, hop)``.

    Working on positions is exact: a people row near a frontier row with the
    same id has that frontier id, which is already reached. People ids are
    unique, so the rows found at a hop are all the rows of their ids and serve
    directly as the next frontier. Each hop joins people rows to the distinct
    frontier positions by grid cell: every row meets at most the lattice
    points of one disc, and a crowded cell is a skewed join partition that
    adaptive execution splits.
    """
    located = people.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("id", "x", "y")
    reached = checkpointed(infected.select("id").distinct())
    frontier = infected.select(F.col("x").alias("rx"), F.col("y").alias("ry")).distinct()
    found = []
    for hop in range(1, max_hops + 1):
        near_rows = (
            distance_join(located, frontier, radius, broadcast_max_rows=BROADCAST_MAX_ROWS)
            .select("id", "x", "y")
            .distinct()
        )
        new_rows = checkpointed(splittable_join(near_rows, reached, ["id"], "left_anti"))
        found.append(new_rows.select(F.col("id").alias("person_id"), F.lit(hop).alias("hop")))
        if hop == max_hops:
            break
        reached = checkpointed(reached.unionByName(new_rows.select("id")))
        frontier = new_rows.select(F.col("x").alias("rx"), F.col("y").alias("ry")).distinct()
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a < b, without duplicates or loops."""
    return (
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = splittable_join(both, smallest, ["u"]).where(F.col("v") > F.col("u"))
    return _canonical(linked.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Each edge (a, b) with a < b gives b the smaller neighbour a.
    smallest = edges.groupBy("b").agg(F.min("a").alias("m"))
    linked = splittable_join(edges, smallest, ["b"]).select(F.col("a").alias("a"), F.col("m").alias("b"))
    centre = smallest.select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _canonical(linked.unionByName(centre))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge links a leaf to its component's smallest id: no
    vertex is both a centre and a leaf, and no leaf has two centres."""
    roles = edges.select(F.col("a").alias("v"), F.lit(1).alias("centre"), F.lit(0).alias("leaf")).unionByName(
        edges.select(F.col("b").alias("v"), F.lit(0).alias("centre"), F.lit(1).alias("leaf"))
    )
    bad = (
        roles.groupBy("v")
        .agg(F.max("centre").alias("centre"), F.sum("leaf").alias("leaf"))
        .where(((F.col("centre") == 1) & (F.col("leaf") > 0)) | (F.col("leaf") > 1))
    )
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Component of every vertex of an undirected edge list ``(a, b)``.

    Returns ``(id, component)`` where ``component`` is the smallest id of the
    vertex's connected component. Rounds stop as soon as the edges form stars
    around their smallest ids, which is the algorithm's fixed point.
    """
    current = checkpointed(_canonical(edges))
    rounds = 0
    while not _is_star_forest(current):
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError("connected components did not converge")
        current = checkpointed(_small_star(_large_star(current)))
    leaves = current.select(F.col("b").alias("id"), F.col("a").alias("component"))
    centres = current.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    return leaves.unionByName(centres)


def clusters(edges: DataFrame) -> DataFrame:
    """``(id, cluster_id, cluster_size)`` for every vertex of ``edges``."""
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "id", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
