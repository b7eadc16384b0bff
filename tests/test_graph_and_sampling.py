"""Connected components against union-find, exposure hops against a plain BFS,
and sampling with replacement."""

from __future__ import annotations

import random
from collections import deque

from vicinity.operators import contacts, graph, sampling


def _union_find(edges):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {n: find(n) for n in nodes}
    smallest = {}
    for n, c in comp.items():
        smallest[c] = min(smallest.get(c, n), n)
    return {n: smallest[c] for n, c in comp.items()}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    # Made-up edges: a long chain, a star, random pairs and a repeated edge.
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, k) for k in range(501, 540)]
    edges += [(rng.randint(0, 90), rng.randint(0, 90)) for _ in range(70)] + [(3, 4), (4, 3)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in graph.clusters(df).collect()}
    expected = _union_find(edges)
    sizes = {}
    for n, c in expected.items():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in expected.items()}


def test_exposure_hops_match_bfs(spark):
    rng = random.Random(4)
    # Made-up points on a small plane so that chains form.
    people = [(i, rng.randint(0, 60), rng.randint(0, 60)) for i in range(250)] + [(999, None, 4)]
    infected = [people[0], people[1], people[0]]
    got = {r["person_id"]: r["hop"] for r in graph.exposure_hops(
        spark.createDataFrame(people, "id BIGINT, x INT, y INT"),
        spark.createDataFrame(infected, "id BIGINT, x INT, y INT"),
        radius=6,
        max_hops=3,
    ).collect()}

    def linked(p, q):
        return None not in (p[1], p[2], q[1], q[2]) and p[0] != q[0] and (p[1] - q[1]) ** 2 + (p[2] - q[2]) ** 2 <= 36

    hop = {i[0]: 0 for i in infected}
    queue = deque((i, 0) for i in infected)
    while queue:
        row, h = queue.popleft()
        if h == 3:
            continue
        for p in people:
            if p[0] not in hop and linked(p, row):
                hop[p[0]] = h + 1
                queue.extend((q, h + 1) for q in people if q[0] == p[0])
    assert got == {k: v for k, v in hop.items() if v > 0}


def test_draw_with_replacement(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("id", "CAST(id % 97 AS INT) AS x", "CAST(NULL AS INT) AS y")
    first = sorted(map(tuple, sampling.draw_with_replacement(df, 100, seed=9).collect()))
    again = sorted(map(tuple, sampling.draw_with_replacement(df, 100, seed=9).collect()))
    assert first == again
    assert first == sorted(map(tuple, sampling.draw_with_replacement(df.repartition(3), 100, seed=9).collect()))
    assert 1 <= len(first) <= 100 and len({r[0] for r in first}) == len(first)
    assert all(r[1] == r[0] % 97 and r[2] is None for r in first)
    few = spark.range(3).selectExpr("id", "1 AS x", "2 AS y")
    assert 1 <= sampling.draw_with_replacement(few, 100, seed=1).count() <= 3


def test_a_crowded_spot_gives_one_edge_per_id(spark):
    schema = "id BIGINT, x INT, y INT"
    people = spark.createDataFrame([(i, 0, 0) for i in range(60)], schema)
    infected = spark.createDataFrame([*[(i, 1, 1) for i in range(40, 90)], (99, 500, 500), (98, None, 1)], schema)
    assert sorted(map(tuple, contacts.contact_edges(people, infected).collect())) == [(0, i) for i in range(1, 90)]


def test_flag_members(spark):
    people = spark.createDataFrame([(1, 0, 0), (2, 1, 1), (3, None, 2)], "id BIGINT, x INT, y INT")
    infected = spark.createDataFrame([(2, 9, 9), (2, 9, 9), (7, 0, 0)], "id BIGINT, x INT, y INT")
    got = sorted(map(tuple, sampling.flag_members(people, infected).collect()), key=str)
    assert got == sorted([(1, 0, 0, "no"), (2, 1, 1, "yes"), (3, None, 2, "no")], key=str)
