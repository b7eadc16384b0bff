"""The grid distance join equals a brute-force join for generated inputs."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vicinity.operators.spatial import distance_join

coord = st.one_of(st.none(), st.integers(min_value=-30, max_value=30))
point = st.tuples(st.integers(min_value=0, max_value=20), coord, coord)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    left=st.lists(point, max_size=40),
    right=st.lists(point, max_size=15),
    radius=st.sampled_from([0, 0.5, 1, 2.5, 6, 7.9, 15]),
    min_d2=st.sampled_from([None, 1]),
)
def test_grid_join_matches_brute_force(spark, left, right, radius, min_d2):
    # Generated points: small plane, negative coordinates, shared spots and NULLs.
    ldf = spark.createDataFrame(left, "id BIGINT, x INT, y INT")
    rdf = spark.createDataFrame(right, "rid BIGINT, rx INT, ry INT")
    got = Counter((r["id"], r["rid"], r["dist2"]) for r in distance_join(ldf, rdf, radius, min_dist2=min_d2).collect())
    r2 = int(radius * radius)
    expected = Counter()
    for lid, lx, ly in left:
        for rid, rx, ry in right:
            if None in (lx, ly, rx, ry):
                continue
            d2 = (lx - rx) ** 2 + (ly - ry) ** 2
            if d2 <= r2 and (min_d2 is None or d2 >= min_d2):
                expected[(lid, rid, d2)] += 1
    assert got == expected


@pytest.mark.parametrize(("bound", "joined"), [(40, "BuildRight"), (39, "BuildLeft"), (9, "SortMergeJoin")])
def test_only_counted_sides_are_broadcast(spark, bound, joined):
    # Made-up points: 10 on the left, 40 on the right, both far below Spark's own limit for broadcasts.
    left = spark.range(10).selectExpr("id", "int(id * 5) x", "0 y")
    right = spark.range(40).selectExpr("id rid", "int(id) rx", "3 ry")
    pairs = distance_join(left, right, 6, broadcast_max_rows=bound)
    got = sorted((r.id, r.rid, r.dist2) for r in pairs.collect())
    assert got == [(i, j, (5 * i - j) ** 2 + 9) for i in range(10) for j in range(40) if (5 * i - j) ** 2 + 9 <= 36]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert joined in plan and ("BroadcastHashJoin" in plan) == (bound > 9)
