"""Contact queries on hand-worked edge cases and against brute force on random points."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from vicinity.operators import contacts
from vicinity.operators.spatial import count_near, distance_join

# Made-up people for the edge cases: (id, x, y, infected).
EDGE_ROWS = [
    (1, 10, 10, "yes"),  # anchor
    (2, 16, 10, "no"),  # exactly 6 from person 1
    (3, 16, 11, "no"),  # just outside: squared distance 37
    (4, 10, 10, "no"),  # on the same spot as person 1
    (5, 100, 100, "yes"),  # no contacts
    (6, 200, 200, "yes"),  # near another infected person
    (7, 203, 204, "yes"),  # 5 from person 6
    (8, 201, 202, "no"),  # near both 6 and 7
    (9, 300, 300, "yes"),  # only contact is on the same spot
    (10, 300, 300, "no"),  # on the same spot as person 9
    (11, 0, 0, "yes"),  # on a cell corner
    (12, -4, -4, "no"),  # near 11, in a diagonal, negative cell
    (13, 5, 5, "no"),  # same cell as 11 but out of range
    (14, None, 3, "yes"),  # no position: near nobody
    (15, 1, None, "no"),  # no position: near nobody
    (16, 50, 50, "Yes"),  # not infected: the flag is exact
]
STATUS_DDL = "id BIGINT, x INT, y INT, infected STRING"


@pytest.fixture()
def status(spark):
    return spark.createDataFrame(EDGE_ROWS, STATUS_DDL)


def _tuples(df):
    return Counter(tuple(r) for r in df.collect())


def test_contact_pairs_edges(status):
    people = status.select("id", "x", "y")
    infected = contacts.infected_people(status)
    got = _tuples(contacts.contact_pairs(people, infected))
    assert got == Counter([(2, 1), (4, 1), (6, 7), (7, 6), (8, 6), (8, 7), (10, 9), (12, 11)])


def test_contact_ids_exclude_same_spot(status):
    people = status.select("id", "x", "y")
    got = {r[0] for r in contacts.contact_ids(people, contacts.infected_people(status)).collect()}
    assert got == {2, 6, 7, 8, 12}


def test_contact_counts_keep_zeros(status):
    got = _tuples(contacts.contact_counts(status))
    assert got == Counter([(1, 2), (5, 0), (6, 2), (7, 2), (9, 1), (11, 1), (14, 0)])


def test_contact_counts_nonzero(status):
    got = _tuples(contacts.contact_counts_nonzero(status))
    assert got == Counter([(1, 1), (6, 2), (7, 2), (11, 1)])


def test_repeated_infected_row(spark, status):
    twice = status.unionByName(status.where("id = 11"))
    people = status.select("id", "x", "y")
    pairs = _tuples(contacts.contact_pairs(people, contacts.infected_people(twice)))
    assert pairs[(12, 11)] == 2
    assert _tuples(contacts.contact_counts(twice))[(11, 1)] == 2
    assert _tuples(contacts.contact_counts_nonzero(twice))[(11, 2)] == 1
    ids = {r[0] for r in contacts.contact_ids(people, contacts.infected_people(twice)).collect()}
    assert ids == {2, 6, 7, 8, 12}


def test_nobody_infected(status):
    healthy = status.where("infected <> 'yes'")
    people = healthy.select("id", "x", "y")
    infected = contacts.infected_people(healthy)
    assert contacts.contact_pairs(people, infected).count() == 0
    assert contacts.contact_ids(people, infected).count() == 0
    assert contacts.contact_counts(healthy).count() == 0
    assert contacts.contact_counts_nonzero(healthy).count() == 0


def test_matches_and_density(status):
    matches = _tuples(contacts.infected_contact_matches(status))
    assert matches[(5, None)] == 1 and matches[(14, None)] == 1
    # Law: the non-NULL matches add up to the contact counts (2 + 2 + 2 + 1 + 1).
    assert sum(n for (i, p), n in matches.items() if p is not None) == 8
    people = status.select("id", "x", "y")
    infected = contacts.infected_people(status)
    density = _tuples(contacts.contact_density_by_cell(people, infected))
    assert density == Counter([(-1, -1, 1), (0, 0, 2), (2, 2, 4), (3, 3, 1)])
    assert {r[0] for r in contacts.infected_without_contacts(people, infected).collect()} == {5, 14}


def _brute_pairs(left, right, r2, exclude):
    out = Counter()
    for lid, lx, ly in left:
        for rid, rx, ry in right:
            if lx is None or ly is None or rx is None or ry is None:
                continue
            d2 = (lx - rx) ** 2 + (ly - ry) ** 2
            if d2 > r2 or (exclude == "id" and lid == rid) or (exclude == "position" and d2 == 0):
                continue
            out[(lid, rid)] += 1
    return out


@pytest.mark.parametrize("radius", [0, 1, 1.5, 6, 15])
def test_distance_join_equals_brute_force(spark, radius):
    # Made-up clustered points with negative coordinates, shared spots, copies and NULLs.
    rng = random.Random(int(radius * 10) + 7)
    left = [(i, rng.randint(-40, 40), rng.randint(-40, 40)) for i in range(300)]
    left += [(1000 + i, 3, 3) for i in range(5)] + [(2000, None, 1)]
    right = [(rng.randint(0, 1100), rng.randint(-40, 40), rng.randint(-40, 40)) for _ in range(40)]
    right += [right[0], (3000, 3, 3)]
    ldf = spark.createDataFrame(left, "id BIGINT, x INT, y INT")
    rdf = spark.createDataFrame(right, "rid BIGINT, rx INT, ry INT")
    joined = distance_join(ldf, rdf, radius)
    got = Counter((r["id"], r["rid"]) for r in joined.collect())
    r2 = int(radius * radius)
    assert got == _brute_pairs(left, right, r2, None)

    people = ldf
    infected = rdf.select("rid", "rx", "ry").toDF("id", "x", "y")
    pairs = Counter(tuple(r) for r in contacts.contact_pairs(people, infected, radius).collect())
    assert pairs == _brute_pairs(left, right, r2, "id")

    variants = [
        ("id", False, "probe"),
        ("position", False, "probe"),
        ("id", True, "probe"),
        ("position", True, "probe"),
        ("position", False, "target"),
    ]
    for exclude, pre_aggregate, expand in variants:
        counted = {
            (r["id"], r["x"], r["y"]): (r["m"], r["n"])
            for r in count_near(
                infected, people, radius, exclude=exclude, pre_aggregate_target=pre_aggregate, expand=expand
            ).collect()
        }
        for (rid, rx, ry), m in Counter(right).items():
            expected = 0
            if rx is not None and ry is not None:
                for lid, lx, ly in left:
                    if lx is None or ly is None:
                        continue
                    d2 = (lx - rx) ** 2 + (ly - ry) ** 2
                    if d2 <= r2 and not (exclude == "id" and lid == rid) and not (exclude == "position" and d2 == 0):
                        expected += 1
            assert counted[(rid, rx, ry)] == (m, expected)
