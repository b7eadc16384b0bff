"""Nearest infected person against comparing all pairs in Python integers."""

from __future__ import annotations

import math
import random

import pytest

from vicinity.operators import nearest
from vicinity.operators.contacts import contact_pairs

LOW, HIGH = -(2**31), 2**31 - 1
DDL = "id bigint, x int, y int"


def _expected(people, infected):
    out = {}
    for own, x, y in people:
        ways = [((x - ix) ** 2 + (y - iy) ** 2, i) for i, ix, iy in infected if i != own and None not in (i, ix, iy, x, y)]
        best = min(ways) if ways and None not in (x, y) else None
        out[own] = (best[1], math.sqrt(best[0])) if best else (None, None)
    return out


def _check(spark, people, infected):
    frame = nearest.nearest_infected(spark.createDataFrame(people, DDL), spark.createDataFrame(infected, DDL))
    found = frame.collect()
    assert frame.columns == ["person_id", "infected_id", "distance"]
    assert len(found) == len(people)
    expected = _expected(people, infected)
    for person, infected_id, distance in found:
        assert infected_id == expected[person][0], person
        assert distance == (None if infected_id is None else pytest.approx(expected[person][1], rel=1e-12))


def test_matches_all_pairs_on_crowds_ties_and_outliers(spark):
    rng = random.Random(4)
    people = [(i, rng.randrange(300), rng.randrange(300)) for i in range(600)]
    people += [(1000 + i, 5000 + rng.randrange(12), 5000 + rng.randrange(12)) for i in range(400)]  # a crowd
    people += [(2000 + i, 4700 + i * 3, 5000) for i in range(60)]  # on the way to the crowd
    people += [(3001, 7000, -400), (3003, None, 3), (3004, 3, None), (3005, -900, 9)]
    infected = [p for p in people if p[0] % 7 == 0 and p[0] < 600] + [p for p in people if 1000 <= p[0] < 1300]
    infected += infected[:30] + [(3003, None, 3), (3001, 7000, -400)]
    infected += [(9000 + i, 5003, 5003) for i in range(5)]
    _check(spark, people, infected)


@pytest.mark.parametrize(
    "infected", [[], [(1, 5, 5)], [(1, 5, 5), (1, 5, 5)], [(1, 5, 5), (2, 5, 5)], [(7, HIGH, LOW), (8, LOW, HIGH)], [(1, None, 5)]]
)
def test_few_infected(spark, infected):
    _check(spark, [(1, 5, 5), (2, 5, 5), (3, LOW, LOW), (4, None, None)], infected)


def test_shuffled_join_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BROADCAST_MAX_ROWS", 10)
    rng = random.Random(9)
    people = [(i, rng.randrange(2000), rng.randrange(50)) for i in range(500)]
    _check(spark, people, people[::9])


def test_within_the_contact_radius_are_the_contacts(spark):
    rng = random.Random(2)
    people = spark.createDataFrame([(i, rng.randrange(200), rng.randrange(200)) for i in range(500)], DDL)
    infected = people.where("id % 20 = 0")
    close = nearest.nearest_infected(people, infected).where("distance <= 6").select("person_id")
    assert sorted(close.collect()) == sorted(contact_pairs(people, infected).select("person_id").distinct().collect())
