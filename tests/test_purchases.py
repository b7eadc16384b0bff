"""Purchase analytics on hand-worked edge cases, and the medians against sorting."""

from __future__ import annotations

import random
import struct

import pytest

from vicinity.operators import purchases
from vicinity.operators.quantiles import exact_median

# The FLOAT that follows 600 (prints as 600.00006).
M = struct.unpack("f", struct.pack("f", 600.00006))[0]

# Made-up customers as (ID, Age).
CUSTOMERS = [(1, 18), (2, 25), (3, 26), (4, 17), (5, 20), (6, None)]
# Made-up purchases: (TransID, CustID, TransTotal, TransNumItems).
PURCHASES = [
    (1, 1, 600.0, 1),  # on the threshold
    (2, 1, 600.00001, 1),  # rounds to 600 as a FLOAT
    (3, 1, 600.00006, 1),  # the first FLOAT above 600
    (4, 1, 700.0, 2),  # lowest age; group of even size
    (5, 2, 800.0, 2),  # highest age
    (6, 3, 900.0, 2),  # too old
    (7, 4, 1000.0, 2),  # too young
    (8, 2, 650.5, 3),  # group of odd size
    (9, 99, 1500.0, 3),  # unknown customer
    (10, 6, 2000.0, 3),  # NULL age
    (11, 5, 10.0, 3),  # young customer with nothing in T1
    (12, 2, None, 3),  # NULL total
]


@pytest.fixture()
def tables(spark):
    customers = spark.createDataFrame(
        [(i, f"name{i}", a, 1 + i % 3, 1000.0) for i, a in CUSTOMERS],
        "ID BIGINT, Name STRING, Age INT, CountryCode INT, Salary FLOAT",
    )
    bought = spark.createDataFrame(
        [(t, c, v, n, "d") for t, c, v, n in PURCHASES],
        "TransID BIGINT, CustID BIGINT, TransTotal FLOAT, TransNumItems INT, TransDesc STRING",
    )
    return purchases.high_value_purchases(bought), customers


def test_threshold_is_strict_on_float(tables):
    t1, _ = tables
    assert sorted(r["TransID"] for r in t1.collect()) == [3, 4, 5, 6, 7, 8, 9, 10]


def test_approx_and_exact_medians(tables):
    t1, _ = tables
    approx = {r[0]: tuple(r[1:]) for r in purchases.purchase_stats(t1).collect()}
    assert approx == {1: (M, M, M), 2: (800.0, 700.0, 1000.0), 3: (1500.0, 650.5, 2000.0)}
    exact = {r[0]: tuple(r[1:]) for r in purchases.purchase_stats(t1, exact=True).collect()}
    assert exact == {1: (M, M, M), 2: (850.0, 700.0, 1000.0), 3: (1500.0, 650.5, 2000.0)}


def test_customer_spend(tables):
    t1, customers = tables
    got = {(r[0], r[1]): (r[2], r[3]) for r in purchases.customer_spend(t1, customers).collect()}
    assert got == {(1, 18): (3, 700.0 + M), (2, 25): (5, 1450.5)}


def test_customers_listed_twice_double_matches(spark, tables):
    t1, customers = tables
    doubled = customers.unionByName(customers.where("ID = 2"))
    got = {(r[0], r[1]): (r[2], r[3]) for r in purchases.customer_spend(t1, doubled).collect()}
    assert got[(2, 25)] == (10, 2901.0)


def test_side_reports(tables):
    t1, customers = tables
    assert sorted(r["TransID"] for r in purchases.purchases_without_customer(t1, customers).collect()) == [9]
    lonely = {tuple(r) for r in purchases.young_customers_without_purchases(t1, customers).collect()}
    assert lonely == {(5, 20)}
    top = purchases.top_spenders(purchases.customer_spend(t1, customers), 1).collect()
    assert [tuple(r) for r in top] == [(1, 2, 25, 5, 1450.5)]
    by_country = {r[0]: tuple(r[1:]) for r in purchases.spend_by_country(t1, customers).collect()}
    assert sum(v[0] for v in by_country.values()) == 7


def _true_median(values):
    s = sorted(values)
    n = len(s)
    return s[n // 2] if n % 2 else (s[n // 2 - 1] + s[n // 2]) / 2


@pytest.mark.parametrize("accuracy", [100, 100000])
def test_exact_median_matches_sorting(spark, accuracy):
    # Made-up groups: small and large, with many ties, and a NULL group key.
    rng = random.Random(accuracy)
    rows = []
    for key, n in [(1, 1), (2, 2), (3, 7), (4, 5000), (5, 12001), (None, 333)]:
        for _ in range(n):
            v = float(struct.unpack("f", struct.pack("f", rng.choice([rng.uniform(600, 2000), 777.0, 1234.5])))[0])
            rows.append((key, v))
    rows.append((3, None))
    df = spark.createDataFrame(rows, "k INT, v FLOAT")
    got = {r["k"]: r["median"] for r in exact_median(df, ["k"], "v", accuracy=accuracy).collect()}
    by_key = {}
    for k, v in rows:
        if v is not None:
            by_key.setdefault(k, []).append(v)
    assert got == {k: _true_median(vs) for k, vs in by_key.items()}


def test_sketch_quartiles_within_rank_tolerance(spark):
    rng = random.Random(5)
    values = [float(struct.unpack("f", struct.pack("f", rng.uniform(600, 2000)))[0]) for _ in range(30000)]
    df = spark.createDataFrame([(1, v) for v in values], "TransNumItems INT, TransTotal FLOAT")
    row = purchases.total_quartiles(df).collect()[0]
    assert row["n"] == 30000
    ordered = sorted(values)
    for q, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
        target = -(-int(q * 30000))
        ranks = [i + 1 for i, v in enumerate(ordered) if v == row[name]]
        assert any(abs(r - target) <= 3 for r in ranks)
    assert row["q1"] <= row["median"] <= row["q3"]


def test_purchase_stats_by_country(spark):
    t1 = spark.createDataFrame(
        [(1, 2, 700.0), (1, 2, 900.0), (2, 2, 800.0), (2, None, 650.0), (9, 2, 999.0), (None, 2, 999.0)],
        "CustID BIGINT, TransNumItems INT, TransTotal FLOAT",
    )
    customers = spark.createDataFrame([(1, 44), (2, 44), (2, None)], "ID BIGINT, CountryCode INT")
    found = {tuple(r) for r in purchases.purchase_stats_by_country(t1, customers).collect()}
    assert found == {
        (44, 2, 800.0, 700.0, 900.0),
        (44, None, 650.0, 650.0, 650.0),
        (None, 2, 800.0, 800.0, 800.0),
        (None, None, 650.0, 650.0, 650.0),
    }
