"""Physical plans have the intended shape: no nested loops, Cartesian products
or Python UDFs in the contact queries, filters pushed into the scans, and
the same answers whether or not Spark broadcasts."""

from __future__ import annotations

import os

import pytest

from vicinity.plans import batch

CONTACT_QUERIES = [
    "contact_pairs",
    "contact_ids",
    "contact_counts",
    "contact_counts_nonzero",
    "infected_contact_matches",
    "contacts_per_person",
    "infected_without_contacts",
    "contact_density_by_cell",
    "contact_pairs_at_radius",
]
FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CONTACT_QUERIES)
def test_contact_plans_use_equi_joins(spark, data_root, name):
    df = getattr(batch, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert not any(word in plan for word in FORBIDDEN), plan


@pytest.mark.parametrize("name", ["contact_pairs", "contact_counts", "customer_spend"])
def test_same_answer_without_broadcast(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    with_broadcast = sorted(map(tuple, getattr(batch, name)(spark, data_dir).collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        without = sorted(map(tuple, getattr(batch, name)(spark, data_dir).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert with_broadcast == without


def test_threshold_and_age_filters_reach_the_scan(spark, data_root):
    df = batch.customer_spend(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "GreaterThan(TransTotal,600.0)" in plan
    assert "GreaterThanOrEqual(Age,18)" in plan and "LessThanOrEqual(Age,25)" in plan
    # Only the needed columns are read: no description, name or salary.
    assert "TransDesc" not in plan and "Salary" not in plan
