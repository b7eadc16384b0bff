"""Laws that tie the queries together, checked on the given tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vicinity.operators import contacts, purchases
from vicinity.plans import batch
from vicinity.sources import synthetic
from vicinity.sources.tables import load_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contact_laws(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    status = load_table(spark, data_dir, "people_status")
    infected = contacts.infected_people(status)
    # The counts per infected row add up to the pairs between the table and its infected rows.
    pairs = contacts.contact_pairs(status.select("id", "x", "y"), infected).count()
    total = contacts.contact_counts(status).agg(F.sum("num_contacts")).collect()[0][0] or 0
    assert pairs == total
    # Matches without their NULL rows are the same pairs.
    matches = contacts.infected_contact_matches(status)
    assert matches.where(F.col("person_id").isNotNull()).count() == pairs

    people, inf = load_table(spark, data_dir, "people"), load_table(spark, data_dir, "infected")
    pair_people = {r[0] for r in contacts.contact_pairs(people, inf).select("person_id").distinct().collect()}
    exposed = {r[0] for r in contacts.contact_ids(people, inf).collect()}
    assert exposed <= pair_people
    per_person = {r[0] for r in contacts.contacts_per_person(people, inf).collect()}
    assert per_person == pair_people
    density = contacts.contact_density_by_cell(people, inf).agg(F.sum("num_pairs")).collect()[0][0] or 0
    assert density == contacts.contact_pairs(people, inf).count()
    wider = contacts.contact_pairs(people, inf, radius=15).count()
    assert wider >= contacts.contact_pairs(people, inf).count()
    lonely = {r[0] for r in contacts.infected_without_contacts(people, inf).collect()}
    with_pairs = {r[0] for r in contacts.contact_pairs(people, inf).select("infected_id").distinct().collect()}
    assert lonely == {r[0] for r in inf.select("id").distinct().collect()} - with_pairs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_purchase_laws(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    t3 = batch.customer_spend(spark, data_dir)
    top = batch.top_young_spenders(spark, data_dir).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    best = t3.orderBy(F.col("TotalAmountSpent").desc()).limit(1).collect()
    if best:
        assert top[0]["TotalAmountSpent"] == best[0]["TotalAmountSpent"]
    quart = batch.purchase_total_quartiles(spark, data_dir).collect()
    assert all(r["q1"] <= r["median"] <= r["q3"] for r in quart)
    t1 = purchases.high_value_purchases(load_table(spark, data_dir, "purchases"))
    assert sum(r["n"] for r in quart) == t1.count()


def test_generated_tables_agree(spark):
    people = synthetic.generate_people(spark, 3000, max_xy=100, seed=5)
    infected = synthetic.sample_infected(people, 3000, 100, seed=5)
    status = synthetic.flag_infected(people, infected)
    # Infected rows are people rows, and exactly their ids are flagged.
    assert infected.join(people, ["id", "x", "y"], "left_anti").count() == 0
    flagged = {r[0] for r in status.where(F.col("infected") == "yes").select("id").collect()}
    assert flagged == {r[0] for r in infected.select("id").collect()}
    assert status.count() == 3000
    customers = synthetic.generate_customers(spark, 50, seed=5)
    bought = synthetic.generate_purchases(spark, 2000, 50, seed=5)
    assert bought.join(customers.select(F.col("ID").alias("CustID")), "CustID", "left_anti").count() == 0
