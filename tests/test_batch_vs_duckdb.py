"""Every batch query with expected-result SQL returns the same rows as DuckDB.

The Spark plans use a grid join, position-level counting and a two-pass
median; the SQL uses bare predicates and DuckDB's exact median, so the two
share no logic.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same_rows, duckdb_over
from vicinity.plans import batch
from vicinity.plans import batch_sql as sql

CASES = {
    "contact_pairs": (batch.contact_pairs, sql.CONTACT_PAIRS_SQL),
    "contact_ids": (batch.contact_ids, sql.CONTACT_IDS_SQL),
    "contact_counts": (batch.contact_counts, sql.CONTACT_COUNTS_SQL),
    "contact_counts_nonzero": (batch.contact_counts_nonzero, sql.CONTACT_COUNTS_NONZERO_SQL),
    "infected_people": (batch.infected_people, sql.INFECTED_PEOPLE_SQL),
    "contact_pairs_with_distance": (batch.contact_pairs_with_distance, sql.CONTACT_PAIRS_WITH_DISTANCE_SQL),
    "infected_contact_matches": (batch.infected_contact_matches, sql.INFECTED_CONTACT_MATCHES_SQL),
    "contacts_per_person": (batch.contacts_per_person, sql.CONTACTS_PER_PERSON_SQL),
    "infected_without_contacts": (batch.infected_without_contacts, sql.INFECTED_WITHOUT_CONTACTS_SQL),
    "contact_density_by_cell": (batch.contact_density_by_cell, sql.CONTACT_DENSITY_BY_CELL_SQL),
    "contact_pairs_at_radius": (batch.contact_pairs_at_radius, sql.CONTACT_PAIRS_AT_RADIUS_SQL),
    "contacts_within_distance_band": (batch.contacts_within_distance_band, sql.CONTACTS_WITHIN_DISTANCE_BAND_SQL),
    "contact_counts_by_cell_radius": (batch.contact_counts_by_cell_radius, sql.CONTACT_COUNTS_BY_CELL_RADIUS_SQL),
    "exposure_hops": (batch.exposure_hops, sql.EXPOSURE_HOPS_SQL),
    "contact_clusters": (batch.contact_clusters, sql.CONTACT_CLUSTERS_SQL),
    "high_value_purchases": (batch.high_value_purchases, sql.HIGH_VALUE_PURCHASES_SQL),
    "purchase_stats_exact": (batch.purchase_stats_exact, sql.PURCHASE_STATS_EXACT_SQL),
    "young_customers": (batch.young_customers, sql.YOUNG_CUSTOMERS_SQL),
    "customer_spend": (batch.customer_spend, sql.CUSTOMER_SPEND_SQL),
    "purchases_without_customer": (batch.purchases_without_customer, sql.PURCHASES_WITHOUT_CUSTOMER_SQL),
    "young_customers_without_purchases": (
        batch.young_customers_without_purchases,
        sql.YOUNG_CUSTOMERS_WITHOUT_PURCHASES_SQL,
    ),
    "top_young_spenders": (batch.top_young_spenders, sql.TOP_YOUNG_SPENDERS_SQL),
    "spend_by_country": (batch.spend_by_country, sql.SPEND_BY_COUNTRY_SQL),
    "read_point_files": (batch.read_point_files, sql.READ_POINT_FILES_SQL),
    "point_file_rejects": (batch.point_file_rejects, sql.POINT_FILE_REJECTS_SQL),
    "point_file_report": (batch.point_file_report, sql.POINT_FILE_REPORT_SQL),
    "customer_file_report": (batch.customer_file_report, sql.CUSTOMER_FILE_REPORT_SQL),
    "read_purchase_files": (batch.read_purchase_files, sql.READ_PURCHASE_FILES_SQL),
    "purchase_file_rejects": (batch.purchase_file_rejects, sql.PURCHASE_FILE_REJECTS_SQL),
    "read_customer_files": (batch.read_customer_files, sql.READ_CUSTOMER_FILES_SQL),
    "customer_file_rejects": (batch.customer_file_rejects, sql.CUSTOMER_FILE_REJECTS_SQL),
    "read_purchases_headerless": (batch.read_purchases_headerless, sql.READ_PURCHASES_HEADERLESS_SQL),
    "redelivered_files": (batch.redelivered_files, sql.REDELIVERED_FILES_SQL),
    "resent_purchases": (batch.resent_purchases, sql.RESENT_PURCHASES_SQL),
    "purchase_file_report": (batch.purchase_file_report, sql.PURCHASE_FILE_REPORT_SQL),
}

SCALES = [s for s in os.environ.get("TEST_SCALES", "sf0.01,odd").split(",") if s]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    query, statement = CASES[name]
    df = query(spark, data_dir)
    expected = duckdb_over(data_dir).execute(statement)
    assert_same_rows(df, expected.fetchall(), [d[0] for d in expected.description])
