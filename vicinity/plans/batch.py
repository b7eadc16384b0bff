"""Batch queries over a folder of Parquet tables.

Each function takes a session and the data folder and returns a lazy
DataFrame; the caller triggers it. They wire the tables to the operators with
the standard parameters (radius 6, threshold 600, ages 18 to 25).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vicinity.operators import contacts, graph, nearest, purchases
from vicinity.sources import landed
from vicinity.sources.tables import load_table


def _people(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "people"), load_table(spark, data_dir, "infected")


def _t1(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.high_value_purchases(load_table(spark, data_dir, "purchases"))


# -- contact tracing -------------------------------------------------------------


def contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_pairs(*_people(spark, data_dir))


def contact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_ids(*_people(spark, data_dir))


def contact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_counts(load_table(spark, data_dir, "people_status"))


def contact_counts_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_counts_nonzero(load_table(spark, data_dir, "people_status"))


def infected_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.infected_people(load_table(spark, data_dir, "people_status"))


def contact_pairs_with_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_pairs_with_distance(*_people(spark, data_dir))


def infected_contact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.infected_contact_matches(load_table(spark, data_dir, "people_status"))


def contacts_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contacts_per_person(*_people(spark, data_dir))


def infected_without_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.infected_without_contacts(*_people(spark, data_dir))


def contact_density_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_density_by_cell(*_people(spark, data_dir), cell=100)


def contact_pairs_at_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_pairs(*_people(spark, data_dir), radius=15)


def contacts_within_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.near_misses(*_people(spark, data_dir), inner=6, outer=15)


def contact_counts_by_cell_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_density_by_radius(*_people(spark, data_dir), radii=(6, 10, 15), cell=100)


def nearest_infected(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest.nearest_infected(*_people(spark, data_dir))


def exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.exposure_hops(*_people(spark, data_dir), radius=6, max_hops=3)


def contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = contacts.contact_edges(*_people(spark, data_dir))
    return graph.clusters(edges)


# -- purchases ---------------------------------------------------------------------


def high_value_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t1(spark, data_dir)


def purchase_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.purchase_stats(_t1(spark, data_dir))


def purchase_stats_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.purchase_stats(_t1(spark, data_dir), exact=True)


def young_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.young_customers(load_table(spark, data_dir, "customers"))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.customer_spend(_t1(spark, data_dir), load_table(spark, data_dir, "customers"))


def purchases_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.purchases_without_customer(_t1(spark, data_dir), load_table(spark, data_dir, "customers"))


def young_customers_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.young_customers_without_purchases(
        _t1(spark, data_dir), load_table(spark, data_dir, "customers")
    )


def top_young_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.top_spenders(customer_spend(spark, data_dir), 10)


def spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.spend_by_country(_t1(spark, data_dir), load_table(spark, data_dir, "customers"))


def purchase_stats_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.purchase_stats_by_country(_t1(spark, data_dir), load_table(spark, data_dir, "customers"))


def purchase_total_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.total_quartiles(_t1(spark, data_dir))


# -- landed files --------------------------------------------------------------------


def read_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_point_lines(load_table(spark, data_dir, "point_lines"))


def point_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.point_line_rejects(load_table(spark, data_dir, "point_lines"))


def point_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.point_file_report(load_table(spark, data_dir, "point_lines"))


def customer_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.customer_file_report(load_table(spark, data_dir, "customer_lines"))


def read_purchase_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_purchase_lines(load_table(spark, data_dir, "purchase_lines"))


def purchase_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.purchase_line_rejects(load_table(spark, data_dir, "purchase_lines"))


def read_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_customer_lines(load_table(spark, data_dir, "customer_lines"))


def customer_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.customer_line_rejects(load_table(spark, data_dir, "customer_lines"))


def read_purchases_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_purchase_lines(load_table(spark, data_dir, "purchase_lines"), header=False)


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.redelivered_files(
        *[load_table(spark, data_dir, t) for t in ("point_lines", "customer_lines", "purchase_lines")]
    )


def resent_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.resent_purchases(load_table(spark, data_dir, "purchase_lines"))


def purchase_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.purchase_file_report(load_table(spark, data_dir, "purchase_lines"))
