"""vicinity: contact tracing and purchase analytics as Spark DataFrame jobs.

The operators take and return DataFrames; :mod:`vicinity.plans` wires them to
a folder of tables, and :mod:`vicinity.cli` runs them from a shell.
"""

from vicinity.operators.contacts import (
    contact_counts,
    contact_counts_nonzero,
    contact_density_by_cell,
    contact_ids,
    contact_pairs,
    contact_pairs_with_distance,
    contacts_per_person,
    infected_contact_matches,
    infected_people,
    infected_without_contacts,
)
from vicinity.operators.graph import clusters, connected_components, exposure_hops
from vicinity.operators.purchases import (
    customer_spend,
    high_value_purchases,
    purchase_stats,
    purchases_without_customer,
    spend_by_country,
    top_spenders,
    total_quartiles,
    young_customers,
    young_customers_without_purchases,
)
from vicinity.operators.quantiles import exact_median
from vicinity.operators.spatial import count_near, distance_join

__all__ = [
    "clusters",
    "connected_components",
    "contact_counts",
    "contact_counts_nonzero",
    "contact_density_by_cell",
    "contact_ids",
    "contact_pairs",
    "contact_pairs_with_distance",
    "contacts_per_person",
    "count_near",
    "customer_spend",
    "distance_join",
    "exact_median",
    "exposure_hops",
    "high_value_purchases",
    "infected_contact_matches",
    "infected_people",
    "infected_without_contacts",
    "purchase_stats",
    "purchases_without_customer",
    "spend_by_country",
    "top_spenders",
    "total_quartiles",
    "young_customers",
    "young_customers_without_purchases",
]
