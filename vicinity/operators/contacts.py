"""Contact tracing: people near infected people on the integer plane.

Four classic variants differ on edge cases and must not be merged:

============================  ==========  ===========  ==================
query                         self-match  same spot    infected w/o
                              excluded by is a contact contacts
============================  ==========  ===========  ==================
contact_pairs                 id          yes          no row
contact_ids                   position    no           no row
contact_counts                id          yes          row with 0
contact_counts_nonzero        position    no           no row
============================  ==========  ===========  ==================

Distances are inclusive (``d^2 <= r^2`` on integers) and a NULL coordinate is
near nobody. Queries that list pairs use :func:`distance_join` on the rows
themselves, since their answer has a row per pair. Queries that only count
use :func:`count_near`, which joins distinct positions with weights, so their
cost does not depend on how crowded a spot is or how often a row is copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinity.functions.geometry import cell_of, radius_squared, squared_distance
from vicinity.operators.joins import splittable_join
from vicinity.operators.spatial import (
    BROADCAST_MAX_ROWS,
    DIST2,
    collapse_copies,
    count_near,
    distance_join,
    fits_broadcast,
    position_weights,
    same_id_near,
)
from vicinity.sources.storage import checkpointed, stored

RADIUS = 6
INFECTED_FLAG = "yes"


def infected_people(people_status: DataFrame, flag: str = INFECTED_FLAG) -> DataFrame:
    """Rows whose status equals ``flag`` exactly (case and spaces matter)."""
    return people_status.where(F.col("infected") == F.lit(flag)).select("id", "x", "y")


def _pairs(people: DataFrame, infected: DataFrame, radius: float, min_dist2: int = 0) -> DataFrame:
    """(person row, infected row) pairs within radius with different ids.

    Rows are joined as they are: the answer lists every pair, so collapsing
    copies first would not shrink it. A crowded cell or a block of copies
    becomes a skewed join partition, which adaptive execution splits (on both
    sides of this inner join).
    """
    ppl = people.select("id", "x", "y")
    inf = infected.select(F.col("id").alias("iid"), F.col("x").alias("rx"), F.col("y").alias("ry"))
    pairs = distance_join(
        ppl,
        inf,
        radius,
        min_dist2=min_dist2,
        condition=F.col("id") != F.col("iid"),
        broadcast_max_rows=BROADCAST_MAX_ROWS,
    )
    return pairs.select(
        F.col("id").alias("person_id"), F.col("iid").alias("infected_id"), "x", "y", "rx", "ry", DIST2
    )


def contact_pairs(people: DataFrame, infected: DataFrame, radius: float = RADIUS) -> DataFrame:
    """One row per (people row, infected row) within ``radius`` whose ids differ.

    People on the same spot as an infected person are contacts; repeated
    input rows repeat their pairs.
    """
    return _pairs(people, infected, radius).select("person_id", "infected_id")


def contact_pairs_with_distance(people: DataFrame, infected: DataFrame, radius: float = RADIUS) -> DataFrame:
    """:func:`contact_pairs` with the Euclidean distance of each pair."""
    return _pairs(people, infected, radius).select(
        "person_id", "infected_id", F.sqrt(F.col(DIST2).cast("double")).alias("distance")
    )


def contact_ids(people: DataFrame, infected: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Distinct people ids within ``radius`` of an infected row at a different position.

    Self-matches are excluded by position, not id: someone on exactly the
    infected person's spot is not a contact through that person.

    People rows are joined to the distinct infected positions, so each row
    meets at most the lattice points of one disc, however often infected
    rows repeat; the distinct ids are then combined before the shuffle.
    """
    infected_pos = infected.select(F.col("x").alias("rx"), F.col("y").alias("ry")).distinct()
    exposed = distance_join(
        people.select("id", "x", "y"), infected_pos, radius, min_dist2=1, broadcast_max_rows=BROADCAST_MAX_ROWS
    )
    return exposed.select(F.col("id").alias("person_id")).distinct()


def _per_row(rows: DataFrame, per_key: DataFrame, how: str) -> DataFrame:
    """Join per-key results back to the rows they came from, one output row per
    input row; NULL coordinates match NULL coordinates."""
    keyed = per_key.select(*[F.col(c).alias(f"_k_{c}") if c in ("id", "x", "y") else c for c in per_key.columns])
    cond = (
        (F.col("id") == F.col("_k_id"))
        & F.col("x").eqNullSafe(F.col("_k_x"))
        & F.col("y").eqNullSafe(F.col("_k_y"))
    )
    return rows.join(keyed, cond, how)


def contact_counts(people_status: DataFrame, radius: float = RADIUS, *, ids_are_copies: bool = True) -> DataFrame:
    """Per infected row (repeats included): rows within ``radius`` with another id.

    Every row of the table counts as a potential contact, infected or not;
    infected rows without contacts, or without a position, get 0. Counts are
    computed once per distinct infected row and joined back to the rows.
    With ``ids_are_copies``, rows with equal ids are copies, so an infected row's
    own record is removed by subtracting its copy count. Without it, an id may
    recur with another position or status, and all nearby rows of the same id are found.
    """
    infected = infected_people(people_status)
    counts = count_near(
        infected, people_status, radius, exclude="id", probe_rows_are_target_rows=ids_are_copies
    ).select("id", "x", "y", "n")
    return _per_row(infected, counts, "left").select(
        F.col("id").alias("infected_id"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("num_contacts")
    )


def contact_counts_nonzero(people_status: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Per infected id: rows within ``radius`` at a different position, summed over
    that id's rows; ids without such rows are absent."""
    counts = count_near(infected_people(people_status), people_status, radius, exclude="position")
    return (
        counts.where(F.col("n") > 0)
        .groupBy("id")
        .agg(F.sum(F.col("m") * F.col("n")).cast("bigint").alias("num_contacts"))
        .select(F.col("id").alias("infected_id"), "num_contacts")
    )


def infected_contact_matches(people_status: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Each infected row with each row near it that has another id; an infected
    row without any gets one row with a NULL ``person_id``."""
    infected = infected_people(people_status)
    # Stored, because both the matches and the rows without any follow from the same distance join.
    pairs = stored(_pairs(people_status, infected, radius), "contact-matches")
    matched = pairs.select("infected_id", "person_id")
    matched_keys = pairs.select(F.col("infected_id").alias("id"), F.col("rx").alias("x"), F.col("ry").alias("y"))
    unmatched = _per_row(infected, matched_keys.distinct(), "left_anti").select(
        F.col("id").alias("infected_id"), F.lit(None).cast("bigint").alias("person_id")
    )
    return matched.unionByName(unmatched)


def contacts_per_person(people: DataFrame, infected: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Per exposed people id: number of distinct infected ids near it (ids differ)."""
    pairs = _pairs(people, infected, radius).select("person_id", "infected_id").distinct()
    return pairs.groupBy("person_id").agg(F.count(F.lit(1)).alias("num_infected"))


def contact_edges(people: DataFrame, infected: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Edges ``(a, b)`` that connect the same ids as the contact pairs do, without listing the pairs.

    The people ids near an infected position and the ids infected there are all
    connected, as soon as somebody is near and there are two different ids. Each is
    linked to the smallest, so a crowded spot gives one edge per id.
    """
    spots = infected.select(F.col("x").alias("rx"), F.col("y").alias("ry")).distinct()
    near = distance_join(people.select("id", "x", "y"), spots, radius, broadcast_max_rows=BROADCAST_MAX_ROWS)
    there = infected.where("x is not null and y is not null").select("id", F.col("x").alias("rx"), F.col("y").alias("ry"))
    members = checkpointed(
        near.select("id", "rx", "ry", F.lit(True).alias("near")).unionByName(there.distinct().withColumn("near", F.lit(False)))
    )
    least = members.groupBy("rx", "ry").agg(F.min("id").alias("a"), F.max("id").alias("last"), F.max("near").alias("any_near"))
    least = least.where("any_near and a < last").select("rx", "ry", "a")
    edges = splittable_join(members, least, ["rx", "ry"]).where("id <> a")
    return edges.select("a", F.col("id").alias("b")).distinct()


def near_misses(people: DataFrame, infected: DataFrame, inner: int = RADIUS, outer: int = 15) -> DataFrame:
    """Pairs with different ids that are more than ``inner`` but at most ``outer`` apart, with their distance.

    Repeated input rows repeat their pairs.
    """
    return _pairs(people, infected, outer, min_dist2=inner * inner + 1).select(
        "person_id", "infected_id", F.sqrt(F.col(DIST2).cast("double")).alias("distance")
    )


def infected_without_contacts(people: DataFrame, infected: DataFrame, radius: float = RADIUS) -> DataFrame:
    """Distinct infected ids none of whose rows is near a people row with another id.

    People ids are unique, so an infected row has no contact exactly when no
    people row is near it, or when one is and it carries the infected row's
    own id. People rows therefore join the distinct infected positions
    carrying their id, and no join on ids is needed.
    """
    keys = infected.select("id", "x", "y").distinct()
    probe = keys.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
        F.col("x").alias("rx"), F.col("y").alias("ry")
    ).distinct()
    near = (
        distance_join(people.select("id", "x", "y"), probe, radius, broadcast_max_rows=BROADCAST_MAX_ROWS)
        .groupBy(F.col("rx").alias("x"), F.col("ry").alias("y"))
        .agg(F.count(F.lit(1)).alias("near"), F.min("id").alias("near_id"))
    )
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    lonely = (
        F.coalesce(F.col("near"), F.lit(0)) == 0
    ) | ((F.col("near") == 1) & (F.col("near_id") == F.col("id")))
    return (
        splittable_join(keys, near, ["x", "y"], "left")
        .withColumn("_lonely", ~located | lonely)
        .groupBy("id")
        .agg(F.min(F.col("_lonely").cast("int")).alias("_all"))
        .where(F.col("_all") == 1)
        .select(F.col("id").alias("infected_id"))
    )


def contact_density_by_cell(
    people: DataFrame, infected: DataFrame, radius: float = RADIUS, cell: int = 100
) -> DataFrame:
    """Number of contact pairs per ``cell`` x ``cell`` square of the contact's position.

    Counted without listing pairs: infected rows are reduced to positions
    with row counts, each people row sums the counts of the infected
    positions near it (at most the lattice points of one disc), and the pairs
    that share an id (a person's own infected record) are subtracted.
    """
    infected_pos = position_weights(infected).select(F.col("x").alias("rx"), F.col("y").alias("ry"), "w")
    gross = distance_join(
        people.select("x", "y"), infected_pos, radius, broadcast_max_rows=BROADCAST_MAX_ROWS
    ).select(
        "x", "y", F.col("w").alias("k")
    )
    # Pairs of a people row and an infected row with the same id: only people
    # rows whose id is infected can form one, so restrict before aggregating.
    candidates = people.select("id", "x", "y").join(infected.select("id").distinct(), "id", "left_semi")
    candidate_keys = collapse_copies(candidates, ["id", "x", "y"], "pw")
    own = (
        same_id_near(candidate_keys.select("id", "x", "y"), infected, radius)
        .join(candidate_keys, ["id", "x", "y"], "inner")
        .select("x", "y", (-F.col("pw") * F.col("same")).alias("k"))
    )
    return (
        gross.unionByName(own)
        .groupBy(
            cell_of(F.col("x"), cell).cast("int").alias("cell_x"),
            cell_of(F.col("y"), cell).cast("int").alias("cell_y"),
        )
        .agg(F.sum("k").cast("bigint").alias("num_pairs"))
        .where(F.col("num_pairs") > 0)
    )


def contact_density_by_radius(
    people: DataFrame, infected: DataFrame, radii: tuple[int, ...] = (6, 10, 15), cell: int = 100
) -> DataFrame:
    """:func:`contact_density_by_cell` for several radii, one row per cell and radius.

    One join at the largest radius counts pairs per ring, the smallest radius that
    covers them; a radius has the pairs of all rings up to it. Pairs with a person's own id are subtracted.
    """
    reach = max(radii)
    spots = position_weights(infected).select(F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("w").alias("k"))
    near = distance_join(people.select("x", "y"), spots, reach, broadcast_max_rows=BROADCAST_MAX_ROWS).select("x", "y", DIST2, "k")
    cases = infected.select("id", F.col("x").alias("rx"), F.col("y").alias("ry"))
    rows = people.select("id", "x", "y")
    same = rows.join(F.broadcast(cases), "id") if fits_broadcast(cases) else splittable_join(rows, cases, ["id"])
    apart = squared_distance(F.col("x"), F.col("y"), F.col("rx"), F.col("ry")).alias(DIST2)
    own = same.select("x", "y", apart, F.lit(-1).cast("bigint").alias("k")).where(F.col(DIST2) <= radius_squared(reach))
    ring = F.coalesce(*[F.when(F.col(DIST2) <= radius_squared(r), r) for r in sorted(radii)])
    places = [cell_of(F.col(a), cell).cast("int").alias(f"cell_{a}") for a in "xy"]
    rings = near.unionByName(own).groupBy(*places, ring.alias("ring")).agg(F.sum("k").alias("k"))
    covered = F.filter(F.array(*map(F.lit, radii)), lambda r: r >= F.col("ring"))
    return (
        rings.select("cell_x", "cell_y", F.explode(covered).alias("radius"), "k")
        .groupBy("cell_x", "cell_y", "radius")
        .agg(F.sum("k").cast("bigint").alias("num_pairs"))
        .where(F.col("num_pairs") > 0)
    )
