"""When contacts became known: a distance join that carries the day each row landed.

A contact (person, infected person) becomes known on the first day on which a row of each, near
one another, has landed. Crowded spots are counted without listing their pairs: somebody with one position
belongs to a group (position, day), and pairs are the products of group sizes, less a person's own record.
Only the few ids with several positions are joined pair by pair, so that each pair counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinity.functions.geometry import radius_squared, squared_distance
from vicinity.operators.contacts import RADIUS
from vicinity.operators.joins import splittable_join
from vicinity.operators.spatial import BROADCAST_MAX_ROWS, distance_join
from vicinity.sources.storage import stored


def _earliest(rows: DataFrame, label: str) -> DataFrame:
    """``(id, x, y, day, several)``: each position of an id once, with its first day, and whether the id has others."""
    located = rows.where("id is not null and x is not null and y is not null")
    first = located.groupBy("id", "x", "y").agg(F.min("day").alias("day"))
    places = first.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id", F.lit(True).alias("several"))
    marked = splittable_join(first, places, ["id"], "left")
    return stored(marked.withColumn("several", F.coalesce("several", F.lit(False))), label)


def _other(rows: DataFrame) -> DataFrame:
    """``rows`` under the column names of a join's right side."""
    return rows.select(*[F.col(c).alias({"x": "rx", "y": "ry", "id": "iid", "day": "iday"}.get(c, c)) for c in rows.columns])


def _near(left: DataFrame, right: DataFrame, radius: float, condition=None) -> DataFrame:
    return distance_join(left, right, radius, condition=condition, broadcast_max_rows=BROADCAST_MAX_ROWS)


def _counted(people: DataFrame, infected: DataFrame, radius: float) -> DataFrame:
    """``(day, new_contacts)`` among ids with one position each."""
    spots = people.groupBy("x", "y", "day").agg(F.count(F.lit(1)).alias("n"))
    cases = _other(infected.groupBy("x", "y", "day").agg(F.count(F.lit(1)).alias("m")))
    near = _near(spots.select("x", "y").distinct(), cases, radius).groupBy("x", "y", "iday").agg(F.sum("m").alias("m"))
    pairs = splittable_join(spots, near, ["x", "y"]).select(F.greatest("day", "iday").alias("day"), (F.col("n") * F.col("m")).alias("pairs"))
    own = splittable_join(people.drop("several"), infected.select("id", F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("day").alias("iday")), ["id"])
    own = own.where(squared_distance(F.col("x"), F.col("y"), F.col("rx"), F.col("ry")) <= radius_squared(radius))
    own = own.select(F.greatest("day", "iday").alias("day"), F.lit(-1).cast("bigint").alias("pairs"))
    return pairs.unionByName(own).groupBy("day").agg(F.sum("pairs").alias("new_contacts"))


def _listed(people: DataFrame, infected: DataFrame, radius: float) -> DataFrame:
    """``(day, new_contacts)`` of pairs in which an id has several positions."""
    different = F.col("id") != F.col("iid")
    one = _near(people.where("several"), _other(infected.drop("several")), radius, different)
    other = _near(people.where("not several"), _other(infected.where("several").drop("several")), radius, different)
    pairs = one.unionByName(other).groupBy("id", "iid").agg(F.min(F.greatest("day", "iday")).alias("day"))
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("new_contacts"))


def _exposed(people: DataFrame, infected: DataFrame, radius: float) -> DataFrame:
    """``(day, new_people)``: people by the day of their earliest contact."""
    order = Window.partitionBy("x", "y").orderBy("day", "id")
    # For each position the first infected id, and the next one for whoever has the first. Spark keeps two rows per task.
    two = infected.select("id", "x", "y", "day").withColumn("nr", F.row_number().over(order)).where("nr <= 2")
    first, second = F.col("nr") == 1, F.col("nr") == 2
    spots = two.groupBy(F.col("x").alias("rx"), F.col("y").alias("ry")).agg(
        F.min(F.when(first, F.col("id"))).alias("iid"), F.min(F.when(first, F.col("day"))).alias("iday"), F.min(F.when(second, F.col("day"))).alias("next_day")
    )
    near = _near(people.select("id", "x", "y", "day"), spots, radius)
    other_day = F.when(F.col("id") != F.col("iid"), F.col("iday")).otherwise(F.col("next_day"))
    known = near.withColumn("other_day", other_day).where("other_day is not null")
    earliest = known.groupBy("id").agg(F.min(F.greatest("day", "other_day")).alias("day"))
    return earliest.groupBy("day").agg(F.count(F.lit(1)).alias("new_people"))


def new_contacts_by_day(people: DataFrame, infected: DataFrame, radius: float = RADIUS) -> DataFrame:
    """``(day, new_contacts, new_people)`` for each day on which a contact became known.

    Both tables have ``(id, x, y, day)``, the day a row landed. ``new_contacts`` counts different pairs of ids, each on
    the first day that shows it, ``new_people`` the people whose first contact it was. Repeated rows change nothing.
    """
    people, infected = _earliest(people, "people-days"), _earliest(infected, "infected-days")
    alone = people.where("not several"), infected.where("not several")
    nothing = F.lit(0).cast("bigint")
    contacts = _counted(*alone, radius).unionByName(_listed(people, infected, radius)).withColumn("new_people", nothing)
    days = contacts.unionByName(_exposed(people, infected, radius).withColumn("new_contacts", nothing))
    return days.groupBy("day").agg(F.sum("new_contacts").alias("new_contacts"), F.sum("new_people").alias("new_people")).where("new_contacts > 0")
