"""The streaming jobs: each keeps a result up to date as files land.

Every job is a handler for :func:`run_landing_job` plus a reader for its
current result. Handlers see only the lines of newly accepted files and
combine them with what earlier batches stored:

* ``high_value_purchases``: appends each batch's T1 rows.
* ``purchase_stats``: stores a (basket size, total) -> count histogram per
  batch and replaces the summary (minimum, maximum, lower median) from it.
  The median search runs on the histogram in two levels (whole-unit buckets,
  then values inside one bucket), so no group is gathered into one task.
* ``customer_spend``: keeps per-customer purchase sums, compacted every batch,
  and the young customers seen so far; T3 is rebuilt from both, so purchases
  match customers that land later as well as earlier.
* ``contact_pairs``: new pairs are (new people x all infected) plus (earlier
  people x new infected), so no pair is found twice.
* ``contact_counts``: each batch stores count increments per infected id:
  new infected rows against every row so far, plus earlier infected rows
  against the new rows. The result sums the increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinity.operators import contacts, purchases
from vicinity.operators.spatial import count_near
from vicinity.sources import landed
from vicinity.sources.tables import PURCHASES_DDL
from vicinity.streaming.landing import BatchStore

HIST_DDL = "TransNumItems INT, TransTotal FLOAT, c BIGINT"
SUMMARY_DDL = "TransNumItems INT, MedianTotal FLOAT, MinTotal FLOAT, MaxTotal FLOAT"
SPEND_DDL = "CustID BIGINT, purchases BIGINT, items BIGINT, money DOUBLE"
YOUNG_DDL = "CustID BIGINT, Age INT"
T3_DDL = "CustID BIGINT, Age INT, TotalNumItems BIGINT, TotalAmountSpent DOUBLE"
POINTS_DDL = landed.SORTED_POINTS_DDL
PAIRS_DDL = "person_id BIGINT, infected_id BIGINT"
DELTA_DDL = "infected_id BIGINT, n BIGINT"


# -- purchases ---------------------------------------------------------------------


def _t1(lines: DataFrame) -> DataFrame:
    return purchases.high_value_purchases(landed.read_purchase_lines(lines, once=False))


def high_value_purchases_handler(store: BatchStore):
    def handle(lines: DataFrame, batch_id: int) -> None:
        store.write(_t1(lines), "t1", batch_id)

    return handle


def high_value_purchases_result(store: BatchStore) -> DataFrame:
    return store.read("t1", PURCHASES_DDL)


def histogram_stats(hist: DataFrame) -> DataFrame:
    """Minimum, maximum and lower median (rank ceil(n/2)) per ``TransNumItems``
    from ``(TransNumItems, TransTotal, c)`` counts."""
    key = "TransNumItems"
    totals = hist.groupBy(key).agg(
        F.sum("c").alias("n"), F.min("TransTotal").alias("MinTotal"), F.max("TransTotal").alias("MaxTotal")
    )
    target = F.ceil(F.col("n") / 2)
    upto = Window.partitionBy(key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    coarse = (
        hist.groupBy(key, F.floor("TransTotal").alias("bucket"))
        .agg(F.sum("c").alias("bc"))
        .withColumn("upto", F.sum("bc").over(upto))
        .join(totals.select(F.col(key).alias("_k"), "n"), F.col(key).eqNullSafe(F.col("_k")))
        .where((F.col("upto") - F.col("bc") < target) & (target <= F.col("upto")))
        .select(F.col(key).alias("_k"), "bucket", (F.col("upto") - F.col("bc")).alias("below"), target.alias("t"))
    )
    inner = Window.partitionBy(key).orderBy("TransTotal").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    median = (
        hist.join(coarse, F.col(key).eqNullSafe(F.col("_k")) & (F.floor("TransTotal") == F.col("bucket")))
        .withColumn("upto", F.col("below") + F.sum("c").over(inner))
        .where((F.col("upto") - F.col("c") < F.col("t")) & (F.col("t") <= F.col("upto")))
        .select(F.col(key).alias("_m"), F.col("TransTotal").alias("MedianTotal"))
    )
    return totals.join(median, F.col(key).eqNullSafe(F.col("_m")), "left").select(
        key, "MedianTotal", "MinTotal", "MaxTotal"
    )


def purchase_stats_handler(store: BatchStore):
    def handle(lines: DataFrame, batch_id: int) -> None:
        counts = _t1(lines).groupBy("TransNumItems", "TransTotal").agg(F.count(F.lit(1)).alias("c"))
        store.write(counts, "hist", batch_id)
        hist = store.read("hist", HIST_DDL, before=batch_id + 1).where(F.col("TransTotal").isNotNull())
        merged = hist.groupBy("TransNumItems", "TransTotal").agg(F.sum("c").alias("c"))
        store.write(histogram_stats(merged), "summary", batch_id)

    return handle


def purchase_stats_result(store: BatchStore) -> DataFrame:
    return store.read("summary", SUMMARY_DDL, latest=True)


def customer_spend_handler(store: BatchStore):
    def handle(lines: DataFrame, batch_id: int) -> None:
        bought = lines.where(F.col("feed") == "purchases")
        joined = lines.where(F.col("feed") == "customers")
        delta = purchases.spend_per_customer(_t1(bought))
        earlier = store.read("spend", SPEND_DDL, before=batch_id, latest=True)
        spend = (
            earlier.unionByName(delta)
            .groupBy("CustID")
            .agg(F.sum("purchases").alias("purchases"), F.sum("items").alias("items"), F.sum("money").alias("money"))
        )
        store.write(spend, "spend", batch_id)
        young = purchases.young_customers(landed.read_customer_lines(joined, once=False))
        store.write(young.select(F.col("ID").alias("CustID"), "Age"), "young", batch_id)
        young_so_far = (
            store.read("young", YOUNG_DDL, before=batch_id + 1)
            .groupBy("CustID", "Age")
            .agg(F.count(F.lit(1)).alias("copies"))
        )
        t3 = (
            store.read("spend", SPEND_DDL, only=batch_id)
            .join(young_so_far, "CustID")
            .groupBy("CustID", "Age")
            .agg(
                F.sum(F.col("items") * F.col("copies")).cast("bigint").alias("TotalNumItems"),
                F.sum(F.col("money") * F.col("copies")).alias("TotalAmountSpent"),
            )
        )
        store.write(t3, "t3", batch_id)

    return handle


def customer_spend_result(store: BatchStore) -> DataFrame:
    return store.read("t3", T3_DDL, latest=True)


# -- contacts ------------------------------------------------------------------------


def _land_points(store: BatchStore, lines: DataFrame, batch_id: int) -> None:
    # Laid out by kind, so later batches read only the kind they join against.
    store.write(landed.sorted_point_lines(lines, once=False), "points", batch_id, partition_by=["kind"])


def _points(store: BatchStore, **which) -> DataFrame:
    return store.read("points", POINTS_DDL, **which).where(F.col("good"))


def point_rejects_result(store: BatchStore) -> DataFrame:
    """Quarantined point lines with their file and line number."""
    return store.read("points", POINTS_DDL).where(~F.col("good")).select("source_file", "line_no", "line")


def _has_rows(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def contact_pairs_handler(store: BatchStore):
    def handle(lines: DataFrame, batch_id: int) -> None:
        _land_points(store, lines, batch_id)
        new = _points(store, only=batch_id)
        new_people = landed.points_of_kind(new, "people")
        new_infected = landed.points_of_kind(new, "infected")
        parts = []
        # Each term is skipped when its new side is empty, so a batch of people
        # files never rescans earlier people, and vice versa.
        if _has_rows(new_people):
            parts.append(contacts.contact_pairs(new_people, landed.points_of_kind(_points(store, before=batch_id + 1), "infected")))
        if _has_rows(new_infected):
            parts.append(contacts.contact_pairs(landed.points_of_kind(_points(store, before=batch_id), "people"), new_infected))
        pairs = store.spark.createDataFrame([], PAIRS_DDL)
        for part in parts:
            pairs = pairs.unionByName(part)
        store.write(pairs, "pairs", batch_id)

    return handle


def contact_pairs_result(store: BatchStore) -> DataFrame:
    return store.read("pairs", PAIRS_DDL)


def _increments(infected: DataFrame, rows: DataFrame, expand: str = "probe") -> DataFrame:
    counts = count_near(infected, rows, 6, exclude="position", expand=expand)
    return counts.select(F.col("id").alias("infected_id"), (F.col("m") * F.col("n")).alias("n"))


def contact_counts_handler(store: BatchStore):
    def handle(lines: DataFrame, batch_id: int) -> None:
        _land_points(store, lines, batch_id)
        new = landed.status_points(_points(store, only=batch_id))
        new_infected = contacts.infected_people(new)
        delta = store.spark.createDataFrame([], DELTA_DDL)
        # New infected rows meet every row so far (skipped when there are none);
        # earlier infected rows meet only the new rows.
        if _has_rows(new_infected):
            delta = delta.unionByName(_increments(new_infected, landed.status_points(_points(store, before=batch_id + 1))))
        if _has_rows(new):
            earlier = landed.status_points(_points(store, before=batch_id))
            # The new rows are the small side here: they are spread to
            # neighbouring cells and broadcast when they fit.
            delta = delta.unionByName(_increments(contacts.infected_people(earlier), new, expand="target"))
        store.write(delta.groupBy("infected_id").agg(F.sum("n").alias("n")), "deltas", batch_id)

    return handle


def contact_counts_result(store: BatchStore) -> DataFrame:
    return (
        store.read("deltas", DELTA_DDL)
        .groupBy("infected_id")
        .agg(F.sum("n").cast("bigint").alias("num_contacts"))
        .where(F.col("num_contacts") > 0)
    )
