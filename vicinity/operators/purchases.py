"""Purchase analytics: high-value purchases (T1), basket-size statistics (T2)
and young-customer spending (T3).

Money is a FLOAT and the threshold test happens on the FLOAT: 600 itself is
out, its next float 600.00006 is in. T2 and T3 read T1, not all purchases.

One customer may make a large share of all purchases, so per-customer
results pre-aggregate T1 by customer id before any join: the hot customer then
travels through the shuffle as one partial row per task, and the join with
customers sees one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinity.operators.joins import splittable_join
from vicinity.operators.quantiles import DEFAULT_ACCURACY, approx_quantile, exact_median

THRESHOLD = 600
MIN_AGE = 18
MAX_AGE = 25


def high_value_purchases(purchases: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """T1: whole purchase rows whose ``TransTotal`` is strictly above ``threshold``,
    compared as FLOAT; NULL totals are out and repeated rows stay repeated."""
    return purchases.where(F.col("TransTotal") > F.lit(threshold).cast("float"))


def purchase_stats(
    t1: DataFrame,
    *,
    exact: bool = False,
    accuracy: int = DEFAULT_ACCURACY,
    names: tuple[str, str, str] = ("MedianTotal", "MinTotal", "MaxTotal"),
) -> DataFrame:
    """T2: per ``TransNumItems`` (NULL is one group) the median, minimum and
    maximum ``TransTotal``.

    ``exact=False`` gives the sketch median (a FLOAT input value whose rank is
    within ``ceil(n/accuracy)`` of the lower middle); ``exact=True`` the true
    median in DOUBLE (the mean of the two middle values for an even count).
    """
    median, low, high = names
    if not exact:
        return t1.groupBy("TransNumItems").agg(
            approx_quantile(F.col("TransTotal"), 0.5, accuracy).alias(median),
            F.min("TransTotal").alias(low),
            F.max("TransTotal").alias(high),
        )
    stats = exact_median(t1, ["TransNumItems"], "TransTotal", extremes=True)
    return stats.select(
        "TransNumItems", F.col("median").alias(median), F.col("min").alias(low), F.col("max").alias(high)
    )


def total_quartiles(t1: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per ``TransNumItems``: exact row count and sketch quartiles of ``TransTotal``."""
    return (
        t1.groupBy("TransNumItems")
        .agg(
            F.count(F.lit(1)).alias("n"),
            approx_quantile(F.col("TransTotal"), [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            "TransNumItems",
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )


def young_customers(customers: DataFrame, min_age: int = MIN_AGE, max_age: int = MAX_AGE) -> DataFrame:
    """Customer rows with ``min_age <= Age <= max_age``; NULL ages are out."""
    return customers.where(F.col("Age").between(min_age, max_age))


def spend_per_customer(t1: DataFrame) -> DataFrame:
    """T1 reduced to one row per ``CustID``: purchases, items and money.

    ``items`` is NULL when every item count of the customer is NULL, as SUM is.
    """
    return (
        t1.where(F.col("CustID").isNotNull())
        .groupBy("CustID")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("TransNumItems").alias("items"),
            F.sum(F.col("TransTotal").cast("double")).alias("money"),
        )
    )


def customer_spend(
    t1: DataFrame,
    customers: DataFrame,
    min_age: int = MIN_AGE,
    max_age: int = MAX_AGE,
    names: tuple[str, str] = ("TotalNumItems", "TotalAmountSpent"),
) -> DataFrame:
    """T3: items and money per ``(CustID, Age)`` over T1 rows matched to customers
    in the age range on ``ID = CustID``.

    Every matching pair counts, so a customer row listed twice doubles its
    matches and an id with two ages in range gives two rows.

    Both sides are aggregated before the join (T1 per customer, customer rows
    per ``(ID, Age)`` with their copy count), so neither a very active
    customer nor a customer row copied many times makes a hot join key. Money
    sums stay exact: totals above 512 are multiples of 2^-14 in DOUBLE.
    """
    items, money = names
    per_customer = spend_per_customer(t1)
    young = (
        young_customers(customers, min_age, max_age)
        .groupBy(F.col("ID").alias("CustID"), "Age")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_customer.join(young, "CustID", "inner")
        .groupBy("CustID", "Age")
        .agg(
            F.sum(F.col("items") * F.col("copies")).cast("bigint").alias(items),
            F.sum(F.col("money") * F.col("copies")).alias(money),
        )
    )


def purchases_without_customer(t1: DataFrame, customers: DataFrame) -> DataFrame:
    """T1 rows whose ``CustID`` is NULL or matches no customer id."""
    known = customers.select(F.col("ID").alias("CustID")).distinct()
    return splittable_join(t1, known, ["CustID"], "left_anti").select(*t1.columns)


def young_customers_without_purchases(
    t1: DataFrame, customers: DataFrame, min_age: int = MIN_AGE, max_age: int = MAX_AGE
) -> DataFrame:
    """Distinct ``(ID, Age)`` of customers in the age range with no T1 purchase."""
    buyers = t1.where(F.col("CustID").isNotNull()).select(F.col("CustID").alias("ID")).distinct()
    return (
        young_customers(customers, min_age, max_age)
        .select("ID", "Age")
        .distinct()
        .join(buyers, "ID", "left_anti")
    )


def top_spenders(t3: DataFrame, n: int = 10, money: str = "TotalAmountSpent") -> DataFrame:
    """The ``n`` rows of T3 with the most money spent (ties by id, then age),
    numbered from 1. A top-k: each task keeps its best ``n`` rows."""
    order = [F.col(money).desc(), F.col("CustID").asc(), F.col("Age").asc()]
    top = t3.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *t3.columns)


def spend_by_country(t1: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer ``CountryCode`` (NULL is one group): matched T1 purchases,
    items and money, over customers of all ages."""
    per_customer = spend_per_customer(t1)
    countries = customers.groupBy(F.col("ID").alias("CustID"), "CountryCode").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_customer.join(countries, "CustID", "inner")
        .groupBy("CountryCode")
        .agg(
            F.sum(F.col("purchases") * F.col("copies")).cast("bigint").alias("num_purchases"),
            F.sum(F.col("items") * F.col("copies")).cast("bigint").alias("TotalNumItems"),
            F.sum(F.col("money") * F.col("copies")).alias("TotalAmountSpent"),
        )
    )


def purchase_stats_by_country(t1: DataFrame, customers: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """T2 per customer ``CountryCode`` and ``TransNumItems`` (NULL is a group of its own in both).

    Every matching pair of a T1 row and a customer row counts, at any age.
    """
    totals = t1.select("CustID", "TransNumItems", "TransTotal")
    countries = customers.select(F.col("ID").alias("CustID"), "CountryCode")
    return splittable_join(totals, countries, ["CustID"]).groupBy("CountryCode", "TransNumItems").agg(
        approx_quantile(F.col("TransTotal"), 0.5, accuracy).alias("MedianTotal"),
        F.min("TransTotal").alias("MinTotal"),
        F.max("TransTotal").alias("MaxTotal"),
    )
