"""Synthetic input tables, generated in parallel from ``spark.range``.

Every random value is a seeded hash of (seed, column tag, row id), so a table
is the same at any partition count and can be regenerated row by row. The
distributions are those of the classic workload: people uniform on a square
lattice, infected people drawn with replacement, customers with a name, age,
country and salary, and purchases spread uniformly over customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.operators.sampling import flag_members
from vicinity.sources.csv_io import write_csv

_FRACTION_BITS = 1 << 24


def _hash(seed: int, tag: str, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(tag), *cols)


def uniform_int(seed: int, tag: str, lo: int, hi: int, row: Column) -> Column:
    """Integer uniform on ``lo..hi``, both inclusive."""
    return (F.lit(lo) + F.pmod(_hash(seed, tag, row), F.lit(hi - lo + 1))).cast("int")


def uniform_float(seed: int, tag: str, lo: float, hi: float, row: Column) -> Column:
    """FLOAT uniform on ``[lo, hi)``."""
    u = F.pmod(_hash(seed, tag, row), F.lit(_FRACTION_BITS)) / F.lit(float(_FRACTION_BITS))
    return (F.lit(lo) + F.lit(hi - lo) * u).cast("float")


def letters(seed: int, tag: str, shortest: int, longest: int, row: Column) -> Column:
    """Lowercase letters, of a length uniform on ``shortest..longest``."""
    length = uniform_int(seed, f"{tag}-length", shortest, longest, row)
    positions = F.sequence(F.lit(1), length)
    return F.array_join(
        F.transform(positions, lambda i: F.char(F.lit(97) + F.pmod(_hash(seed, tag, row, i), F.lit(26)))), ""
    )


def generate_people(spark: SparkSession, n: int = 500_000, max_xy: int = 10_000, seed: int = 1) -> DataFrame:
    """People ``0..n-1`` at positions uniform on ``0..max_xy`` in both axes."""
    row = F.col("id")
    return spark.range(n).select(
        row.alias("id"), uniform_int(seed, "x", 0, max_xy, row).alias("x"), uniform_int(seed, "y", 0, max_xy, row).alias("y")
    )


def sample_infected(people: DataFrame, n: int, k: int = 100, seed: int = 1) -> DataFrame:
    """Rows of ``k`` ids drawn with replacement from ``0..n-1`` (at most ``k`` rows)."""
    spark = people.sparkSession
    draws = spark.range(k).select(
        (F.pmod(_hash(seed, "infected", F.col("id")), F.lit(n))).alias("id")
    ).distinct()
    return people.join(draws, "id", "left_semi")


def flag_infected(people: DataFrame, infected: DataFrame) -> DataFrame:
    """People with ``infected`` = 'yes' or 'no'."""
    return flag_members(people, infected)


def generate_customers(spark: SparkSession, n: int = 10_000, seed: int = 1) -> DataFrame:
    """Customers ``1..n``: name of 10 to 20 letters, age 18 to 100, country 1 to
    500, salary in [100, 10,000,000)."""
    row = F.col("id")
    return spark.range(1, n + 1).select(
        row.alias("ID"),
        letters(seed, "name", 10, 20, row).alias("Name"),
        uniform_int(seed, "age", 18, 100, row).alias("Age"),
        uniform_int(seed, "country", 1, 500, row).alias("CountryCode"),
        uniform_float(seed, "salary", 100.0, 10_000_000.0, row).alias("Salary"),
    )


def generate_purchases(spark: SparkSession, n: int = 1_000_000, n_customers: int = 10_000, seed: int = 1) -> DataFrame:
    """Purchases ``1..n``: a uniform customer, a total in [10, 2000), 1 to 15 items
    and a description of 20 to 50 letters."""
    row = F.col("id")
    return spark.range(1, n + 1).select(
        row.alias("TransID"),
        uniform_int(seed, "customer", 1, n_customers, row).cast("bigint").alias("CustID"),
        uniform_float(seed, "total", 10.0, 2000.0, row).alias("TransTotal"),
        uniform_int(seed, "items", 1, 15, row).alias("TransNumItems"),
        letters(seed, "desc", 20, 50, row).alias("TransDesc"),
    )


def write_tables(
    spark: SparkSession,
    out_dir: str,
    *,
    people: int = 500_000,
    infected: int = 100,
    customers: int = 10_000,
    purchases: int = 1_000_000,
    seed: int = 1,
) -> None:
    """Write the five input tables as CSV under ``out_dir``: point tables
    without a header, customers and purchases with one. Fails if a table
    already exists there."""
    ppl = generate_people(spark, people, seed=seed)
    inf = sample_infected(ppl, people, infected, seed=seed)
    write_csv(ppl, f"{out_dir}/people", header=False)
    write_csv(inf, f"{out_dir}/infected", header=False)
    write_csv(flag_infected(ppl, inf), f"{out_dir}/people_status", header=False)
    write_csv(generate_customers(spark, customers, seed), f"{out_dir}/customers", header=True)
    write_csv(
        generate_purchases(spark, purchases, customers, seed), f"{out_dir}/purchases", header=True
    )
