"""Drawing infected people from a population and flagging them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw_with_replacement(df: DataFrame, k: int, seed: int) -> DataFrame:
    """``k`` uniform draws with replacement; each drawn row is returned once.

    How many different rows ``k`` draws hit depends only on the number of rows,
    and each set of that many rows is equally likely. So that number is drawn
    first, and then the rows with the smallest seeded hashes are taken. The same
    rows and seed give the same draw, however the rows are stored.
    """
    total = df.count()
    if total == 0 or k <= 0:
        return df.limit(0)
    different = len(np.unique(np.random.default_rng(seed).integers(0, total, size=k)))
    return df.orderBy(F.xxhash64(F.lit(seed), *df.columns), *df.columns).limit(different)


def flag_members(people: DataFrame, infected: DataFrame, flag: str = "infected") -> DataFrame:
    """Every people row with ``flag`` = 'yes' when its id is an infected id, else 'no'."""
    ids = infected.select(F.col("id").alias("_iid")).distinct()
    return people.join(ids, F.col("id") == F.col("_iid"), "left").select(
        "id", "x", "y", F.when(F.col("_iid").isNotNull(), "yes").otherwise("no").alias(flag)
    )
