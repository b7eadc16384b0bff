"""Equi-joins that adaptive execution can split when a key is hot.

Spark's skew-join handling splits an oversized join partition only when both
inputs of the join are plain shuffle stages. When one input already comes
partitioned by the join key (typically a ``groupBy``/``distinct`` result),
Spark inserts no exchange on that side and a hot key stays in one task.
:func:`splittable_join` joins on a hash of the keys in addition to the keys,
which no existing partitioning satisfies, so both sides are shuffled for the
join itself and a hot key can be split across tasks. The extra hash costs one
column; the answer is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_jk"


def splittable_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` whose shuffles AQE may split on skew.

    ``on`` names key columns present on both sides. NULL keys match nothing,
    as in a plain equi-join.
    """
    key = F.xxhash64(*[F.col(c) for c in on])
    joined = left.withColumn(_KEY, key).join(right.withColumn(_KEY, key), [_KEY, *on], how)
    return joined.drop(_KEY)
