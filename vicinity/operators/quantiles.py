"""Grouped quantiles that stay distributed.

``percentile_approx`` is a mergeable sketch: partial sketches are built before
the shuffle, so a hot group costs no more than a cold one. Spark's exact
``median``/``percentile`` instead keeps every distinct value of a group in one
in-memory buffer, which does not spill. :func:`exact_median` avoids that:

1. One pass computes, per group, the row count ``n`` and two sketch quantiles
   ``lo`` and ``hi`` placed ``3/A`` either side of the middle (``A`` the
   sketch accuracy). The sketch's rank error is at most ``ceil(n/A)``, so for
   ``n >= A`` the middle ranks ``floor((n+1)/2)`` and ``ceil((n+1)/2)`` are
   guaranteed to lie in ``[lo, hi]``. Smaller groups use their exact
   minimum and maximum as the bracket.
2. A second pass counts the rows below ``lo`` and aggregates the rows inside
   the bracket to ``(group, value, count)`` before the shuffle. The running
   sum that finds the middle values exactly then sees one row per distinct
   value between ``lo`` and ``hi``: a narrow band of values around the
   median (about ``8n/A`` ranks wide), however many rows share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinity.operators.spatial import fits_broadcast
from vicinity.sources.storage import checkpointed

DEFAULT_ACCURACY = 10000
BRACKET_ACCURACY = 10000


def approx_quantile(value: Column, q: float | list[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Sketch quantile(s): an input value whose rank is within ``ceil(n/accuracy)``."""
    return F.percentile_approx(value, q, accuracy)


def exact_median(
    df: DataFrame, keys: list[str], value: str, accuracy: int = BRACKET_ACCURACY, *, extremes: bool = False
) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (NULL values ignored).

    The middle value for an odd count, the mean of the two middle values for
    an even count, in DOUBLE. Returns ``keys + ['median']``, plus ``min`` and
    ``max`` of ``value`` (in its own type) with ``extremes``, which come from
    the first pass at no extra cost. Groups with no non-NULL value get no
    row. NULL keys form their own group.
    """
    v = F.col(value).cast("double")
    values = df.select(*keys, v.alias("_v"), F.col(value).alias("_raw")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    delta = 3.0 / accuracy
    summary = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.min("_raw").alias("_raw_min"),
        F.max("_raw").alias("_raw_max"),
        F.percentile_approx("_v", [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("_q"),
    )
    # One small row per group, read several times below.
    summary = checkpointed(summary)
    small = F.col("_n") < accuracy
    bracket = summary.select(
        *keys,
        "_n",
        F.when(small, F.col("_min")).otherwise(F.col("_q")[0]).alias("_lo"),
        F.when(small, F.col("_max")).otherwise(F.col("_q")[1]).alias("_hi"),
    )
    # With few groups the values stay where they are.
    tagged = _join_null_safe(values, F.broadcast(bracket) if fits_broadcast(bracket) else bracket, keys)
    # Rows below the bracket collapse into one row per group with value NULL;
    # rows above it are not needed. Counting happens before the shuffle.
    hist = (
        tagged.where(F.col("_v") <= F.col("_hi"))
        .select(*keys, "_n", F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_b"))
        .groupBy(*keys, "_n", "_b")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_b").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = hist.withColumn("_upto", F.sum("_c").over(w)).where(F.col("_b").isNotNull())
    k_lo = F.floor((F.col("_n") + 1) / 2)
    k_hi = F.ceil((F.col("_n") + 1) / 2)
    # The value _b holds ranks _upto - _c + 1 .. _upto.
    covers_lo = (F.col("_upto") - F.col("_c") < k_lo) & (k_lo <= F.col("_upto"))
    covers_hi = (F.col("_upto") - F.col("_c") < k_hi) & (k_hi <= F.col("_upto"))
    medians = running.groupBy(*keys).agg(
        ((F.max(F.when(covers_lo, F.col("_b"))) + F.max(F.when(covers_hi, F.col("_b")))) / 2).alias("median")
    )
    if not extremes:
        return medians
    bounds = summary.select(*keys, F.col("_raw_min").alias("min"), F.col("_raw_max").alias("max"))
    return _join_null_safe(medians, bounds, keys)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL keys match each other."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])
