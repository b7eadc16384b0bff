"""Distance joins on the integer plane.

Spark has no spatial join, and a bare ``d^2 <= r^2`` predicate plans as a
broadcast nested loop that tests every pair. Here the theta join becomes an
equi-join on grid cells: with a cell side of ``ceil(r)``, points within ``r``
are at most one cell apart on each axis, so copying each row of the *right*
side into its own cell and the eight around it finds every pair exactly once
(the left side keeps one cell per row). The remaining distance test is a
residual condition of the hash or sort-merge join that Catalyst picks; AQE is
free to broadcast a small side or to split skewed cells.

Two shapes are offered:

* :func:`distance_join` joins rows and returns pairs; its output is the pair
  list itself, so its cost follows the answer.
* :func:`count_near` counts neighbours without listing them. Probes are
  reduced to distinct positions with weights, so each target row meets at most
  the lattice points of one disc, and matches are summed per position before
  the shuffle. Optionally the target is reduced to positions too; a grid cell
  holds at most ``side^2`` distinct positions, so the join input per key is
  then bounded however crowded the points are.

A grid join can count its sides first and broadcast a small one below a fixed
bound (:data:`BROADCAST_MAX_ROWS`), so that the other is not shuffled. Larger sides
are never broadcast: Spark's own estimate starts from the size of compressed files
and does not know of the nine copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinity.functions.geometry import cell_of, cell_side, radius_squared, squared_distance
from vicinity.operators.joins import splittable_join

DIST2 = "dist2"
# Largest number of right-side rows broadcast by a size-checked join: copied to
# nine cells that is about 1.8 million small rows, tens of megabytes.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. The count moves one number per partition."""
    return df.count() <= max_rows


def _with_cell(df: DataFrame, x: str, y: str, side: int, cx: str, cy: str) -> DataFrame:
    return df.withColumn(cx, cell_of(F.col(x), side)).withColumn(cy, cell_of(F.col(y), side))


def _expand_to_neighbour_cells(df: DataFrame, cx: str, cy: str) -> DataFrame:
    """Copy every row into its own cell and the eight around it."""
    k = F.explode(F.sequence(F.lit(0), F.lit(8)))
    return (
        df.select("*", k.alias("_k"))
        .withColumn(cx, F.col(cx) + F.floor(F.col("_k") / 3) - 1)
        .withColumn(cy, F.col(cy) + F.col("_k") % 3 - 1)
        .drop("_k")
    )


def distance_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    *,
    left_xy: tuple[str, str] = ("x", "y"),
    right_xy: tuple[str, str] = ("rx", "ry"),
    condition: Column | None = None,
    min_dist2: int | None = None,
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Inner join of ``left`` and ``right`` rows within ``radius`` (inclusive).

    Column names of the two sides must be distinct. ``right`` is copied into
    nine cells, so pass the smaller side there. Rows with a NULL coordinate
    match nothing. The result has every column of both sides plus ``dist2``,
    the exact squared distance. ``condition`` is an extra join condition (for
    example, different ids) and ``min_dist2`` a lower bound on ``dist2`` (1
    excludes pairs on the same spot).

    With ``broadcast_max_rows`` the right side is counted first and broadcast
    when it has at most that many rows, so the left side is never shuffled. Above
    the bound the same is tried with the sides swapped. If both are larger, both are
    shuffled by cell and adaptive execution may split crowded cells.
    """
    lx, ly = left_xy
    rx, ry = right_xy
    side = cell_side(radius)
    r2 = radius_squared(radius)

    located_left = left.where(F.col(lx).isNotNull() & F.col(ly).isNotNull())
    located_right = right.where(F.col(rx).isNotNull() & F.col(ry).isNotNull())
    lhs = _with_cell(located_left, lx, ly, side, "_lcx", "_lcy")
    rhs = _with_cell(located_right, rx, ry, side, "_rcx", "_rcy")
    if broadcast_max_rows is None:
        rhs = _expand_to_neighbour_cells(rhs, "_rcx", "_rcy")
    elif fits_broadcast(located_right, broadcast_max_rows):
        rhs = F.broadcast(_expand_to_neighbour_cells(rhs, "_rcx", "_rcy"))
    elif fits_broadcast(located_left, broadcast_max_rows):
        lhs = F.broadcast(_expand_to_neighbour_cells(lhs, "_lcx", "_lcy"))
    else:
        rhs = _expand_to_neighbour_cells(rhs, "_rcx", "_rcy").hint("merge")
    d2 = squared_distance(F.col(lx), F.col(ly), F.col(rx), F.col(ry))
    cond = (F.col("_lcx") == F.col("_rcx")) & (F.col("_lcy") == F.col("_rcy")) & (d2 <= r2)
    if min_dist2 is not None:
        cond = cond & (d2 >= min_dist2)
    if condition is not None:
        cond = cond & condition
    return (
        lhs.join(rhs, cond, "inner")
        .drop("_lcx", "_lcy", "_rcx", "_rcy")
        .withColumn(DIST2, squared_distance(F.col(lx), F.col(ly), F.col(rx), F.col(ry)))
    )


def collapse_copies(df: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """One row per distinct ``keys`` with the number of copies in ``weight``.

    The partial aggregate runs before the shuffle, so a block of identical
    rows, however large, travels as a single row.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(weight))


def position_weights(df: DataFrame, x: str = "x", y: str = "y", weight: str = "w") -> DataFrame:
    """Rows with a position, reduced to ``(x, y, weight)`` = rows per position."""
    located = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return collapse_copies(located.select(F.col(x).alias("x"), F.col(y).alias("y")), ["x", "y"], weight)


def near_weight(
    probe_pos: DataFrame,
    target_pos: DataFrame,
    radius: float,
    *,
    min_dist2: int | None = None,
    expand: str = "probe",
) -> DataFrame:
    """Sum of target weights within ``radius`` of each distinct probe position.

    ``probe_pos`` has distinct ``(x, y)``; ``target_pos`` has ``(x, y, w)``,
    either distinct positions with weights or plain rows with weight 1.
    Returns ``(x, y, near)`` for probe positions with at least one target
    near them.
    """
    probe = probe_pos.select(F.col("x").alias("px"), F.col("y").alias("py"))
    target = target_pos.select(F.col("x").alias("tx"), F.col("y").alias("ty"), "w")
    if expand == "probe":
        pairs = distance_join(
            target, probe, radius, left_xy=("tx", "ty"), right_xy=("px", "py"), min_dist2=min_dist2,
            broadcast_max_rows=BROADCAST_MAX_ROWS,
        )
    else:
        pairs = distance_join(
            probe, target, radius, left_xy=("px", "py"), right_xy=("tx", "ty"), min_dist2=min_dist2,
            broadcast_max_rows=BROADCAST_MAX_ROWS,
        )
    return pairs.groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(F.sum("w").alias("near"))


def same_id_near(probe_keys: DataFrame, target: DataFrame, radius: float) -> DataFrame:
    """For distinct probe rows ``(id, x, y)``: target rows with the same id within
    ``radius``. Target rows are first restricted to probe ids (a semi join), so
    only rows that can matter are aggregated. Returns ``(id, x, y, same)`` for
    probe rows with at least one such target row."""
    located = probe_keys.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("id", "x", "y")
    candidates = target.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("id", "x", "y")
    candidates = splittable_join(candidates, located.select("id").distinct(), ["id"], "left_semi")
    rows = collapse_copies(candidates, ["id", "x", "y"], "w").select(
        F.col("id").alias("sid"), F.col("x").alias("sx"), F.col("y").alias("sy"), "w"
    )
    r2 = radius_squared(radius)
    return (
        located.join(rows, F.col("id") == F.col("sid"), "inner")
        .where(squared_distance(F.col("x"), F.col("y"), F.col("sx"), F.col("sy")) <= r2)
        .groupBy("id", "x", "y")
        .agg(F.sum("w").alias("same"))
    )


def count_near(
    probe: DataFrame,
    target: DataFrame,
    radius: float,
    *,
    exclude: str,
    expand: str = "probe",
    probe_rows_are_target_rows: bool = False,
    pre_aggregate_target: bool = False,
) -> DataFrame:
    """For each distinct probe row ``(id, x, y)``: its copy count ``m`` and the
    number ``n`` of ``target`` rows ``(id, x, y)`` within ``radius``, repeats counted.

    ``exclude='id'`` leaves out target rows whose id equals the probe id;
    ``exclude='position'`` leaves out target rows on the probe's exact spot.
    Probe rows with a NULL coordinate get 0. Returns ``(id, x, y, m, n)``.

    Probes are reduced to distinct positions, so every target row meets at
    most the lattice points of one disc and the join output is summed per
    probe position before its shuffle. Target rows join as they are (one
    shuffle, or none when Spark broadcasts the probe side); a crowded cell
    becomes a skewed join partition that adaptive execution splits. With
    ``pre_aggregate_target`` the target is first reduced to distinct
    positions with weights, which costs another shuffle but bounds the join
    input per cell by its area, for data where a few spots hold both many
    targets and many probes. The id rule is applied as a correction
    (:func:`same_id_near`). ``expand`` names the side whose positions are
    copied to neighbouring cells: the one with fewer distinct positions.

    ``probe_rows_are_target_rows`` declares that the probes are rows of the
    target table and that rows with equal ids are identical copies. Then the
    only target rows sharing a probe's id are its own ``m`` copies, all at
    distance 0, and the id correction is ``m`` without any join.
    """
    if exclude not in ("id", "position"):
        raise ValueError("exclude must be 'id' or 'position'")
    keys = collapse_copies(probe.select("id", "x", "y"), ["id", "x", "y"], "m")
    probe_pos = keys.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("x", "y").distinct()
    if pre_aggregate_target:
        target_pos = position_weights(target)
    else:
        target_pos = target.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(
            "x", "y", F.lit(1).cast("bigint").alias("w")
        )
    near = near_weight(
        probe_pos,
        target_pos,
        radius,
        min_dist2=1 if exclude == "position" else None,
        expand=expand,
    )
    counted = splittable_join(keys, near, ["x", "y"], "left")
    if exclude == "id" and probe_rows_are_target_rows:
        located = F.col("x").isNotNull() & F.col("y").isNotNull()
        n = F.coalesce(F.col("near"), F.lit(0)) - F.when(located, F.col("m")).otherwise(F.lit(0))
    elif exclude == "id":
        counted = counted.join(same_id_near(keys, target, radius), ["id", "x", "y"], "left")
        n = F.coalesce(F.col("near"), F.lit(0)) - F.coalesce(F.col("same"), F.lit(0))
    else:
        n = F.coalesce(F.col("near"), F.lit(0))
    return counted.select("id", "x", "y", "m", n.cast("bigint").alias("n"))
