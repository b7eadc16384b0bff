"""The nearest infected person of everyone, however far away, without a radius.

Infected positions are held in a pyramid of grids: the cells of one level are four
times as wide as those of the level below. A cell with few positions lists
them; a crowded one has only the box around them.

1. *Up.* Everyone looks at the nine cells around them, first on a level where
   cells hold few positions. The points and boxes seen there bound the distance to the nearest
   infected person. Once the bound is within a cell's width, nobody outside of the nine cells
   can be nearer. Only people for whom it is not look again, one level up.
2. *Down.* Boxes that may hide somebody nearer are opened one level at a time, until only
   single positions are left.

So a row meets at most nine cells a level with at most :data:`LISTED` positions each, and a crowded
spot costs no more than a few boxes, however many people and infected people are there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vicinity.functions.geometry import cell_of
from vicinity.operators.joins import splittable_join
from vicinity.operators.spatial import BROADCAST_MAX_ROWS, fits_broadcast
from vicinity.sources.storage import stored

#: A cell with more positions than this is shown as a box.
LISTED = 16
#: Cells of the top level are 2^32 wide, so that nine of them cover all INT coordinates.
TOP = 16
# Boxes are compared in floating point; this margin is far above its rounding errors.
_MARGIN = 1 + 1e-9


def _side(level: int) -> int:
    return 4**level


def _apart(a: Column, b: Column) -> Column:
    return F.abs(a.cast("bigint") - b.cast("bigint"))


def _square(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


def _exact_square(dx: Column, dy: Column) -> tuple[Column, Column]:
    """``dx^2 + dy^2`` as ``(quarter, rest)`` with the value ``4 * quarter + rest``.

    Differences of INT coordinates need up to 65 bits when squared; both parts fit a BIGINT.
    """
    half_x, half_y = F.shiftright(dx, 1), F.shiftright(dy, 1)
    odd_x, odd_y = dx.bitwiseAND(F.lit(1)), dy.bitwiseAND(F.lit(1))
    return half_x * (half_x + odd_x) + half_y * (half_y + odd_y), odd_x + odd_y


def _value(quarter: Column, rest: Column) -> Column:
    return quarter * F.lit(4.0) + rest


def infected_positions(infected: DataFrame) -> DataFrame:
    """``(x, y, first, second)``: each infected position with its two smallest ids (``second`` may be NULL)."""
    rows = infected.where("id is not null and x is not null and y is not null").select("id", "x", "y").distinct()
    rank = F.row_number().over(Window.partitionBy("x", "y").orderBy("id"))
    # Spark keeps two rows per position and task before it shuffles.
    two = rows.withColumn("rank", rank).where("rank <= 2")
    return two.groupBy("x", "y").agg(F.min("id").alias("first"), F.min(F.when(F.col("rank") == 2, F.col("id"))).alias("second"))


def _cells(positions: DataFrame, level: int) -> DataFrame:
    """``(cx, cy, points, box)`` per occupied cell: its positions, or the box around them if there are many."""
    placed = positions.withColumn("cx", cell_of(F.col("x"), _side(level))).withColumn("cy", cell_of(F.col("y"), _side(level)))
    sides = [f("x" if a == "x" else "y").alias(f"{a}_{n}") for a in "xy" for n, f in (("min", F.min), ("max", F.max))]
    ids = [F.min("first").alias("id_min"), F.max(F.coalesce("second", "first")).alias("id_max")]
    cells = placed.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"), *sides, *ids)
    crowded = cells.where(F.col("n") > LISTED)
    box = F.struct("cx", "cy", "x_min", "x_max", "y_min", "y_max", "id_min", "id_max")
    few = splittable_join(placed, cells.where(F.col("n") <= LISTED).select("cx", "cy"), ["cx", "cy"])
    listed = few.groupBy("cx", "cy").agg(F.collect_list(F.struct("x", "y", "first", "second")).alias("points"))
    return listed.unionByName(crowded.select("cx", "cy", box.alias("box")), allowMissingColumns=True)


def _gathered(cells: DataFrame, cx: Column, cy: Column) -> DataFrame:
    """``(cx, cy, points, boxes)``: the content of all cells that have the same new ``(cx, cy)``."""
    moved = cells.select(cx.alias("cx"), cy.alias("cy"), "points", "box")
    return moved.groupBy("cx", "cy").agg(F.flatten(F.collect_list("points")).alias("points"), F.collect_list("box").alias("boxes"))


def _around(cells: DataFrame) -> DataFrame:
    """For every cell with an occupied one among the nine around it, what these nine hold."""
    near = F.explode(F.sequence(F.lit(0), F.lit(8))).alias("k")
    copies = cells.select("*", near)
    return _gathered(copies, F.col("cx") + F.floor(F.col("k") / 3) - 1, F.col("cy") + F.col("k") % 3 - 1)


def _by_part(around: DataFrame, level: int) -> DataFrame:
    """``around``, for each of a cell's sixteen parts (the cells one level down), with only those
    points that can be the nearest to somebody in that part.

    Some point is within the bound of everyone there, whoever they are: the closest one that counts for all, because
    two people are there or it is not the very closest person.
    """
    width = _side(level - 1)
    part = F.explode(F.sequence(F.lit(0), F.lit(15))).alias("k")
    parts = around.select("*", part).withColumn("cx", F.col("cx") * 4 + F.floor(F.col("k") / 4)).withColumn("cy", F.col("cy") * 4 + F.col("k") % 4)
    parts = parts.withColumn("mid_x", (F.col("cx") + 0.5) * width - 0.5).withColumn("mid_y", (F.col("cy") + 0.5) * width - 0.5)
    half = (width - 1) / 2

    def offsets(p: Column) -> tuple[Column, Column]:
        return F.abs(p["x"] - F.col("mid_x")), F.abs(p["y"] - F.col("mid_y"))

    def farthest(p: Column) -> Column:
        dx, dy = offsets(p)
        return _square(dx + half, dy + half)

    def least(p: Column) -> Column:
        dx, dy = offsets(p)
        return _square(F.greatest(dx - half, F.lit(0.0)), F.greatest(dy - half, F.lit(0.0)))

    closest = F.array_min(F.transform("points", lambda p: F.struct(farthest(p).alias("far"), p["first"].alias("id"))))["id"]
    # Spark would move a column that is named only once into the lambda, and compute it anew for every point.
    for_all = F.filter("points", lambda p: p["second"].isNotNull() | F.col("closest").isNull() | (p["first"] != F.col("closest")))
    parts = parts.withColumn("closest", closest).withColumn("bound", F.array_min(F.transform(for_all, farthest)))
    likely = F.filter("points", lambda p: F.col("bound").isNull() | (least(p) <= F.col("bound") * _MARGIN))
    return parts.select("cx", "cy", likely.alias("points"), "boxes")


def _below(cells: DataFrame) -> DataFrame:
    """For every cell of the level above, what its up to sixteen occupied cells hold."""
    return _gathered(cells, F.floor(F.col("cx") / 4), F.floor(F.col("cy") / 4))


def _look(rows: DataFrame, seen: DataFrame, highest: int, small: bool) -> DataFrame:
    """Join ``rows`` by cell with what is seen there; update ``best``, ``reach`` and the ``boxes`` left to open.

    ``best`` is the nearest listed person so far, ``reach`` a squared distance within which somebody is.
    Nobody has looked further than nine cells of level ``highest``. Below the top two levels, squares of such distances fit a BIGINT.
    """
    joined = rows.join(F.broadcast(seen), ["cx", "cy"], "left") if small else splittable_join(rows, seen, ["cx", "cy"], "left")

    def entry(p: Column) -> Column:
        other = F.when(p["first"] != F.col("id"), p["first"]).otherwise(p["second"])
        if highest <= TOP - 2:
            parts = [_square(F.col("x") - p["x"], F.col("y") - p["y"]).alias("square")]
        else:
            quarter, rest = _exact_square(_apart(F.col("x"), p["x"]), _apart(F.col("y"), p["y"]))
            parts = [quarter.alias("quarter"), rest.alias("rest")]
        return F.when(other.isNotNull(), F.struct(*parts, other.alias("id")))

    def farthest(b: Column) -> Column:
        return _square(*(F.greatest(_apart(F.col(a), b[f"{a}_min"]), _apart(F.col(a), b[f"{a}_max"])).cast("double") for a in "xy"))

    def least(b: Column) -> Column:
        return _square(*(F.greatest(b[f"{a}_min"] - F.col(a), F.col(a) - b[f"{a}_max"], F.lit(0)).cast("double") for a in "xy"))

    # A box that holds nobody but the person itself is no candidate.
    boxes = F.filter("boxes", lambda b: (b["id_min"] != F.col("id")) | (b["id_max"] != F.col("id")))
    found = joined.withColumn("boxes", boxes).withColumn("found", F.array_min(F.transform("points", entry)))
    if highest <= TOP - 2:
        square = F.col("found.square")
        parts = F.struct(F.shiftright(square, 2).alias("quarter"), square.bitwiseAND(F.lit(3)).alias("rest"), F.col("found.id").alias("id"))
        found = found.withColumn("found", F.when(F.col("found").isNotNull(), parts))
    found = found.withColumn("best", F.least("best", "found"))
    reach = F.least("reach", _value(F.col("best.quarter"), F.col("best.rest")), F.array_min(F.transform("boxes", farthest)))
    found = found.withColumn("reach", reach)
    left = F.filter("boxes", lambda b: least(b) <= F.col("reach") * _MARGIN)
    return found.withColumn("boxes", left).select("id", "x", "y", "best", "reach", "boxes")


def _at_level(rows: DataFrame, level: int) -> DataFrame:
    return rows.withColumn("cx", cell_of(F.col("x"), _side(level))).withColumn("cy", cell_of(F.col("y"), _side(level)))


def _first_level(positions: DataFrame) -> int:
    """The lowest level on which occupied cells hold two positions on average."""
    cells = [F.xxhash64(cell_of(F.col("x"), _side(level)), cell_of(F.col("y"), _side(level))) for level in range(1, TOP)]
    placed = positions.select(F.posexplode(F.array(*cells)).alias("nr", "cell"))
    counts = placed.groupBy("nr").agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("cell").alias("cells"))
    return min((r.nr + 1 for r in counts.collect() if r.n >= 2 * r.cells), default=TOP)


def _opened(rows: DataFrame) -> DataFrame:
    """One row for each person and box left to open, placed in the box's cell."""
    return rows.select("id", "x", "y", "best", "reach", F.explode("boxes").alias("box")).select(
        "id", "x", "y", "best", "reach", "box.cx", "box.cy"
    )


def nearest_infected(people: DataFrame, infected: DataFrame) -> DataFrame:
    """``(person_id, infected_id, distance)``: for each people row, the nearest infected row with another id.

    ``people`` has unique ids. Distances are compared exactly; ties go to the smallest id, and somebody on the
    same spot is at distance 0. Repeated infected rows change nothing, and infected rows without a position or id take no part. A person
    without a position, or if nobody else is infected, gets NULLs.
    """
    positions = stored(infected_positions(infected), "infected-positions")
    small = fits_broadcast(positions, BROADCAST_MAX_ROWS)
    best = "struct<quarter:bigint,rest:bigint,id:bigint>"
    rows = people.select("id", F.col("x").cast("bigint").alias("x"), F.col("y").cast("bigint").alias("y"))
    nobody = F.lit(None).cast(best).alias("best")
    waiting = rows.where("x is not null and y is not null").select("*", nobody, F.lit(None).cast("double").alias("reach"))
    settled, to_open = [], {}
    level = _first_level(positions)
    while True:
        seen = stored(_look(_at_level(waiting, level - 1), _by_part(_around(_cells(positions, level)), level), level, small), "nearest-up")
        near = F.lit(level == TOP) | F.coalesce(F.col("reach") <= float(_side(level)) ** 2, F.lit(False))
        settled.append(seen.where(near & (F.coalesce(F.size("boxes"), F.lit(0)) <= 0)).select("id", "best"))
        to_open[level] = _opened(seen.where(near))
        waiting = seen.where(~near).select("id", "x", "y", "best", "reach")
        if level == TOP or waiting.isEmpty():
            break
        level += 1

    parts = []
    frontier = None
    highest = level
    for level in range(highest, 0, -1):
        if level in to_open:
            frontier = to_open[level] if frontier is None else frontier.unionByName(to_open[level])
        elif frontier.isEmpty():
            break
        seen = stored(_look(frontier, _below(_cells(positions, level - 1)), highest, small), "nearest-down")
        parts.append(seen.select("id", "best"))
        frontier = _opened(seen)
    if parts:
        settled.append(reduce(DataFrame.unionByName, parts).groupBy("id").agg(F.min("best").alias("best")))
    missing = rows.where("x is null or y is null").select("id", nobody)
    found = reduce(DataFrame.unionByName, [*settled, missing])
    distance = F.sqrt(_value(F.col("best.quarter"), F.col("best.rest")))
    return found.select(F.col("id").alias("person_id"), F.col("best.id").alias("infected_id"), distance.alias("distance"))
