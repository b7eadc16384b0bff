"""Column expressions for points on the integer plane.

Distances are compared in squared form on BIGINT, so the radius test is exact
and cannot overflow 32-bit arithmetic under ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """(x1 - x2)^2 + (y1 - y2)^2 as BIGINT; NULL when any coordinate is NULL."""
    dx = x1.cast("bigint") - x2.cast("bigint")
    dy = y1.cast("bigint") - y2.cast("bigint")
    return dx * dx + dy * dy


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance as DOUBLE."""
    return F.sqrt(squared_distance(x1, y1, x2, y2).cast("double"))


def radius_squared(radius: float) -> int:
    """Largest integer squared distance that is still within ``radius``.

    Coordinates are integers, so d^2 <= r^2 is the same test as d^2 <= floor(r^2).
    """
    if radius < 0:
        raise ValueError("radius must be non-negative")
    return int(math.floor(radius * radius))


def cell_side(radius: float) -> int:
    """Grid cell side for a distance join: points within ``radius`` are at most
    one cell apart on each axis."""
    return max(1, int(math.ceil(radius)))


def cell_of(coord: Column, side: int) -> Column:
    """Grid cell index of a coordinate, rounding toward minus infinity."""
    return F.floor(coord.cast("bigint") / F.lit(side)).cast("bigint")
