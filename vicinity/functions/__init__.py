"""Column-expression helpers: plane geometry, strict text parsing, seeded randomness."""

from vicinity.functions.geometry import cell_of, cell_side, distance, radius_squared, squared_distance
from vicinity.functions.parsing import (
    field,
    invalid_decimal,
    invalid_integer,
    is_decimal_text,
    is_integer_text,
    parse_decimal,
    parse_integer,
    split_fields,
    strip_line_end,
)

__all__ = [
    "cell_of",
    "cell_side",
    "distance",
    "field",
    "invalid_decimal",
    "invalid_integer",
    "is_decimal_text",
    "is_integer_text",
    "parse_decimal",
    "parse_integer",
    "radius_squared",
    "split_fields",
    "squared_distance",
    "strip_line_end",
]
