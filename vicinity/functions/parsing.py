"""Strict field parsing for landed comma-separated text lines.

Landed files are split at every comma without quoting. A number is valid only
when it is plain decimal text with an optional minus sign, so values such as
``n/a``, ``$45.00``, ``1.2.3``, ``1e5``, ``NaN`` or `` 12`` are invalid even
though Spark's own cast would accept some of them. Every check here is a
built-in column expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, not $, because Java's $ also matches before a final
# line terminator such as a stray carriage return.
# Plain integer: optional minus sign, then digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Plain decimal: optional minus sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return (files written with Windows line ends)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split at every comma, keeping empty trailing fields."""
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based), NULL when the line is shorter."""
    return F.get(fields, index)


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def is_blank(text: Column) -> Column:
    """Missing field: absent or empty."""
    return text.isNull() | (text == "")


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Integer value of valid text, else NULL (also NULL when out of range)."""
    return F.when(is_integer_text(text), text.try_cast(sql_type))


def parse_decimal(text: Column, sql_type: str = "float") -> Column:
    """Value of valid decimal text rounded to ``sql_type``, else NULL."""
    return F.when(is_decimal_text(text), text.try_cast(sql_type))


def invalid_integer(text: Column) -> Column:
    """True when a present field is not a plain integer."""
    return ~is_blank(text) & ~is_integer_text(text)


def invalid_decimal(text: Column) -> Column:
    """True when a present field is not plain decimal text."""
    return ~is_blank(text) & ~is_decimal_text(text)


def empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)
