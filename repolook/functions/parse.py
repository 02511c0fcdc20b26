"""Strict parsers for fields of wire lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only; no blanks, and no line break at the end.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with at most one point (at least one
# digit), optional exponent; or NaN, or a signed Infinity.
NUMBER_TEXT = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"


def strict_int(c: Column) -> Column:
    """The text as a 32-bit integer when it is a sign and ASCII digits that fit, else null."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def is_number_text(c: Column) -> Column:
    return c.rlike(NUMBER_TEXT)


def is_finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
