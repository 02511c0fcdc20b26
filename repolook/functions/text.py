"""Text cleaning and normalising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printable ASCII: code points 32 (space) to 126 (tilde).
NOT_PRINTABLE = "[^ -~]"

# The text a missing cell becomes, as pandas prints a missing value.
MISSING_TEXT = "nan"


def keep_printable(c: Column, null_text: str = MISSING_TEXT) -> Column:
    """Stringify a cell and delete every character outside code points 32 to 126."""
    return F.regexp_replace(F.coalesce(c.cast("string"), F.lit(null_text)), NOT_PRINTABLE, "")


def strip_delimiter(c: Column, sep: str = ",") -> Column:
    """Delete every occurrence of the field separator."""
    return F.replace(c, F.lit(sep), F.lit(""))


def squeeze_spaces(c: Column) -> Column:
    """Collapse runs of spaces to one and trim the ends."""
    return F.trim(F.regexp_replace(c, " +", " "))


def clean_cell(c: Column) -> Column:
    """The catalog cleaner for one cell: printable ASCII, no commas, single spaces, trimmed."""
    return squeeze_spaces(strip_delimiter(keep_printable(c)))


def strip_white(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def request_name(text: Column) -> Column:
    """The name a request asks for: lower case, outer white space removed."""
    return strip_white(F.lower(text))


def has_non_ascii(c: Column) -> Column:
    return c.rlike(NOT_PRINTABLE)
