"""Helpers for parsing ids and ratings from raw input strings."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, lit, substring_index, trim, when

# One or more ASCII digits with an optional decimal point.
_PLAIN_NUMBER = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def is_blank(column: str) -> Column:
    """Check whether a value is null, empty or only spaces. Tabs do not count as blank."""
    return coalesce(trim(column), lit("")) == ""


def is_plain_number(column: str) -> Column:
    """Check for an unsigned, unpadded decimal with no exponent, such as ``4``, ``.5`` or ``5.``."""
    return col(column).rlike(rf"\A{_PLAIN_NUMBER}\z")


def parse_int_lenient(column: str) -> Column:
    """Parse a 32-bit id, trimming whitespace and truncating decimals; return null if invalid.

    ``' 12 '``, ``'+12'`` and ``'12.7'`` parse to 12, and ``'.5'`` to 0. ``'1e2'``, ``'id12'`` and
    values that overflow 32 bits return null. Truncation is done on the string, so it never rounds up.
    """
    integer_part = substring_index(column, ".", 1)
    has_no_integer_part = btrim(integer_part, lit(" \t\n\x0b\f\r+-")) == ""
    return when(
        col(column).rlike(rf"\A\s*[+-]?{_PLAIN_NUMBER}\s*\z"),
        coalesce(integer_part.try_cast("int"), when(has_no_integer_part, 0)),
    )
