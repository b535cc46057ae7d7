"""Strict parsing of numeric strings.

A plain cast is too lenient for amounts and ids: it accepts "1.5d", "0x1p3" and "inf". These functions
validate the format first and return null for invalid input, whether or not ANSI mode is enabled.
``padding`` lists the whitespace and control characters allowed around the number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, when

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = (
    r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)"
)

# Candidate types for schema inference, from narrowest to widest.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def whole_number(text: Column, data_type: str = "bigint", padding: str = "") -> Column:
    """Parse an optionally signed integer without precision loss, returning null if it overflows ``data_type``."""
    return when(
        _matches_pattern(text, INTEGER_PATTERN, padding), text.try_cast(data_type)
    )


def decimal_number(text: Column, padding: str = "") -> Column:
    """Parse a decimal number (with optional sign and exponent), NaN or Infinity as a double."""
    return when(
        _matches_pattern(text, DECIMAL_PATTERN, padding), text.try_cast("double")
    )


def is_finite(number: Column) -> Column:
    """Return whether a number is neither infinite nor NaN."""
    return F.abs(number) < float("inf")


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate a column to the narrowest type that fits all non-empty values, or null if there are none."""
    integer_value = whole_number(text)
    type_index = (
        when(integer_value.between(-(2**31), 2**31 - 1), 0)
        .when(integer_value.isNotNull(), 1)
        .when(_matches_pattern(text, DECIMAL_PATTERN), 2)
        .when(text != "", 3)
    )
    return get(lit(list(TYPE_WIDENING_ORDER)), F.max(type_index))


def _matches_pattern(text: Column, pattern: str, padding: str = "") -> Column:
    padding_pattern = f"[{padding}]*+" if padding else ""
    return text.rlike(rf"\A{padding_pattern}{pattern}{padding_pattern}\z")
