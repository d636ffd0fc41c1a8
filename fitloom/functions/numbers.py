"""Strict number parsing and exact percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches ASCII digits with an optional sign, decimal point, exponent and surrounding spaces. A plain cast would
# also accept '95f', '0x5Ap0' and 'NaN'. Possessive quantifiers keep matching linear in the input length.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

INT_RANGE = (-(2**31), 2**31 - 1)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite; null input returns null. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null for any other input."""
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def int_or_null(value: Column) -> Column:
    """Cast a double to an int if the cast is lossless: 8.0 becomes 8, 4.5 becomes null."""
    return F.when(
        value.between(*INT_RANGE) & (value == F.rint(value)), value.cast("int")
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half up to two decimals. Integer arithmetic keeps ties exact."""
    hundredths = F.call_function(
        "div", part.cast("long") * 20_000 + total, total.cast("long") * 2
    )
    return F.when(total > 0, hundredths / 100)
