"""Predicates and reductions on array columns. All avoid higher-order functions, so they support codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.numbers import is_finite


def argmax(values: Column) -> Column:
    """Return the zero-based index of the largest element, ignoring nulls. Ties resolve to the first occurrence."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def all_between(values: Column, low: int, high: int) -> Column:
    """Check that an array is non-empty and all elements are non-null and between ``low`` and ``high``, inclusive."""
    in_range = (F.array_min(values) >= low) & (F.array_max(values) <= high)
    return F.coalesce(
        in_range & _has_no_nulls(values, F.lit(low - 1).cast("short")), F.lit(False)
    )


def is_finite_vector(values: Column, size: int) -> Column:
    """Check that an array has exactly ``size`` elements, all of them finite numbers."""
    finite = (
        (F.size(values) == size)
        & is_finite(F.array_min(values))
        & is_finite(F.array_max(values))
    )
    return F.coalesce(
        finite & _has_no_nulls(values, F.lit(float("inf")).cast("float")), F.lit(False)
    )


def _has_no_nulls(values: Column, sentinel: Column) -> Column:
    """Check for nulls using a sentinel known to be absent: ``array_contains`` is null if any element is null."""
    return F.array_contains(values, sentinel).isNotNull()
