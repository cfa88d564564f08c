"""Helpers for numeric values that may be null, NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, coalesce, lit, when


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null. NaN yields false, as Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def bin_start(value: Column, width: Column | int) -> Column:
    """Round the value down to a multiple of ``width``; return null if it is not finite.

    Uses floating-point arithmetic because ``floor`` would clamp extreme values to the 64-bit integer range.
    """
    remainder = value % width
    return when(
        is_finite(value), value - remainder - when(remainder < 0, width).otherwise(0)
    )


def array_argmax(values: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of an array's maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
