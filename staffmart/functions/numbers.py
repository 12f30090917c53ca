"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    greatest,
    isnan,
    isnull,
    lit,
    log2,
    try_divide,
    when,
)

from staffmart.functions.rows import as_column


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null if it is null. Spark orders NaN above infinity."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and greater than zero."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def is_missing(value: Column | str) -> Column:
    """Return whether the value is null or NaN."""
    return isnull(value) | isnan(value)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def change(before: Column | str, after: Column | str) -> Column:
    """Return the difference ``after - before``."""
    return as_column(after) - as_column(before)


def change_percent(before: Column | str, after: Column | str) -> Column:
    """Return the unrounded percentage change, or null if ``before`` is zero."""
    return try_divide(change(before, after), as_column(before)) * 100


def mantissa_and_exponent(value: Column | str) -> tuple[Column, Column]:
    """Decompose a finite double into integers m and e such that it equals m * 2**e exactly."""
    # Keep one guard bit in case log2 rounds up. The smallest positive double is 2**-1074.
    exponent = greatest(floor(log2(F.abs(value))) - 53, lit(-1074))
    return (as_column(value) / F.pow(2.0, exponent)).cast("bigint"), exponent


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))
