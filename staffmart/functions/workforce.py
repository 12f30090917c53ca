"""Derived measures and bands for employee records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, when

from staffmart.functions.numbers import (
    change,
    change_percent,
    finite_or_null,
    is_missing,
)
from staffmart.functions.rows import as_column
from staffmart.schema import RECORD_TYPES, REPLACED


def band(
    value: Column | str,
    upper_bounds: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Bin a value by exclusive upper bounds, using the last label at or above the highest bound.

    Nulls also get the last label unless ``null_label`` is given.
    """
    if len(labels) != len(upper_bounds) + 1 or list(upper_bounds) != sorted(
        upper_bounds
    ):
        raise ValueError(
            "a banding needs ascending bounds and one more label than bounds"
        )
    value = as_column(value)
    band_expr = when(value.isNull(), labels[-1] if null_label is None else null_label)
    for bound, label in zip(upper_bounds, labels):
        band_expr = band_expr.when(value < bound, label)
    return band_expr.otherwise(labels[-1])


def age_group(null_label: str | None = None) -> Column:
    """Bin age into Young (under 30), Mid (under 50) or Senior."""
    return band("age", (30, 50), ("Young", "Mid", "Senior"), null_label).alias(
        "age_group"
    )


def experience_level(null_label: str | None = None) -> Column:
    """Bin years of experience into Junior (under 3), Mid (under 10) or Senior."""
    level = band("years_experience", (3, 10), ("Junior", "Mid", "Senior"), null_label)
    return level.alias("experience_level")


def salary_change() -> Column:
    """Return the salary after AI minus the salary before AI."""
    return change("salary_before_ai", "salary_after_ai")


def salary_change_percent() -> Column:
    """Return the percentage change in salary, or null if the salary before AI is zero."""
    return change_percent("salary_before_ai", "salary_after_ai")


def comparable_change_percent() -> Column:
    """Return the percentage change in salary for use in statistics.

    The result is null unless it is finite and the salary before AI is positive.
    """
    return when(col("salary_before_ai") > 0, finite_or_null(salary_change_percent()))


def is_replaced() -> Column:
    """Return whether the job was replaced. The result is never null."""
    return col("job_status").eqNullSafe(REPLACED)


def missing_value_flags() -> list[Column]:
    """Return a null-or-NaN flag for each record column, in schema order."""
    return [
        is_missing(name) if dtype == "double" else isnull(name)
        for name, dtype in RECORD_TYPES.items()
    ]
