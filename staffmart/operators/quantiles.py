"""Exact order statistics for groups of any size.

Spark's built-in exact percentile keeps every distinct value of a group in one task's memory.
:func:`rank_values` instead computes value counts and their running totals across the cluster. The
other functions are aggregates over its result, grouped by the same columns::

    rank_values(records, ["job_role"], "salary_after_ai").groupBy("job_role").agg(median())
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, lit, when

from staffmart.functions.rows import as_column
from staffmart.operators.ordering import with_running_total


def rank_values(
    df: DataFrame, group_by: Sequence[str], value: Column | str
) -> DataFrame:
    """Return one row per group and distinct ``value``, which must not be null.

    ``copies`` is the value's frequency, ``below`` is the number of rows in the group with a lower
    value, and ``total`` is the group's row count.
    """
    counts = df.groupBy(*group_by, as_column(value).alias("value")).agg(
        count("*").alias("copies")
    )
    return with_running_total(counts, group_by, "value", "copies")


def group_size() -> Column:
    """Return the number of input rows in the group."""
    return F.sum("copies")


def nearest_rank(quantile: float) -> Column:
    """Return the value at 1-based position ceil(quantile * n), without interpolation."""
    return _value_at(greatest(ceil(col("total") * quantile) - 1, lit(0)))


def percentile(quantile: float) -> Column:
    """Return the value at 0-based position quantile * (n - 1), with linear interpolation."""
    position = (col("total") - 1) * quantile
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    upper_weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - upper_weight) + upper * upper_weight
    )


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    return percentile(0.5)


def _value_at(position: Column) -> Column:
    contains_position = (col("below") <= position) & (
        position < col("below") + col("copies")
    )
    return F.max(when(contains_position, col("value")))
