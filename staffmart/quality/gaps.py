"""Measure the bias from zero-filling missing values, and impute peer group medians instead."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from staffmart.functions.numbers import is_finite, is_missing
from staffmart.operators import quantiles
from staffmart.operators.joins import lookup_join
from staffmart.runtime import pin

# Grouping keys for comparable employees, from most to least specific.
_PEER_GROUPS = {"role_industry": ("job_role", "industry"), "industry": ("industry",)}
_GLOBAL_GROUP = "all"


def zero_fill_bias(records: DataFrame) -> DataFrame:
    """Compare mean productivity and satisfaction by industry, with and without zero-filling."""

    def build_aggregates(prefix: str, column: str) -> list[Column]:
        reported = when(~is_missing(column), col(column))
        return [
            count_if(reported.isNull()).alias(f"{prefix}_missing"),
            avg(reported).alias(f"{prefix}_reported"),
            avg(coalesce(reported, lit(0))).alias(f"{prefix}_filled"),
        ]

    return records.groupBy("industry").agg(
        count("*").alias("records"),
        *build_aggregates("productivity", "productivity_change_pct"),
        *build_aggregates("satisfaction", "job_satisfaction"),
    )


def impute_peer_median(
    records: DataFrame, column: str = "productivity_change_pct", min_samples: int = 5
) -> DataFrame:
    """Return the exact median of the most specific peer group for each record missing ``column``.

    A group needs at least ``min_samples`` finite values. Falls back to the global median.
    """
    medians = pin(_compute_peer_medians(records, column))
    missing_rows = records.filter(is_missing(column)).select(
        "employee_id", "job_role", "industry"
    )
    imputation = struct("filled_value", "basis", "known_values")
    for level, keys in _PEER_GROUPS.items():
        eligible = medians.filter(
            (col("basis") == level) & (col("known_values") >= min_samples)
        )
        missing_rows = lookup_join(
            missing_rows, eligible.select(*keys, imputation.alias(f"by_{level}")), keys
        )

    global_median = (
        medians.filter(col("basis") == _GLOBAL_GROUP).select(imputation).scalar()
    )
    null_fallback = struct(
        lit(None).cast("double").alias("filled_value"),
        lit(_GLOBAL_GROUP).alias("basis"),
        lit(0).cast("bigint").alias("known_values"),
    )
    best_match = coalesce(
        *(f"by_{level}" for level in _PEER_GROUPS), global_median, null_fallback
    )
    return missing_rows.withColumn("fill", best_match).select(
        "employee_id", "job_role", "industry", "fill.*"
    )


def _compute_peer_medians(records: DataFrame, column: str) -> DataFrame:
    """Compute peer group medians at every grouping level in a single pass over the records."""
    group_columns = ("job_role", "industry")
    grouping_sets = [
        struct(
            lit(level).alias("basis"),
            *(when(lit(name in keys), col(name)).alias(name) for name in group_columns),
        )
        for level, keys in (_PEER_GROUPS | {_GLOBAL_GROUP: ()}).items()
    ]
    observations = records.filter(is_finite(column)).select(
        inline(array(*grouping_sets)), column
    )
    return (
        quantiles.rank_values(observations, ["basis", *group_columns], column)
        .groupBy("basis", *group_columns)
        .agg(
            quantiles.median().alias("filled_value"),
            quantiles.group_size().alias("known_values"),
        )
    )
