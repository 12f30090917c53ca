"""Ranks, outliers and quantiles of salary after AI within each job role."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    percentile_approx,
    try_divide,
    when,
)

from staffmart.functions.numbers import is_finite, is_positive
from staffmart.operators import quantiles
from staffmart.operators.joins import lookup_join
from staffmart.runtime import pin

_SALARY = "salary_after_ai"
_BAND_PERCENTILES = (25, 50, 75, 95)


def _materialize_role_salaries(records: DataFrame) -> DataFrame:
    """Materialize valid salaries, since each report reads them twice: to rank and to join."""
    valid_df = records.filter(isnotnull("job_role") & is_finite(_SALARY))
    return pin(valid_df.select("employee_id", "job_role", _SALARY))


def rank_in_role(records: DataFrame) -> DataFrame:
    """Compute each salary's descending rank, percentile and ratio to the median within its role."""
    salaries_df = _materialize_role_salaries(records)
    ranked_df = pin(quantiles.rank_values(salaries_df, ["job_role"], _SALARY))
    medians_df = ranked_df.groupBy("job_role").agg(quantiles.median().alias("median"))

    cumulative_count = col("below") + col("copies")
    rank_lookup_df = ranked_df.select(
        "job_role",
        col("value").alias(_SALARY),
        (col("total") - cumulative_count + 1).alias("pay_rank"),
        (cumulative_count / col("total")).alias("share_at_or_below"),
    )
    with_medians_df = lookup_join(salaries_df, medians_df, ["job_role"])
    return lookup_join(with_medians_df, rank_lookup_df, ["job_role", _SALARY]).select(
        *salaries_df.columns,
        "pay_rank",
        "share_at_or_below",
        try_divide(_SALARY, "median").alias("ratio_to_median"),
    )


def find_outliers(
    records: DataFrame, iqr_multiplier: float = 3.0, min_records: int = 20
) -> DataFrame:
    """Return salaries more than ``iqr_multiplier`` IQRs below Q1 or above Q3 for their role."""
    salaries_df = _materialize_role_salaries(records)
    quartiles_df = (
        quantiles.rank_values(salaries_df, ["job_role"], _SALARY)
        .filter(col("total") >= min_records)
        .groupBy("job_role")
        .agg(
            quantiles.nearest_rank(0.25).alias("q1"),
            quantiles.nearest_rank(0.75).alias("q3"),
        )
    )
    salary = col(_SALARY)
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    side = when(salary < q1 - margin, "low").when(salary > q3 + margin, "high")
    flagged_df = lookup_join(
        salaries_df, pin(quartiles_df), ["job_role"], "inner"
    ).withColumn("side", side)
    return flagged_df.dropna(subset="side")


def median_salary_by_role(records: DataFrame) -> DataFrame:
    """Return the lower median of each role's positive salaries as ``usual_salary``."""
    valid_df = records.filter(isnotnull("job_role") & is_positive(_SALARY))
    return (
        quantiles.rank_values(valid_df, ["job_role"], _SALARY)
        .groupBy("job_role")
        .agg(quantiles.nearest_rank(0.5).alias("usual_salary"))
    )


def approx_pay_bands(records: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute approximate salary quantiles using one mergeable sketch per role."""
    fractions = [rank / 100 for rank in _BAND_PERCENTILES]
    quantiles_df = (
        records.filter(is_finite(_SALARY))
        .groupBy("job_role")
        .agg(
            count("*").alias("records"),
            percentile_approx(_SALARY, fractions, round(1 / rank_error)).alias("bands"),
        )
    )
    bands = (
        col("bands")[index].alias(f"p{rank}")
        for index, rank in enumerate(_BAND_PERCENTILES)
    )
    return quantiles_df.select("job_role", "records", *bands)
