"""Salary change reports: totals, distributions, pay gaps and mobility. All statistics are exact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    grouping,
    least,
    lit,
    pmod,
    try_divide,
    when,
)

from staffmart.functions.numbers import is_finite, is_positive
from staffmart.functions.workforce import comparable_change_percent, experience_level
from staffmart.operators import quantiles
from staffmart.operators.frames import union_all
from staffmart.reports.subtotals import pre_aggregate, is_nonempty_or_grand_total
from staffmart.runtime import create_local_df, pin

_SALARIES = {"before": "salary_before_ai", "after": "salary_after_ai"}


def _filter_finite_salaries(records: DataFrame) -> DataFrame:
    return records.filter(is_finite("salary_before_ai") & is_finite("salary_after_ai"))


def _with_change_percent(records: DataFrame) -> DataFrame:
    return records.withColumn("percent", comparable_change_percent()).dropna(
        subset="percent"
    )


def _rank_salaries(records: DataFrame, group_keys: list[str]) -> DataFrame:
    """Unpivot both salary columns by ``period`` (before or after) and rank them in one pass."""
    period_columns = [col(column).alias(period) for period, column in _SALARIES.items()]
    salaries_df = records.unpivot(group_keys, period_columns, "period", "salary")
    return quantiles.rank_values(salaries_df, [*group_keys, "period"], "salary")


def _in_period(period: str, value: Column) -> Column:
    return when(col("period") == period, value)


def payroll_rollup(records: DataFrame) -> DataFrame:
    """Roll up payroll before and after AI by role within industry, by industry and overall."""
    group_keys = ("industry", "job_role")
    aggregated_df = pre_aggregate(
        _filter_finite_salaries(records),
        group_keys,
        *(F.sum(column).alias(period) for period, column in _SALARIES.items()),
    )
    grain = (
        when(grouping("industry") == 1, "total")
        .when(grouping("job_role") == 1, "industry")
        .otherwise("role")
    )
    rollup_df = aggregated_df.rollup(*group_keys).agg(
        grain.alias("grain"),
        F.sum("records").alias("records"),
        F.sum("before").alias("payroll_before"),
        F.sum("after").alias("payroll_after"),
        is_nonempty_or_grand_total(group_keys).alias("occurs"),
    )
    return rollup_df.filter("occurs").select(
        "grain",
        *group_keys,
        "records",
        "payroll_before",
        "payroll_after",
        try_divide("payroll_after", "payroll_before").alias("payroll_ratio"),
    )


def change_percentiles(records: DataFrame) -> DataFrame:
    """Compute p10, p50 and p90 of the salary change percentage per industry and job status."""
    group_keys = ["industry", "job_status"]
    return (
        quantiles.rank_values(_with_change_percent(records), group_keys, "percent")
        .groupBy(*group_keys)
        .agg(
            quantiles.group_size().alias("records"),
            *(
                quantiles.percentile(rank / 100).alias(f"p{rank}")
                for rank in (10, 50, 90)
            ),
        )
    )


def change_histogram(records: DataFrame, bin_width: int = 5) -> DataFrame:
    """Bin the salary change percentage per adoption level, clamping values to [-100, 100]."""
    clamped = floor(least(greatest("percent", lit(-100.0)), lit(100.0)))
    bin_start = (clamped - pmod(clamped, lit(bin_width))).cast("int")
    bins_df = (
        _with_change_percent(records)
        .groupBy("ai_adoption_level", bin_start.alias("bin_start"))
        .agg(count("*").alias("records"))
    )
    level_window = Window.partitionBy("ai_adoption_level")
    level_total = F.sum("records").over(level_window)
    return bins_df.withColumns(
        {
            "share": col("records") / level_total,
            "cumulative_share": F.sum("records").over(level_window.orderBy("bin_start"))
            / level_total,
        }
    )


def gender_pay_gap(records: DataFrame) -> DataFrame:
    """Compute female-to-male median pay ratios before and after AI, by industry and experience."""
    group_keys = ["industry", "experience_level"]
    valid_df = records.filter(
        col("gender").isin("Female", "Male")
        & is_positive("salary_before_ai")
        & is_positive("salary_after_ai")
    ).select("*", experience_level())
    medians_df = (
        _rank_salaries(valid_df, [*group_keys, "gender"])
        .groupBy(*group_keys, "gender", "period")
        .agg(
            quantiles.group_size().alias("records"), quantiles.median().alias("median")
        )
    )

    def get_metric(gender: str, period: str, column: str) -> Column:
        return F.max(when(col("gender") == gender, _in_period(period, col(column))))

    def compute_median_ratio(period: str) -> Column:
        return get_metric("Female", period, "median") / get_metric(
            "Male", period, "median"
        )

    return medians_df.groupBy(*group_keys).agg(
        coalesce(get_metric("Female", "after", "records"), lit(0)).alias(
            "female_records"
        ),
        coalesce(get_metric("Male", "after", "records"), lit(0)).alias("male_records"),
        *(
            compute_median_ratio(period).alias(f"ratio_{period}")
            for period in _SALARIES
        ),
    )


def decile_mobility(records: DataFrame) -> DataFrame:
    """Count employee transitions between salary deciles. Tied salaries share a decile."""
    salaries_df = pin(_filter_finite_salaries(records).select(*_SALARIES.values()))
    # Collect the lower bound of each decile in each period: at most 20 rows.
    decile_bounds = (
        _rank_salaries(salaries_df, [])
        .groupBy("period", expr("1 + 10 * below div total").alias("decile"))
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def assign_decile(period: str) -> Column:
        salary = col(_SALARIES[period])
        bounds = sorted(
            ((row.lowest, row.decile) for row in decile_bounds if row.period == period),
            reverse=True,
        )
        return coalesce(
            *(when(salary >= bound, decile) for bound, decile in bounds), lit(1)
        )

    transitions_df = salaries_df.groupBy(
        *(assign_decile(period).alias(f"decile_{period}") for period in _SALARIES)
    ).agg(count("*").alias("records"))
    source_decile_total = F.sum("records").over(Window.partitionBy("decile_before"))
    return transitions_df.withColumn("share", col("records") / source_decile_total)


def pay_inequality(records: DataFrame) -> DataFrame:
    """Compute the Gini coefficient of pay before and after AI, per industry and overall.

    In the sum of pairwise differences, a salary is added once for each lower salary and subtracted
    once for each higher one. The sum can therefore be computed from ranks without a self-join.
    """
    valid_df = _filter_finite_salaries(records).filter(least(*_SALARIES.values()) >= 0)
    exploded_df = valid_df.withColumn(
        "grain", explode(lit(["industry", "total"]))
    ).withColumn("industry", when(col("grain") == "industry", col("industry")))
    ranked_df = _rank_salaries(exploded_df, ["grain", "industry"])
    total_placeholder_df = create_local_df(
        records.sparkSession, [("total",)], "grain string"
    )

    payroll = col("value") * col("copies")
    count_above = col("total") - col("below") - col("copies")

    def compute_gini(period: str) -> Column:
        weighted_payroll = payroll * ((col("below") - count_above) / col("total"))
        return try_divide(
            F.sum(_in_period(period, weighted_payroll)),
            F.sum(_in_period(period, payroll)),
        )

    return (
        union_all([ranked_df, total_placeholder_df])
        .groupBy("grain", "industry")
        .agg(
            coalesce(F.max("total"), lit(0)).alias("records"),
            *(compute_gini(period).alias(f"gini_{period}") for period in _SALARIES),
        )
    )
