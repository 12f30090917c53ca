"""Reports on job outcomes (unchanged, modified or replaced) and upskilling needs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide, when

from staffmart.functions.numbers import finite_or_null, sum_or_zero
from staffmart.functions.workforce import comparable_change_percent, is_replaced
from staffmart.operators.cleaning import enrich_distinct
from staffmart.operators.ordering import top_n_per_group
from staffmart.reports.subtotals import pre_aggregate, is_nonempty_or_grand_total
from staffmart.schema import JOB_STATUSES


def _replaced_share() -> Column:
    return (col("replaced") / col("records")).alias("replaced_share")


def status_by_adoption_and_risk(records: DataFrame) -> DataFrame:
    """Cross-tabulate job status by AI adoption level and automation risk."""
    status = col("job_status")
    counts_df = records.groupBy("ai_adoption_level", "automation_risk").agg(
        count("*").alias("records"),
        *(count_if(status == label).alias(label.lower()) for label in JOB_STATUSES),
        (count("*") - count_if(status.isin(*JOB_STATUSES))).alias("other_status"),
    )
    return counts_df.select("*", _replaced_share())


def band_outcome_cube(records: DataFrame) -> DataFrame:
    """Build a cube of outcomes by age group and experience level, with subtotals labeled 'All'."""
    band_columns = ("age_group", "experience_level")
    aggregated_df = pre_aggregate(
        enrich_distinct(records),
        band_columns,
        count_if(is_replaced()).alias("replaced"),
        F.sum("productivity_change_pct").alias("productivity"),
        F.sum(comparable_change_percent()).alias("percent_sum"),
        count(comparable_change_percent()).alias("percents"),
    )
    cube_df = aggregated_df.cube(*band_columns).agg(
        F.sum("records").alias("records"),
        try_divide(F.sum("replaced"), F.sum("records")).alias("replaced_share"),
        try_divide(F.sum("productivity"), F.sum("records")).alias("avg_productivity"),
        try_divide(F.sum("percent_sum"), F.sum("percents")).alias("avg_change_percent"),
        is_nonempty_or_grand_total(band_columns).alias("occurs"),
    )
    return cube_df.filter("occurs").drop("occurs").fillna("All", list(band_columns))


def most_replaced_roles(records: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the roles with the most replaced jobs in each industry.

    In a tie, the role with fewer records ranks first.
    """
    roles_df = (
        records.dropna(subset="job_role")
        .groupBy("industry", "job_role")
        .agg(count("*").alias("records"), count_if(is_replaced()).alias("replaced"))
        .filter(col("replaced") > 0)
    )
    top_df = top_n_per_group(
        roles_df, ["industry"], [desc("replaced"), "records", "job_role"], top_n
    )
    return top_df.select(
        "industry", "place", "job_role", "records", "replaced", _replaced_share()
    )


def upskilling_needs(joined_star: DataFrame) -> DataFrame:
    """Summarize upskilling headcount and payroll from facts joined to their dimensions."""
    needs_upskilling = col("upskilling_required") == "Yes"
    return joined_star.groupBy("industry", "education_level", "automation_risk").agg(
        count("*").alias("records"),
        count_if(needs_upskilling).alias("need_upskilling"),
        (count_if(needs_upskilling) / count("*")).alias("upskilling_share"),
        sum_or_zero(when(needs_upskilling, finite_or_null("salary_after_ai"))).alias(
            "payroll_to_upskill"
        ),
    )
