"""Summary metrics: job status counts, and average salary and productivity by industry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, count


def row_count(cleaned_df: DataFrame) -> DataFrame:
    """Count the cleaned records."""
    return cleaned_df.agg(count("*").alias("clean_rows"))


def count_by_status(df: DataFrame, count_column: str = "records") -> DataFrame:
    """Count records or fact rows per job status."""
    return df.groupBy("job_status").agg(count("*").alias(count_column))


def avg_salary_by_industry(cleaned_df: DataFrame) -> DataFrame:
    """Compute the mean salary after AI per industry, ignoring nulls."""
    return cleaned_df.groupBy("industry").agg(
        avg("salary_after_ai").alias("avg_salary_after")
    )


def avg_productivity_by_industry(cleaned_df: DataFrame) -> DataFrame:
    """Compute the mean productivity change per industry, including values cleaning filled with 0."""
    mean = avg("productivity_change_pct")
    return cleaned_df.groupBy("industry").agg(mean.alias("avg_productivity"))


def top_industries(cleaned_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top industries by mean productivity change, in descending order.

    Means are compared to six decimals so that floating-point summation order cannot break a tie.
    """
    sort_keys = F.round("avg_productivity", 6).desc(), asc_nulls_last("industry")
    return avg_productivity_by_industry(cleaned_df).orderBy(*sort_keys).limit(top_n)
