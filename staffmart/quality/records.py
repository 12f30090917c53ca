"""Data quality checks on employee records: profiling, conflict detection and validation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    length,
    lit,
    struct,
    when,
)

from staffmart.functions.csv_text import is_blank
from staffmart.functions.numbers import finite_or_null, is_positive, sum_or_zero
from staffmart.functions.rows import concat_matching_names, has_multiple_values
from staffmart.functions.workforce import salary_change_percent
from staffmart.operators.cleaning import fill_defaults
from staffmart.operators.joins import lookup_join
from staffmart.quality.quarantine import QuarantineResult, quarantine_rows
from staffmart.runtime import create_local_df, pin
from staffmart.schema import DETAIL_COLUMNS, JOB_STATUSES, RECORD_COLUMNS

WORKING_AGE_RANGE = (14, 100)
HOURS_IN_A_WEEK = 168


def rule_violations() -> Column:
    """Return the comma-separated names of the rules a record violates, or '' if it is valid.

    Employee ID, job status and both salaries are required. Age, experience and hours are nullable.
    """
    salary_after = col("salary_after_ai")
    experience = col("years_experience")
    has_valid_pay = (
        is_positive("salary_before_ai")
        & (salary_after >= 0)
        & (salary_after < math.inf)
    )
    return concat_matching_names(
        {
            "missing_id": is_blank("employee_id"),
            "bad_status": ~col("job_status").isin(*JOB_STATUSES).eqNullSafe(True),
            "bad_salary": ~has_valid_pay.eqNullSafe(True),
            "bad_age": ~col("age").between(*WORKING_AGE_RANGE),
            "bad_experience": (experience < 0) | (experience > col("age")),
            "bad_hours": ~col("work_hours_per_week").between(0, HOURS_IN_A_WEEK),
        }
    )


def quarantine_records(records: DataFrame, root: str) -> QuarantineResult:
    """Quarantine invalid records, listing every violated rule in ``reasons``."""
    flagged_df = records.withColumn("reasons", rule_violations())
    return quarantine_rows(
        flagged_df, col("reasons") != "", root, records.columns, flagged_df.columns
    )


def cleaning_summary(raw_df: DataFrame) -> DataFrame:
    """Return a one-row summary of the duplicates dropped and missing values filled by cleaning.

    Records that become duplicates after filling differ only in their missing-value pattern:
    productivity is present, null or NaN, and satisfaction is present or null. A bitmask of these
    six patterns lets a single shuffle count distinct records both before and after filling.
    """
    pattern_bit = (
        when(isnull("productivity_change_pct"), 0b000100)
        .when(isnan("productivity_change_pct"), 0b010000)
        .otherwise(0b000001)
    ) * when(isnull("job_satisfaction"), 0b10).otherwise(0b01)
    full_mask = 0b111111
    missing_productivity_mask = 0b111100
    missing_satisfaction_mask = 0b101010

    def count_patterns(mask: int) -> Column:
        return bit_count(col("kinds").bitwiseAND(mask))

    filled_df = (
        fill_defaults(raw_df.withColumn("kind", pattern_bit))
        .groupBy(*RECORD_COLUMNS)
        .agg(count("*").alias("rows"), bit_or("kind").alias("kinds"))
    )
    raw_count = sum_or_zero("rows")
    clean_count = sum_or_zero(count_patterns(full_mask))
    null_percent_count = when(
        salary_change_percent().isNull(), count_patterns(full_mask)
    )
    return filled_df.agg(
        raw_count.alias("raw_rows"),
        clean_count.alias("clean_rows"),
        (raw_count - clean_count).alias("repeats_dropped"),
        sum_or_zero(count_patterns(missing_productivity_mask)).alias(
            "productivity_filled"
        ),
        sum_or_zero(count_patterns(missing_satisfaction_mask)).alias(
            "satisfaction_filled"
        ),
        (clean_count - count("*")).alias("equal_after_fill"),
        sum_or_zero(null_percent_count).alias("percent_undefined"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string and numeric columns: nulls, NaNs, exact distinct counts, ranges and lengths."""

    def build_value_struct(index: int, name: str, dtype: str) -> Column:
        value, null = col(name), lit(None)
        string_value, numeric_value = (
            (value, null) if dtype == "string" else (null, value)
        )
        return struct(
            lit(index).alias("column_no"),
            string_value.cast("string").alias("text"),
            numeric_value.cast("double").alias("amount"),
        )

    columns = [(index, name, dtype) for index, (name, dtype) in enumerate(df.dtypes)]
    value_counts_df = (
        df.select(inline(array(*(build_value_struct(*column) for column in columns))))
        .groupBy("column_no", "text", "amount")
        .agg(count("*").alias("rows"))
    )
    row_count = col("rows")
    finite_value = finite_or_null("amount")
    is_null = isnull("text") & isnull("amount")
    is_nan = isnan("amount")
    finite_count = F.sum(when(finite_value.isNotNull(), row_count))
    profiles_df = value_counts_df.groupBy("column_no").agg(
        F.sum(when(is_null, row_count)).alias("null_values"),
        F.sum(when(is_nan, row_count)).alias("nan_values"),
        count_if(~is_null & ~is_nan).alias("distinct_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        (F.sum(finite_value * row_count) / finite_count).alias("mean_value"),
        F.max(length("text")).alias("max_length"),
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(df.columns), "column_no int, column_name string"
    )
    return (
        names_df.join(profiles_df, "column_no", "left")
        .fillna(0, ["null_values", "nan_values", "distinct_values"])
        .drop("column_no")
    )


def find_conflicting_records(raw_df: DataFrame) -> DataFrame:
    """Return the employee IDs that have conflicting records, and the columns that differ."""
    # Most IDs have a single row. Scanning only the ID column keeps them out of the wide aggregation.
    duplicate_ids_df = (
        raw_df.dropna(subset="employee_id")
        .groupBy("employee_id")
        .count()
        .filter("count > 1")
    )
    versions_df = (
        lookup_join(
            raw_df,
            pin(duplicate_ids_df.select("employee_id")),
            ["employee_id"],
            "left_semi",
        )
        .groupBy(*RECORD_COLUMNS)
        .count()
    )
    return (
        versions_df.groupBy("employee_id")
        .agg(
            F.sum("count").alias("raw_rows"),
            count("*").alias("versions"),
            concat_matching_names(
                {name: has_multiple_values(name) for name in DETAIL_COLUMNS}
            ).alias("differing_columns"),
        )
        .filter(col("versions") > 1)
    )
