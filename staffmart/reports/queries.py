"""Report queries that run on the full extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staffmart.operators.cleaning import clean
from staffmart.reports import (
    associations,
    composition,
    outcomes,
    overview,
    pay_change,
    pay_in_role,
)
from staffmart.sources.tables import read_distinct_records, read_raw_records


def clean_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records left after cleaning."""
    return overview.row_count(clean(read_raw_records(spark, data_dir)))


def count_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs that were unchanged, modified or replaced."""
    return overview.count_by_status(clean(read_raw_records(spark, data_dir)))


def avg_salary_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary after AI per industry."""
    return overview.avg_salary_by_industry(clean(read_raw_records(spark, data_dir)))


def avg_productivity_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean productivity change per industry, treating missing values as zero."""
    return overview.avg_productivity_by_industry(
        clean(read_raw_records(spark, data_dir))
    )


def top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 industries by mean productivity change."""
    return overview.top_industries(clean(read_raw_records(spark, data_dir)))


def status_by_adoption_and_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate job status by AI adoption level and automation risk."""
    return outcomes.status_by_adoption_and_risk(read_distinct_records(spark, data_dir))


def band_outcome_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of replacement, productivity and pay change by age group and experience."""
    return outcomes.band_outcome_cube(read_distinct_records(spark, data_dir))


def most_replaced_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five roles with the most replaced jobs in each industry."""
    return outcomes.most_replaced_roles(read_distinct_records(spark, data_dir))


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payroll before and after AI by role, by industry and overall."""
    return pay_change.payroll_rollup(read_distinct_records(spark, data_dir))


def salary_change_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary change percentiles per industry and job status."""
    return pay_change.change_percentiles(read_distinct_records(spark, data_dir))


def salary_change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a salary change histogram per AI adoption level, in bins of five percentage points."""
    return pay_change.change_histogram(read_distinct_records(spark, data_dir))


def gender_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute female-to-male median pay ratios before and after AI, by industry and experience."""
    return pay_change.gender_pay_gap(read_distinct_records(spark, data_dir))


def salary_decile_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between workforce-wide salary deciles."""
    return pay_change.decile_mobility(read_distinct_records(spark, data_dir))


def pay_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of pay before and after AI, per industry and overall."""
    return pay_change.pay_inequality(read_distinct_records(spark, data_dir))


def salary_rank_in_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's salary rank, percentile and ratio to the median within their role."""
    return pay_in_role.rank_in_role(read_distinct_records(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary outliers within each role using the interquartile range."""
    return pay_in_role.find_outliers(read_distinct_records(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quantiles per role."""
    return pay_in_role.approx_pay_bands(read_distinct_records(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among age, experience, pay, productivity, hours and satisfaction."""
    return associations.measure_correlations(read_distinct_records(spark, data_dir))


def status_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the strength of association between each attribute and job status."""
    return associations.status_association(read_distinct_records(spark, data_dir))


def adoption_effect_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare productivity under high and low AI adoption, matched on role and experience level."""
    return associations.matched_adoption_effect(read_distinct_records(spark, data_dir))


def replacement_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for job replacement with a lift of at least 2."""
    return associations.replacement_rules(read_distinct_records(spark, data_dir))


def frequent_role_industry_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent role and industry pairs in the raw extract."""
    return composition.frequent_role_industry_pairs(read_raw_records(spark, data_dir))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 records per industry and job status."""
    return composition.stratified_sample(read_distinct_records(spark, data_dir))
