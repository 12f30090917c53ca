"""Entry points that fit each model to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staffmart.models import (
    imputation,
    mobility,
    pay_factors,
    raking,
    regression,
    replacement_risk,
    segments,
)
from staffmart.sources.tables import read_distinct_records, read_raw_changes


def adoption_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each AI adoption level to the workforce's industry, education and age marginals."""
    return raking.adoption_weights(read_distinct_records(spark, data_dir))


def role_industry_pay_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a pay multiplier for each role and each industry."""
    return pay_factors.role_industry_factors(read_distinct_records(spark, data_dir))


def role_mobility_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each role's PageRank from employee role transitions."""
    return mobility.stationary_role_distribution(
        mobility.count_role_transitions(read_raw_changes(spark, data_dir))
    )


def workforce_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into eight segments by experience, pay, productivity and hours."""
    return segments.segment_workforce(read_distinct_records(spark, data_dir))


def salary_change_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress salary change on AI adoption, automation risk, upskilling need and experience."""
    return regression.salary_change_regression(read_distinct_records(spark, data_dir))


def replacement_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each employee's probability of being replaced."""
    return replacement_risk.score_risk(read_distinct_records(spark, data_dir))


def replacement_risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk-increasing attributes for each high-risk employee."""
    return replacement_risk.explain_risk(read_distinct_records(spark, data_dir))


def job_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's job status from its pay, productivity and job attributes."""
    return imputation.predict_status(read_distinct_records(spark, data_dir))


def satisfaction_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's job satisfaction."""
    return imputation.predict_satisfaction(read_distinct_records(spark, data_dir))
