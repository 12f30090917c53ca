"""Entry points that run data quality checks on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from staffmart.operators.star import build_star
from staffmart.quality import delivery, gaps, identity, labels, records, warehouse
from staffmart.runtime import new_scratch_path
from staffmart.sources.landing import Landing
from staffmart.sources.tables import read_distinct_records, read_raw_records


def source_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source file has a header, all required columns and data rows."""
    return delivery.check_files(Landing.from_tables(spark, data_dir).list_files())


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of each source file."""
    return delivery.infer_schemas(Landing.from_tables(spark, data_dir))


def csv_bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that a permissive read would pad, truncate or null out, with reasons."""
    landing = Landing.from_tables(spark, data_dir)
    return delivery.quarantine_lines(
        landing, new_scratch_path(spark, "lines")
    ).quarantined


def record_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail validation, each with all the rules it violates."""
    extract = read_distinct_records(spark, data_dir)
    return records.quarantine_records(
        extract, new_scratch_path(spark, "records")
    ).quarantined


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates dropped and missing values filled when cleaning the extract."""
    return records.cleaning_summary(read_raw_records(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing values, distinct values, ranges and string lengths."""
    return records.profile_columns(read_raw_records(spark, data_dir))


def conflicting_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee ids with conflicting records and the columns that differ."""
    return records.find_conflicting_records(read_raw_records(spark, data_dir))


def label_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each case and whitespace variant of a label to its canonical spelling."""
    return labels.build_canonical_labels(read_distinct_records(spark, data_dir))


def job_role_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for rare job role spellings that closely match a common role."""
    return labels.find_role_typos(read_distinct_records(spark, data_dir))


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how zero-filling biases each industry's mean productivity and satisfaction."""
    return gaps.zero_fill_bias(read_distinct_records(spark, data_dir))


def peer_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing productivity values with the peer group median."""
    return gaps.impute_peer_median(read_distinct_records(spark, data_dir))


def warehouse_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find star schema columns with strings that exceed the warehouse length limits."""
    return warehouse.find_length_violations(
        build_star(read_raw_records(spark, data_dir))
    )


def linked_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of employee ids that belong to the same person."""
    return identity.find_linked_ids(read_raw_records(spark, data_dir))
