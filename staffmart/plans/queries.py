"""Batch job entry points that read from ``data_dir`` and write to the session's shared folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmart.operators import star
from staffmart.operators.calendar import Calendar, get_snapshot
from staffmart.operators.cleaning import clean
from staffmart.operators.frames import union_all
from staffmart.plans import layout, star_etl
from staffmart.plans.daily_run import RetryPolicy, run_daily
from staffmart.plans.employee_master import run_employee_master
from staffmart.plans.exploration import run_exploration
from staffmart.plans.gated_run import read_current_report, run_with_quality_gate
from staffmart.quality import delivery
from staffmart.reports.outcomes import upskilling_needs
from staffmart.runtime import create_local_df, new_scratch_path
from staffmart.schema import (
    DIM_AI,
    DIM_EMPLOYEE,
    DIM_JOB,
    DIMENSION_COLUMNS,
    DIMENSIONS,
    FACT_MEASURES,
    FACT_TABLE,
    RECORD_COLUMNS,
    STAR_TABLES,
    TableSpec,
)
from staffmart.sources import csv_files
from staffmart.sources.catalog import CatalogWarehouse
from staffmart.sources.jdbc import JdbcWarehouse, session_database
from staffmart.sources.landing import Landing, restored_file_id
from staffmart.sources.star_store import StarStore
from staffmart.sources.tables import (
    read_raw_changes,
    read_raw_records,
    read_raw_snapshots,
)

_PUBLISHED_COLUMNS = (
    *DIMENSION_COLUMNS,
    *map(FACT_TABLE.warehouse_columns.get, FACT_MEASURES),
)


def _restore_landing_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV files to a new scratch directory and return its path."""
    landing_dir = new_scratch_path(spark, "delivery")
    Landing.from_tables(spark, data_dir).restore_csv(landing_dir)
    return landing_dir


def _build_star_store(
    spark: SparkSession, data_dir: str, *, full_keys: bool = False
) -> StarStore:
    store = StarStore.in_scratch(spark)
    store.write_all(
        star.build_star(read_raw_records(spark, data_dir), full_keys=full_keys)
    )
    return store


def _build_stored_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    store = StarStore.in_scratch(spark)
    store.write(
        spec.name, star.build_star(read_raw_records(spark, data_dir))[spec.name]
    )
    return store.read(spec.name)


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the loadable CSV files into a typed record with its file id."""
    source = _restore_landing_files(spark, data_dir)
    files = csv_files.list_files(spark, source)
    delivery.report_rejected_files(delivery.validate_files(files))
    records = csv_files.read_records(spark, source, files)
    return records.withColumn("file_id", restored_file_id("file_id"))


def star_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema from the CSV files; return fact counts by job status."""
    source = _restore_landing_files(spark, data_dir)
    return star_etl.run_star_etl(spark, source, new_scratch_path(spark, "warehouse"))


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on the CSV files; return each table's row and file counts."""
    source = _restore_landing_files(spark, data_dir)
    # Archived data has no late-arriving files, so retries need no delay.
    retry = RetryPolicy(delay_seconds=0)
    return run_daily(spark, source, new_scratch_path(spark, "warehouse"), retry=retry)


def exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory analysis on the CSV files; return the four overview reports."""
    source = _restore_landing_files(spark, data_dir)
    return run_exploration(spark, source, new_scratch_path(spark, "warehouse"))


def gated_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each daily extract through the quality gate; return each outcome and the live state."""
    snapshots = read_raw_snapshots(spark, data_dir)
    store = StarStore.in_scratch(spark)
    runs = []
    for day in Calendar.of(snapshots).dates:
        report = run_with_quality_gate(get_snapshot(snapshots, day), day, store.root)
        failed_checks = ",".join(report.failed_checks)
        live_date = date.fromisoformat(read_current_report(spark, store.root).day)
        fact_count = store.read(FACT_TABLE.name).count()
        runs.append(
            (
                day,
                report.records,
                failed_checks,
                not failed_checks,
                live_date,
                fact_count,
            )
        )
    return create_local_df(
        spark,
        runs,
        "snapshot_date date, records bigint, failed_checks string, accepted boolean, "
        "live_date date, live_facts bigint",
    )


def employee_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the employee master table and its star schema; return one record per employee."""
    return run_employee_master(
        read_raw_records(spark, data_dir), new_scratch_path(spark, "warehouse")
    )


def build_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the employee dimension: ids and demographics."""
    return _build_stored_table(spark, data_dir, DIM_EMPLOYEE)


def build_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the job dimension: role, industry and years of experience."""
    return _build_stored_table(spark, data_dir, DIM_JOB)


def build_dim_ai(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the AI dimension: adoption, automation risk and upskilling need."""
    return _build_stored_table(spark, data_dir, DIM_AI)


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: job status, salaries, salary change, productivity, hours."""
    return _build_stored_table(spark, data_dir, FACT_TABLE)


def rebalance_records(
    spark: SparkSession, data_dir: str, num_files: int = 2
) -> DataFrame:
    """Write the cleaned records to ``num_files`` balanced files; return row count statistics."""
    records = clean(read_raw_records(spark, data_dir))
    return layout.write_balanced(records, new_scratch_path(spark, "records"), num_files)


def star_join_full_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full-key star schema and denormalize it to one row per record."""
    denormalized = star_etl.wide_table(
        _build_star_store(spark, data_dir, full_keys=True).read_all()
    )
    ordered_columns = [name for name in RECORD_COLUMNS if name in denormalized.columns]
    return denormalized.select(
        *ordered_columns, "salary_change", "salary_change_percent"
    )


def surrogate_key_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the surrogate-key star schema; return facts with keys and dimension attributes."""
    tables = star_etl.store_keyed_star(
        read_raw_records(spark, data_dir), StarStore.in_scratch(spark)
    )
    keys = [spec.surrogate_key for spec in DIMENSIONS]
    return star.join_on_surrogate_keys(tables).select(
        *keys, *DIMENSION_COLUMNS, "job_status"
    )


def star_upskilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the star schema for upskilling needs by industry, education and automation risk."""
    tables = _build_star_store(spark, data_dir, full_keys=True).read_all()
    return upskilling_needs(star.join_on_full_keys(tables))
