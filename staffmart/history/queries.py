"""Historical analysis and incremental load queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from staffmart.errors import require_equal
from staffmart.history import as_of, fact_archive, headcount, snapshots
from staffmart.history.employee_table import MergedFacts
from staffmart.history.growing_dimension import IncrementalDimension
from staffmart.history.industry_report import IndustryReport
from staffmart.operators.calendar import latest_date, split_by_time
from staffmart.runtime import new_scratch_path
from staffmart.sources.parquet import overwrite_and_read
from staffmart.sources.tables import (
    read_raw_changes,
    read_raw_records,
    read_raw_snapshots,
)


def _load_and_merge(
    spark: SparkSession, data_dir: str, table: IncrementalDimension | MergedFacts
) -> DataFrame:
    """Load the extract, merge the change feed, and verify that the merge is idempotent."""
    changes_df = read_raw_changes(spark, data_dir)
    table.load(read_raw_records(spark, data_dir))
    table.merge(changes_df)
    require_equal("rows that a second merge changes", 0, table.merge(changes_df))
    return table.read()


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees added, removed or changed between consecutive daily snapshots."""
    return snapshots.change_log(read_raw_snapshots(spark, data_dir))


def employee_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each employee's history of role, industry, adoption level and status."""
    history_df = snapshots.job_history(read_raw_snapshots(spark, data_dir))
    return overwrite_and_read(history_df, new_scratch_path(spark, "job-history"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute job status transition probabilities between consecutive snapshots."""
    return snapshots.status_transitions(read_raw_snapshots(spark, data_dir))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each label column between consecutive snapshots."""
    return snapshots.label_drift(read_raw_snapshots(spark, data_dir))


def time_to_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for days until job replacement, by automation risk."""
    return snapshots.time_to_replacement(read_raw_snapshots(spark, data_dir))


def approx_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative headcount per industry from persisted daily sketches."""
    snapshots_df = read_raw_snapshots(spark, data_dir)
    path = new_scratch_path(spark, "headcount")
    return headcount.running_headcount(headcount.store_sketches(snapshots_df, path))


def status_as_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time job status counts as of each 06:00 run."""
    return as_of.status_counts_by_run(read_raw_changes(spark, data_dir))


def fact_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily fact archive, rerun the latest date, and return the archive."""
    raw_df = read_raw_snapshots(spark, data_dir)
    path = new_scratch_path(spark, "fact-archive")
    fact_archive.archive_facts(raw_df, path)
    fact_archive.archive_facts(raw_df, path, latest_date(raw_df))
    return fact_archive.read_archive(spark, path)


def dim_job_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed job dimension from the extract and add new jobs from the change feed."""
    return _load_and_merge(
        spark, data_dir, IncrementalDimension(spark, new_scratch_path(spark, "jobs"))
    )


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the extract and upsert the change feed into it."""
    return _load_and_merge(
        spark, data_dir, MergedFacts(spark, new_scratch_path(spark, "facts"))
    )


def industry_report_refresh(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Build the industry report and refresh it with each batch of changes in arrival order."""
    report = IndustryReport(spark, new_scratch_path(spark, "industry-report"))
    report.load(read_raw_records(spark, data_dir))
    for batch_df in split_by_time(
        read_raw_changes(spark, data_dir), "arrived_at", num_batches
    ):
        report.merge(batch_df)
    return report.read()
