"""Backfill the streaming jobs from the tables in a data directory.

Each query replays its source table in ``num_batches`` chronological batches. The job stops after
each batch and resumes from its checkpoint, and the query returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from staffmart.operators.calendar import split_by_time
from staffmart.runtime import new_scratch_path
from staffmart.sources.landing import Landing
from staffmart.sources.tables import (
    read_distinct_records,
    read_raw_changes,
    read_raw_snapshots,
)
from staffmart.streaming.csv_to_star import CsvToStar
from staffmart.streaming.employees import CurrentEmployees, ReplacementAlerts
from staffmart.streaming.pay_check import PayCheck
from staffmart.streaming.trends import ChangeWindows, StatusTrend


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "feed"), new_scratch_path(spark, "stream")


def _split_changes_by_arrival(
    spark: SparkSession, data_dir: str, num_batches: int
) -> list[DataFrame]:
    return split_by_time(read_raw_changes(spark, data_dir), "arrived_at", num_batches)


def stream_csv_to_star(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Return the fact table loaded incrementally from the delivery's CSV files in arrival order."""
    job = CsvToStar(spark, *_new_stream_paths(spark))
    landing = Landing.from_tables(spark, data_dir)
    for files in split_by_time(landing.files, "landed_at", num_batches):
        Landing(files, landing.lines).restore_csv(job.feed)
        job.run()
    return job.result()


def stream_status_trend(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Return daily record counts, average salary and average productivity by job status."""
    batches = split_by_time(
        read_raw_snapshots(spark, data_dir), "snapshot_date", num_batches
    )
    return StatusTrend(spark, *_new_stream_paths(spark)).backfill(batches)


def stream_change_windows(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Count changes and replaced jobs per industry in sliding seven-day windows."""
    job = ChangeWindows(spark, *_new_stream_paths(spark))
    return job.backfill(_split_changes_by_arrival(spark, data_dir, num_batches))


def stream_current_employees(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Return each employee's current record from the change feed."""
    job = CurrentEmployees(spark, *_new_stream_paths(spark))
    return job.backfill(_split_changes_by_arrival(spark, data_dir, num_batches))


def stream_replacement_alerts(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Return the changes where a job's status transitioned to replaced."""
    job = ReplacementAlerts(spark, *_new_stream_paths(spark))
    return job.backfill(_split_changes_by_arrival(spark, data_dir, num_batches))


def stream_pay_check(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Return the changes flagged by checking salaries against role medians in the full extract."""
    job = PayCheck(spark, *_new_stream_paths(spark))
    job.store_benchmark(read_distinct_records(spark, data_dir), job.root)
    return job.backfill(_split_changes_by_arrival(spark, data_dir, num_batches))
