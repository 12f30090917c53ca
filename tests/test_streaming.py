"""Streaming jobs handle duplicates, late-arriving rows and a crash just before a batch is committed."""

import math
import os
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from staffmart.schema import SNAPSHOT_COLUMNS, STAR_TABLES
from staffmart.streaming.csv_to_star import CsvToStar
from staffmart.streaming.employees import CurrentEmployees, ReplacementAlerts
from staffmart.streaming.job import StreamJob
from staffmart.streaming.pay_check import PayCheck
from staffmart.streaming.trends import ChangeWindows, StatusTrend
from tests.support import (
    EDGE_LINES,
    FEED_START,
    assert_same_rows,
    make_change,
    make_changes_df,
    make_df,
    make_record,
    write_csv,
)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "feed"), str(tmp_path / "job")


def crash_and_resume(job: StreamJob) -> None:
    """Fail the next batch after processing but before its commit, then restart the job to replay it."""
    failing_job = type(job)(job.spark, job.feed, job.root)

    def process_and_fail(batch_df, batch_id):
        job.process(batch_df, batch_id)
        raise InterruptedError("lost before the commit")

    failing_job.process = process_and_fail
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        failing_job.run()
    job.run()


def deliver_with_crash(job: StreamJob, df):
    df.write.parquet(job.feed, mode="append")
    crash_and_resume(job)
    return job.result()


def test_streaming_star_schema_matches_batch(spark, edge_store, folders, tmp_path):
    job = CsvToStar(spark, *folders)
    write_csv(tmp_path / "feed" / "Süd [1] {a}.csv", EDGE_LINES[:1] + EDGE_LINES[4:7])
    job.run()
    os.utime(write_csv(tmp_path / "feed" / "later" / "decades_old.csv"), (10**9, 10**9))
    write_csv(tmp_path / "feed" / "refused.csv", ["1;2"], "a;b")
    write_csv(tmp_path / "feed" / "manifest.json", [str(list(range(30_000)))], "{")
    crash_and_resume(job)
    for spec in STAR_TABLES:
        assert_same_rows(job.table(spec).read(), edge_store.read(spec.name))


def test_status_trend_deduplicates_redelivered_rows(spark, folders):
    day = date(2024, 3, 4)
    nan_record = make_record(
        snapshot_date=day, productivity_change_pct=math.nan, work_hours_per_week=0.0
    )
    job = StatusTrend(spark, *folders)
    initial_df = job.backfill([make_df(spark, [nan_record], SNAPSHOT_COLUMNS)])
    assert_same_rows(initial_df, [(day, "Unchanged", 1, 55_000.0, 0.0)])
    late_rows = [
        nan_record | {"work_hours_per_week": -0.0},
        make_record(snapshot_date=day, salary_after_ai=None),
    ]
    assert_same_rows(
        deliver_with_crash(job, make_df(spark, late_rows, SNAPSHOT_COLUMNS)),
        [(day, "Unchanged", 2, 55_000.0, 2.0)],
    )


def test_change_windows_include_late_changes_and_drop_duplicates(
    spark, folders, tmp_path
):
    job = ChangeWindows(spark, *folders)
    first_change = make_change(1, "A", 0)
    job.backfill([make_changes_df(spark, first_change, first_change)])
    assert "RocksDB" in (tmp_path / "job" / "progress" / "offsets" / "0").read_text()
    late_change = make_change(
        2, "B", 23, job_status="Replaced", arrived_at=FEED_START + timedelta(days=90)
    )
    assert_same_rows(
        deliver_with_crash(
            job,
            make_changes_df(
                spark, first_change, late_change, make_change(3, "A", 1, "delete")
            ),
        ),
        [(FEED_START.date() - timedelta(days), "Retail", 2, 1, 1) for days in range(7)],
    )


def test_late_changes_do_not_overwrite_newer_rows_or_undo_deletes(spark, folders):
    job = CurrentEmployees(spark, *folders)
    job.backfill(
        [
            make_changes_df(
                spark, make_change(1, "A", 9), make_change(2, "B", 9, "delete")
            )
        ]
    )
    late_df = make_changes_df(
        spark, make_change(3, "A", 1), make_change(4, "B", 1), make_change(5, "C", 1)
    )
    current_df = deliver_with_crash(job, late_df)
    assert_same_rows(
        current_df.select("employee_id", "change_id"), [("A", 1), ("C", 5)]
    )


def test_late_changes_add_update_and_retract_alerts(spark, folders):
    replaced = {"job_status": "Replaced"}
    columns = ("change_id", "previous_change_id")
    initial = [
        *(make_change(10, "A", 0), make_change(12, "A", 9, **replaced)),
        *(make_change(20, "B", 0), make_change(22, "B", 9, **replaced)),
        make_change(32, "C", 9, **replaced),
    ]
    job = ReplacementAlerts(spark, *folders)
    alerts_df = job.backfill([make_changes_df(spark, *initial)])
    assert_same_rows(alerts_df.select(*columns), [(12, 10), (22, 20)])
    late = [
        make_change(11, "A", 5, **replaced),
        make_change(21, "B", 5),
        make_change(31, "C", 5),
        initial[1],
    ]
    alerts_df = deliver_with_crash(job, make_changes_df(spark, *late))
    assert_same_rows(alerts_df.select(*columns), [(11, 10), (22, 21), (32, 31)])


def test_pay_check_quarantines_suspicious_changes_once(spark, folders):
    job = PayCheck(spark, *folders)
    job.store_benchmark(make_df(spark, [make_record(salary_after_ai=100.0)]), job.root)
    salaries = {1: 49.0, 2: 50.0, 3: 200.0, 4: 201.0}
    changes = [
        make_change(change_id, "A", 0, salary_after_ai=salary)
        for change_id, salary in salaries.items()
    ]
    job.backfill([make_changes_df(spark, *changes[:2])])
    changes.append(make_change(5, "B", 0, job_role=None))
    quarantined_df = deliver_with_crash(job, make_changes_df(spark, *changes))
    assert_same_rows(
        quarantined_df.select("change_id", "finding"),
        [(1, "low"), (4, "high"), (5, "no_benchmark")],
    )


def test_job_with_trigger_interval_stays_active_and_processes_new_files(spark, folders):
    job = CurrentEmployees(spark, *folders)
    make_changes_df(spark).write.parquet(job.feed)
    query = job.start(every="200 milliseconds")
    try:
        make_changes_df(spark, make_change(1, "A", 0)).write.parquet(
            job.feed, mode="append"
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert job.result().count() == 1
