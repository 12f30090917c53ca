import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import xxhash64

from staffmart.errors import IncompleteWarehouseError, SourceError
from staffmart.operators.frames import row_counts
from staffmart.plans import daily_run, layout
from staffmart.plans.exploration import run_exploration
from staffmart.plans.star_etl import run_star_etl, store_latest_extract, store_star
from staffmart.quality.warehouse import audit_folders
from staffmart.schema import SNAPSHOT_COLUMNS
from staffmart.sources.star_store import StarStore
from staffmart.sources.tables import read_raw_records
from tests.support import (
    EDGE_LINES,
    EDGE_STAR_SIZES,
    assert_same_rows,
    make_df,
    make_record,
    write_csv,
)

NO_DELAY_RETRY_POLICY = daily_run.RetryPolicy(delay_seconds=0)


def list_parquet_files(store: StarStore, name: str) -> list[Path]:
    return sorted(Path(store.path(name)).glob("*.parquet"))


def stop_after_dim_job(name: str) -> None:
    if name == "dim_job":
        raise InterruptedError


def test_star_etl_overwrites_existing_tables(spark, edge_store, tmp_path):
    source = write_csv(tmp_path / "in.csv", EDGE_LINES[:3])
    status_counts_df = run_star_etl(spark, source, edge_store.root, max_files=1)
    assert_same_rows(status_counts_df, [("Modified", 1), ("Replaced", 1)])
    assert_same_rows(
        audit_folders(edge_store), [(name, "ok", 2, 1) for name in EDGE_STAR_SIZES]
    )


def test_daily_run_with_empty_source_fails_before_writing(
    spark, edge_store, tmp_path, caplog
):
    files_before = list_parquet_files(edge_store, "fact_table")
    source = write_csv(tmp_path / "in.csv", [])
    with pytest.raises(SourceError):
        daily_run.run_daily(spark, source, edge_store.root, retry=NO_DELAY_RETRY_POLICY)
    assert caplog.text.count("source check failed") == 2
    assert list_parquet_files(edge_store, "fact_table") == files_before


def test_daily_run_retries_only_the_failed_table(spark, tmp_path, monkeypatch):
    attempts, original_stage = [], StarStore.stage

    def flaky_stage(store, name, *args):
        attempts.append(name)
        if name == "dim_ai" and attempts.count(name) == 1:
            raise OSError("storage is away")
        return original_stage(store, name, *args)

    monkeypatch.setattr(StarStore, "stage", flaky_stage)
    source = write_csv(tmp_path / "in.csv")
    root = str(tmp_path / "star")
    summary_df = daily_run.run_daily(
        spark, source, root, max_files=1, retry=NO_DELAY_RETRY_POLICY
    )
    assert sorted(attempts) == sorted([*EDGE_STAR_SIZES, "dim_ai"])
    assert_same_rows(
        summary_df,
        [(name, row_count, 1) for name, row_count in EDGE_STAR_SIZES.items()],
    )


def test_exploration_prints_samples_and_writes_star_schema(spark, tmp_path, capsys):
    store = StarStore(spark, str(tmp_path / "star"))
    reports_df = run_exploration(spark, write_csv(tmp_path / "in.csv"), store.root)
    assert_same_rows(
        reports_df.filter("report = 'top_productivity'").drop("report"),
        [("Retail", 10.0, 1), ("Finance", 3.25, 2), (None, 1.0, 3)],
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("Raw records", "nullable", "age_group", "fact_rows")
    )
    assert row_counts(store.read_all()) == EDGE_STAR_SIZES


def test_resumed_run_writes_only_missing_tables(spark, edge_records, tmp_path):
    store = StarStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        store_star(edge_records, store, run_id="monday", after_table=stop_after_dim_job)
    with pytest.raises(
        IncompleteWarehouseError, match="dim_ai is missing, fact_table is missing"
    ):
        store.require_complete()
    files_before = list_parquet_files(store, "dim_job")
    assert (
        row_counts(store_star(edge_records, store, run_id="monday")) == EDGE_STAR_SIZES
    )
    assert list_parquet_files(store, "dim_job") == files_before


def test_tables_from_different_runs_fail_completeness_check(edge_records, edge_store):
    with pytest.raises(InterruptedError):
        store_star(edge_records, edge_store, after_table=stop_after_dim_job)
    with pytest.raises(IncompleteWarehouseError, match="from run"):
        edge_store.require_complete()


def test_latest_extract_is_loaded_as_full_refresh(spark, edge_store):
    snapshots = [
        make_record(f"D{day}", snapshot_date=date(2024, 3, day)) for day in (1, 9, 4)
    ]
    tables = store_latest_extract(
        make_df(spark, snapshots, SNAPSHOT_COLUMNS), edge_store
    )
    assert_same_rows(tables["fact_table"].select("employee_id"), [("D9",)])
    with pytest.raises(SourceError):
        store_latest_extract(make_df(spark, [], SNAPSHOT_COLUMNS), edge_store)


def test_audit_reports_missing_and_empty_tables(edge_store):
    shutil.rmtree(edge_store.path("dim_ai"))
    uncommitted_dir = Path(edge_store.path("dim_job"), "_temporary")
    uncommitted_dir.mkdir()
    for file in list_parquet_files(edge_store, "dim_job"):
        file.rename(uncommitted_dir / file.name)
    assert_same_rows(
        audit_folders(edge_store).filter("state <> 'ok'"),
        [("dim_job", "empty", None, 0), ("dim_ai", "missing", None, 0)],
    )
    with pytest.raises(IncompleteWarehouseError) as exc_info:
        audit_folders(edge_store, strict=True)
    assert exc_info.value.problems == {"dim_job": "empty", "dim_ai": "missing"}


@pytest.mark.parametrize("files", [2, 7])
def test_write_balanced_distributes_skewed_rows_evenly(
    spark, awkward_dir, tmp_path, files
):
    df = read_raw_records(spark, awkward_dir)
    path = str(tmp_path / "even")
    summary = layout.write_balanced(df, path, files).first()
    assert (summary.files, summary.total_rows) == (files, df.count())
    assert summary.largest_file_rows - summary.smallest_file_rows <= 1
    assert_same_rows(spark.read.parquet(path), df)


@pytest.mark.parametrize("count, files", [(0, 2), (3000, 1), (3000, 3)])
def test_few_files_are_written_from_staged_parquet_without_shuffle(
    spark, tmp_path, monkeypatch, count, files
):
    path = str(tmp_path / "even")
    original_parquet = DataFrameWriter.parquet
    plans = {}

    def spy_parquet(writer, output_dir, **kwargs):
        plans[output_dir] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_parquet(writer, output_dir, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    df = spark.range(count, numPartitions=10)
    summary = layout.write_balanced(df, path, files).first()
    assert "Exchange" not in plans[path] and "FileScan parquet" in plans[path]
    rows_per_file = count // files
    assert tuple(summary) == (
        (count, files, rows_per_file, rows_per_file) if count else (0, 0, None, None)
    )
    assert_same_rows(spark.read.parquet(path), df)


def test_write_balanced_scales_file_count_with_data_size(spark, tmp_path):
    assert (
        layout.write_balanced(spark.range(1000), str(tmp_path / "small")).first().files
        == 1
    )
    for row_count, file_count in ((0, 0), (3000, 3), (9001, 10)):
        df = spark.range(row_count)
        path = str(tmp_path / str(row_count))
        summary = layout.write_balanced(df, path, bytes_per_file=24_000).first()
        assert (summary.files, summary.total_rows) == (file_count, row_count)


def test_compaction_scales_file_count_with_table_size(spark, edge_store):
    facts_df = spark.range(40_000, numPartitions=8).select(
        xxhash64("id").alias("noise")
    )
    edge_store.write("fact_table", facts_df, run_id=edge_store.run_id("fact_table"))
    report_df = layout.compact_star(edge_store, bytes_per_file=100_000)
    assert_same_rows(
        report_df.select("table_name", "files_after"),
        [("fact_table", 4), ("dim_employee", 1), ("dim_job", 1), ("dim_ai", 1)],
    )
    assert sorted(edge_store.read("fact_table").collect()) == sorted(facts_df.collect())


def test_compaction_preserves_rows_and_skips_small_tables(edge_store):
    facts_df = edge_store.read("fact_table").checkpoint()
    edge_store.write(
        "fact_table", facts_df.repartition(5), run_id=edge_store.run_id("fact_table")
    )
    files_before = list_parquet_files(edge_store, "dim_ai")
    report_df = layout.compact_star(edge_store, max_files=2)
    assert_same_rows(
        report_df.filter("table_name = 'fact_table'"), [("fact_table", 7, 7, 5, 2)]
    )
    assert_same_rows(edge_store.read("fact_table"), facts_df)
    assert list_parquet_files(edge_store, "dim_ai") == files_before
    edge_store.require_complete()
