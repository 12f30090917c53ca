"""Check that a failed table replacement leaves existing rows readable and that a rerun succeeds."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull, raise_error

from staffmart.errors import MismatchError
from staffmart.operators.frames import row_counts
from staffmart.plans import layout
from staffmart.plans.gated_run import read_current_report, run_with_quality_gate
from staffmart.sources import filesystem
from staffmart.sources.star_store import StarStore
from tests.support import EDGE_STAR_SIZES, make_df, make_record


@pytest.fixture
def scattered(edge_store) -> StarStore:
    facts_df = edge_store.read("fact_table").repartition(3)
    edge_store.write("fact_table", facts_df, run_id=edge_store.run_id("fact_table"))
    return edge_store


def assert_store_intact(store: StarStore) -> None:
    reopened_store = StarStore(store.spark, store.root)
    reopened_store.require_complete()
    assert row_counts(reopened_store.read_all()) == EDGE_STAR_SIZES


def test_single_write_failure_leaves_all_tables_unchanged(edge_store):
    tables = {name: df.limit(1) for name, df in edge_store.read_all().items()}
    tables["fact_table"] = tables["fact_table"].filter(
        isnull(raise_error("the disk is full"))
    )
    with pytest.raises(Exception, match="the disk is full"):
        edge_store.write_all(tables)
    assert_store_intact(edge_store)


@pytest.mark.parametrize("failure", [OSError, SystemExit])
@pytest.mark.parametrize("renames_before", [0, 1, 2])
def test_compaction_recovers_from_failure_at_any_rename(
    scattered, monkeypatch, failure, renames_before
):
    original_rename, calls = filesystem.rename, []

    def flaky_rename(*args):
        calls.append(args)
        if len(calls) == renames_before + 1:
            raise failure
        original_rename(*args)

    monkeypatch.setattr(filesystem, "rename", flaky_rename)
    with pytest.raises(failure):
        layout.compact_star(scattered, max_files=2)
    assert_store_intact(scattered)
    layout.compact_star(scattered, max_files=2)
    assert len(list(Path(scattered.path("fact_table")).glob("*.parquet"))) == 2
    assert_store_intact(scattered)


def test_compaction_aborts_on_row_count_mismatch(scattered, monkeypatch):
    original_stage = scattered.stage
    monkeypatch.setattr(
        scattered, "stage", lambda name, df, *args: original_stage(name, df.limit(6))
    )
    with pytest.raises(MismatchError):
        layout.compact_star(scattered, max_files=2)
    assert_store_intact(scattered)


def test_quality_gate_rejects_drift_from_last_published_extract(
    spark, tmp_path, monkeypatch
):
    def load_extract(day: int, row_count: int, null_age_count: int) -> list[str]:
        rows = [
            make_record(f"E{n}", age=None if n < null_age_count else 30)
            for n in range(row_count)
        ]
        return run_with_quality_gate(
            make_df(spark, rows * 2), date(2024, 3, day), str(tmp_path)
        ).failed_checks

    assert load_extract(1, 25, 5) == []
    assert load_extract(2, 19, 6) == ["records", "age"]
    assert load_extract(3, 20, 6) == []
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StarStore, "stage", lambda *args: 1 / 0)
        load_extract(4, 100, 0)
    assert load_extract(5, 20, 9) == ["age"]
    assert read_current_report(spark, str(tmp_path)).day == "2024-03-03"
    assert StarStore(spark, str(tmp_path)).read("fact_table").count() == 20
