import math
import sys
from datetime import date
from fractions import Fraction
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, pmod

from staffmart.definitions import get_definition
from staffmart.errors import SetupError
from staffmart.functions.numbers import mantissa_and_exponent
from staffmart.history.employee_table import MergedFacts
from staffmart.history.fact_archive import archive_facts, read_archive
from staffmart.history.growing_dimension import IncrementalDimension
from staffmart.history.industry_report import IndustryReport
from staffmart.runtime import create_local_df
from staffmart.schema import SNAPSHOT_COLUMNS
from staffmart.sources import filesystem, layered_table
from staffmart.sources.layered_table import LayeredTable
from staffmart.sources.tables import read_raw_changes, read_raw_records
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_change,
    make_changes_df,
    make_df,
    make_record,
)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def fail(*args) -> None:
    raise InterruptedError


def test_merged_facts_do_not_depend_on_batching(spark, awkward_dir, tmp_path):
    facts = MergedFacts(spark, str(tmp_path))
    changes_df = read_raw_changes(spark, awkward_dir)
    facts.load(read_raw_records(spark, awkward_dir))
    for batch_id in (2, 0, 1):
        facts.merge(changes_df.filter(pmod("change_id", lit(3)) == batch_id))
    assert facts.merge(changes_df) == 0
    assert_matches_sql(facts.read(), get_definition("history.fact_upsert"), awkward_dir)


def test_small_merge_does_not_rewrite_existing_files(spark, tmp_path):
    facts = MergedFacts(spark, str(tmp_path))
    facts.load(
        make_df(
            spark, [make_record(f"E{n}", salary_after_ai=n / 7) for n in range(3000)]
        )
    )
    files_before = list_parquet_files(tmp_path)
    assert (
        facts.merge(make_changes_df(spark, make_change(1, "E6", 0, job_role="Baker")))
        == 1
    )
    assert (
        facts.merge(make_changes_df(spark, make_change(2, "E6", 1, job_role="Pilot")))
        == 1
    )
    assert files_before < list_parquet_files(tmp_path)
    assert_same_rows(
        facts.read().groupBy("job_role").count(), [("Analyst", 2999), ("Pilot", 1)]
    )


def test_write_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    schema = "key string, value int"
    table = LayeredTable(spark, str(tmp_path), schema, "key")
    monkeypatch.setattr(layered_table, "_MAX_UPDATE_SHARE", 100)
    table.replace_keys(create_local_df(spark, [("a", 1), ("a", 1), (None, 2)], schema))
    table.replace_keys(create_local_df(spark, [("a", 3)], schema))
    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "write_note", fail)
        with pytest.raises(InterruptedError):
            table.replace_keys(create_local_df(spark, [("a", 4)], schema))
        with pytest.raises(InterruptedError):
            table.fold()
    assert_same_rows(table.read(), [("a", 3), (None, 2)])


def test_layer_compaction_preserves_rows_and_reuses_directories(spark, tmp_path):
    schema = "key int, value int"
    table = LayeredTable(spark, str(tmp_path), schema, "key")
    for value in range(5):
        table.replace_keys(create_local_df(spark, [(value % 3, value)], schema))
    assert_same_rows(table.read(), [(0, 3), (1, 4), (2, 2)])
    assert {file.parent.name for file in list_parquet_files(tmp_path)} == {
        "layer=3",
        "layer=4",
    }


@pytest.mark.parametrize("kind", [MergedFacts, IndustryReport])
def test_load_raises_when_table_is_already_loaded(spark, edge_records, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    table.load(edge_records)
    with pytest.raises(SetupError, match="already loaded"):
        table.load(edge_records)


def test_industry_report_applies_updates_and_deletes_after_interrupted_merge(
    spark, tmp_path, monkeypatch
):
    report = IndustryReport(spark, str(tmp_path))
    rows = [
        make_record("A", industry="Mining"),
        make_record("B", salary_after_ai=1e300),
        make_record("C"),
    ]
    report.load(make_df(spark, rows))
    batch_df = make_changes_df(
        spark, make_change(2, "A", 5, "delete"), make_change(3, "B", 5, industry=None)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_note", fail)
        report.merge(batch_df)
    assert report.merge(batch_df) == 2
    assert (
        report.merge(make_changes_df(spark, make_change(9, "A", 1, industry="Mining")))
        == 0
    )
    assert_same_rows(
        report.read(), [("Retail", 1, 55_000.0, 4.0), (None, 1, 55_000.0, 4.0)]
    )


def test_mantissa_and_exponent_are_exact(spark):
    values = [
        0.0,
        0.1,
        -1.0,
        5e-324,
        sys.float_info.max,
        math.nextafter(2.0**40, 0),
        2.0**-29,
    ]
    decomposed_df = create_local_df(spark, zip(values), "value double").select(
        *mantissa_and_exponent("value")
    )
    assert [m * Fraction(2) ** e for m, e in decomposed_df.collect()] == list(
        map(Fraction, values)
    )


def test_incremental_dimension_preserves_existing_surrogate_keys(spark, tmp_path):
    dim_job = IncrementalDimension(spark, str(tmp_path / "jobs"))
    dim_job.load(
        make_df(spark, [make_record(job_role="Baker"), make_record(job_role=None)])
    )
    changes_df = make_changes_df(
        spark,
        make_change(7, "A", 0, job_role="Actor"),
        make_change(4, None, 1, job_role="Actor"),
        make_change(5, "B", 2, job_role=None),
        make_change(6, "C", 3, "delete"),
    )
    assert [dim_job.merge(changes_df), dim_job.merge(changes_df)] == [1, 0]
    assert_same_rows(
        dim_job.read().select("job_role", "job_key", "first_change_id"),
        [(None, 1, None), ("Baker", 2, None), ("Actor", 3, 4)],
    )


def test_rerunning_a_day_overwrites_only_its_partition(spark, tmp_path):
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)

    def make_snapshots(employee_id: str):
        rows = [
            make_record(employee_id, snapshot_date=day) for day in (monday, tuesday)
        ]
        return make_df(spark, rows, SNAPSHOT_COLUMNS)

    archive_facts(make_snapshots("first"), str(tmp_path))
    archive_facts(make_snapshots("corrected"), str(tmp_path), tuesday)
    assert_same_rows(
        read_archive(spark, str(tmp_path)).select("snapshot_date", "employee_id"),
        [(monday, "first"), (tuesday, "corrected")],
    )
