"""Test that deduplication skips ranking for employees with only one distinct record."""

from unittest.mock import Mock

from staffmart.plans import employee_master
from staffmart.sources.star_store import StarStore
from tests.support import assert_same_rows, make_df, make_record


def test_ranks_only_employees_with_conflicting_records(
    spark, as_if_large, tmp_path, monkeypatch
):
    ranking_spy = Mock(wraps=employee_master._survivors)
    monkeypatch.setattr(employee_master, "_survivors", ranking_spy)
    rows = [make_record(f"E{n}") for n in range(200)] * 2
    rows += [
        make_record("A", age=20),
        make_record("A", age=None),
        make_record(None),
        make_record("UNKNOWN"),
    ]
    root = str(tmp_path / "star")
    master_df = employee_master.run_employee_master(make_df(spark, rows), root)

    assert ranking_spy.call_args.args[0].count() == 2
    assert_same_rows(
        master_df.select("employee_id", "age", "versions"),
        [("A", 20, 2), *((f"E{n}", 35, 1) for n in range(200))],
    )
    rejected_df = StarStore(spark, root).read(employee_master.REJECTED)
    assert_same_rows(
        rejected_df.select("employee_id", "age", "reason"),
        [
            ("A", None, "superseded"),
            (None, 35, "unidentified"),
            ("UNKNOWN", 35, "unidentified"),
        ],
    )
