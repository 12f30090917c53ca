import json

from staffmart.cli import main
from staffmart.history.employee_table import MergedFacts
from staffmart.queries import QUERIES
from staffmart.schema import FACT_TABLE
from staffmart.sources.jdbc import JdbcWarehouse, session_database
from staffmart.streaming.pay_check import PayCheck
from tests.support import make_change, make_changes_df, write_csv


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_queries_command_lists_all_queries(capsys):
    assert run("queries") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_failed_audit_returns_exit_code_1(spark, tmp_path, caplog):
    assert run("audit", tmp_path, "--strict") == 1
    assert "dim_employee is missing" in caplog.text


def test_csv_to_warehouse_passes_reconciliation(spark, tmp_path, capsys):
    source = write_csv(tmp_path / "in.csv")
    root = tmp_path / "star"
    assert (
        run("csv-to-warehouse", source, root, "--namespace", "from_command_line") == 0
    )
    assert run("reconcile", root, "--namespace", "from_command_line") == 0
    assert capsys.readouterr().out.count("true|") == 4


def test_builds_merges_loads_and_reconciles_star_schema(spark, tmp_path, capsys):
    source = write_csv(tmp_path / "in.csv")
    root = tmp_path / "star"
    changes_path = tmp_path / "changes"
    changes = make_change(1, "E7", 0, job_role="Pilot"), make_change(
        2, "E5", 0, "delete"
    )
    make_changes_df(spark, *changes).write.parquet(str(changes_path))
    assert run("star-etl", source, root, "--layout", "mergeable") == 0
    assert run("merge-star", changes_path, root) == 0
    files_before = set(root.rglob("*.parquet"))
    assert run("merge-star", changes_path, root) == 0
    assert set(root.rglob("*.parquet")) == files_before
    assert run("load", root, "--namespace", "merged") == 0
    assert run("reconcile", root, "--namespace", "merged") == 0
    assert capsys.readouterr().out.count("true|") == 4
    jobs_df = spark.table("merged.dim_job").filter(
        "industry IS NULL OR job_role = 'Pilot'"
    )
    assert jobs_df.collect() == [("Pilot", "Retail", 5)]


def test_merge_rejects_incompatible_target_tables(spark, edge_store, tmp_path):
    changes_path = str(tmp_path / "changes")
    make_changes_df(spark, make_change(1, "E7", 0)).write.parquet(changes_path)
    files_before = set(tmp_path.rglob("*"))
    assert run("merge", "facts", changes_path, edge_store.path("fact_table")) == 1
    assert run("merge", "dim-job", changes_path, edge_store.path("dim_job")) == 1
    assert run("merge-star", changes_path, edge_store.root) == 1
    assert set(tmp_path.rglob("*")) == files_before


def test_load_jdbc_reads_connection_properties_from_file(spark, edge_store, tmp_path):
    properties_path = tmp_path / "connection.json"
    properties_path.write_text(
        json.dumps({"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    )
    with session_database(spark) as url:
        assert (
            run("load-jdbc", edge_store.root, url, "--properties", properties_path) == 0
        )
        assert JdbcWarehouse(spark, url).count(FACT_TABLE) == 7


def test_changes_are_merged_and_streamed(spark, edge_records, tmp_path):
    extract_path, changes_path, facts_path, pay_check_path = (
        str(tmp_path / name) for name in "abcd"
    )
    edge_records.write.parquet(extract_path)
    make_changes_df(spark, make_change(1, "E7", 0, salary_after_ai=1.0)).write.parquet(
        changes_path
    )
    assert run("start-table", "facts", extract_path, facts_path) == 0
    assert run("merge", "facts", changes_path, facts_path) == 0
    assert MergedFacts(spark, facts_path).read().count() == 8
    assert run("pay-benchmark", extract_path, pay_check_path) == 0
    assert run("stream", "pay-check", changes_path, pay_check_path) == 0
    assert (
        PayCheck(spark, changes_path, pay_check_path).result().first().finding == "low"
    )


def test_query_command_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    assert (
        run("query", "column_profile", awkward_dir, "--output", tmp_path / "profile")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 16
