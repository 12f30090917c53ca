"""Test that each query with a reference SQL definition returns the same result as that SQL."""

from importlib.resources import files

import pytest

from staffmart.definitions import get_definition
from staffmart.queries import QUERIES
from tests.support import assert_matches_sql, write_tables

PACKAGES = {name: query.__module__.split(".")[1] for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if (files("staffmart") / package / "sql" / f"{name}.sql").is_file()
]
CORE_QUERIES = (
    "star_etl_job",
    "csv_typed_read",
    "enriched_records",
    "build_fact_table",
    "top_industries",
)
JOIN_AND_RANK_QUERIES = (
    "csv_typed_read",
    "star_join_declared_keys",
    "star_join_full_keys",
    "surrogate_key_star",
    "fact_upsert",
    "label_standardization",
    "salary_change_percentiles",
    "salary_rank_in_role",
    "pay_inequality",
)


def mark_thorough_except(always_run: tuple[str, ...], names: list[str]) -> list:
    return [
        n if n in always_run else pytest.param(n, marks=pytest.mark.thorough)
        for n in names
    ]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    statement = get_definition(f"{PACKAGES[name]}.{name}")
    assert_matches_sql(QUERIES[name](spark, data_dir), statement, data_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", mark_thorough_except(CORE_QUERIES, QUERIES_WITH_SQL))
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, configure, name):
    # The edge-case change events span the start of daylight saving time in this time zone.
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", mark_thorough_except(JOIN_AND_RANK_QUERIES, QUERIES_WITH_SQL)
)
def test_matches_sql_on_edge_cases_with_large_table_settings(
    spark, awkward_dir, as_if_large, name
):
    assert_query_matches_sql(spark, name, awkward_dir)
