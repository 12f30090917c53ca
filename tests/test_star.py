import pytest

from staffmart.errors import MismatchError
from staffmart.operators import star
from staffmart.operators.frames import row_counts
from staffmart.plans.star_etl import wide_table
from staffmart.quality.warehouse import audit_keys, validate_surrogate_keys
from tests.support import (
    EDGE_RECORDS,
    EDGE_STAR_SIZES,
    assert_same_rows,
    make_df,
    make_record,
)


@pytest.fixture(scope="module")
def keyed_star(edge_records) -> star.Star:
    return star.build_keyed_star(edge_records)


def test_table_row_counts(edge_store):
    assert row_counts(edge_store.read_all()) == EDGE_STAR_SIZES


def test_fanout_predicts_row_counts_of_declared_key_join(edge_store):
    tables = edge_store.read_all()
    joined_counts = (
        star.join_on_declared_keys(tables).groupBy("job_status").count().collect()
    )
    assert sum(count for _, count in joined_counts) == 31
    assert_same_rows(
        star.declared_key_fanout(tables).select("job_status", "joined_rows"),
        joined_counts,
    )


def test_wide_table_raises_when_join_drops_fact_rows(edge_records):
    tables = dict(star.build_star(edge_records, full_keys=True))
    assert wide_table(tables).count() == 7
    tables["dim_job"] = tables["dim_job"].dropna()
    with pytest.raises(MismatchError, match="expected 7, found 6"):
        wide_table(tables)


def test_key_audit_finds_duplicates_nulls_and_orphans(spark, edge_store):
    tables = edge_store.read_all()
    orphans_df = make_df(
        spark,
        [
            make_record("E7", job_role="Pilot"),
            make_record(None, ai_adoption_level=None),
        ],
    )
    tables["fact_table"] = tables["fact_table"].union(
        star.build_star(orphans_df)["fact_table"]
    )
    assert_same_rows(
        audit_keys(tables),
        [
            ("dim_employee", 6, 6, 0, 0, 1, 1),
            ("dim_job", 5, 2, 2, 0, 0, 1),
            ("dim_ai", 4, 3, 1, 0, 1, 0),
        ],
    )


def test_surrogate_keys_do_not_depend_on_order_or_partitioning(
    spark, keyed_star, as_if_large
):
    rebuilt_star = star.build_keyed_star(make_df(spark, EDGE_RECORDS[::-1]))
    for name, table in keyed_star.items():
        assert_same_rows(rebuilt_star[name], table)


def test_rejects_invalid_surrogate_keys(keyed_star):
    with pytest.raises(MismatchError, match="dim_ai"):
        validate_surrogate_keys(
            {**keyed_star, "dim_ai": keyed_star["dim_ai"].filter("ai_key > 1")}
        )
