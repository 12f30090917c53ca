"""Check that a batch with too many IDs to broadcast merges without shuffling the stored tables."""

from pyspark.sql.functions import col

from staffmart.history.merged_star import merge_into_star
from staffmart.operators.star import build_star
from staffmart.plans.star_etl import store_parsed_records
from staffmart.sources.star_store import StarStore
from tests.support import (
    assert_same_rows,
    make_change,
    make_changes_df,
    make_df,
    make_record,
)
from tests.test_sieve import count_shuffled_rows

EMPLOYEE_COUNT = 2000


def test_merge_does_not_shuffle_unchanged_employees(
    spark, as_if_large, configure, tmp_path, monkeypatch
):
    configure("spark.sql.adaptive.enabled", False)
    records_df = make_df(spark, [make_record(f"E{n}") for n in range(EMPLOYEE_COUNT)])
    store = StarStore(spark, str(tmp_path / "star"))
    store_parsed_records(records_df, store, layout="mergeable")
    original_stage = store.stage
    shuffled_row_counts = []

    def spy_stage(name, df, *args, **kwargs):
        df.collect()
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_stage(name, df, *args, **kwargs)

    monkeypatch.setattr(store, "stage", spy_stage)
    batch_df = make_changes_df(
        spark,
        make_change(1, "E1", 1, job_role="Pilot"),
        make_change(2, "E2", 1, "delete"),
    )
    assert merge_into_star(store, batch_df) == 2
    assert (
        len(shuffled_row_counts) == 5
        and 0 < sum(shuffled_row_counts) < EMPLOYEE_COUNT / 20
    )

    unchanged_df = records_df.filter(~col("employee_id").isin("E1", "E2"))
    expected_tables = build_star(
        unchanged_df.union(make_df(spark, [make_record("E1", job_role="Pilot")]))
    )
    for name, expected_df in expected_tables.items():
        assert_same_rows(store.read(name), expected_df)
