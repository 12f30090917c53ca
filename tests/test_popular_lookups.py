"""Check that joins to a dimension too large to broadcast are exact and shuffle only rare-key facts."""

import pytest
from pyspark.sql.functions import expr

from staffmart.operators import joins, star
from staffmart.operators.cleaning import enrich
from staffmart.runtime import create_local_df, materialize_as_table
from staffmart.schema import DIMENSION_COLUMNS, FACT_MEASURES, FACT_TABLE
from tests.support import assert_same_rows, make_df, make_record
from tests.test_sieve import count_shuffled_rows

FACT_ROW_COUNT = 3000


@pytest.fixture(autouse=True)
def small_broadcasts(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", 1000)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", 3)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_handles_hot_rare_null_and_unmatched_keys(spark, how):
    key_expr = expr("IF(id < 300, id, nullif(id % 4, 3))")
    df = spark.range(900, numPartitions=2).select("id", key_expr.alias("key"))
    lookup_keys = (None, 0, *range(0, 400, 2))
    lookup_df = create_local_df(spark, enumerate(lookup_keys), "note long, key long")
    expected_df = joins.null_safe_join(df, lookup_df, ["key"], how)
    assert_same_rows(
        joins.popular_lookup_join(df, lookup_df, ["key"], how), expected_df
    )


def test_dimension_join_does_not_shuffle_facts_with_hot_keys(spark):
    roles = [f"Role {n if n < 60 else 0}" for n in range(FACT_ROW_COUNT)]
    rows = [
        make_record(job_role=role, salary_after_ai=float(n))
        for n, role in enumerate(roles)
    ]
    records_df = make_df(spark, rows)
    tables = star.build_keyed_star(records_df)
    joined_df = star.join_on_surrogate_keys(
        {name: materialize_as_table(tables[name]) for name in tables}
    )
    for df in (tables[FACT_TABLE.name], joined_df):
        assert len(df.collect()) == FACT_ROW_COUNT
        assert 0 < count_shuffled_rows(df) < FACT_ROW_COUNT / 10
    columns = (*DIMENSION_COLUMNS, *FACT_MEASURES)
    assert_same_rows(joined_df.select(*columns), enrich(records_df).select(*columns))
