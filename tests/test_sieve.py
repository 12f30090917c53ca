"""Joins on key sets too large to broadcast are exact and avoid shuffling the rest of a stored table."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from staffmart.operators import sieve
from staffmart.operators.joins import null_safe_join
from staffmart.runtime import create_local_df
from staffmart.sources.batch_log import BatchLog
from staffmart.sources.layered_table import LayeredTable
from tests.support import assert_same_rows

STORED_ROW_COUNT = 20_000


@pytest.fixture
def fixed_plans(as_if_large, configure) -> None:
    configure("spark.sql.adaptive.enabled", False)


def count_shuffled_rows(collected_df: DataFrame) -> int:
    def count_in_subtree(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_rows = metric.get().value() if node.nodeName() == "Exchange" else 0
        return node_rows + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    return count_in_subtree(collected_df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_is_exact_with_saturated_bloom_filter(
    spark, fixed_plans, monkeypatch, how
):
    monkeypatch.setattr(sieve, "_MOST_BLOCKS", 1)
    left_df = spark.range(900).select(
        nullif(col("id") % 600, lit(5)).alias("key"), "id"
    )
    keys = (None, 0, *range(0, 600, 4))
    right_df = create_local_df(
        spark, [(key, "found") for key in keys], "key long, note string"
    )
    expected_df = null_safe_join(left_df, right_df, ["key"], how)
    assert_same_rows(
        sieve.bloom_filter_join(left_df, right_df, ["key"], how), expected_df
    )


def test_anti_join_with_empty_table_keeps_all_rows(spark, fixed_plans):
    unmatched_df = sieve.bloom_filter_join(
        spark.range(3), spark.range(0), ["id"], "left_anti"
    )
    assert_same_rows(unmatched_df, [(0,), (1,), (2,)])


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="different types"):
        sieve.bloom_filter_join(
            spark.range(3), create_local_df(spark, [(1,)], "id int"), ["id"]
        )


def test_batch_log_lookup_avoids_shuffling_history(spark, fixed_plans, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), "id bigint")
    log.put(spark.range(STORED_ROW_COUNT), 0)
    batch_df = spark.range(STORED_ROW_COUNT - 50, STORED_ROW_COUNT + 50)
    for matched_df in (log.hits(batch_df, 1), log.lookalikes(batch_df, 1)):
        assert len(matched_df.collect()) == 50
        assert 0 < count_shuffled_rows(matched_df) < STORED_ROW_COUNT / 20


def test_merge_on_read_avoids_shuffling_base_layer(spark, fixed_plans, tmp_path):
    table = LayeredTable(spark, str(tmp_path / "table"), "id bigint, version int", "id")
    for version, size in enumerate((STORED_ROW_COUNT, 100, 10)):
        table.replace_keys(
            spark.range(size, numPartitions=1).withColumn("version", lit(version))
        )
    latest_rows = [(key, (key < 100) + (key < 10)) for key in range(STORED_ROW_COUNT)]
    for keys_df, expected in (
        (None, latest_rows),
        (spark.range(5, 150), latest_rows[5:150]),
    ):
        result_df = table.read(keys_df)
        assert sorted(result_df.collect()) == expected
        assert 0 < count_shuffled_rows(result_df) < STORED_ROW_COUNT / 10
