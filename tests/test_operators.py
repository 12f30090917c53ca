"""Check that operators that split skewed groups match their single-task equivalents."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, spark_partition_id

from staffmart.operators import joins, ordering, quantiles
from staffmart.operators.components import component_roots
from staffmart.runtime import create_local_df
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def many_slices(as_if_large, configure) -> None:
    configure("spark.sql.shuffle.partitions", 8)


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    rng = random.Random(0)
    groups = rng.choices(["hot", None, "a", "b", "c"], [50, 30, 10, 9, 1], k=600) + [
        "single"
    ]
    rows = [
        (group, row_id, float(rng.randrange(-9, 90)))
        for row_id, group in enumerate(groups)
    ]
    return create_local_df(
        spark, rng.sample(rows, len(rows)), "name string, id bigint, pay double"
    )


def test_exact_quantiles(skewed, many_slices):
    actual_df = (
        quantiles.rank_values(skewed, ["name"], "pay")
        .groupBy("name")
        .agg(
            quantiles.group_size(),
            quantiles.median(),
            quantiles.percentile(0.1),
            quantiles.nearest_rank(0.75),
        )
    )
    pay_by_group = defaultdict(list)
    for name, _, pay in sorted(collect_rows(skewed), key=lambda row: row[2]):
        pay_by_group[name].append(pay)
    assert_same_rows(
        actual_df,
        [
            (
                name,
                len(pay),
                *np.quantile(pay, [0.5, 0.1]),
                pay[math.ceil(0.75 * len(pay)) - 1],
            )
            for name, pay in pay_by_group.items()
        ],
    )


def test_hot_key_is_ranked_across_multiple_partitions(skewed, many_slices):
    ranked_df = quantiles.rank_values(skewed, ["name"], "id").select(
        "*", spark_partition_id()
    )
    assert len({row[-1] for row in ranked_df.collect() if row.name == "hot"}) >= 3


def test_previous_row_matches_lag_across_partitions(skewed, many_slices):
    actual_df = ordering.with_previous_row(skewed, ["name"], ["id"], ["pay"])
    previous_pay = lag("pay").over(Window.partitionBy("name").orderBy("id"))
    assert_same_rows(
        actual_df.select("id", "previous.pay"), skewed.select("id", previous_pay)
    )


def test_row_numbers_follow_sort_order(skewed, many_slices):
    numbered_df = ordering.with_row_number(skewed, ["id"], "number", start=100)
    assert_same_rows(
        numbered_df.select("id", "number"), [(n, n + 100) for n in range(601)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_null_safe_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 90 END key"
    df = spark.range(0, 30_000, 1, 4).selectExpr(key_expr)
    lookup_df = spark.range(50).selectExpr("nullif(id, 7) key", "id * 2 value")
    actual_df = joins.salted_join(df, lookup_df, ["key"], how)
    expected_df = joins.null_safe_join(df, lookup_df, ["key"], how)
    assert_same_rows(
        *(
            result_df.groupBy(*result_df.columns).count()
            for result_df in (actual_df, expected_df)
        )
    )


@pytest.mark.parametrize("laid_out_by", ["id", "key"])
def test_lookup_join_above_broadcast_threshold_avoids_partition_skew(
    spark, many_slices, laid_out_by
):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) key", "id")
    df = df.repartition(16, laid_out_by)
    joined_df = joins.lookup_join(
        df, spark.range(90_000).selectExpr("id key", "id value"), ["key"]
    )
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes_df.collect()) < 25_000


@pytest.mark.parametrize(
    ("limit", "fits"), [("2MB", True), ("100k", False), ("-1", False)]
)
def test_broadcast_decision_uses_measured_size(spark, configure, limit, fits):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    assert (
        joins.fits_in_broadcast(spark.range(100).selectExpr("repeat('x', 10000) text"))
        is fits
    )


def test_connected_components_of_long_chain_hub_and_self_loop(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    assert_same_rows(
        component_roots(create_local_df(spark, edges, "a int, b int")),
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in (*range(101, 200), 500)],
    )
