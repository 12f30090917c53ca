import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from staffmart.llm import queries
from staffmart.llm.mixing import plan_mix, expand_mix_plan
from tests.llm.support import EDGE_TEXTS, generate_text, read_sample_rows, table

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_near_targets(plan_rows) -> None:
    for source in {row.source for row in plan_rows}:
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        max_group_size = max(
            Counter(tuple(row) for row in source_rows)[tuple(row)] * row.size
            for row in source_rows
        )
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= max_group_size / 2
        )
        epochs = source_rows[0].target / max(source_rows[0].source_size, 1)
        assert all(
            math.floor(epochs) <= row.copies <= math.ceil(epochs) for row in source_rows
        )


def test_sample_sources_are_mixed_in_5_2_1_ratio(spark, sample_dir):
    actual = queries.source_mixing(spark, sample_dir).collect()
    docs = read_sample_rows(sample_dir, "documents")
    sizes = {doc["doc_id"]: len(doc["text"].encode().split()) for doc in docs}
    assert {row.doc_id: row.size for row in actual} == sizes
    assert all(row.taken == row.size * row.copies for row in actual)
    assert_near_targets(actual)
    targets = [
        target for _, target in sorted({(row.source, row.target) for row in actual})
    ]
    weights = ([5, 2, 1] * len(targets))[: len(targets)]
    assert targets == pytest.approx(
        [w * sum(sizes.values()) / sum(weights) for w in weights]
    )


def test_redistributes_excess_from_capped_sources_and_preserves_edge_case_rows(
    spark, as_if_large
):
    sources = ["B"] * 2 + ["a"] * 25 + ["é"] * 273 + [None] * 100
    rows = [(n, generate_text(10, n), source) for n, source in enumerate(sources)]
    rows += [(None, text, "\U0001f642") for text in EDGE_TEXTS[:3] * 2]
    extra_cols = dict.fromkeys(("size", "key", "row", "weight", "total"), lit("mine"))
    docs_df = table(spark, rows, SCHEMA).withColumns(extra_cols)
    plan_df = plan_mix(docs_df, queries.round_robin_weights(docs_df))
    actual = plan_df.collect()
    assert len(actual) == len(rows) and {(row.key, row.row) for row in actual} == {
        ("mine", "mine")
    }
    expected = {"B": 60, "a": 750, "é": 3190 / 3, "\U0001f642": 0, None: 3190 * 2 / 3}
    assert {row.source: row.target for row in actual} == pytest.approx(expected)
    assert_near_targets(actual)
    assert expand_mix_plan(plan_df).count() == sum(row.copies for row in actual)


def test_sampling_is_quality_weighted_and_deterministic(spark):
    docs_df = spark.range(4000).select(
        col("id").alias("doc_id"), lit("web").alias("source")
    )
    weights_df = table(spark, [("web", 1.0)], WEIGHTS_SCHEMA)
    options = {
        "size": lit(1),
        "quality": 1 + 3 * (col("doc_id") % 2),
        "budget_share": 0.1,
    }
    sampled_ids, repartitioned_ids = (
        {
            row.doc_id
            for row in expand_mix_plan(plan_mix(df, weights_df, **options)).collect()
        }
        for df in (docs_df, docs_df.repartition(3))
    )
    assert sampled_ids == repartitioned_ids and len(sampled_ids) == 400
    assert sum(doc_id % 2 for doc_id in sampled_ids) / 400 == pytest.approx(
        0.79, abs=0.06
    )


def test_handles_duplicates_long_texts_and_missing_weights(spark):
    rows = [(0, "one two", "a")] * 3 + [
        (1, "word " * 10**6, "a"),
        (2, "x", "b"),
        (3, "y", "c"),
    ]
    weights_df = table(
        spark, [("a", 1.0), ("b", math.nan), ("unused", 9.0)], WEIGHTS_SCHEMA
    )
    actual = plan_mix(table(spark, rows, SCHEMA), weights_df, budget_share=10).collect()
    copy_counts = sorted((row.doc_id, row.copies) for row in actual)
    assert copy_counts == [(0, 3)] * 3 + [(1, 3), (2, 0), (3, 0)]
    assert plan_mix(table(spark, [], SCHEMA), weights_df).isEmpty()
