"""Check that physical plans retain the optimizations needed to scale to large data."""

import re

import pytest
from pyspark.sql import DataFrame

from staffmart.operators.star import build_star
from staffmart.queries import QUERIES
from staffmart.schema import DIMENSIONS, RECORD_COLUMNS, to_ddl
from staffmart.sources.batch_log import BatchLog
from staffmart.sources.tables import read_raw_records


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^Arguments: hashpartitioning", plan, re.MULTILINE))


@pytest.mark.parametrize("spec", DIMENSIONS, ids=lambda spec: spec.name)
def test_dimension_prunes_columns_and_shuffles_once(spark, sample_dir, plan_of, spec):
    plan = plan_of(build_star(read_raw_records(spark, sample_dir))[spec.name])
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert tuple(re.findall(r"(\w+):", read_schema)) == spec.columns
    assert count_shuffles(plan) == 1


@pytest.mark.parametrize("name", ["enriched_records", "cleaning_summary"])
def test_cleaning_shuffles_once(spark, sample_dir, plan_of, name):
    assert count_shuffles(plan_of(QUERIES[name](spark, sample_dir))) == 1


def test_filters_are_pushed_down_through_deduplication(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["adoption_effect_matched"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*In\(ai_adoption_level", plan)


@pytest.mark.parametrize("name", ["most_replaced_roles", "stratified_review_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize("name", ["top_industries", "preview_records"])
def test_top_n_avoids_global_sort(spark, sample_dir, plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(QUERIES[name](spark, sample_dir))


def test_batch_log_probe_scans_only_the_hash_column(
    spark, edge_records, plan_of, tmp_path
):
    log = BatchLog(spark, str(tmp_path / "log"), to_ddl(RECORD_COLUMNS))
    batches = [
        edge_records.filter(f"employee_id = 'E{number}'") for number in (1, 2, 3)
    ]
    log.put(batches[0], 0)
    log.put(batches[1], 1)
    probe_plan = plan_of(log.hits(batches[2], 2))
    assert re.findall(r"ReadSchema: (.*)", probe_plan) == ["struct<_hash:bigint>"]
    assert "BroadcastHashJoin" in probe_plan
    assert "Scan parquet" not in plan_of(log.lookalikes(batches[2], 2))
    fetch_plan = plan_of(log.lookalikes(batches[1], 2))
    assert re.search(
        r"PartitionFilters: .*batch_id#\d+L = 1", fetch_plan
    ) and not count_shuffles(fetch_plan)


def test_fanout_does_not_recompute_deduplication_without_broadcast(
    spark, awkward_dir, as_if_large, plan_of
):
    fanout_df = QUERIES["star_join_declared_keys"](spark, awkward_dir)
    assert "workforce_records" not in plan_of(fanout_df)
