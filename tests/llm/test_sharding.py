from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql.functions import lit, spark_partition_id

from staffmart.llm import queries
from staffmart.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_sample_rows,
    table,
)


def count_rows_per_shard(rows, num_shards: int) -> list[int]:
    """Assert that each shard's slots are contiguous from zero and return the row count per shard."""
    counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected
    return [counts[shard] for shard in range(num_shards)]


def test_writes_all_sample_documents_to_balanced_shards(spark, sample_dir):
    actual = queries.ring_sharding(spark, sample_dir).collect()
    assert (
        max(count_rows_per_shard(actual, 16)) - min(count_rows_per_shard(actual, 16))
        <= 1
    )
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (id_, len(text) + 1, crc32(text), "rows") for id_, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in actual) == expected


def test_assignment_ignores_partitioning_and_adding_a_shard_moves_few_rows(spark):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_by_id(assign_shards(keys_df, num_shards)) for num_shards in (16, 17)
    )
    assert collect_by_id(assign_shards(keys_df.repartition(5), 16)) == before
    assert (
        sum(before[key].shard != after[key].shard for key in before) < 2.2 * 20_000 / 17
    )


def test_reassigns_only_rows_exceeding_shard_capacity(spark):
    keys_df = spark.range(5000).toDF("doc_id")
    uncapped, capped = (
        collect_by_id(assign_shards(keys_df, 8, virtual_nodes=2, slack=s))
        for s in (100, 0.2)
    )
    uncapped_counts = count_rows_per_shard(uncapped.values(), 8)
    assert max(count_rows_per_shard(capped.values(), 8)) == 750 < max(uncapped_counts)
    moved_counts = Counter(
        row.shard for key, row in uncapped.items() if capped[key].shard != row.shard
    )
    assert moved_counts == {
        shard: load - 750 for shard, load in enumerate(uncapped_counts) if load > 750
    }


def test_skewed_key_is_distributed_across_shards_and_tasks(spark):
    docs_df = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, NULL, id) doc_id", "string(id) text"
    )
    actual = (
        assign_shards(docs_df, 16).withColumn("task", spark_partition_id()).collect()
    )
    assert count_rows_per_shard(actual, 16) == [2500] * 16
    assert max(Counter(row.task for row in actual).values()) < 11_000


def test_shards_edge_case_rows_without_python_workers(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_TEXTS, "long " * 10**6]),
        *[(None, "no id"), (7, "again")] * 10,
    ]
    extra_columns = dict.fromkeys(("point", "row", "rank", "shard", "a.b"), lit("mine"))
    sharded_df = assign_shards(
        table(spark, rows, "doc_id long, text string").withColumns(extra_columns), 4
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "ExistingRDD"))
    actual = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert count_rows_per_shard(actual, 4) == [7, 7, 7, 6]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {(row.point, row.row, row["a.b"]) for row in actual} == {("mine",) * 3}
    for file in tmp_path.glob("shards/*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)
    assert write_shards(
        assign_shards(make_documents_df(spark, []), 4), str(tmp_path / "none")
    ).isEmpty()
