"""Check that files written in parallel by multiple tasks are valid Parquet and preserve all rows."""

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, md5, xxhash64

from staffmart.plans.layout import compact_star
from staffmart.sources import joint_files
from staffmart.sources.joint_files import can_write_in_parallel, write_in_parallel
from tests.support import assert_same_rows


@pytest.mark.parametrize("cap", [1, 3])
def test_low_file_limit_does_not_increase_rows_per_task(
    spark, edge_store, configure, monkeypatch, cap
):
    facts_df = spark.range(40_000, numPartitions=8).select(
        xxhash64("id").alias("noise")
    )
    edge_store.write("fact_table", facts_df, run_id=edge_store.run_id("fact_table"))
    configure("spark.sql.files.maxPartitionBytes", "64k")
    original_read = edge_store.read
    counts_dir = Path(edge_store.root).with_name("tallies")
    counts_dir.mkdir()

    def count_rows(batches):
        for batch in batches:
            with open(
                counts_dir / str(TaskContext.get().taskAttemptId()), "ab"
            ) as file:
                file.write(bytes(len(batch)))
            yield batch

    def spy_read(name: str):
        return (
            original_read(name).mapInArrow(count_rows, "noise bigint")
            if name == "fact_table"
            else original_read(name)
        )

    monkeypatch.setattr(edge_store, "read", spy_read)
    report_df = compact_star(edge_store, cap).filter("table_name = 'fact_table'")
    assert max(file.stat().st_size for file in counts_dir.iterdir()) == 5_000
    assert_same_rows(report_df, [("fact_table", 40_000, 40_000, 8, cap)])
    assert sorted(original_read("fact_table").collect()) == sorted(facts_df.collect())
    edge_store.require_complete()


def test_pyarrow_and_duckdb_read_all_row_groups_in_order(
    spark, configure, monkeypatch, tmp_path
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    monkeypatch.setattr(joint_files, "_UNPACKED_ROW_GROUP_BYTES", 100_000)
    df = spark.range(20_000, numPartitions=4).withColumn("text", md5(F.hex("id")))
    output_dir = tmp_path / "with space"
    write_in_parallel(df, f"file://{output_dir}", 1)
    marker, file = sorted(output_dir.iterdir())
    assert marker.name == "_SUCCESS" and pq.read_metadata(file).num_row_groups == 8
    expected = df.collect()
    assert pq.read_table(file).to_pylist() == [row.asDict() for row in expected]
    assert duckdb.read_parquet(str(file)).fetchall() == expected


def test_preserves_edge_case_values_and_column_metadata(spark, tmp_path):
    timestamp = datetime(2024, 3, 1, 6, 0, 0, 1)
    df = spark.createDataFrame(
        [
            (
                math.nan,
                "",
                b"\xff",
                True,
                -128,
                Decimal("-1.50"),
                date(1, 1, 1),
                timestamp,
                timestamp,
            ),
            (
                0.0,
                "\0\U0001f600 ",
                b"",
                False,
                127,
                Decimal(0),
                date(9999, 12, 31),
                None,
                None,
            ),
            *[(number, *[None] * 8) for number in (-0.0, -math.inf, None)],
        ],
        "x double, s string, b binary, f boolean, n tinyint, m decimal(5,2), d date, "
        "t timestamp, l timestamp_ntz",
    ).withMetadata("x", {"comment": "a note"})
    output_dir = str(tmp_path / "odd")
    assert can_write_in_parallel(df, output_dir)
    write_in_parallel(df.coalesce(1), output_dir, 1)
    written_df = spark.read.parquet(output_dir)
    assert written_df.schema == df.schema
    assert repr(written_df.collect()) == repr(df.collect())
    assert written_df.filter("x > 1").count() == 1


@pytest.mark.parametrize("count, files", [(0, 1), (1, 1), (30, 2), (100, 3)])
def test_empty_partitions_produce_no_extra_files(spark, tmp_path, count, files):
    df = spark.range(100, numPartitions=4).filter(col("id") < count)
    output_dir = tmp_path / "few"
    write_in_parallel(df, str(output_dir), 3)
    assert len(list(output_dir.glob("*.parquet"))) == files
    assert_same_rows(spark.read.parquet(str(output_dir)), df)


def test_unsupported_filesystems_types_and_codecs_disable_parallel_write(
    spark, configure, tmp_path
):
    df = spark.range(1)
    output_dir = str(tmp_path / "new")
    configure("fs.viewfs.mounttable.joint.link./data", tmp_path.as_uri())
    assert can_write_in_parallel(df, output_dir)
    assert not can_write_in_parallel(df, "viewfs://joint/data/new")
    assert not can_write_in_parallel(df.select(array("id")), output_dir)
    configure("spark.sql.parquet.compression.codec", "lz4")
    assert not can_write_in_parallel(df, output_dir)
