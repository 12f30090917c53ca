"""Rebalance and compact Parquet files without changing the data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from staffmart.errors import require_equal
from staffmart.functions.numbers import sum_or_zero
from staffmart.operators.frames import checksum, union_all
from staffmart.operators.joins import measure_bytes
from staffmart.runtime import (
    create_local_df,
    run_concurrently,
    new_scratch_path,
    get_max_partition_bytes,
)
from staffmart.schema import STAR_TABLE_NAMES
from staffmart.sources.filesystem import delete_at_exit
from staffmart.sources.star_store import StarStore

BYTES_PER_FILE = 128 * 2**20

_BUCKET = "_share"
# Each task writes a file per bucket, so too many buckets would produce many small files.
_MAX_COLUMNAR_PARTITIONS = 32


def write_balanced(
    df: DataFrame,
    path: str,
    num_files: int | None = None,
    bytes_per_file: int = BYTES_PER_FILE,
) -> DataFrame:
    """Write rows round-robin to ``num_files`` files, keeping them balanced despite data skew.

    If ``num_files`` is omitted, measure the data first and write one file per ``bytes_per_file``
    of uncompressed data. ``path`` must not exist.
    Returns a one-row summary of the non-empty output files.
    """
    if num_files is None:
        repartitioned = df.repartition(
            _target_file_count(measure_bytes(df), bytes_per_file)
        )
    elif 0 < num_files <= _MAX_COLUMNAR_PARTITIONS:
        repartitioned = _repartition_columnar(df, num_files)
    else:
        repartitioned = df.repartition(num_files)
    repartitioned.write.parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return (
        written.groupBy(col("_metadata.file_path"))
        .count()
        .agg(
            sum_or_zero("count").alias("total_rows"),
            count("*").alias("files"),
            F.min("count").alias("smallest_file_rows"),
            F.max("count").alias("largest_file_rows"),
        )
    )


def compact_star(
    store: StarStore, max_files: int | None = None, bytes_per_file: int = BYTES_PER_FILE
) -> DataFrame:
    """Compact each table that has more than ``max_files`` files.

    If ``max_files`` is omitted, the limit is one file per ``bytes_per_file`` of on-disk size.
    On a mounted file system, files larger than the session's input split size are written by
    multiple tasks. New files are staged next to the table and swapped in only if checksums match.
    Returns the row and file counts before and after compaction.
    """
    store.require_complete()

    def compact_table(name: str) -> tuple[str, int, int, int, int]:
        files_before = store.inspect(name).parquet_files
        before = after = checksum(store.read(name))
        size_bytes = store.stored_bytes(name)
        file_limit = (
            _target_file_count(size_bytes, bytes_per_file)
            if max_files is None
            else max_files
        )
        if files_before > file_limit:
            parallel_write = size_bytes > file_limit * get_max_partition_bytes(
                store.spark
            )
            staging_path = store.stage(
                name, store.read(name), file_limit, store.run_id(name), parallel_write
            )
            after = checksum(store.spark.read.parquet(staging_path))
            require_equal(f"checksum of {staging_path}", before, after)
            store.swap_in(name, staging_path)
        return (
            name,
            before.rows,
            after.rows,
            files_before,
            store.inspect(name).parquet_files,
        )

    return create_local_df(
        store.spark,
        run_concurrently(store.spark, compact_table, STAR_TABLE_NAMES),
        "table_name string, rows_before bigint, rows_after bigint, "
        "files_before bigint, files_after bigint",
    )


def _repartition_columnar(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition into a few balanced partitions by staging the rows as compressed Parquet.

    Each output file is written by one task, which would read several times as many bytes from
    a shuffle.
    """
    spark = df.sparkSession
    # The lower 33 bits of the id hold the row number within the partition.
    round_robin_index = monotonically_increasing_id() % 2**33 + spark_partition_id()
    bucketed = df.withColumn(_BUCKET, round_robin_index % num_partitions)
    staging_path = new_scratch_path(spark, "shares")
    bucketed.write.parquet(staging_path, partitionBy=_BUCKET, compression="zstd")
    delete_at_exit(spark, staging_path)
    staged = spark.read.schema(bucketed.schema).parquet(staging_path)
    partitions = [
        staged.filter(col(_BUCKET) == bucket).coalesce(1)
        for bucket in range(num_partitions)
    ]
    # Spark runs a union of only single-partition inputs as one task; an empty scan prevents that.
    return union_all([*partitions, staged.filter(col(_BUCKET) == num_partitions)]).drop(
        _BUCKET
    )


def _target_file_count(size_bytes: int, bytes_per_file: int) -> int:
    return max(math.ceil(size_bytes / bytes_per_file), 1)
