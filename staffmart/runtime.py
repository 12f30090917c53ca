"""Spark session utilities: shared scratch storage, checkpointing, caching and concurrency."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staffmart.errors import SetupError
from staffmart.sources.filesystem import delete_at_exit

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_INPUT_BYTES_PER_FILE = 2**20
_MAX_PARTITIONS = 2**31 - 1

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise SetupError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="staffmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the configured maximum size of a file scan partition, in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so executor loss cannot change its contents."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(
    df: DataFrame, read_schema: StructType | None = None
) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    Prefer this to :func:`pin` for iterative state or for scans that benefit from column pruning.
    A checkpoint inherits its plan's size estimate. Joins multiply estimates, so in a loop they
    grow until the arithmetic stalls query planning. A Parquet table reports its actual size.
    The table is deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, "pinned")
    df.coalesce(_estimate_output_files(df)).write.parquet(path)
    delete_at_exit(df.sparkSession, path)
    return df.sparkSession.read.schema(read_schema or df.schema).parquet(path)


def materialize_in_chunks(
    df: DataFrame, rows_per_task: int, read_schema: StructType
) -> DataFrame:
    """Like :func:`materialize_as_table`, but limit each read task to ``rows_per_task`` rows.

    The limit holds however well the data compresses: the result belongs to a copy of the session
    configured to read one file per task.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "pinned")
    writer = df.coalesce(_estimate_output_files(df)).write
    writer.option("maxRecordsPerFile", rows_per_task).parquet(path)
    delete_at_exit(spark, path)
    read_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        read_session.conf.set(key, value)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    read_session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    return read_session.read.schema(read_schema).parquet(path)


def _estimate_output_files(df: DataFrame) -> int:
    """Return the target file count: two per core or one per MiB of input, whichever is larger.

    Large tables keep their partitioning. Without this limit, a session tuned for large data would
    write each small table as one file per shuffle partition, and committing those files would
    take far longer than computing them.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    files_by_size = min(input_bytes // _INPUT_BYTES_PER_FILE, _MAX_PARTITIONS)
    return max(2 * df.sparkSession.sparkContext.defaultParallelism, files_by_size)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` to memory and disk for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(struct)
    table = pa.table([pa.array(values) for values in columns], names=struct.names)
    return spark.createDataFrame(table, struct)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently so stragglers do not leave cores idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
