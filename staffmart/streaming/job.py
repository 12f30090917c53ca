"""Base class for streaming jobs: a file source, checkpointing and idempotent batch processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from staffmart.schema import to_ddl

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Processes files arriving in ``feed``, storing its tables and checkpoint under ``root``.

    Each file is read once, so it must be complete when it appears. After a failure, Spark replays
    the uncommitted batch with the same id, so :meth:`process` must be idempotent.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        root: str,
        *,
        files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.feed = feed
        self.root = root
        self.files_per_batch = files_per_batch

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`process`."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint if one exists.

        With a trigger interval such as ``"5 minutes"``, the query runs indefinitely. Without one,
        it processes the currently available files and stops.
        """
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .foreachBatch(self.process)
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start()

    def run(self, every: str | None = None) -> None:
        """Call :meth:`start` and block until the query terminates."""
        self.start(every).awaitTermination()

    def backfill(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Replay historical data through a Parquet feed, resuming the job once per batch."""
        for batch_df in batches:
            batch_df.write.parquet(self.feed, mode="append")
            self.run()
        return self.result()

    def _watch(self) -> DataStreamReader:
        # By default Spark ignores files more than a week older than the newest one it has seen.
        return self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )

    def _parquet_feed(self, columns: Sequence[str]) -> DataFrame:
        return self._watch().schema(to_ddl(columns)).parquet(self.feed)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its occurrences have the same batch timestamp.
    """
    return (
        df.withColumn("_batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use RocksDB to keep state off-heap, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
