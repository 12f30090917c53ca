"""An incrementally written Parquet table with one partition per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from staffmart.functions.rows import row_hash
from staffmart.operators.frames import union_all
from staffmart.operators.sieve import bloom_filter_join
from staffmart.runtime import create_local_df, pin
from staffmart.sources import filesystem
from staffmart.sources.parquet import overwrite_and_read

BATCH_ID = "batch_id"
_HASH_COLUMN = "_hash"


class BatchLog:
    """A micro-batch log with exactly-once writes: a replayed batch overwrites its own partition.

    Rows are stored with a hash of their ``key`` columns (all columns by default). Key lookups scan
    only the hash column, then read full rows from the matching batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key

    def put(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and read it back."""
        hashed_df = df.withColumn(_HASH_COLUMN, row_hash(self.key or df.columns))
        return overwrite_and_read(hashed_df, f"{self.path}/{BATCH_ID}={batch_id}").drop(
            _HASH_COLUMN
        )

    def hits(
        self, df: DataFrame, batch_id: int, predicate: Column | None = None
    ) -> DataFrame:
        """Return distinct (key hash, batch ID) pairs from earlier batches that match ``df``."""
        prior_df = self._all().filter(col(BATCH_ID) < batch_id)
        prior_df = prior_df if predicate is None else prior_df.filter(predicate)
        hashes_df = pin(
            df.select(row_hash(self.key or df.columns).alias(_HASH_COLUMN)).distinct()
        )
        return bloom_filter_join(
            prior_df.select(_HASH_COLUMN, BATCH_ID),
            hashes_df,
            [_HASH_COLUMN],
            "left_semi",
        ).distinct()

    def lookalikes(
        self, df: DataFrame, batch_id: int, predicate: Column | None = None
    ) -> DataFrame:
        """Return rows from earlier batches whose key hash matches a row in ``df``.

        The result may include hash collisions. It is unchanged when a batch is replayed.
        """
        if not filesystem.exists(self.spark, self.path):
            return self.read()
        matches_df = pin(self.hits(df, batch_id, predicate))
        batch_ids = matches_df.agg(collect_set(BATCH_ID)).first()[0]
        stored_df = self._all().filter(col(BATCH_ID).isin(batch_ids))
        if batch_ids:
            stored_df = bloom_filter_join(
                stored_df, matches_df.select(_HASH_COLUMN), [_HASH_COLUMN], "left_semi"
            )
        return stored_df.drop(_HASH_COLUMN, BATCH_ID)

    def add_unseen(
        self, df: DataFrame, batch_id: int, ordered_by: str | None = None
    ) -> DataFrame:
        """Deduplicate ``df`` against itself and earlier batches, then store and return the result.

        ``df`` is evaluated more than once. If batches are roughly ordered by a non-null column,
        pass it as ``ordered_by`` to skip files outside this batch's min/max range.
        """
        if not filesystem.exists(self.spark, self.path):
            return self.put(df.distinct(), batch_id)
        range_filter = None
        if ordered_by is not None:
            min_value, max_value = df.agg(F.min(ordered_by), F.max(ordered_by)).first()
            range_filter = col(ordered_by).between(min_value, max_value)
        prior_df = self.lookalikes(df, batch_id, range_filter)
        combined_df = union_all([df, prior_df.withColumn("_seen", lit(True))])
        counts_df = combined_df.groupBy(*df.columns).agg(count("_seen").alias("_seen"))
        return self.put(counts_df.filter(col("_seen") == 0).drop("_seen"), batch_id)

    def read(self) -> DataFrame:
        """Return the rows from all batches."""
        return self._all().drop(_HASH_COLUMN, BATCH_ID)

    def _all(self) -> DataFrame:
        schema = f"{self.schema}, {_HASH_COLUMN} bigint, {BATCH_ID} bigint"
        if not filesystem.exists(self.spark, self.path):
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path)
