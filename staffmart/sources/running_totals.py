"""Persisted running totals per group, updated one batch at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffmart.sources.parquet import overwrite_and_read


def add_to_totals(
    df: DataFrame, keys: Sequence[str], path: str, batch_id: int
) -> DataFrame:
    """Add ``df`` to the previous batch's totals, then store and return the result.

    Batch ids start at 0. Writes alternate between two directories, so a retried batch reads the
    same previous totals and does not double count.
    """
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    if batch_id > 0:
        schema = df.groupBy(*keys).agg(*sums).schema
        prev_totals = df.sparkSession.read.schema(schema).parquet(
            f"{path}/{(batch_id - 1) % 2}"
        )
        df = df.unionByName(prev_totals)
    return overwrite_and_read(df.groupBy(*keys).agg(*sums), f"{path}/{batch_id % 2}")
