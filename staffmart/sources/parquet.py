"""Parquet write helpers for full overwrites and dynamic partition overwrites."""

from pyspark.sql import DataFrame


def overwrite_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and read the result back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df``.

    Spark commits the partitions only after every task has succeeded. The rebalance hint evens out
    file sizes by coalescing small partitions and splitting large ones.
    """
    writer = df.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)
