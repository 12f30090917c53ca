"""Helpers for rollups and cubes that always include a grand total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping_id

from staffmart.operators.frames import union_all


def pre_aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Aggregate to the finest grain, with a ``records`` count, ahead of a rollup or cube.

    This avoids expanding every input record once per grouping set. A placeholder row with zero
    records is appended so that empty input still has a grand total; use
    :func:`is_nonempty_or_grand_total` to filter out the other rows it produces.
    """
    aggregated_df = df.groupBy(*keys).agg(count("*").alias("records"), *agg_exprs)
    return union_all(
        [aggregated_df, df.sparkSession.range(1, numPartitions=1).toDF("records")]
    )


def is_nonempty_or_grand_total(keys: Sequence[str]) -> Column:
    """Return an aggregate predicate matching non-empty rollup or cube rows and the grand total."""
    return (F.sum("records") > 0) | (grouping_id() == 2 ** len(keys) - 1)
