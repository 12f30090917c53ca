"""Skew-resistant window operators that do not need a whole group in one task.

A standard window sorts each group in a single task, which fails when one job role or employee id
holds a large share of the data. These operators range-partition rows evenly by group *and* sort
keys, so a large group spans many partitions. Each partition is processed independently, and the
boundary state it needs from its neighbours, one or two rows per partition, is broadcast.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from staffmart.operators.joins import null_safe_join
from staffmart.runtime import create_local_df, pin, get_shuffle_partitions

_PARTITION_ID = "_slice"


def _range_partition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition rows and add their partition id. Pinned because range bounds are sampled."""
    return pin(
        df.repartitionByRange(*keys).withColumn(_PARTITION_ID, spark_partition_id())
    )


def _join_boundary_state(
    partitioned: DataFrame, boundary_state: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition by partition id for per-partition windows, and join the boundary state.

    Otherwise a window would hash the partition ids and assign several partitions to some tasks.
    """
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(partitioned.sparkSession), _PARTITION_ID
    )
    return null_safe_join(repartitioned, broadcast(boundary_state), keys, "left")


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: str, weight_col: str
) -> DataFrame:
    """Add ``below``, the summed weight of the group's preceding rows, and the group's ``total``.

    ``order_by`` must be unique within a group.
    """
    partitioned = _range_partition(df, [*group_by, order_by])
    window_keys = [_PARTITION_ID, *group_by]

    # Only a partition's first and last groups can cross a boundary: at most two rows per partition.
    group_window = Window.partitionBy(*group_by)
    boundary_totals = (
        partitioned.groupBy(*window_keys)
        .agg(F.sum(weight_col).alias("_piece"))
        .select(
            *window_keys,
            (
                F.sum("_piece").over(group_window.orderBy(_PARTITION_ID))
                - col("_piece")
            ).alias("_before"),
            F.sum("_piece").over(group_window).alias("_whole"),
            count("*").over(group_window).alias("_slices"),
        )
        .filter(col("_slices") > 1)
    )

    local_window = Window.partitionBy(*window_keys).orderBy(order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_sum = (
        coalesce("_before", lit(0))
        + F.sum(weight_col).over(running_window)
        - col(weight_col)
    )
    return _join_boundary_state(partitioned, boundary_totals, window_keys).select(
        *df.columns,
        preceding_sum.alias("below"),
        coalesce("_whole", F.sum(weight_col).over(full_window)).alias("total"),
    )


def with_previous_row(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the group's preceding row, or null if none.

    ``order_by`` must be unique within a group, and ``columns`` must not overlap ``group_by``.
    """
    partitioned = _range_partition(df, [*group_by, *order_by])
    last_rows = (
        partitioned.groupBy(_PARTITION_ID)
        .agg(
            max_by(struct(*group_by, *columns), struct(*group_by, *order_by)).alias(
                "last"
            )
        )
        .select(_PARTITION_ID, "last.*")
    )

    # Collects only the last row of each partition, and assigns it to the next non-empty partition.
    sorted_last_rows = sorted(last_rows.collect(), key=lambda row: row[_PARTITION_ID])
    boundary_rows = create_local_df(
        df.sparkSession,
        [
            (current[_PARTITION_ID], *previous[1:])
            for previous, current in pairwise(sorted_last_rows)
        ],
        last_rows.schema,
    ).select(_PARTITION_ID, *group_by, struct(*columns).alias("_handed_on"))

    window_keys = [_PARTITION_ID, *group_by]
    local_lag = lag(struct(*columns)).over(
        Window.partitionBy(*window_keys).orderBy(*order_by)
    )
    return _join_boundary_state(partitioned, boundary_rows, window_keys).select(
        *df.columns, coalesce(local_lag, "_handed_on").alias("previous")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers across all partitions. ``order_by`` must be unique."""
    # monotonically_increasing_id is consecutive within a partition.
    ordered = pin(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _PARTITION_ID: spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        ordered.groupBy(_PARTITION_ID).agg(F.min("_serial"), count("*")).collect()
    )
    offsets = []
    for partition_id, first_serial, row_count in sorted(partition_stats):
        offsets.append((partition_id, start - first_serial))
        start += row_count
    offsets_df = create_local_df(
        df.sparkSession, offsets, f"{_PARTITION_ID} int, _shift bigint"
    )
    return ordered.join(broadcast(offsets_df), _PARTITION_ID).select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit
    before the shuffle, so a large group sends only ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
