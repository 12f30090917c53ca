"""Tiled cogroup of two DataFrames that keeps task sizes manageable when join keys are skewed."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

from staffmart.operators.joins import lookup_join
from staffmart.runtime import materialize_as_table


class JoinSide(NamedTuple):
    """A join input, hash-partitioned by ``id_column`` into blocks of about ``block_load`` each."""

    rows: DataFrame
    id_column: str
    load: Column
    block_load: int


def meet_in_tiles(
    left: JoinSide,
    right: JoinSide,
    key: str,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every pair of left and right blocks that share a join key.

    Each pair of matching rows appears in exactly one tile, and the pairs are never materialized.
    Keys missing from either side are skipped. Both inputs are scanned more than once.
    """
    block_counts = materialize_as_table(
        _count_blocks(left, key, "_lefts").join(
            _count_blocks(right, key, "_rights"), key
        )
    )

    def group_by_tile(side: JoinSide, salt_col: str, replica_col: str) -> GroupedData:
        tiled = lookup_join(side.rows, block_counts, [key], "inner").select(
            *(col(name).alias(name) for name in side.rows.columns),
            pmod(xxhash64(side.id_column), col(salt_col)).alias(salt_col),
            explode(sequence(lit(0), col(replica_col) - 1)).alias(replica_col),
        )
        return tiled.groupBy(key, "_lefts", "_rights")

    tiles = group_by_tile(left, "_lefts", "_rights").cogroup(
        group_by_tile(right, "_rights", "_lefts")
    )
    return tiles.applyInArrow(
        lambda left_block, right_block: compare(left_block, right_block), schema
    )


def _count_blocks(side: JoinSide, key: str, output_col: str) -> DataFrame:
    return side.rows.groupBy(key).agg(
        ceil(F.sum(side.load) / side.block_load).alias(output_col)
    )
