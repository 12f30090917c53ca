"""Consistent-hash sharding with virtual nodes and bounded loads, using the DataFrame API.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). A row
hashes to a point on the ring and is assigned to the next virtual node; if that node's shard is
full, it overflows clockwise. All rows on an arc follow the same path, so overflow is computed from
one count per virtual node, and the rows themselves are shuffled only once.
"""

import json
import math
from collections.abc import Sequence
from hashlib import sha256
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from staffmart.functions.numbers import sum_or_zero
from staffmart.functions.rows import content_hash
from staffmart.runtime import materialize_as_table, get_shuffle_partitions

RING_POINTS = 2**18

_MIN_ROWS_PER_SALT = 1000


def assign_shards(
    docs: DataFrame,
    shards: int,
    key_cols: Sequence[str] = ("doc_id",),
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based index within the shard.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up; with no slack, the
    counts differ by at most one. More slack or more virtual nodes mean fewer rows overflow from
    their preferred shard, so fewer move when a shard is added.

    Every row is assigned, including rows with nulls, and empty input returns no rows. Rows with
    equal keys, including null keys, hash to the same point and get distinct slots. Existing
    ``shard`` and ``slot`` columns are replaced. The keys of ``docs`` are scanned and counted before
    the shuffle.
    """
    if shards < 1 or slack < 0 or not 0 < shards * virtual_nodes <= RING_POINTS // 2:
        raise ValueError(
            f"a ring takes 1 to {RING_POINTS // 2} nodes, and no slack below 0"
        )
    ring = _build_hash_ring(shards, virtual_nodes)
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    hashed_df = docs.select(
        pmod(xxhash64(*key_cols), lit(RING_POINTS)).alias("point"),
        content_hash(docs).alias("content"),
        struct("*").alias("row"),
    )
    hashed_df, counts = _salt_skewed_points(hashed_df, num_partitions)
    points = _assign_arcs(counts, ring)
    routes = _plan_arc_routes(points, [shard for _, shard in ring], slack)

    point_window = Window.partitionBy("task", "point", "lane").orderBy("content")
    allocation = element_at(
        F.filter("stretches", lambda x: x["start"] <= col("rank")), -1
    )
    partition_id = (col("earlier") + col("before")) / col("total") * num_partitions
    return (
        hashed_df.join(broadcast(points.drop("count")), ["point", "lane"])
        .join(broadcast(routes), "arc")
        .withColumn("task", partition_id.cast("int"))
        .repartitionById(num_partitions, "task")
        .withColumn("rank", col("before") + row_number().over(point_window) - 1)
        .withColumn("stretch", allocation)
        .select(
            col("row")
            .withField("shard", col("stretch.shard"))
            .withField("slot", col("stretch.slot") + col("rank") - col("stretch.start"))
            .alias("row")
        )
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet dataset partitioned by ``shard``, files in slot order; read it back."""
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _build_hash_ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return each virtual node's (point, shard), clockwise. Adding a shard moves none of them."""
    shard_by_point = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            point = (
                int.from_bytes(sha256(f"{shard}:{node}".encode()).digest())
                % RING_POINTS
            )
            while point in shard_by_point:
                point = (point + 1) % RING_POINTS
            shard_by_point[point] = shard
    return sorted(shard_by_point.items())


def _salt_skewed_points(
    df: DataFrame, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the points that exceed one partition's share of rows, storing the salt in ``lane``.

    Returns the salted rows and the row count of each (point, salt) pair. There are at most
    ``RING_POINTS + num_partitions`` pairs.
    """
    counts = materialize_as_table(df.groupBy("point").count())
    total_rows, max_count = counts.agg(sum_or_zero("count"), F.max("count")).first()
    rows_per_salt = max(math.ceil(total_rows / num_partitions), _MIN_ROWS_PER_SALT)
    if (max_count or 0) <= rows_per_salt:
        return df.withColumn("lane", lit(0)), counts.withColumn("lane", lit(0))
    skewed_points = counts.select(
        "point", ceil(col("count") / rows_per_salt).alias("lanes")
    ).filter("lanes > 1")
    salt = coalesce(pmod("content", "lanes"), lit(0))
    df = df.join(broadcast(skewed_points), "point", "left").withColumn("lane", salt)
    return df, df.groupBy("point", "lane").count()


def _assign_arcs(counts: DataFrame, ring: list[tuple[int, int]]) -> DataFrame:
    """Add each (point, salt) pair's ``arc`` and its row offset within that arc (``before``)."""
    arc_ends = [point for point, _ in ring]
    arcs = [
        {"arc": arc, "after": prev_end, "end": end}
        for arc, (prev_end, end) in enumerate(
            zip((arc_ends[-1] - RING_POINTS, *arc_ends), arc_ends)
        )
    ]
    points = (
        _literal_rows(counts.sparkSession, arcs, "arc int, after long, end long")
        .select("arc", explode(sequence(col("after") + 1, "end")).alias("point"))
        .withColumn("point", pmod("point", lit(RING_POINTS)))
    )
    running_total = F.sum("count").over(
        Window.partitionBy("arc").orderBy("point", "lane")
    )
    counts_with_arcs = counts.join(points.hint("merge"), "point")
    return materialize_as_table(
        counts_with_arcs.withColumn("before", running_total - col("count"))
    )


def _plan_arc_routes(
    points: DataFrame, arc_shards: list[int], slack: float
) -> DataFrame:
    """Return each non-empty arc's allocations (``stretches``) and global row offset (``earlier``).

    ``total`` is the overall row count. Arcs are ordered by shard, so that a task processing a
    contiguous range of offsets writes to few shards.
    """
    arc_counts = dict(points.groupBy("arc").agg(F.sum("count")).collect())
    loads = [arc_counts.get(arc, 0) for arc in range(len(arc_shards))]
    allocations = _allocate_with_overflow(
        loads, arc_shards, _shard_capacities(sum(loads), max(arc_shards) + 1, slack)
    )
    sorted_arcs = sorted(arc_counts, key=lambda arc: (arc_shards[arc], arc))
    routes = [
        {"arc": arc, "earlier": offset, "stretches": allocations[arc]}
        for arc, offset in zip(
            sorted_arcs, accumulate((loads[arc] for arc in sorted_arcs), initial=0)
        )
    ]
    schema = "arc int, earlier long, stretches array<struct<start:long, shard:int, slot:long>>"
    return _literal_rows(points.sparkSession, routes, schema).withColumn(
        "total", lit(sum(loads))
    )


def _shard_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / shards)] * shards
    return [num_rows // shards + (shard < num_rows % shards) for shard in range(shards)]


def _allocate_with_overflow(
    loads: list[int], arc_shards: Sequence[int], capacities: list[int]
) -> list[list[dict]]:
    """Allocate each arc's rows to shards, overflowing clockwise when a shard is full.

    An allocation maps rows from rank ``start`` onward to ``shard``, beginning at ``slot``. All arcs
    try their own virtual node first; any remaining rows then advance one node at a time.
    """
    allocations = [[] for _ in loads]
    shard_sizes = [0] * len(capacities)
    pending = {arc: load for arc, load in enumerate(loads) if load}
    hops = 0
    while pending:
        for arc, remaining in pending.items():
            shard = arc_shards[(arc + hops) % len(arc_shards)]
            if num_assigned := min(remaining, capacities[shard] - shard_sizes[shard]):
                allocation = {
                    "start": loads[arc] - remaining,
                    "shard": shard,
                    "slot": shard_sizes[shard],
                }
                allocations[arc].append(allocation)
                shard_sizes[shard] += num_assigned
                pending[arc] -= num_assigned
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
        hops += 1
    return allocations


def _literal_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from a query plan literal, so that no Python runs on executors."""
    rows_array = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(rows_array))
