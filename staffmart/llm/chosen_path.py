"""Candidate generation for set similarity joins using Chosen Path trees.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node
samples ``1 / threshold`` MinHash positions on average and assigns each set to one child per
position, keyed by the set's token there. Two sets at the similarity threshold are therefore
expected to collide in one child per level, while less similar sets are separated.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    sequence,
    struct,
)

from staffmart.llm.arrays import from_list_array, concat_ranges, splitmix64
from staffmart.llm.shingles import MINWISE_TOKENS
from staffmart.operators.frames import union_all
from staffmart.runtime import materialize_as_table

# Each set traverses the tree independently, so node sizes only need counting every few levels.
_LEVELS_PER_PASS = 4
# A node that retains more than this fraction of its sets after a pass is mostly near-duplicates.
_DENSE_FRACTION = 0.25


def num_trees_for_recall(threshold: float, recall: float) -> int:
    """Return the number of trees needed to reach ``recall`` at the threshold after two passes.

    Nearly all pairs are resolved by then, most of them in the first pass and with higher recall.
    """
    matches = np.arange(MINWISE_TOKENS + 1)
    binomial_coeffs = np.array([math.comb(MINWISE_TOKENS, k) for k in matches], float)
    pmf = (
        binomial_coeffs
        * threshold**matches
        * (1 - threshold) ** (MINWISE_TOKENS - matches)
    )
    base_fanout, extra_child_prob = divmod(1 / threshold, 1)
    collision_prob = np.ones(len(matches))
    for _ in range(2 * _LEVELS_PER_PASS):
        miss_prob = 1 - collision_prob * matches / MINWISE_TOKENS
        collision_prob = 1 - miss_prob**base_fanout * (
            1 - extra_child_prob + extra_child_prob * miss_prob
        )
    if recall >= 1 - pmf[collision_prob < 1e-3].sum():
        raise ValueError(
            f"a recall of {recall} is out of reach at a threshold of {threshold}"
        )
    return next(n for n in count(1) if pmf @ (1 - collision_prob) ** n <= 1 - recall)


def find_candidate_groups(
    sketches_df: DataFrame, threshold: float, recall: float, leaf_size: int
) -> DataFrame:
    """Group sets for exact comparison, returning ``home`` (group ID), ``doc_id`` and ``centre``.

    ``sketches_df`` is a materialized table of ``doc_id`` and MinHash ``tokens``. The same sets
    collide repeatedly across trees, so overlapping leaves are merged into one group. Merging is
    limited to one hop so that transitive chains cannot form one large group, and it never splits
    a leaf.
    """
    leaves_df = union_all(
        _iter_leaf_nodes(
            sketches_df, threshold, num_trees_for_recall(threshold, recall), leaf_size
        )
    )
    weights_df = leaves_df.groupBy("first", "doc_id").agg(
        F.sum("size").alias("company")
    )
    min_leaf_id = F.min("first").over(Window.partitionBy("doc_id"))
    groups_df = materialize_as_table(
        leaves_df.select("first", min_leaf_id.alias("home"))
        .groupBy("first")
        .agg(F.min("home").alias("home"))
    )
    members_df = materialize_as_table(
        weights_df.join(groups_df, "first")
        .groupBy("home", "doc_id")
        .agg(F.sum("company").alias("company"))
    )
    # The set with the largest total leaf size is the most representative of its group.
    centre = max_by("doc_id", struct("company", "doc_id")).alias("centre")
    return members_df.drop("company").join(
        materialize_as_table(members_df.groupBy("home").agg(centre)), "home"
    )


def _iter_leaf_nodes(
    sketches_df: DataFrame, threshold: float, num_trees: int, leaf_size: int
) -> Iterator[DataFrame]:
    """Yield the members of each pass's leaves: nodes that are small or have stopped shrinking.

    A node is identified by its ``first`` member and its ``size``. Large nodes are only counted,
    then joined to the materialized counts so that adaptive query execution can split skewed
    partitions.
    """
    roots = sequence(lit(1), lit(num_trees).cast("long"))
    frontier_df = sketches_df.withColumns(
        {"nodes": roots, "sizes": lit(None).cast("array<long>")}
    )
    is_leaf = (col("size") <= leaf_size) | coalesce(
        col("size") > _DENSE_FRACTION * col("parent_size"), lit(False)
    )
    while True:
        paths_df = _descend(frontier_df, threshold)
        shared_nodes_df = materialize_as_table(
            paths_df.groupBy("node", "parent_size")
            .agg(F.count("*").alias("size"), F.min("doc_id").alias("first"))
            .filter(col("size") > 1)
        )
        members_df = materialize_as_table(
            paths_df.drop("parent_size").join(shared_nodes_df, "node")
        )
        yield members_df.filter(is_leaf).select("first", "doc_id", "size")
        if shared_nodes_df.filter(~is_leaf).isEmpty():
            return
        frontier_df = (
            members_df.filter(~is_leaf)
            .groupBy("doc_id")
            .agg(collect_list(struct("node", "size")).alias("open"))
            .select(
                "doc_id",
                col("open.node").alias("nodes"),
                col("open.size").alias("sizes"),
            )
            .join(sketches_df, "doc_id")
        )


def _descend(frontier_df: DataFrame, threshold: float) -> DataFrame:
    """Advance every set ``_LEVELS_PER_PASS`` levels down from each of its ``nodes``."""
    base_fanout, extra_child_prob = divmod(1 / threshold, 1)

    def descend_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.uint16)
        nodes, counts = from_list_array(batch["nodes"])
        row_idx = np.repeat(np.arange(len(batch)), counts)
        nodes, origin_idx = splitmix64(nodes), np.arange(len(nodes))
        for _ in range(_LEVELS_PER_PASS):
            fanouts = int(base_fanout) + (nodes / 2.0**64 < extra_child_prob)
            origin_idx = np.repeat(origin_idx, fanouts)
            nodes = splitmix64(
                np.repeat(nodes, fanouts) + concat_ranges(0, fanouts).astype(np.uint64)
            )
            positions = (nodes % np.uint64(MINWISE_TOKENS)).astype(np.int64)
            nodes = splitmix64(
                nodes ^ tokens[row_idx[origin_idx] * MINWISE_TOKENS + positions]
            )
        sizes = batch["sizes"].flatten()
        sizes = (
            sizes.take(origin_idx)
            if len(sizes)
            else pa.nulls(len(origin_idx), pa.int64())
        )
        columns = [
            nodes.view(np.int64),
            batch["doc_id"].take(row_idx[origin_idx]),
            sizes,
        ]
        return pa.record_batch(columns, ["node", "doc_id", "parent_size"])

    return frontier_df.mapInArrow(
        lambda batches: map(descend_batch, batches),
        "node long, doc_id long, parent_size long",
    )
