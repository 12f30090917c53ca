"""Shared helpers for iterative algorithms: partition sizing and graph message passing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staffmart.operators.joins import fits_in_broadcast, measure_bytes
from staffmart.runtime import pin

_TASK_BYTES = 16 * 2**20


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the DataFrame's measured size.

    A fit runs around a hundred iterations over a table of labels, which is often tiny. Coalescing
    such a table to this count avoids a shuffle between iterations.
    """
    return 1 + measure_bytes(df) // _TASK_BYTES


class Links:
    """Edges (``source``, ``target``, ``weight``), pinned and measured once for all iterations.

    Both endpoints reference the unique, non-null ``node`` column of ``nodes``.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        # A null-weight self-loop preserves each node's own columns through an iteration.
        self_loops = nodes.select(
            col("node").alias("source"), col("node").alias("target")
        )
        pinned = pin(edges.unionByName(self_loops, allowMissingColumns=True))
        self._links = pinned.hint("broadcast" if fits_in_broadcast(pinned) else "merge")
        self._tasks = estimate_num_partitions(pinned)

    def gather(self, nodes: DataFrame, message_sql: str, output_col: str) -> DataFrame:
        """Add ``output_col``, the weighted sum of ``message_sql`` over each node's incoming edges.

        The result reads ``nodes`` once, so several steps can run as one plan between checkpoints.
        """
        passthrough_exprs = (
            f"max(if(weight IS NULL, {n}, NULL)) AS {n}"
            for n in nodes.columns
            if n != "node"
        )
        weighted_sum_expr = (
            f"coalesce(sum(weight * ({message_sql})), 0) AS {output_col}"
        )
        return (
            nodes.coalesce(self._tasks)
            .join(self._links, expr("node = source"))
            .groupBy(expr("target AS node"))
            .agg(*map(expr, (*passthrough_exprs, weighted_sum_expr)))
        )
