"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths
shrink geometrically and the edge count never grows. High-degree nodes are only aggregated or
looked up, so their edges are never collected in a single task.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, least, when

from staffmart.operators.frames import union_all
from staffmart.operators.joins import lookup_join
from staffmart.runtime import pin, materialize_as_table


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected graph to ``root``, the smallest node in its component.

    ``edges`` must have two non-null columns. Roots themselves have no row in the result.
    """
    endpoint_cols = edges.columns
    graph = materialize_as_table(
        edges.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .filter(col("high") != col("low"))
        .distinct()
    )
    steps = cycle((_large_star, _small_star))
    while not (inner := pin(_inner_nodes(graph))).isEmpty():
        graph = materialize_as_table(next(steps)(graph, inner).distinct())
    return graph.toDF("node", "root")


def _inner_nodes(graph: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their smallest neighbour."""
    neighbours = union_all(
        [graph.toDF("node", "lesser"), graph.select("low").toDF("node")]
    )
    return (
        neighbours.groupBy("node")
        .agg(F.min("lesser").alias("least"), count("*").alias("degree"))
        .filter(isnotnull("least") & (col("degree") > 1))
        .drop("degree")
    )


def _large_star(graph: DataFrame, inner: DataFrame) -> DataFrame:
    """Reconnect each inner node's larger neighbours to its smallest neighbour."""
    return lookup_join(graph, inner.toDF("low", "least"), ["low"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(graph: DataFrame, inner: DataFrame) -> DataFrame:
    """Reconnect each inner node's smaller neighbours to the smallest, keeping its edge to that."""
    should_reconnect = col("low") != col("least")
    return lookup_join(graph, inner.toDF("high", "least"), ["high"]).select(
        when(should_reconnect, col("low")).otherwise(col("high")).alias("high"),
        coalesce("least", "low").alias("low"),
    )
