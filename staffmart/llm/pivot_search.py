"""Exact top-k inner-product search on a pivot-distance index.

Based on Jagadish et al., "iDistance" (2005). An extra component lifts all vectors onto a sphere,
where a higher inner product means a smaller distance. Vectors are partitioned into annuli by their
nearest pivot and their distance from it. A query probes the annuli nearest first, and uses the
triangle inequality to prune those that cannot match its current k-th best score.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    size,
)
from pyspark.sql.types import IntegralType

from staffmart.llm.arrays import to_list_array
from staffmart.llm.tiles import meet_in_tiles
from staffmart.llm.vectors import (
    as_matrix,
    top_k_per_query,
    sample_vectors,
    normalize_rows,
    filter_valid_vectors,
    vector_blocks,
    max_dimension,
)
from staffmart.runtime import materialize_as_table

_ANNULI_PER_PIVOT = 4
_SAMPLE_PER_PIVOT = 32
_EXPANSION = 16
_SCORE_BATCH_SIZE = 2**21
# Bounds are loosened by far more than their rounding error, so they never exclude a tie.
_TOLERANCE = 1e-6


class Pivots(NamedTuple):
    """Pivot points on the unit sphere, and the maximum norm used to scale vectors onto it."""

    points: np.ndarray
    max_norm: float

    @property
    def width(self) -> int:
        return self.points.shape[1] - 1

    def distances(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * unit_vectors @ self.points.T, 0))


class PivotIndex(NamedTuple):
    """The indexed ``entries``, plus each annulus's ``pivot`` and ``inner`` and ``outer`` radii."""

    entries: DataFrame
    pivots: Pivots
    annuli: pa.Table


def build_pivot_index(vectors: DataFrame, max_pivots: int = 512) -> PivotIndex:
    """Build an index over the valid rows of a DataFrame with ``vec_id`` and ``embedding``.

    Pivots are fitted on 32 sampled vectors each. The sample only affects pruning efficiency.
    """
    vectors = materialize_as_table(filter_valid_vectors(vectors))
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    num_rows, dim, max_squared_norm = vectors.agg(
        count("*"), F.max(size("embedding")), F.max(squared_norm)
    ).first()
    num_pivots = min(max(math.isqrt(num_rows) // 16, 8), max_pivots)
    sample = sample_vectors(vectors, num_pivots * _SAMPLE_PER_PIVOT).toArrow()[
        "embedding"
    ]
    pivots, radii = _fit_pivots(
        as_matrix(sample, dim or 0), math.sqrt(max_squared_norm or 1), num_pivots
    )

    def assign_annuli(batch: pa.RecordBatch) -> pa.RecordBatch:
        lifted = _lift_to_unit_sphere(
            as_matrix(batch["embedding"], pivots.width), pivots.max_norm
        )
        distances = pivots.distances(lifted)
        pivot = distances.argmin(axis=1)
        distance = distances.min(axis=1)
        annulus = pivot * _ANNULI_PER_PIVOT + np.searchsorted(radii, distance)
        return batch.append_column("annulus", pa.array(annulus)).append_column(
            "distance", distance
        )

    schema = (
        f"vec_id long, embedding {vectors.dtypes[1][1]}, annulus long, distance double"
    )
    assigned = vectors.mapInArrow(lambda batches: map(assign_annuli, batches), schema)
    entries = materialize_as_table(assigned.sortWithinPartitions("annulus", "distance"))
    annuli = (
        entries.groupBy("annulus")
        .agg(F.min("distance").alias("inner"), F.max("distance").alias("outer"))
        .withColumn("pivot", floor(col("annulus") / _ANNULI_PER_PIVOT))
    )
    return PivotIndex(entries.drop("distance"), pivots, annuli.toArrow())


def top_inner_products(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` inner products per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has ``vec_id`` and ``embedding``; matches on the query's own id are excluded. Ties
    go to the smaller id, and if there are fewer than ``k`` candidates, all are returned. Integer
    vectors get exact integer scores, clamped to 64 bits. Rows with a null id, or with a null or
    non-finite vector or component, are dropped. Shorter vectors are zero-padded and ids are
    deduplicated. Empty input returns no rows, and other columns are ignored.
    """
    probe_plans = materialize_as_table(
        _rank_annuli(filter_valid_vectors(queries), index.pivots, index.annuli)
    )
    dtypes = (
        df.schema["embedding"].dataType.elementType
        for df in (probe_plans, index.entries)
    )
    score_type = (
        "long" if all(isinstance(dtype, IntegralType) for dtype in dtypes) else "double"
    )

    def search_annuli(probes: DataFrame) -> DataFrame:
        return meet_in_tiles(
            vector_blocks(
                probes.select("query_id", "embedding", "annulus", "floor"), "query_id"
            ),
            vector_blocks(index.entries, "vec_id"),
            "annulus",
            partial(_search_tile, k=k),
            f"query_id long, vec_id long, score {score_type}",
        )

    def explode_probes(plans: DataFrame, start: int, stop: int) -> DataFrame:
        return plans.select("*", inline(F.slice("route", start + 1, stop - start)))

    depth = _ANNULI_PER_PIVOT
    unbounded = probe_plans.withColumn("floor", lit(-math.inf))
    top_k = top_k_per_query(search_annuli(explode_probes(unbounded, 0, depth)), k)
    while depth < len(index.annuli):
        top_k = materialize_as_table(top_k)
        kth_scores = top_k.filter(col("rank") == k).select(
            "query_id", col("score").cast("double")
        )
        bounded = probe_plans.join(kth_scores, "query_id", "left").withColumn(
            "floor", coalesce("score", lit(-math.inf))
        )
        active_queries = materialize_as_table(
            bounded.filter(col("route")[depth]["ceiling"] >= col("floor"))
        )
        if active_queries.isEmpty():
            break
        probes = explode_probes(active_queries, depth, depth * _EXPANSION).filter(
            col("ceiling") >= col("floor")
        )
        top_k = top_k_per_query(
            search_annuli(probes).unionByName(top_k.drop("rank")), k
        )
        depth *= _EXPANSION
    return top_k


def _lift_to_unit_sphere(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = matrix / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _fit_pivots(
    sample: np.ndarray, max_norm: float, num_pivots: int
) -> tuple[Pivots, np.ndarray]:
    """Fit pivots by spherical k-means on half the sample, and equal-frequency radii on the rest."""
    lifted = _lift_to_unit_sphere(sample, max_norm)
    train, held_out = lifted[::2], lifted[1::2]
    pivots = Pivots(train[:num_pivots], max_norm)
    if not len(held_out):
        return pivots, np.zeros(0)
    for _ in range(8):
        cluster_sums = pivots.points * _TOLERANCE
        np.add.at(cluster_sums, pivots.distances(train).argmin(axis=1), train)
        pivots = Pivots(normalize_rows(cluster_sums), max_norm)
    quantiles = np.arange(1, _ANNULI_PER_PIVOT) / _ANNULI_PER_PIVOT
    return pivots, np.quantile(pivots.distances(held_out).min(axis=1), quantiles)


def _rank_annuli(queries: DataFrame, pivots: Pivots, annuli: pa.Table) -> DataFrame:
    """Build each query's ``route``: all annuli by descending score upper bound (``ceiling``)."""
    annulus_ids, pivot_ids, inner, outer = (
        annuli[name].to_numpy() for name in ("annulus", "pivot", "inner", "outer")
    )

    def rank_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        dim = max(pivots.width, max_dimension(batch["embedding"]))
        matrix = as_matrix(batch["embedding"], dim + 1)[:, : pivots.width + 1].astype(
            float
        )
        matrix[:, -1] = 0
        pivot_dists = pivots.distances(normalize_rows(matrix))[:, pivot_ids]
        min_dists = np.maximum(
            np.maximum(inner - pivot_dists, pivot_dists - outer) - _TOLERANCE, 0
        )
        order = np.lexsort((pivot_dists + inner, min_dists))
        cosines = (
            1 + _TOLERANCE - np.square(np.take_along_axis(min_dists, order, axis=1)) / 2
        )
        upper_bounds = (
            cosines * np.linalg.norm(matrix, axis=1, keepdims=True) * pivots.max_norm
        )
        probes = pa.StructArray.from_arrays(
            [annulus_ids[order].ravel(), upper_bounds.ravel()], ["annulus", "ceiling"]
        )
        columns = [
            *batch.columns,
            to_list_array(probes, np.full(len(batch), len(annulus_ids))),
        ]
        return pa.record_batch(columns, ["query_id", "embedding", "route"])

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _SCORE_BATCH_SIZE // (len(annulus_ids) + 1)
        for batch in batches:
            yield from (
                rank_batch(batch[i : i + chunk_size])
                for i in range(0, len(batch), chunk_size)
            )

    return queries.mapInArrow(
        rank_partition,
        f"query_id long, embedding {queries.dtypes[1][1]},"
        " route array<struct<annulus:long, ceiling:double>>",
    )


def _search_tile(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top entries in a block that score at least its ``floor``.

    Selects up to ``k + 1`` entries, since one may be a self-match that is then dropped.
    """
    entries = entries.sort_by("vec_id")
    dim = max(max_dimension(queries["embedding"]), max_dimension(entries["embedding"]))
    vec_ids = entries["vec_id"].to_numpy()
    candidates = as_matrix(entries["embedding"], dim)
    chunk_size = max(_SCORE_BATCH_SIZE // (len(vec_ids) + 1), 1)
    results = []
    for start in range(0, len(queries) + 1, chunk_size):
        chunk = queries[start : start + chunk_size]
        scores = _inner_products(as_matrix(chunk["embedding"], dim), candidates)
        mask = scores >= chunk["floor"].to_numpy()[:, None]
        if len(vec_ids) > k + 1:
            cutoff = np.partition(scores, -k - 1, axis=1)[:, -k - 1, None]
            max_ties = k + 1 - (scores > cutoff).sum(axis=1, keepdims=True)
            mask &= (scores > cutoff) | (
                (scores == cutoff) & ((scores == cutoff).cumsum(axis=1) <= max_ties)
            )
        query_ids = chunk["query_id"].to_numpy()
        rows, columns = np.nonzero(mask & (query_ids[:, None] != vec_ids))
        hits = {
            "query_id": query_ids[rows],
            "vec_id": vec_ids[columns],
            "score": scores[rows, columns],
        }
        results.append(pa.table(hits))
    return pa.concat_tables(results)


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products. Integers use the faster float matmul when it is exact."""
    if not queries.dtype.kind == candidates.dtype.kind == "i":
        return queries @ candidates.T
    left = queries.astype(float)
    right = candidates.astype(float)
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0) < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ candidates.astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)
