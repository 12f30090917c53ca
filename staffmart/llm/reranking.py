"""Exact cosine reranking of the candidates in probed buckets, within a single task.

Entries are read in bucket order, and each chunk is scored against all its queries in one float32
matrix product. These scores only select candidates: any possible top-k result is rescored exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from staffmart.llm.arrays import from_list_array
from staffmart.llm.vectors import rescale_vectors, normalize_rows, max_dimension

_CHUNK_ROWS = 128
_PENDING_PAIRS = 2**17
_COMPONENTS_PER_BATCH = 2**20


def rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries by cosine similarity from the ``buckets`` it probes.

    Matches on the query's own id are excluded, and ties go to the smaller id. All vectors must be
    nonzero.
    """
    entries = entries.sort_by([("bucket", "ascending"), ("vec_id", "ascending")])
    matrix = rescale_vectors(entries["embedding"], max_dimension(probes["embedding"]))
    # Keep k + 1 candidates throughout, since one of them may be a self-match.
    retained_rows = _limit_duplicate_vectors(matrix, k + 1)
    entries = entries.take(retained_rows)
    matrix = matrix[retained_rows]
    queries = rescale_vectors(probes["embedding"], matrix.shape[1])
    vec_ids = entries["vec_id"].to_numpy()
    query_ids = probes["query_id"].to_numpy()

    chunks = _approximate_cosines(
        queries, probes["buckets"], matrix, entries["bucket"].to_numpy()
    )
    top_pairs = np.zeros((2, 0), np.int64)
    cosines = np.zeros(0)
    for pairs in _iter_candidates(
        chunks, len(queries), k + 1, margin=(matrix.shape[1] + 4) * 2.0**-22
    ):
        pairs = pairs[:, query_ids[pairs[0]] != vec_ids[pairs[1]]]
        top_pairs = np.hstack([top_pairs, pairs])
        cosines = np.concatenate([cosines, *_exact_cosines(queries, matrix, pairs)])
        order = np.lexsort((vec_ids[top_pairs[1]], -cosines, top_pairs[0]))
        order = order[_rank_within_group(top_pairs[0, order]) < k]
        top_pairs = top_pairs[:, order]
        cosines = cosines[order]
    return pa.table(
        {
            "query_id": query_ids[top_pairs[0]],
            "vec_id": vec_ids[top_pairs[1]],
            "score": cosines,
        }
    )


def _rank_within_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. The input must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _limit_duplicate_vectors(matrix: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the first ``max_copies`` row indices per vector. Later copies lose every tie-break."""
    group_by_vector: dict[bytes, int] = {}
    group_ids = np.array(
        [
            group_by_vector.setdefault(row.tobytes(), len(group_by_vector))
            for row in matrix
        ],
        np.int64,
    )
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[_rank_within_group(group_ids[order]) < max_copies])


def _approximate_cosines(
    queries: np.ndarray,
    probed_buckets: pa.ChunkedArray,
    matrix: np.ndarray,
    buckets: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each entry chunk's offset, the queries that probe it, and one cosine column per query.

    Entries in buckets that a query does not probe are masked with negative infinity.
    """
    probed_buckets, counts = from_list_array(probed_buckets)
    order = np.argsort(probed_buckets)
    order = order[np.isin(probed_buckets[order], buckets)]
    probed_buckets = probed_buckets[order]
    probe_query_rows = np.repeat(np.arange(len(queries)), counts)[order]
    queries, matrix = (
        normalize_rows(vectors).astype(np.float32) for vectors in (queries, matrix)
    )
    for start in range(0, len(matrix), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        chunk_buckets, bucket_indices = np.unique(buckets[chunk], return_inverse=True)
        probe_slice = slice(
            probed_buckets.searchsorted(chunk_buckets[0]),
            probed_buckets.searchsorted(chunk_buckets[-1], "right"),
        )
        query_rows, columns = np.unique(
            probe_query_rows[probe_slice], return_inverse=True
        )
        bucket_mask = np.full(
            (len(chunk_buckets), len(query_rows)), -np.inf, np.float32
        )
        bucket_mask[
            chunk_buckets.searchsorted(probed_buckets[probe_slice]), columns
        ] = 0
        yield start, query_rows, matrix[chunk] @ queries[query_rows].T + bucket_mask[
            bucket_indices
        ]


def _iter_candidates(
    chunks: Iterator[tuple[int, np.ndarray, np.ndarray]],
    num_queries: int,
    size: int,
    margin: float,
) -> Iterator[np.ndarray]:
    """Yield batches of (query, entry) pairs scoring within ``margin`` of a query's top ``size``."""
    # Each query's highest cosines so far, with the lowest in column 0.
    top_scores = np.full((num_queries, size), -2, np.float32)

    def prune_candidates(candidates: list[tuple[np.ndarray, ...]]) -> np.ndarray:
        query_rows, entry_rows, cosines = map(np.concatenate, zip(*candidates))
        return np.stack([query_rows, entry_rows])[
            :, cosines >= top_scores[query_rows, 0] - margin
        ]

    pending, num_pairs = [], 0
    for start, query_rows, cosines in chunks:
        has_candidates = cosines.max(axis=0) >= top_scores[query_rows, 0] - margin
        query_rows, cosines = query_rows[has_candidates], cosines.T[has_candidates]
        top_scores[query_rows] = np.partition(
            np.hstack([top_scores[query_rows], cosines]), -size
        )[:, -size:]
        query_pos, entry_pos = np.nonzero(
            cosines >= top_scores[query_rows, :1] - margin
        )
        pending.append(
            (query_rows[query_pos], start + entry_pos, cosines[query_pos, entry_pos])
        )
        num_pairs += len(entry_pos)
        if num_pairs > _PENDING_PAIRS:
            yield prune_candidates(pending)
            pending, num_pairs = [], 0
    if pending:
        yield prune_candidates(pending)


def _exact_cosines(
    queries: np.ndarray, matrix: np.ndarray, pairs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the cosine similarity of each (query, entry) pair, in batches.

    Unlike a matrix product, this rounds identically for equal vectors, which keeps ties exact.
    """
    batch_size = _COMPONENTS_PER_BATCH // matrix.shape[1] + 1
    for start in range(0, pairs.shape[1], batch_size):
        query_rows, entry_rows = pairs[:, start : start + batch_size]
        left, right = queries[query_rows], matrix[entry_rows]
        left_norms, right_norms = (
            np.sqrt(np.square(vectors).sum(axis=1)) for vectors in (left, right)
        )
        yield (left * right).sum(axis=1) / (left_norms * right_norms)
