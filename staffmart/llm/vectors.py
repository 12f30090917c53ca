"""Shared vector search helpers for validation, sampling and ranking."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, isnotnull, xxhash64

from staffmart.llm.arrays import from_list_array
from staffmart.llm.tiles import JoinSide
from staffmart.operators.ordering import top_n_per_group

_BLOCK_BYTES = 2**24


def is_finite(embedding: str = "embedding") -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component."""
    return forall(embedding, lambda value: F.abs(value.cast("double")) < float("inf"))


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite vector.

    Rows are deduplicated by id, keeping the vector that sorts first.
    """
    return (
        vectors.filter(isnotnull("vec_id") & is_finite())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def sample_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` vectors deterministically by hashing their ids."""
    return vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(size)


def max_dimension(embeddings: pa.Array | pa.ChunkedArray) -> int:
    """Return the largest dimension among the embeddings."""
    return pc.max(pc.list_value_length(embeddings)).as_py() or 0


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to the rows of an int64 or float64 matrix, zero-padded to ``dim`` columns."""
    values, lengths = from_list_array(embeddings)
    matrix = np.zeros(
        (len(lengths), dim), np.int64 if values.dtype.kind == "i" else np.float64
    )
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def rescale_vectors(
    embeddings: pa.Array | pa.ChunkedArray, min_dim: int = 0
) -> np.ndarray:
    """Scale vectors by powers of two to keep squares in range, preserving cosine similarity."""
    matrix = as_matrix(embeddings, max(min_dim, max_dimension(embeddings))).astype(
        float
    )
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def vector_blocks(
    vectors: DataFrame, id_column: str, extra_bytes: Column | int = 0
) -> JoinSide:
    """Build one side of a tiled vector search, with a block size of about 16 MiB."""
    return JoinSide(
        vectors, id_column, 8 * F.size("embedding") + 32 + extra_bytes, _BLOCK_BYTES
    )


def top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``."""
    top_k = top_n_per_group(scored, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")
