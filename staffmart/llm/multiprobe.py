"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

Based on Datar et al. (2004) and Lv et al., "Multi-Probe LSH" (2007). Each hash function quantises
a Gaussian projection of the unit vector into slots, and the slots of several hashes form a bucket
key. In each table, a query probes its own bucket and perturbed ones, in descending probability of
containing a neighbour, until the cumulative probability meets the target recall. Candidates from
all tables are reranked by exact cosine similarity.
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
    array,
    col,
    count,
    exists,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from staffmart.llm.arrays import splitmix64, to_list_array
from staffmart.llm.reranking import rerank
from staffmart.llm.tiles import meet_in_tiles
from staffmart.llm.vectors import (
    top_k_per_query,
    rescale_vectors,
    sample_vectors,
    normalize_rows,
    filter_valid_vectors,
    vector_blocks,
)
from staffmart.runtime import materialize_as_table, get_shuffle_partitions

_SLOT_WIDTH = 3.0
_SHIFTS = np.array([-1, 0, 1])
_BUCKET_ROWS = 16
_QUERY_BATCH_SIZE = 256
# Buckets are grouped into cells of about this many rows, so a query shuffles once for many probes.
_CELL_ROWS = 2**13


class HashTables(NamedTuple):
    """LSH tables; ``projections[table]`` and ``offsets[table]`` have one column per hash function.

    Each table is probed until the probability of finding a neighbour with similarity ``cosine``
    reaches ``success``.
    """

    projections: np.ndarray
    offsets: np.ndarray
    cosine: float
    success: float
    max_probes: int
    cells: int

    def buckets(self, table: int, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector."""
        slots = np.floor(
            (self._project(table, unit_vectors) + self.offsets[table]) / _SLOT_WIDTH
        )
        buckets = np.zeros(len(unit_vectors), np.uint64)
        for column in slots.astype(np.int64).T:
            buckets = splitmix64(buckets + column.astype(np.uint64))
        return buckets.view(np.int64)

    def probes(self, table: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit query's buckets to probe and their hit probabilities, highest first.

        Given the query's projection p, a neighbour's projection is normally distributed with mean
        ``cosine * p``.
        """
        means = self.cosine * self._project(table, queries) + self.offsets[table]
        slots = np.floor(means / _SLOT_WIDTH).astype(np.int64)[:, :, None] + _SHIFTS
        lower = slots * _SLOT_WIDTH - means[:, :, None]
        stddev = math.sqrt(1 - self.cosine**2)
        slot_probs = _normal_cdf((lower + _SLOT_WIDTH) / stddev) - _normal_cdf(
            lower / stddev
        )

        buckets = np.zeros((len(queries), 1), np.uint64)
        probs = np.ones((len(queries), 1))
        rows = np.arange(len(queries))[:, None]
        for column in range(slots.shape[1]):
            joint_probs = (probs[:, :, None] * slot_probs[:, column, None]).reshape(
                len(queries), -1
            )
            best = np.argsort(-joint_probs, axis=1)[:, : self.max_probes]
            parents, shifts = np.divmod(best, len(_SHIFTS))
            chosen_slots = slots[rows, column, shifts].astype(np.uint64)
            buckets = splitmix64(buckets[rows, parents] + chosen_slots)
            probs = joint_probs[rows, best]
        return buckets.view(np.int64), probs

    def cell_of(self, table: int, buckets: np.ndarray) -> np.ndarray:
        return table * self.cells + buckets % self.cells

    def _project(self, table: int, unit_vectors: np.ndarray) -> np.ndarray:
        dim = min(unit_vectors.shape[1], self.projections.shape[1])
        return unit_vectors[:, :dim] @ self.projections[table, :dim]


class HashIndex(NamedTuple):
    """The materialised ``vectors`` and the LSH tables tuned to find ``k`` nearest neighbours."""

    vectors: DataFrame
    tables: HashTables
    k: int


def build_hash_index(
    vectors: DataFrame,
    k: int,
    recall: float = 0.97,
    num_tables: int = 6,
    max_probes: int = 256,
    sample_size: int = 64,
    seed: int = 0,
) -> HashIndex:
    """Build an LSH index over the valid rows of a table with ``vec_id`` and ``embedding``.

    An exact search for ``sample_size`` vectors estimates the similarity of the k-th neighbour.
    Buckets are then made as small as possible while still reaching ``recall`` within
    ``max_probes`` probes per table.
    """
    vectors = materialize_as_table(_valid_nonzero_vectors(vectors))
    num_rows, dim = vectors.agg(count("*"), F.max(size("embedding"))).first()
    sample = materialize_as_table(sample_vectors(vectors, sample_size))
    kth_scores = (
        _brute_force_search(vectors, sample, k)
        .groupBy("query_id")
        .agg(F.min("score"))
        .collect()
    )
    cosine = float(
        np.clip(np.quantile([score for _, score in kth_scores] or [0], 0.1), 0, 0.99)
    )

    rng = np.random.default_rng(seed)
    max_hashes = max(num_rows // _BUCKET_ROWS, 1).bit_length()
    projections = rng.standard_normal((num_tables, dim or 0, max_hashes))
    offsets = rng.uniform(0, _SLOT_WIDTH, (num_tables, max_hashes))
    settings = (
        cosine,
        1 - (1 - recall) ** (1 / num_tables),
        max_probes,
        num_rows // _CELL_ROWS + 1,
    )
    unit_vectors = normalize_rows(rescale_vectors(sample.toArrow()["embedding"]))
    for num_hashes in range(max_hashes, 0, -1):
        tables = HashTables(
            projections[:, :, :num_hashes], offsets[:, :num_hashes], *settings
        )
        hit_probs = (
            tables.probes(i, unit_vectors)[1].sum(axis=1).min()
            for i in range(num_tables)
        )
        if not num_rows or min(hit_probs) >= tables.success:
            break
    return HashIndex(vectors, tables, k)


def nearest_by_cosine(index: HashIndex, queries: DataFrame) -> DataFrame:
    """Return approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has ``vec_id`` and ``embedding``; a query never matches its own id. The score is the
    exact cosine similarity, with ties broken by the smaller id. A query with fewer than ``k``
    candidates falls back to brute force, so it gets fewer than ``k`` results only if the table is
    too small. Rows with a null id are excluded, as are vectors that are null, zero or have a null
    or non-finite component. Shorter vectors are zero-padded, and duplicate ids count once. An empty
    table returns no rows, and other columns are ignored.
    """
    queries = materialize_as_table(_valid_nonzero_vectors(queries))
    entries = _build_index_entries(index.vectors, index.tables)
    matches = materialize_as_table(
        _search(_build_probes(queries, index.tables), entries, index.k)
    )
    complete_ids = matches.filter(col("rank") == index.k).select("query_id")
    fallback_queries = materialize_as_table(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return matches
    return matches.join(complete_ids, "query_id").unionByName(
        _brute_force_search(index.vectors, fallback_queries, index.k)
    )


def measure_recall(index: HashIndex, queries: DataFrame) -> float:
    """Return the index's recall@k for the queries, using brute-force search as ground truth."""
    ground_truth = materialize_as_table(
        _brute_force_search(
            index.vectors,
            materialize_as_table(_valid_nonzero_vectors(queries)),
            index.k,
        )
    )
    missed = ground_truth.join(
        nearest_by_cosine(index, queries), ["query_id", "vec_id"], "left_anti"
    )
    return 1 - missed.count() / max(ground_truth.count(), 1)


def _valid_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(
        vectors.filter(exists("embedding", lambda value: value != 0))
    )


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF with Page's formula (absolute error below 0.0002)."""
    return 0.5 + 0.5 * np.tanh(math.sqrt(2 / math.pi) * x * (1 + 0.044715 * x * x))


def _build_index_entries(vectors: DataFrame, tables: HashTables) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_rows(rescale_vectors(batch["embedding"]))
            for table in range(len(tables.offsets)):
                buckets = tables.buckets(table, unit_vectors)
                columns = [*batch.columns, tables.cell_of(table, buckets), buckets]
                yield pa.record_batch(
                    columns, ["vec_id", "embedding", "cell", "bucket"]
                )

    schema = f"vec_id long, embedding {vectors.dtypes[1][1]}, cell long, bucket long"
    return vectors.mapInArrow(hash_batches, schema)


def _build_probes(queries: DataFrame, tables: HashTables) -> DataFrame:
    """Return one row per query and probed cell, listing the ``buckets`` to probe."""

    def probe(batch: pa.RecordBatch, table: int) -> pa.RecordBatch:
        buckets, probs = tables.probes(
            table, normalize_rows(rescale_vectors(batch["embedding"]))
        )
        probe_mask = probs.cumsum(axis=1) - probs < tables.success
        rows = np.nonzero(probe_mask)[0]
        buckets = buckets[probe_mask]
        keys = tables.cell_of(table, buckets) * len(batch) + rows
        unique_keys, counts = np.unique(keys, return_counts=True)
        cells, rows = np.divmod(unique_keys, len(batch))
        columns = [
            *batch.take(rows).columns,
            cells,
            to_list_array(buckets[keys.argsort()], counts),
        ]
        return pa.record_batch(columns, ["query_id", "embedding", "cell", "buckets"])

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch[start : start + _QUERY_BATCH_SIZE]
                yield from (probe(chunk, table) for table in range(len(tables.offsets)))

    schema = f"query_id long, embedding {queries.dtypes[1][1]}, cell long, buckets array<long>"
    return queries.mapInArrow(probe_batches, schema)


def _brute_force_search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Find the exact nearest neighbours by searching a single bucket spread across all cells."""
    num_cells = lit(get_shuffle_partitions(vectors.sparkSession)).cast("long")
    bucket = lit(0)
    probes = queries.select(
        col("vec_id").alias("query_id"),
        "embedding",
        explode(sequence(lit(0), num_cells - 1)).alias("cell"),
        array(bucket).alias("buckets"),
    )
    entries = vectors.withColumns(
        {"cell": pmod(xxhash64("vec_id"), num_cells), "bucket": bucket}
    )
    return _search(probes, entries, k)


def _search(probes: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    candidates = meet_in_tiles(
        vector_blocks(probes, "query_id", 8 * size("buckets")),
        vector_blocks(entries, "vec_id"),
        "cell",
        partial(rerank, k=k),
        "query_id long, vec_id long, score double",
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return top_k_per_query(deduplicated, k)
