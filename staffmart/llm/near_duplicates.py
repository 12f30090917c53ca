"""MinHash near-deduplication: a chosen-path similarity join, verified on full shingle sets.

Identical sets are deduplicated first. Chosen-path trees then assign the distinct sets to candidate
groups (the ``home`` column), and each group is verified exhaustively. Every member is compared with
the group's centre, which resolves a near-duplicate cluster of any size in linear time. Members that
do not match the centre are compared with the whole group in a tiled join. In skewed groups, where
many members are unmatched, exact bounds prune the candidate pairs first.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
)

from staffmart.llm.arrays import (
    counts_to_offsets,
    from_list_array,
    text_slices,
    to_list_array,
)
from staffmart.llm.chosen_path import find_candidate_groups
from staffmart.llm.crowds import find_skewed_groups, prefix_filter_candidates
from staffmart.llm.shingles import minwise_tokens, set_digests, shingle_sets
from staffmart.llm.tiles import JoinSide, meet_in_tiles
from staffmart.operators.components import component_roots
from staffmart.operators.joins import lookup_join
from staffmart.operators.ordering import top_n_per_group
from staffmart.runtime import materialize_as_table

# A block of a tile holds about this many shingles or this many sets, whichever comes first.
_BLOCK_SHINGLES = 2**18
_BLOCK_SETS = 256
_SHINGLES_PER_PRODUCT = 2**13


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    leaf_size: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least
    ``threshold``. ``component_id`` is the minimum id in a document's connected component, and the
    document with that id is marked ``kept``. There are no false positives; ``recall`` is the
    probability of finding a pair exactly at the threshold. A tree node with at most ``leaf_size``
    sets is not split further.

    A null text, or one without words, has no shingles and no edges. Texts are never truncated. Rows
    that share an id are treated as one document with the edges of all its texts. A row with a null
    id has no edges and no component, and is kept. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize_as_table(_compute_sketches(docs, shingle_words))
    distinct = materialize_as_table(
        sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
        .groupBy("digest", "tokens")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    canonical = distinct.filter(col("copies") > 1).select(
        "digest", col("doc_id").alias("other")
    )
    exact_match_edges = (
        sketches.join(canonical, "digest").select("doc_id", "other").dropna()
    )

    groups = find_candidate_groups(
        distinct.select("doc_id", "tokens"), threshold, recall, leaf_size
    )
    edges = _verified_edges(groups.join(docs, "doc_id"), threshold, shingle_words)
    roots = component_roots(edges.union(exact_match_edges)).toDF("doc_id", "root")
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that :func:`near_duplicate_groups` keeps, with all their columns.

    Rows with the same id and text are also deduplicated.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, **options).filter(~col("kept")).select("doc_id")
    )
    retained_docs = docs.join(
        materialize_as_table(duplicate_ids), "doc_id", "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                shingles, sizes = shingle_sets(batch["text"][chunk], shingle_words)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_shingles": sizes,
                        "digest": [
                            row.tobytes() for row in set_digests(shingles, sizes)
                        ],
                        "tokens": [
                            row.tobytes() for row in minwise_tokens(shingles, sizes)
                        ],
                    }
                )

    return docs.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, tokens binary"
    )


def _verified_edges(
    members: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return verified edges that preserve connectivity within each group, at most a few per set."""
    members = materialize_as_table(members)
    centres = members.filter(col("doc_id") == col("centre"))
    centre_texts = materialize_as_table(
        centres.groupBy("home").agg(F.max("text").alias("centre_text"))
    )
    with_centre = members.join(centre_texts, "home")
    compared = materialize_as_table(
        _compare_with_centre(with_centre, threshold, shingle_words)
    )

    skewed_groups = find_skewed_groups(compared, _BLOCK_SETS)
    if skewed_groups.isEmpty():
        return _edges_in_groups(compared, threshold)
    skewed_groups = materialize_as_table(skewed_groups)
    non_skewed = lookup_join(compared, skewed_groups, ["home"], "left_anti")
    skewed = materialize_as_table(
        lookup_join(compared, skewed_groups, ["home"], "left_semi").distinct()
    )
    return _edges_in_groups(non_skewed, threshold).union(
        _edges_in_skewed_groups(skewed, threshold)
    )


def _edges_in_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Return edges to the centres, plus edges from comparing unmatched members with their group."""
    extra_edges = _edges_between(
        members.filter(~col("linked")), members, "home", threshold
    )
    return extra_edges.union(members.filter("linked").select("doc_id", "centre"))


def _edges_in_skewed_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Return edges with the same connectivity as :func:`_edges_in_groups`, using fewer comparisons.

    A member that narrowly fails to match the centre usually matches one in the block nearest the
    centre, which connects it transitively. The remaining members are compared only with candidates
    that pass the prefix filter.
    """
    order_by = [size("difference"), "doc_id"]
    closest = top_n_per_group(members.filter("linked"), ["home"], order_by, _BLOCK_SETS)
    indirect_matches = meet_in_tiles(
        _to_join_side(members.filter(~col("linked"))),
        _to_join_side(materialize_as_table(closest)),
        "home",
        partial(_semi_join_tile, threshold=threshold),
        "home long, doc_id long",
    )
    match_flags = indirect_matches.distinct().withColumn("reached", lit(True))
    members = materialize_as_table(
        members.join(match_flags, ["home", "doc_id"], "left")
        .withColumn("linked", coalesce("reached", "linked"))
        .drop("reached")
    )
    extra_edges = _edges_between(
        *prefix_filter_candidates(members, threshold, _BLOCK_SETS), "place", threshold
    )
    return extra_edges.union(members.filter("linked").select("doc_id", "centre"))


def _edges_between(
    left: DataFrame, right: DataFrame, key: str, threshold: float
) -> DataFrame:
    find_edges = partial(_edges_in_tile, threshold=threshold)
    schema = "doc_id long, other long"
    return meet_in_tiles(
        _to_join_side(left), _to_join_side(right), key, find_edges, schema
    )


def _to_join_side(members: DataFrame) -> JoinSide:
    row_weight = greatest(size("difference"), lit(_BLOCK_SHINGLES // _BLOCK_SETS))
    return JoinSide(members, "doc_id", row_weight, _BLOCK_SHINGLES)


def _compare_with_centre(
    members: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute each member's ``size``, symmetric ``difference`` from the centre and ``linked`` flag.

    The symmetric difference of two members equals that of their differences from the centre, so
    later comparisons can use these shorter arrays.
    """

    def iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in text_slices(texts):
            shingles, sizes = shingle_sets(texts[chunk], shingle_words)
            yield from np.split(shingles.view(np.int64), counts_to_offsets(sizes)[1:-1])

    def compare_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = batch["centre_text"].dictionary_encode()
        distinct_centres = list(iter_shingle_sets(encoded.dictionary))
        centres = [distinct_centres[index] for index in encoded.indices.to_pylist()]
        sets = list(iter_shingle_sets(batch["text"]))
        differences = [
            np.setxor1d(*pair, assume_unique=True) for pair in zip(sets, centres)
        ]
        sizes, centre_sizes, diff_sizes = (
            np.array([len(values) for values in column])
            for column in (sets, centres, differences)
        )
        return pa.record_batch(
            {name: batch[name] for name in ("home", "doc_id", "centre")}
            | {
                "size": sizes,
                "difference": to_list_array(np.concatenate(differences), diff_sizes),
                "linked": _meets_jaccard_threshold(
                    sizes + centre_sizes, diff_sizes, threshold
                ),
            }
        )

    return members.mapInArrow(
        lambda batches: map(compare_batch, batches),
        "home long, doc_id long, centre long, size long, difference array<long>, linked boolean",
    )


def _meets_jaccard_threshold(
    size_sums: np.ndarray, diff_sizes: np.ndarray, threshold: float
) -> np.ndarray:
    """Check the Jaccard threshold from each pair's summed sizes and symmetric difference size."""
    ratio = Fraction(threshold).limit_denominator(10**6)
    intersection = (size_sums - diff_sizes) // 2
    union = (size_sums + diff_sizes) // 2
    return (intersection > 0) & (
        ratio.denominator * intersection >= ratio.numerator * union
    )


def _similar_in_tile(left: pa.Table, right: pa.Table, threshold: float) -> np.ndarray:
    """Return the left-by-right boolean match matrix, using differences from a shared centre."""
    left_diffs = from_list_array(left["difference"])
    right_diffs = from_list_array(right["difference"])
    diff_sizes = np.add.outer(left_diffs[1], right_diffs[1]) - 2 * _intersection_sizes(
        left_diffs, right_diffs
    )
    size_sums = np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
    return _meets_jaccard_threshold(size_sums, diff_sizes, threshold)


def _semi_join_tile(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Return the keys of the left sets that match at least one right set."""
    has_match = _similar_in_tile(left, right, threshold).any(axis=1)
    return left.select(["home", "doc_id"]).filter(has_match)


def _edges_in_tile(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Compare two blocks pairwise and connect each set to the minimum id in its local component."""
    rows, columns = np.nonzero(_similar_in_tile(left, right, threshold))
    all_ids = np.concatenate([left["doc_id"].to_numpy(), right["doc_id"].to_numpy()])
    ids, node_indices = np.unique(all_ids, return_inverse=True)
    src = node_indices[rows]
    dst = node_indices[len(left) + columns]
    labels = np.arange(len(ids))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    non_root = ids != ids[labels]
    return pa.table({"doc_id": ids[non_root], "other": ids[labels][non_root]})


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary incidence matrices."""

    def build_incidence(
        values: np.ndarray, sizes: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        indices = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
        present = columns[indices] == values
        matrix = np.zeros((len(sizes), len(columns)), np.float32)
        matrix[np.repeat(np.arange(len(sizes)), sizes)[present], indices[present]] = 1
        return matrix

    common = np.intersect1d(left[0], right[0])
    overlaps = np.zeros((len(left[1]), len(right[1])), np.int64)
    for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        columns = common[start : start + _SHINGLES_PER_PRODUCT]
        overlaps += (
            build_incidence(*left, columns) @ build_incidence(*right, columns).T
        ).astype(np.int64)
    return overlaps
