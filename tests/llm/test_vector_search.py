import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from staffmart.llm import pivot_search, queries, vectors
from staffmart.llm.multiprobe import build_hash_index, measure_recall, nearest_by_cosine
from staffmart.llm.pivot_search import build_pivot_index, top_inner_products
from staffmart.llm.tiles import meet_in_tiles
from tests.llm.support import assert_matches_definition, read_sample_rows, table
from tests.support import assert_same_rows

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf]),
    (None, [1.0]),
]
CONFLICTING_COLUMNS = ("score", "rank", "query_id", "cell", "annulus", "bucket")


def dot(vector, other):
    return sum(a * b for a, b in zip(vector, other))


def cosine(vector, other):
    return dot(vector, other) / math.sqrt(dot(vector, vector) * dot(other, other))


def brute_force_top_k(embeddings: dict, query_ids, k: int, score_fn) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        scored = sorted(
            (-score_fn(embeddings[query_id], embeddings[id_]), id_)
            for id_ in embeddings
            if id_ != query_id
        )
        expected += [
            (query_id, n + 1, id_, -neg_score)
            for n, (neg_score, id_) in enumerate(scored[:k])
        ]
    return expected


def make_vectors_df(spark, rows, element_type="double"):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    return table(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).withColumns(extra_columns)


def test_exact_search_matches_sql_definition_on_sample_data(spark, sample_dir):
    result = queries.exact_top_k(spark, sample_dir)
    assert_matches_definition(result, "exact_top_k", sample_dir, "embeddings")


def test_exact_search_prunes_distant_annuli_and_preserves_ties(
    spark, as_if_large, monkeypatch
):
    rng = np.random.default_rng(0)
    points = 60 * np.eye(8, dtype=int)[rng.integers(8, size=900)]
    points += rng.integers(-2, 3, points.shape)
    points[::3] = points[0]
    points[20] = 0
    embeddings = dict(enumerate(points.tolist()))
    probe_counts = []

    def spy_on_tile_join(probes, *args):
        probe_counts.append(probes.rows.count())
        return meet_in_tiles(probes, *args)

    monkeypatch.setattr(vectors, "_BLOCK_BYTES", 4000)
    monkeypatch.setattr(pivot_search, "meet_in_tiles", spy_on_tile_join)
    vectors_df = make_vectors_df(spark, embeddings.items(), "long")
    index = build_pivot_index(vectors_df)
    result = top_inner_products(index, vectors_df.filter("vec_id % 10 = 0"), 7)
    assert_same_rows(result, brute_force_top_k(embeddings, range(0, 900, 10), 7, dot))
    assert sum(probe_counts) < 0.6 * 90 * len(index.annuli)


def test_exact_search_handles_edge_case_vectors(spark):
    embeddings = {
        0: [1.0, 2.0],
        1: [1.0, 2.0],
        2: [0.0, 0.0],
        3: [-4.0],
        4: [],
        5: [0.5, 0.0, 9.0],
    }
    vectors_df = make_vectors_df(
        spark, [*embeddings.items(), (0, embeddings[0]), *INVALID_VECTORS]
    )
    result = top_inner_products(build_pivot_index(vectors_df), vectors_df, 20)
    assert_same_rows(result, brute_force_top_k(embeddings, embeddings, 20, dot))


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    embeddings = {0: [2**30, 1], 1: [2**30, 2], 2: [2**30, 3]}
    vectors_df = make_vectors_df(spark, embeddings.items(), "long")
    result = top_inner_products(build_pivot_index(vectors_df), vectors_df, 1)
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        embeddings, embeddings, 1, dot
    )


def test_lsh_reaches_90_percent_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(data_dir, "embeddings")
    }
    expected = brute_force_top_k(
        embeddings, [id_ for id_ in embeddings if id_ % 50 == 0], 5, cosine
    )
    actual = queries.approximate_neighbours(spark, data_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        assert row.score == pytest.approx(
            cosine(embeddings[row.query_id], embeddings[row.vec_id]), abs=1e-14
        )
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(hits) >= 0.9 * len(expected)


def test_lsh_probes_few_buckets_for_clustered_vectors_and_breaks_ties_by_id(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "_BLOCK_BYTES", 100_000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(100, 16))[np.arange(3000) % 100]
    points += rng.normal(0, 0.1, points.shape)
    points[2000:] = points[2000]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_hash_index(vectors_df, k=5)
    queries_df = vectors_df.filter("vec_id % 37 = 0")
    assert measure_recall(index, queries_df) >= 0.9
    duplicates = (
        nearest_by_cosine(index, queries_df)
        .filter("query_id = 2997")
        .orderBy("rank")
        .collect()
    )
    assert [row.vec_id for row in duplicates] == list(range(2000, 2005))
    _, probabilities = index.tables.probes(0, vectors.normalize_rows(points[:50]))
    assert (np.diff(probabilities) <= 0).all()
    assert (probabilities[:, :16].sum(axis=1) >= index.tables.success).all()


def test_lsh_returns_all_valid_neighbours_for_small_edge_case_input(spark):
    embeddings = {
        0: [1.0, 2.0],
        1: [2.0, 4.0],
        3: [-4.0],
        5: [0.5, 0.0, 9.0],
        6: [-1.0, -2.0],
    }
    vectors_df = make_vectors_df(
        spark,
        [
            *embeddings.items(),
            (0, embeddings[0]),
            (2, [0.0]),
            (4, []),
            *INVALID_VECTORS,
        ],
    )
    result = nearest_by_cosine(build_hash_index(vectors_df, k=5), vectors_df)
    assert_same_rows(result, brute_force_top_k(embeddings, embeddings, 5, cosine))


def test_empty_index_returns_no_results(spark):
    empty_df = make_vectors_df(spark, [])
    query_df = make_vectors_df(spark, [(0, [1.0])])
    assert top_inner_products(build_pivot_index(empty_df), query_df, 3).isEmpty()
    assert nearest_by_cosine(build_hash_index(empty_df, k=3), query_df).isEmpty()
