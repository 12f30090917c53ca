import numpy as np
import pyarrow as pa
import pytest

from staffmart.llm import reranking
from staffmart.llm.reranking import rerank


def make_tile(
    embeddings: np.ndarray, buckets: np.ndarray, buckets_by_query: dict[int, list[int]]
):
    ids = np.arange(len(embeddings))
    entries = pa.table(
        {"vec_id": ids, "embedding": embeddings.tolist(), "bucket": buckets}
    )
    probes = pa.table(
        {
            "query_id": list(buckets_by_query),
            "embedding": embeddings[list(buckets_by_query)].tolist(),
            "buckets": list(buckets_by_query.values()),
        }
    )
    return probes, entries.take(ids[::-1])


@pytest.mark.parametrize("pending_pairs", [10, 10**6])
def test_rerank_matches_brute_force_for_duplicates_and_near_ties(
    monkeypatch, pending_pairs
):
    monkeypatch.setattr(reranking, "_PENDING_PAIRS", pending_pairs)
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(900, 8))
    embeddings[::3] = embeddings[0]
    # These vectors are too similar to rank correctly in float32.
    embeddings[1::3] = embeddings[1] + rng.normal(0, 1e-5, (300, 8))
    buckets = (embeddings[:, :5] > 0) @ 2 ** np.arange(5)
    buckets_by_query = {
        query_id: sorted({buckets[query_id], *rng.integers(40, size=query_id % 9)})
        for query_id in range(0, 900, 7)
    }
    norms = np.sqrt(np.square(embeddings).sum(axis=1))
    expected = []
    for query_id, query_buckets in buckets_by_query.items():
        cosines = (embeddings * embeddings[query_id]).sum(axis=1) / (
            norms * norms[query_id]
        )
        ranked = sorted(
            (-cosines[n], n)
            for n in range(900)
            if buckets[n] in query_buckets and n != query_id
        )
        expected += [(query_id, id_, -neg_cosine) for neg_cosine, id_ in ranked[:5]]
    actual = rerank(*make_tile(embeddings, buckets, buckets_by_query), k=5)
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected


def test_rerank_returns_no_rows_for_empty_input_or_bucket():
    probes, entries = make_tile(np.eye(2), np.array([3, 3]), {0: [4]})
    for inputs in ((probes, entries), (probes[:0], entries), (probes, entries[:0])):
        assert len(rerank(*inputs, k=5)) == 0
