import random
from itertools import combinations

from staffmart.llm.crowds import prefix_filter_candidates
from staffmart.runtime import materialize_as_table
from tests.llm.support import table

BASE_SET = frozenset(range(100))
SCHEMA = "home long, doc_id long, size long, difference array<long>, linked boolean"


def is_similar(left: frozenset, right: frozenset) -> bool:
    return 100 * len(left & right) >= 85 * len(left | right)


def generate_similar_sets(seed: int, num_sets: int) -> list[frozenset]:
    """Generate sets by copying a random earlier set, then removing and adding a few elements."""
    rng, sets = random.Random(seed), [BASE_SET]
    while len(sets) < num_sets:
        parent = rng.choice(sets)
        removed = rng.sample(sorted(parent), rng.randrange(12))
        sets.append(
            parent.difference(removed).union(rng.sample(range(3000), rng.randrange(12)))
        )
    return sets


def test_prefix_filter_covers_unlinked_set_matches_and_splits_only_sparse_buckets(
    spark,
):
    sparse_sets = [
        BASE_SET | set(range(n // 2 * 100, n // 2 * 100 + 20 + n % 2))
        for n in range(300)
    ]
    dense_cluster = [BASE_SET | set(range(100, 150)) | {1000 + n} for n in range(40)]
    buckets = [
        generate_similar_sets(0, 300),
        generate_similar_sets(1, 300),
        sparse_sets,
        [BASE_SET, *dense_cluster],
        [BASE_SET] * 2,
    ]
    rows = [
        (
            bucket_id,
            doc_id,
            len(shingles),
            sorted(shingles ^ BASE_SET),
            is_similar(shingles, BASE_SET),
        )
        for bucket_id, sets in enumerate(buckets)
        for doc_id, shingles in enumerate(sets)
    ]
    unlinked_df, candidates_df = prefix_filter_candidates(
        materialize_as_table(table(spark, rows, SCHEMA)), 0.85, 2
    )
    candidates_df = candidates_df.selectExpr("place", "doc_id AS other")
    candidate_pairs = (
        unlinked_df.join(candidates_df, "place")
        .select("home", "doc_id", "other")
        .distinct()
        .collect()
    )
    expected_pairs = {
        (bucket_id, a, b)
        for bucket_id, sets in enumerate(buckets)
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
        if is_similar(left, right)
        and not (is_similar(left, BASE_SET) and is_similar(right, BASE_SET))
    }
    assert expected_pairs <= {
        (bucket_id, *sorted(pair)) for bucket_id, *pair in candidate_pairs
    }
    join_key_counts = dict(
        unlinked_df.select("home", "place").distinct().groupBy("home").count().collect()
    )
    assert (
        join_key_counts.pop(3) == 1
        and min(join_key_counts.values()) > 1
        and set(join_key_counts) == {0, 1, 2}
    )
