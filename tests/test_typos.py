import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, levenshtein, min_by, struct

from staffmart.operators.edit_distance import (
    _signatures,
    candidate_pairs,
    find_closest_targets,
)
from staffmart.quality.labels import find_role_typos
from staffmart.runtime import create_local_df
from staffmart.sources.tables import read_distinct_records
from tests.support import assert_same_rows, make_df, make_record, collect_rows


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def misspell(rng: random.Random, text: str) -> str:
    """Generate a synthetic typo with up to three random insertions, deletions or substitutions."""
    for _ in range(rng.randrange(4)):
        pos = rng.choice(
            (0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text)))
        )
        text = (
            text[:pos]
            + rng.choice(("", "a", "é", "😀"))
            + text[pos + rng.randrange(2) :]
        )
    return text


def brute_force_best_matches(weights: dict[str, int], min_ratio: int) -> list[tuple]:
    matches = []
    for label, weight in weights.items():
        candidates = [
            (edit_distance(label, target), -target_weight, target)
            for target, target_weight in weights.items()
            if target_weight >= min_ratio * weight
        ]
        distance, _, best = min(candidates, default=(3, 0, None))
        if distance <= 2:
            matches.append((label, best, distance, weight, weights[best]))
    assert matches
    return matches


@pytest.mark.parametrize("lengths", [(0, 1, 2, 3, 3, 4, 5, 9, 9), (63, 64, 65), (120,)])
def test_closest_targets_match_brute_force(spark, lengths):
    rng = random.Random(0)
    stems = ["".join(rng.choices("ab é😀", k=length)) for length in lengths]
    weights = {
        misspell(rng, stem): rng.choice((1, 1, 2, 4))
        for stem in stems
        for _ in range(40)
    }
    labels_df = create_local_df(spark, weights.items(), "text string, weight bigint")
    assert_same_rows(
        find_closest_targets(labels_df, labels_df, 2),
        brute_force_best_matches(weights, 2),
    )


def test_candidate_pairs_for_padded_labels_equal_true_matches(spark):
    rng = random.Random(0)
    roles = ["".join(rng.choices("bcdfghjklm", k=12)).ljust(100) for _ in range(120)]
    typos = {f"x{role[1:50]}{role[51:]}": role for role in roles}
    targets_df, labels_df = (
        create_local_df(
            spark, [(text, weight) for text in texts], "text string, weight bigint"
        )
        for texts, weight in ((roles, 10), (typos, 1))
    )
    candidates_df = (
        candidate_pairs(labels_df, targets_df).select("label", "target").distinct()
    )
    assert_same_rows(candidates_df, typos.items())


def test_signature_count_is_linear_in_length_for_long_labels_with_shared_suffix(spark):
    rng, length, count = random.Random(0), 2000, 20
    # Synthetic roles, padded with the same repeating suffix.
    roles = [
        ("".join(rng.choices("bcdfgh", k=12)) + "·migré" * 400)[:length]
        for _ in range(count)
    ]
    rows = [(role_id, role, 1) for role_id, role in enumerate(roles)]
    texts_df = create_local_df(spark, rows, "id bigint, text string, weight bigint")
    probes_df, index_df = _signatures(texts_df, texts_df)
    assert count <= index_df.count() <= count * length
    # Each label probes three offsets per target signature.
    assert count <= probes_df.count() <= 3 * count * length


def test_finds_best_target_among_near_duplicates_differing_at_two_distant_positions(
    spark,
):
    rng = random.Random(0)
    stem = "".join(rng.choices("ab é😀", k=66))
    letters = "abcdefghijklmnopqré😀"
    texts = {
        f"{first}{stem[:40]}{second}{stem[40:]}"
        for first in letters
        for second in letters[:3]
    }
    texts |= {f"{' ' * 64}{first}{second}" for first in letters for second in ("", "a")}
    typos = {misspell(rng, text) for text in sorted(texts) for _ in range(12)}
    targets_df, labels_df = (
        create_local_df(
            spark,
            [(t, rng.choice(weights)) for t in sorted(values)],
            "text string, weight bigint",
        )
        for values, weights in ((texts, (2, 3, 4)), (typos, (1, 2)))
    )
    pairs_df = labels_df.toDF("label", "own").crossJoin(targets_df)
    sort_key = struct("distance", -col("weight"), "text")
    expected_df = (
        pairs_df.withColumn("distance", levenshtein("label", "text"))
        .filter("distance <= 2 AND weight >= 2 * own")
        .groupBy("label", "own")
        .agg(min_by(struct("text", "distance", "weight"), sort_key).alias("best"))
        .select("label", "best.text", "best.distance", "own", "best.weight")
    )
    assert_same_rows(find_closest_targets(labels_df, targets_df, 2), expected_df)


def test_role_suggestions_match_brute_force(spark, awkward_dir):
    records_df = read_distinct_records(spark, awkward_dir)
    counts = Counter(
        role for (role,) in collect_rows(records_df.select("job_role").dropna())
    )
    assert_same_rows(find_role_typos(records_df), brute_force_best_matches(counts, 10))


def test_role_suggestions_rank_by_distance_then_frequency_then_name(spark):
    counts = {"Clerc": 1, "Clerk": 10, "Cleric": 10, "Clark": 99, "Klerk": 2}
    typos_df = find_role_typos(
        make_df(
            spark, [make_record(job_role=role) for role in Counter(counts).elements()]
        )
    )
    assert_same_rows(
        typos_df, [("Clerc", "Cleric", 1, 1, 10), ("Klerk", "Clark", 2, 2, 99)]
    )
