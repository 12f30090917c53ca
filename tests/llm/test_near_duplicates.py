import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from staffmart.llm import crowds, near_duplicates, queries
from staffmart.llm.chosen_path import num_trees_for_recall
from staffmart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from staffmart.llm.tiles import meet_in_tiles
from staffmart.llm.words import WORD_PATTERN
from tests.llm.support import (
    EDGE_TEXTS,
    assert_matches_definition,
    make_documents_df,
    generate_text,
    table,
)
from tests.support import assert_same_rows


def brute_force_clusters(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    shingles = []
    for text in texts:
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        )
    component_ids = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if root == high else root for root in component_ids]
    return [
        (n, len(shingles[n]), root, root == n) for n, root in enumerate(component_ids)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_near_dedup_matches_sql_definition_on_sample(spark, sample_dir):
    result_df = queries.near_dedup(spark, sample_dir)
    assert_matches_definition(result_df, "near_dedup", sample_dir, "documents")


def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SETS", 32)
    cluster = [
        apply_random_edits(generate_text(150, 0), 1 + seed % 5, seed)
        for seed in range(150)
    ]
    variants = [
        apply_random_edits(cluster[seed], 1, 500 + seed) for seed in range(4, 150, 5)
    ]
    chain_words = generate_text(400, 1).split()
    chain = [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 7)]
    # 17 of 20 shared shingles exactly meets the Jaccard threshold; 16 of 19 is below it.
    boundary_cases = [
        generate_text(24, 2),
        generate_text(21, 2),
        generate_text(23, 3),
        generate_text(20, 3),
    ]
    boilerplate = [
        f"{generate_text(40, 4)} {generate_text(25, seed)}"
        for seed in range(1000, 1100)
    ]
    long_texts = [
        generate_text(50_000, 5),
        apply_random_edits(generate_text(50_000, 5), 100, 0),
    ]
    case_variants = ["Two Words", "two\nwords", "É", "é"]
    texts = (
        cluster
        + variants
        + chain
        + boundary_cases
        + boilerplate
        + case_variants
        + EDGE_TEXTS * 2
    )
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(texts, 85)
    expected += [(len(texts) + n, 49_996, len(texts), n == 0) for n in range(2)]
    result_df = near_duplicate_groups(
        make_documents_df(spark, texts + long_texts), 0.85, leaf_size=8
    )
    assert_same_rows(result_df, expected)


def test_avoids_all_pairs_comparison_when_cluster_members_do_not_match_center(
    spark, monkeypatch
):
    pair_counts = []

    def tiled_join_spy(left, right, join_key, *args):
        pair_counts.append(
            left.rows.select(join_key)
            .join(right.rows.select(join_key), join_key)
            .count()
        )
        return meet_in_tiles(left, right, join_key, *args)

    monkeypatch.setattr(near_duplicates, "_BLOCK_SETS", 16)
    monkeypatch.setattr(crowds, "_CROWDED_TILES", 16)
    monkeypatch.setattr(near_duplicates, "meet_in_tiles", tiled_join_spy)
    texts = [
        apply_random_edits(generate_text(300, 0), 1 + seed % 8, seed)
        for seed in range(600)
    ]
    result_df = near_duplicate_groups(make_documents_df(spark, texts), 0.85)
    assert_same_rows(result_df, brute_force_clusters(texts, 85))
    assert sum(pair_counts) < 50 * len(texts)


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    text_a = generate_text(40, 0)
    text_b = generate_text(40, 1)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
        (4, None),
    ]
    extra_cols = dict.fromkeys(("kept", "home", "digest", "component_id"), lit("mine"))
    docs_df = table(spark, rows, "doc_id long, text string").withColumns(extra_cols)
    expected = [(1, text_a), (None, text_a), (4, None)]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, *["mine"] * 4) for row in expected]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_higher_recall_and_lower_thresholds_require_more_trees():
    assert num_trees_for_recall(1.0, 0.9999) == 1
    assert (
        num_trees_for_recall(0.85, 0.9)
        < num_trees_for_recall(0.85, 0.9999)
        < num_trees_for_recall(0.7, 0.9999)
    )
    with pytest.raises(ValueError):
        num_trees_for_recall(0.8, 1.0)
