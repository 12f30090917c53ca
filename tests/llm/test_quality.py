from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit

from staffmart.llm import queries
from staffmart.llm.network import fit_temperature, fit_mlp
from staffmart.llm.quality import fit_quality_model, score_quality
from staffmart.llm.random_indexing import fit_word_vectors
from tests.llm.support import (
    EDGE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_sample_documents(spark, sample_dir):
    actual = collect_by_id(queries.quality_classifier(spark, sample_dir))
    assert len(actual) == len(read_sample_rows(sample_dir, "documents"))
    for doc_id, row in actual.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if actual[row["doc_id"]].held_out
    ]
    for quality, min_recall in ((0, 0.8), (1, 0.97)):
        predictions = [
            actual[row["doc_id"]].predicted
            for row in labels
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions)


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    labels = points[:, 0] * points[:, 1] > 0
    network = fit_mlp(points[:1500], labels[:1500].astype(float), 16, 1000, seed=0)
    assert np.mean((network.probabilities(points[1500:]) > 0.5) == labels[1500:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_word_vectors_cover_all_rows_regardless_of_partitioning(spark):
    docs_df = make_documents_df(spark, [generate_text(20, seed) for seed in range(30)])
    vectors = fit_word_vectors(docs_df)
    assert np.array_equal(vectors, fit_word_vectors(docs_df.coalesce(1)))
    assert 590 <= vectors[:, 64:].any(axis=1).sum() <= 600


def test_scores_all_rows_with_edge_case_texts_and_labels(spark):
    # Simulate low-quality text by inserting symbols between words.
    texts = [
        generate_text(60, n).replace(" ", "$$$ " if n % 2 else " ") for n in range(120)
    ]
    texts += [generate_text(100_000, 0), *EDGE_TEXTS]
    labels = [(n, 1 - n % 2) for n in range(100)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 0),
    ]
    docs_df = make_documents_df(spark, texts)
    docs_df = docs_df.union(docs_df).withColumns(
        {"score": lit("mine"), "label": lit("mine")}
    )
    model = fit_quality_model(
        docs_df, table(spark, labels, LABELS_SCHEMA), max_examples=80, steps=300
    )
    actual = score_quality(docs_df, model).collect()
    assert (
        len(actual)
        == 2 * len(texts)
        == 2 * len({(row.doc_id, row.score) for row in actual})
    )
    scores = {row.doc_id: row.score for row in actual}
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[n] > 0.5 for n in range(100, 120)] == [True, False] * 10
    assert scores[121] == scores[122]


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    actual = score_quality(make_documents_df(spark, EDGE_TEXTS), model).collect()
    assert {row.score for row in actual} == {0.5}
    assert score_quality(make_documents_df(spark, []), model).isEmpty()
