import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import lit

from staffmart.llm import queries
from staffmart.llm.language import fit_profiles, identify_languages
from tests.llm.support import collect_by_id, make_documents_df, read_sample_rows, table

SCHEMA = "lang string, text string"

# Synthetic sentences. "twin" duplicates "de", so the two tie on every text.
TRAINING_SAMPLES = [
    ("en", "The weather is nice and the children are playing in the garden."),
    ("en", "There is nothing that they would rather do."),
    ("de", "Das Wetter ist schön und die Kinder spielen im Garten."),
    ("twin", "Das Wetter ist schön und die Kinder spielen im Garten."),
    ("ru", "Погода хорошая, и дети играют в саду."),
]


def build_ngram_profile(text: str, size: int) -> list[str]:
    counts = Counter()
    for word in re.findall(r"[^\W\d_]+", text.lower()):
        counts.update(word)
        for n in (2, 3):
            counts.update(f" {word} "[i : i + n] for i in range(len(word) + 3 - n))
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def test_predictions_match_reference_out_of_place_distance(spark):
    size = 60
    texts = ["the garden is there", "SCHÖNE Kinder!", "дети 123", "語", "they " * 10**5]
    training_rows = [
        *TRAINING_SAMPLES,
        TRAINING_SAMPLES[1],
        (None, "no language"),
        ("xx", None),
        ("digits", "123"),
    ]
    profiles = fit_profiles(table(spark, training_rows, SCHEMA), size)
    assert profiles.languages == ["de", "en", "ru", "twin"]
    docs_df = make_documents_df(spark, [*texts, None, "", "12 ?! 🙂"]).withColumn(
        "score", lit("mine")
    )
    actual = collect_by_id(identify_languages(docs_df, profiles))
    for doc_id, text in enumerate(texts):
        doc_profile, distances = build_ngram_profile(text, size), []
        for language in profiles.languages:
            lang_profile = build_ngram_profile(
                " ".join(text for lang, text in training_rows if lang == language), size
            )
            rank_diffs = (
                abs(lang_profile.index(g) - rank) if g in lang_profile else size
                for rank, g in enumerate(doc_profile)
            )
            distances.append((sum(rank_diffs), language))
        distance, language = min(distances)
        assert actual[doc_id].lang_pred == language
        assert actual[doc_id].score == pytest.approx(
            1 - distance / len(doc_profile) / size
        )
    assert {(actual[n].lang_pred, actual[n].score) for n in (5, 6, 7)} == {("und", 0)}


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_profiles(table(spark, [], SCHEMA))
    assert (
        identify_languages(make_documents_df(spark, ["words"]), profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), profiles).isEmpty()


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError):
        fit_profiles(table(spark, TRAINING_SAMPLES, SCHEMA), max_languages=3)


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    actual = collect_by_id(queries.language_id(spark, sample_dir))
    docs = read_sample_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert len(actual) == len(docs)
    assert {id_ for id_ in actual if actual[id_].held_out} == {
        doc["doc_id"] for doc in held_out
    }
    num_correct = sum(
        actual[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    )
    assert num_correct >= 0.99 * len(held_out)
