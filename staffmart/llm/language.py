"""Language identification using rank-order character n-gram profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile ranks the most
frequent n-grams of one to three characters, including word boundaries. Each text is assigned the
language whose profile has the smallest out-of-place distance from its own.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    median,
    sort_array,
    struct,
)

from staffmart.llm.arrays import text_slices
from staffmart.llm.columns import with_struct_fields
from staffmart.operators.ordering import top_n_per_group
from staffmart.runtime import create_local_df

UNDETERMINED = "und"

_CODE_POINT_BITS = 21
_WORD_BOUNDARY = ord(" ")
_PREDICTION = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


class LanguageProfiles(NamedTuple):
    """``ranks[i, j]`` is the rank of ``ngrams[i]`` in ``languages[j]``, or -1 if absent."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int


def fit_profiles(
    docs_df: DataFrame, size: int = 1000, max_languages: int = 250
) -> LanguageProfiles:
    """Fit a profile of the top ``size`` n-grams per ``lang`` on the full ``text`` of all rows.

    Rows with a null language or no letters are ignored, duplicate rows are all counted, and
    frequency ties are broken by code point order. Profiles are broadcast to every executor, so
    exceeding ``max_languages`` raises ``ValueError``.
    """
    counts_df = (
        docs_df.select("lang", "text")
        .dropna()
        .mapInArrow(_count_ngrams, "lang string, ngram long, count long")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    top_df = top_n_per_group(counts_df, ["lang"], [desc("count"), "ngram"], size)
    ranked_ngrams = sort_array(collect_list(struct("place", "ngram")))["ngram"]
    profiles = dict(
        top_df.groupBy("lang")
        .agg(ranked_ngrams)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"the column lang holds more than {max_languages} languages")

    ngrams = np.array(sorted(set().union(*profiles.values())), np.int64)
    ranks = np.full((len(ngrams), len(profiles)), -1, np.min_scalar_type(-size))
    for lang_idx, profile in enumerate(profiles.values()):
        ranks[np.searchsorted(ngrams, profile), lang_idx] = np.arange(len(profile))
    return LanguageProfiles(list(profiles), ngrams, ranks, size)


def identify_languages(docs_df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict the language of the full ``text``, adding or replacing ``lang_pred`` and ``score``.

    The score is 1 minus the out-of-place distance normalized by its maximum, so a text that shares
    no n-grams with the profile scores 0. Ties go to the language that sorts first. The result is
    ``und`` with a score of 0 if the text is null, it has no letters, or ``profiles`` is empty.
    """
    profiles_bc = docs_df.sparkSession.sparkContext.broadcast(tuple(profiles))

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        model = LanguageProfiles(*profiles_bc.value)
        return pa.array(
            [_predict_language(text.as_py() or "", model) for text in texts],
            _PREDICTION,
        )

    return with_struct_fields(docs_df, identify.asNondeterministic()("text"))


def median_scores_by_language(
    docs_df: DataFrame, profiles: LanguageProfiles
) -> DataFrame:
    """Return the median score (``usual_score``) per fitted ``lang``, over texts with letters.

    Scores are rounded to three decimal places to limit the distinct values held in memory.
    """
    labelled_df = docs_df.select("lang", "text").filter(
        col("lang").isin(profiles.languages)
    )
    medians_df = (
        identify_languages(labelled_df, profiles)
        .filter(col("lang_pred") != UNDETERMINED)
        .groupBy("lang")
        .agg(median(F.round("score", 3)))
    )
    return create_local_df(
        docs_df.sparkSession, medians_df.collect(), "lang string, usual_score double"
    )


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text, each packed into one integer, and their counts."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<U1")
    is_letter = np.char.isalpha(characters)
    code_points = np.where(is_letter, characters.view("<u4"), _WORD_BOUNDARY).astype(
        np.int64
    )
    unigrams = code_points << 2 * _CODE_POINT_BITS
    bigrams = unigrams[:-1] | code_points[1:] << _CODE_POINT_BITS
    trigrams = bigrams[:-1] | code_points[2:]
    ngrams = [
        unigrams[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for text_slice in text_slices(texts):
                ngrams, counts = _ngram_counts(" ".join(texts[text_slice].to_pylist()))
                columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "ngram", "count"])


def _predict_language(text: str, profiles: LanguageProfiles) -> tuple[str, float]:
    ngrams, counts = _ngram_counts(text)
    if not len(ngrams) or not profiles.languages:
        return UNDETERMINED, 0.0
    top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: profiles.size]]
    ngram_idx = np.minimum(
        np.searchsorted(profiles.ngrams, top_ngrams), len(profiles.ngrams) - 1
    )
    ranks = profiles.ranks[ngram_idx].T
    in_profile = (ranks >= 0) & (profiles.ngrams[ngram_idx] == top_ngrams)
    distances = np.where(
        in_profile, np.abs(ranks - np.arange(len(top_ngrams))), profiles.size
    ).sum(axis=1)
    best_idx = distances.argmin()
    return profiles.languages[best_idx], 1 - distances[best_idx] / (
        len(top_ngrams) * profiles.size
    )
