"""Corpus pipeline: language filtering, fuzzy and substring deduplication, mixing, tokenization.

Each stage reads the previous stage's full output. All but the last preserve the document schema.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    length,
    lit,
    size,
    struct,
    when,
)

from staffmart.llm.language import (
    UNDETERMINED,
    fit_profiles,
    identify_languages,
    median_scores_by_language,
)
from staffmart.llm.mixing import plan_mix, expand_mix_plan
from staffmart.llm.near_duplicates import drop_near_duplicates
from staffmart.llm.queries import round_robin_weights, read_table, tokenize_and_verify
from staffmart.llm.repeats import deduplicate_substrings
from staffmart.llm.words import WORD_PATTERN
from staffmart.runtime import materialize_as_table
from staffmart.session import build_session

# Below this score, a text shares little more than its alphabet with any language in the corpus.
MIN_LANGUAGE_SCORE = 0.2
# Another language in the same alphabet scores about a third as high as the profile's own language.
MIN_MEDIAN_SCORE_RATIO = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    A text matches its predicted language if it scores at least half the median score of texts
    labelled with that language. Null ``lang`` values are filled with the prediction.
    """
    profiles = fit_profiles(docs)
    median_scores = broadcast(
        median_scores_by_language(docs, profiles).withColumnRenamed("lang", "lang_pred")
    )
    predictions = identify_languages(_pack_row(docs, "text"), profiles).join(
        median_scores, "lang_pred"
    )
    min_score = greatest(
        col("usual_score") * MIN_MEDIAN_SCORE_RATIO, lit(MIN_LANGUAGE_SCORE)
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return _unpack_row(
        predictions.filter(is_known), lang=coalesce("row.lang", "lang_pred")
    )


def keep_one_per_near_copy_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in earlier documents, update ``n_chars``, and drop emptied documents."""
    deduplicated = deduplicate_substrings(_pack_row(docs, "doc_id", "text"))
    has_removals = size("removed_spans") > 0
    n_chars = when(has_removals, length("text")).otherwise(col("row.n_chars"))
    return _unpack_row(
        deduplicated.filter(~has_removals | col("text").rlike(WORD_PATTERN)),
        n_chars=n_chars,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight to the input word count. Each document appears 0 to 3 times."""
    mix_plan = plan_mix(
        _pack_row(docs, "doc_id", "source", "text"), round_robin_weights(docs)
    )
    return _unpack_row(expand_mix_plan(mix_plan))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each input row as SentencePiece token ids and verify them by decoding."""
    return tokenize_and_verify(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_near_copy_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _pack_row(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's inputs and pack the original columns into a ``row`` struct.

    This avoids name collisions with columns the operator adds. The struct's text is blanked.
    """
    return docs.select(
        *input_columns, struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_row(result: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the columns packed by :func:`_pack_row`, applying the result's text and overrides."""
    row = col("row")
    for name, value in {"text": col("text"), **overrides}.items():
        row = row.withField(name, value)
    return result.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="new folder to store the token ids in as Parquet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)
