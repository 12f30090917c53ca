"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    crc32,
    floor,
    isnull,
    lit,
    octet_length,
    transform,
)

from staffmart.llm.chat import format_conversations
from staffmart.llm.language import fit_profiles, identify_languages
from staffmart.llm.mixing import plan_mix, prose_ratio, word_count
from staffmart.llm.multiprobe import build_hash_index, nearest_by_cosine
from staffmart.llm.near_duplicates import near_duplicate_groups
from staffmart.llm.pieces import encode_pieces
from staffmart.llm.pivot_search import build_pivot_index, top_inner_products
from staffmart.llm.quality import fit_quality_model, score_quality
from staffmart.llm.repeats import deduplicate_substrings
from staffmart.llm.sharding import assign_shards, write_shards
from staffmart.llm.vectors import is_finite
from staffmart.operators.ordering import with_row_number
from staffmart.runtime import materialize_as_table, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source", isnull("source").alias("unnamed")).distinct()
    numbered = with_row_number(sources, ["unnamed", "source"], "number", start=0)
    weight = lit(list(SOURCE_WEIGHTS))[
        (col("number") % len(SOURCE_WEIGHTS)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def tokenize_and_verify(docs: DataFrame) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether its text round-trips."""
    return encode_pieces(docs.select("doc_id", "text")).select(
        "doc_id",
        "token_ids",
        coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens"),
        "round_trip",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines, paragraphs and passages that already occurred earlier in the corpus."""
    deduplicated = deduplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_chars = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduplicated.withColumn("removed_chars", removed_chars)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with a shingle similarity of at least 0.85."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each conversation and add a loss mask that selects the assistant's messages."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the same text."""
    return tokenize_and_verify(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained with one of five folds held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.3).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every 20th vector, quantizing components to 1/64 steps."""
    quantized = transform("embedding", lambda value: floor(64 * value.cast("double")))
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_finite())
        .select("vec_id", quantized.alias("embedding"))
    )
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return top_inner_products(build_pivot_index(vectors), queries, k=20)


def ring_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 16 shards balanced by row count; return each stored row's metadata."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return write_shards(
        assign_shards(docs, shards=16), new_scratch_path(spark, "shards")
    ).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized data mix, over up to 3 epochs."""
    doc_stats = materialize_as_table(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            "source",
            word_count().alias("size"),
            prose_ratio().alias("quality"),
        )
    )
    mix_plan = plan_mix(
        doc_stats, round_robin_weights(doc_stats), col("size"), col("quality")
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5 approximate nearest neighbours by cosine for every 50th vector, via multiprobe LSH."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return nearest_by_cosine(build_hash_index(vectors, k=5), queries)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted with one of four folds held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
