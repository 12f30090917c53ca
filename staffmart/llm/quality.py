"""Document quality classifier: a calibrated two-layer MLP over pooled random-indexing vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from staffmart.llm.arrays import from_list_array, to_list_array
from staffmart.llm.network import MLPClassifier, fit_mlp
from staffmart.llm.random_indexing import (
    POOLED_WIDTH,
    fit_word_vectors,
    pool_word_vectors,
)


class QualityModel(NamedTuple):
    """Word vectors (about 16 MiB regardless of corpus size) and the classifier trained on them."""

    word_vectors: np.ndarray
    network: MLPClassifier


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden_units: int = 32,
    steps: int = 2_000,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on every ``text``, and the classifier on ``quality`` labels by ``doc_id``.

    The classifier is trained on the driver on at most ``max_examples`` labelled documents, sampled
    by a hash of their ids. Labels that are null, are not 0 or 1, or match no document are skipped.
    Multiple labels for one document are averaged. With no valid labels, every score is 0.5.
    """
    word_vectors = fit_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            pool_word_vectors(texts, broadcast_vectors.value).ravel(),
            np.full(len(texts), POOLED_WIDTH),
        )

    sample_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(col("quality").cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", extract_features("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .withColumn("draw", sample_order[0])
        .toArrow()
        .sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    )
    features = from_list_array(examples["features"])[0].reshape(-1, POOLED_WIDTH)
    network = fit_mlp(features, examples["label"].to_numpy(), hidden_units, steps, seed)
    return QualityModel(word_vectors, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is high quality.

    Every row is scored, and identical texts get identical scores. Null text is treated as empty.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.word_vectors)
    network = model.network

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        # Score each row separately so that floating-point rounding does not depend on the batch.
        features = pool_word_vectors(texts, broadcast_vectors.value)[:, None]
        return pa.array(network.probabilities(features).ravel())

    return docs.withColumn("score", score.asNondeterministic()("text"))
