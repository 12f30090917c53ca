"""Additive models fitted with MLlib on the full training set and scored with column expressions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, ln, struct
from pyspark.sql.types import DoubleType, StructType

from staffmart.errors import ConvergenceError
from staffmart.models.features import Feature, bin_numeric_features, target_encode
from staffmart.runtime import materialize_in_chunks
from staffmart.schema import COLUMN_TYPES

log = logging.getLogger(__name__)

# MLlib keeps a task's examples deserialized throughout training, at many times their stored size.
_EXAMPLES_PER_TASK = 250_000


@dataclass(frozen=True)
class Scorecard:
    """A linear model: an intercept plus the dot product of each feature with its weights."""

    intercept: float
    features: Sequence[Feature] = ()
    weights: Sequence[np.ndarray] = ()

    def points(self) -> dict[str, Column]:
        """Return each attribute's contribution to the score."""
        points = {}
        for feature, weights in zip(self.features, self.weights):
            weights_sql = ", ".join(f"{weight!r}D" for weight in weights.tolist())
            weight_array = expr(f"array({weights_sql})")
            points[feature.attribute] = sum(
                weight_array[i] * value for i, value in feature.entries
            )
        return points

    def score(self) -> Column:
        return sum(self.points().values(), lit(self.intercept))


def fit_scorecards(
    estimator: LogisticRegression | LinearRegression,
    records: DataFrame,
    train_filter: Column,
    attributes: Sequence[str],
    label: Column,
    *,
    penalty: float,
    classes: int = 0,
    default_score: float = 0.0,
) -> tuple[DataFrame, list[Scorecard]]:
    """Fit a scorecard on the records matching ``train_filter``, or one per class if multinomial.

    Returns all records with the encoded columns needed for scoring, and the scorecards. Class
    labels range from 0 to ``classes - 1``. The ridge ``penalty`` applies to the total loss, not the
    per-record mean. An empty training set yields one scorecard that always returns
    ``default_score``. Raises ``ConvergenceError`` if the estimator reaches its iteration limit.
    """
    train_df = records.filter(train_filter)
    num_examples = train_df.count()
    if not num_examples:
        log.warning(
            "no labelled records to learn from; all predictions will be the same"
        )
        return records, [Scorecard(default_score)]

    label = label.cast("double")
    categorical_cols = [name for name in attributes if COLUMN_TYPES[name] == "string"]
    targets = [
        (label == class_index).cast("double") for class_index in range(classes)
    ] or [label]
    link_fn = ln if classes else lambda mean: mean
    records, features = target_encode(
        records, train_df, categorical_cols, targets, link_fn
    )
    features += bin_numeric_features(
        train_df, [name for name in attributes if name not in categorical_cols]
    )

    *offsets, vector_size = accumulate(
        (feature.size for feature in features), initial=0
    )
    entries = [
        (i + offset, value)
        for f, offset in zip(features, offsets)
        for i, value in f.entries
    ]
    params = {
        estimator.regParam: penalty / num_examples,
        estimator.standardization: False,
    }
    model = estimator.fit(
        _build_training_data(records.filter(train_filter), label, entries, vector_size),
        params,
    )
    if model.summary.totalIterations >= estimator.getMaxIter():
        raise ConvergenceError(
            f"the model had not settled after {estimator.getMaxIter()} steps"
        )

    if isinstance(estimator, LinearRegression):
        fitted = [(model.intercept, model.coefficients.toArray())]
    else:
        fitted = zip(
            model.interceptVector.toArray().tolist(), model.coefficientMatrix.toArray()
        )
    return records, [
        Scorecard(intercept, features, np.split(w, offsets[1:]))
        for intercept, w in fitted
    ]


def _build_training_data(
    records: DataFrame,
    label: Column,
    entries: Sequence[tuple[Column, Column]],
    size: int,
) -> DataFrame:
    """Materialize a table of labels and sparse vectors from ``entries`` in ascending index order.

    Writing the vectors directly in MLlib's Parquet layout is several times faster than using its
    encoders, and gives the estimator a compact table to scan on each pass.
    """
    indices, values = zip(*entries)
    sparse_vector = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(size).alias("size"),
        array(*indices).alias("indices"),
        array(*values).alias("values"),
    )
    schema = StructType().add("label", DoubleType()).add("features", VectorUDT())
    examples = records.select(label, sparse_vector).toDF(*schema.names)
    return materialize_in_chunks(examples, _EXAMPLES_PER_TASK, schema)
