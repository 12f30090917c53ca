"""Encode dirty attributes as low-dimensional features, regardless of cardinality.

Numeric attributes are quantile-binned, with bin 0 for missing and non-finite values. This lets a
model fit nonlinear effects and makes it robust to outliers such as a salary entered in cents.
Categorical attributes are target-encoded as the deviation of the category's training mean from the
global mean. Each category has its own row in the encoding table; rare categories are shrunk toward
0 and unseen ones are encoded as 0.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    when,
)

from staffmart.functions.numbers import finite_or_null, is_finite
from staffmart.operators.joins import lookup_join_for
from staffmart.runtime import pin

_BINS = 16
# Smoothing strength: each category gets this many pseudo-observations at the global mean.
_PRIOR_RECORDS = 30


@dataclass(frozen=True)
class Feature:
    """An attribute as a sparse vector of length ``size``, with sorted (index, value) ``entries``."""

    attribute: str
    entries: Sequence[tuple[Column, Column]]
    size: int


def target_encode(
    records: DataFrame,
    train_df: DataFrame,
    columns: Sequence[str],
    targets: Sequence[Column],
    link_fn: Callable[[Column], Column],
) -> tuple[DataFrame, list[Feature]]:
    """Encode each category as its smoothed mean of each target minus the global mean.

    ``link_fn`` is applied to both means first. Returns the encoded records and their features.
    """
    global_means = train_df.agg(*map(avg, targets)).first()
    effects = []
    for index, mean in enumerate(global_means):
        smoothed_sum = F.sum(col("targets")[index]) + _PRIOR_RECORDS * mean
        effects.append(
            link_fn(smoothed_sum / (count("*") + _PRIOR_RECORDS)) - link_fn(lit(mean))
        )
    encodings = pin(
        train_df.select(*columns, array(*targets).alias("targets"))
        .unpivot("targets", list(columns), "attribute", "label")
        .groupBy("attribute", "label")
        .agg(array(*effects).alias("effects"))
    )

    join, features = lookup_join_for(encodings), []
    for name in columns:
        lookup_df = encodings.filter(col("attribute") == name).select(
            "label", "effects"
        )
        records = join(records, lookup_df.toDF(name, f"{name}_effects"), [name], "left")
        entries = [
            (lit(index), coalesce(col(f"{name}_effects")[index], lit(0.0)))
            for index in range(len(targets))
        ]
        features.append(Feature(name, entries, len(targets)))
    return records, features


def bin_numeric_features(train_df: DataFrame, columns: Sequence[str]) -> list[Feature]:
    """Build one-hot quantile bin features for the numeric columns in a single pass."""
    probabilities = [i / _BINS for i in range(1, _BINS)]
    quantiles = (
        percentile_approx(finite_or_null(name), probabilities, 200) for name in columns
    )
    features = []
    for name, edges in zip(columns, train_df.agg(*quantiles).first()):
        upper_bounds = sorted({*(edges or ()), sys.float_info.max})
        when_clauses = " ".join(
            f"WHEN {name} <= {bound!r}D THEN {n}"
            for n, bound in enumerate(upper_bounds, start=1)
        )
        bin_index = when(is_finite(name), expr(f"CASE {when_clauses} END")).otherwise(0)
        features.append(Feature(name, [(bin_index, lit(1.0))], len(upper_bounds) + 1))
    return features
