"""OLS regression of the salary change percentage on experience and AI exposure."""

from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, var_pop

from staffmart.functions.numbers import sum_or_zero
from staffmart.functions.workforce import comparable_change_percent
from staffmart.runtime import create_local_df, pin
from staffmart.schema import LEVELS

# Maps each indicator variable to the (column, category) it encodes.
_INDICATORS = {
    "adoption_medium": ("ai_adoption_level", "Medium"),
    "adoption_high": ("ai_adoption_level", "High"),
    "risk_medium": ("automation_risk", "Medium"),
    "risk_high": ("automation_risk", "High"),
    "upskilling_yes": ("upskilling_required", "Yes"),
}
_TERMS = ("intercept", "years_experience", *_INDICATORS)


def salary_change_regression(records: DataFrame) -> DataFrame:
    """Return each term's coefficient and classical standard error, or nulls if not estimable.

    Records with identical predictors are aggregated to count, mean and variance in one pass. The
    predictors are integers, so both the Gram matrix and the singularity check are exact.
    """
    cells = pin(_aggregate_cells(records))
    num_terms, weight = len(_TERMS), col("records")
    pairs = list(combinations_with_replacement(range(num_terms), 2))
    sums = cells.agg(
        *(sum_or_zero(weight.cast("decimal(16,0)") * _product(i, j)) for i, j in pairs),
        *(sum_or_zero(weight * col("mean") * col(term)) for term in _TERMS),
    ).first()
    gram = np.zeros((num_terms, num_terms), dtype=object)
    for (i, j), total in zip(pairs, sums):
        gram[i, j] = gram[j, i] = Fraction(total)
    num_records = int(gram[0, 0])

    coefficients = standard_errors = [None] * num_terms
    inverse = _exact_inverse(gram) if num_records > num_terms else None
    if inverse is not None:
        coefficients = (inverse @ np.array(sums[len(pairs) :])).tolist()
        fitted = sum(col(term) * value for term, value in zip(_TERMS, coefficients))
        sum_squared_errors = F.sum(
            weight * (col("variance") + (col("mean") - fitted) ** 2)
        )
        residual_variance = cells.agg(sum_squared_errors).first()[0] / (
            num_records - num_terms
        )
        standard_errors = np.sqrt(residual_variance * inverse.diagonal()).tolist()
    return create_local_df(
        records.sparkSession,
        zip(_TERMS, coefficients, standard_errors, [num_records] * num_terms),
        "term string, coefficient double, standard_error double, records bigint",
    )


def _aggregate_cells(records: DataFrame) -> DataFrame:
    indicators = {
        term: (col(column) == category).cast("int")
        for term, (column, category) in _INDICATORS.items()
    }
    return (
        records.withColumn("percent", comparable_change_percent())
        .dropna(subset=["percent", "years_experience"])
        .filter(
            col("ai_adoption_level").isin(*LEVELS)
            & col("automation_risk").isin(*LEVELS)
        )
        .filter(col("upskilling_required").isin("Yes", "No"))
        .withColumns(indicators | {"intercept": lit(1)})
        .groupBy(*_TERMS)
        .agg(
            count("*").alias("records"),
            avg("percent").alias("mean"),
            var_pop("percent").alias("variance"),
        )
    )


def _product(i: int, j: int) -> Column:
    return col(_TERMS[i]).cast("bigint") * col(_TERMS[j])


def _exact_inverse(gram: np.ndarray) -> np.ndarray | None:
    """Invert a Gram matrix of fractions, or return None if it is singular (iff a pivot is zero)."""
    size = len(gram)
    augmented = np.hstack([gram, np.eye(size, dtype=object)])
    for pivot in range(size):
        if augmented[pivot, pivot] == 0:
            return None
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented = augmented - np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return augmented[:, size:].astype(float)
