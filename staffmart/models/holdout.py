"""Train/holdout splitting and holdout evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, floor, lit, right

from staffmart.operators.cleaning import with_salary_change
from staffmart.runtime import materialize_as_table

_SCORE_BINS = 10_000


def prepare_holdout_split(records: DataFrame) -> DataFrame:
    """Add the salary change and ``held_out`` columns, and materialize for reuse during training.

    Ids ending in 0 or 1 are held out, so all of an employee's records are in the same split.
    """
    held_out = right("employee_id", lit(1)).isin("0", "1").eqNullSafe(True)
    return materialize_as_table(
        with_salary_change(records).withColumn("held_out", held_out)
    )


def area_under_roc(
    scored: DataFrame, probability_col: str, is_positive: Column
) -> float | None:
    """Approximate the ROC AUC from a fine-grained histogram of the scores."""
    bins = (
        scored.groupBy(floor(col(probability_col) * _SCORE_BINS))
        .agg(count_if(is_positive), count_if(~is_positive))
        .collect()
    )
    u_statistic = cum_positives = cum_negatives = 0
    for _, positives, negatives in sorted(bins):
        u_statistic += positives * (cum_negatives + negatives / 2)
        cum_positives += positives
        cum_negatives += negatives
    num_pairs = cum_positives * cum_negatives
    return u_statistic / num_pairs if num_pairs else None
