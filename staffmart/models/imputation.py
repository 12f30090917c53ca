"""Models for imputing missing or invalid job status and satisfaction values."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from staffmart.models import holdout
from staffmart.models.scorecard import fit_scorecards
from staffmart.runtime import pin, materialize_as_table
from staffmart.schema import JOB_STATUSES

log = logging.getLogger(__name__)

SATISFACTION_SCALE = (1, 10)

_JOB_AND_OUTCOME_FEATURES = (
    "job_role",
    "industry",
    "years_experience",
    "ai_adoption_level",
    "automation_risk",
    "upskilling_required",
    "salary_after_ai",
    "salary_change_percent",
    "productivity_change_pct",
    "work_hours_per_week",
)


def predict_status(records: DataFrame) -> DataFrame:
    """Compute ``predicted_status`` for every record and log the holdout confusion matrix."""
    statuses = lit(list(JOB_STATUSES))
    encoded, scorecards = fit_scorecards(
        LogisticRegression(family="multinomial", maxIter=1000, tol=1e-3),
        holdout.prepare_holdout_split(records),
        ~col("held_out") & col("job_status").isin(*JOB_STATUSES),
        (*_JOB_AND_OUTCOME_FEATURES, "job_satisfaction"),
        array_position(statuses, col("job_status")) - 1,
        penalty=8.0,
        classes=len(JOB_STATUSES),
    )
    class_scores = [
        struct(scorecard.score().alias("score"), lit(status).alias("status"))
        for scorecard, status in zip(scorecards, JOB_STATUSES)
    ]
    predicted = array_max(array(*class_scores))["status"].alias("predicted_status")
    scored = materialize_as_table(
        encoded.select("employee_id", "job_status", "held_out", predicted)
    )
    log.info(
        "held-out records by known and predicted status: %s",
        status_confusion_matrix(scored),
    )
    return scored


def status_confusion_matrix(scored: DataFrame) -> dict[tuple[str, str], int]:
    """Count labelled holdout records by actual and predicted status."""
    holdout_df = scored.filter(col("held_out") & col("job_status").isin(*JOB_STATUSES))
    counts = holdout_df.groupBy("job_status", "predicted_status").count().collect()
    return {(actual, predicted): count for actual, predicted, count in sorted(counts)}


def predict_satisfaction(records: DataFrame) -> DataFrame:
    """Compute ``predicted_satisfaction`` for every record and log the holdout RMSE."""
    label = col("job_satisfaction")
    encoded, (scorecard,) = fit_scorecards(
        LinearRegression(solver="normal"),
        holdout.prepare_holdout_split(records),
        ~col("held_out") & label.between(*SATISFACTION_SCALE),
        (*_JOB_AND_OUTCOME_FEATURES, "job_status"),
        label,
        penalty=30.0,
        default_score=sum(SATISFACTION_SCALE) / 2,
    )
    lower, upper = (lit(float(bound)) for bound in SATISFACTION_SCALE)
    predicted = least(greatest(scorecard.score(), lower), upper).alias(
        "predicted_satisfaction"
    )
    scored = pin(encoded.select("employee_id", label, "held_out", predicted))
    log.info("satisfaction on held-out records: %s", satisfaction_error(scored))
    return scored


def satisfaction_error(scored: DataFrame) -> dict[str, float | None]:
    """Return the count, RMSE and label standard deviation for labelled holdout records."""
    label = col("job_satisfaction")
    holdout_df = scored.filter(col("held_out") & label.between(*SATISFACTION_SCALE))
    metrics = holdout_df.agg(
        F.count("*").alias("records"),
        sqrt(avg((col("predicted_satisfaction") - label) ** 2)).alias("error"),
        stddev_pop(label).alias("standard_deviation"),
    )
    return metrics.first().asDict()
