"""Predict and explain job replacement risk from pre-outcome features."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from staffmart.functions.workforce import is_replaced
from staffmart.models import holdout
from staffmart.models.scorecard import Scorecard, fit_scorecards
from staffmart.runtime import pin
from staffmart.schema import JOB_STATUSES

log = logging.getLogger(__name__)

PRE_OUTCOME_FEATURES = (
    "age",
    "education_level",
    "job_role",
    "industry",
    "years_experience",
    "ai_adoption_level",
    "automation_risk",
    "upskilling_required",
    "salary_before_ai",
)


def score_risk(records: DataFrame) -> DataFrame:
    """Compute ``replacement_risk`` for every record and log the holdout metrics."""
    scored = pin(
        _with_risk(*_fit(records)).select(
            "employee_id",
            "automation_risk",
            "job_status",
            "held_out",
            "replacement_risk",
        )
    )
    log.info("replacement risk on held-out records: %s", evaluate_risk_scores(scored))
    return scored


def evaluate_risk_scores(scored: DataFrame) -> dict[str, float | None]:
    """Compute calibration metrics and ROC AUC on labelled holdout records."""
    holdout_df = scored.filter(col("held_out") & col("job_status").isin(*JOB_STATUSES))
    calibration = holdout_df.agg(
        count("*").alias("records"),
        avg("replacement_risk").alias("mean_risk"),
        avg(is_replaced().cast("double")).alias("replaced_share"),
    ).first()
    auc = holdout.area_under_roc(holdout_df, "replacement_risk", is_replaced())
    return calibration.asDict() | {"area_under_roc": auc}


def explain_risk(
    records: DataFrame, min_risk: float = 0.2, max_reasons: int = 3
) -> DataFrame:
    """Return the top risk-increasing attributes for each record scoring at least ``min_risk``.

    The log-odds are additive with one term per attribute, so the attribution is exact.
    ``odds_factor`` is the odds ratio of replacement for the record's value, relative to that
    attribute's mean log-odds contribution across all records.
    """
    scorecard, encoded = _fit(records)
    scored = _with_risk(scorecard, encoded)
    top_effects = F.slice(
        sort_array(_effects(scorecard, scored), asc=False), 1, max_reasons
    )
    exploded = posexplode(when(col("replacement_risk") >= min_risk, top_effects))
    return (
        scored.select(
            "employee_id", "replacement_risk", exploded.alias("index", "effect")
        )
        .filter(col("effect.odds_factor") > 1)
        .select(
            "employee_id",
            "replacement_risk",
            (col("index") + 1).alias("place"),
            "effect.attribute",
            "effect.value",
            "effect.odds_factor",
        )
    )


def _fit(records: DataFrame) -> tuple[Scorecard, DataFrame]:
    """Fit a scorecard for the log-odds of replacement and return it with the encoded records."""
    encoded, (scorecard,) = fit_scorecards(
        LogisticRegression(family="binomial", maxIter=1000, tol=1e-4),
        holdout.prepare_holdout_split(records),
        ~col("held_out") & col("job_status").isin(*JOB_STATUSES),
        PRE_OUTCOME_FEATURES,
        is_replaced(),
        penalty=8.0,
        classes=2,
    )
    return scorecard, encoded


def _with_risk(scorecard: Scorecard, records: DataFrame) -> DataFrame:
    """Add an ``<attribute>_points`` column per attribute and the resulting ``replacement_risk``."""
    points = {f"{name}_points": value for name, value in scorecard.points().items()}
    log_odds = sum(map(col, points), lit(scorecard.intercept))
    return records.withColumns(points).withColumn(
        "replacement_risk", 1 / (1 + exp(-log_odds))
    )


def _effects(scorecard: Scorecard, scored: DataFrame) -> Column:
    """Build an array column with the odds factor, name and value of each attribute."""
    points = {
        feature.attribute: col(f"{feature.attribute}_points")
        for feature in scorecard.features
    }
    baselines = scored.agg(array(*map(avg, points.values()))).first()[0]
    effects = (
        struct(exp(contribution - baseline), lit(name), col(name).cast("string"))
        for (name, contribution), baseline in zip(points.items(), baselines)
    )
    fields = "odds_factor double, attribute string, value string"
    return array(*effects).cast(f"array<struct<{fields}>>")
