"""Check that the trained models outperform simple baselines on held-out employees."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import lit, spark_partition_id

from staffmart.errors import ConvergenceError
from staffmart.functions.workforce import is_replaced
from staffmart.models import imputation, replacement_risk, scorecard
from staffmart.models.scorecard import fit_scorecards
from staffmart.queries import QUERIES
from staffmart.schema import JOB_STATUSES
from staffmart.sources.tables import read_distinct_records
from tests.support import make_df, make_record


def split(scored_df, label_col: str, labels) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split the labelled records into training and held-out pandas DataFrames."""
    pdf = scored_df.toArrow().to_pandas()
    assert pdf.held_out.equals(pdf.employee_id.str.endswith(("0", "1"), na=False))
    labelled_pdf = pdf[pdf[label_col].isin(labels)]
    return labelled_pdf[~labelled_pdf.held_out], labelled_pdf[labelled_pdf.held_out]


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_replacement_risk_is_calibrated_and_beats_automation_risk_baseline(
    spark, sample_dir
):
    scored_df = QUERIES["replacement_risk_model"](spark, sample_dir)
    train_pdf, test_pdf = split(scored_df, "job_status", JOB_STATUSES)
    replaced = test_pdf.job_status == "Replaced"
    rates = (
        (train_pdf.job_status == "Replaced").groupby(train_pdf.automation_risk).mean()
    )
    baseline_auc = area_under_roc(
        test_pdf.automation_risk.map(rates).fillna(replaced.mean()), replaced
    )
    auc = area_under_roc(test_pdf.replacement_risk, replaced)
    assert auc >= baseline_auc + 0.03
    assert test_pdf.replacement_risk.mean() == pytest.approx(replaced.mean(), abs=0.02)
    assert replacement_risk.evaluate_risk_scores(scored_df)[
        "area_under_roc"
    ] == pytest.approx(auc, abs=1e-3)


def test_status_classifier_meets_accuracy_and_recall_thresholds(spark, sample_dir):
    scored_df = QUERIES["job_status_classifier"](spark, sample_dir)
    _, test_pdf = split(scored_df, "job_status", JOB_STATUSES)
    is_correct = test_pdf.job_status == test_pdf.predicted_status
    assert (
        is_correct.mean()
        >= test_pdf.job_status.value_counts(normalize=True).max() + 0.15
    )
    assert is_correct.groupby(test_pdf.job_status).mean().min() >= 0.5
    confusion_matrix = (
        test_pdf.groupby(["job_status", "predicted_status"]).size().to_dict()
    )
    assert imputation.status_confusion_matrix(scored_df) == confusion_matrix


def test_training_partitions_scale_with_example_count(spark, monkeypatch):
    original_fit = LogisticRegression.fit
    partition_sizes = []

    def spy_fit(estimator, train_df, params):
        partition_sizes.extend(
            size for _, size in train_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, train_df, params)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr(scorecard, "_EXAMPLES_PER_TASK", 100)
    rows = [
        make_record(f"E{n}x", job_status=status, industry=status)
        for n, status in enumerate(JOB_STATUSES * 200)
    ]
    scored_df = imputation.predict_status(make_df(spark, rows).coalesce(1))
    assert partition_sizes == [100] * 6
    assert scored_df.where("predicted_status = job_status").count() == 600


def test_predicted_satisfaction_beats_mean_baseline(spark, sample_dir):
    scored_df = QUERIES["satisfaction_imputation"](spark, sample_dir)
    train_pdf, test_pdf = split(scored_df, "job_satisfaction", range(1, 11))

    def rmse(predicted) -> float:
        return np.sqrt(np.mean((predicted - test_pdf.job_satisfaction) ** 2))

    assert rmse(test_pdf.predicted_satisfaction) <= 0.9 * rmse(
        train_pdf.job_satisfaction.mean()
    )
    reported_rmse = imputation.satisfaction_error(scored_df)["error"]
    assert reported_rmse == pytest.approx(rmse(test_pdf.predicted_satisfaction))


@pytest.mark.parametrize(
    ("predict", "valid"),
    [
        (replacement_risk.score_risk, "replacement_risk BETWEEN 0 AND 1"),
        (imputation.predict_status, f"predicted_status IN {JOB_STATUSES}"),
        (imputation.predict_satisfaction, "predicted_satisfaction BETWEEN 1 AND 10"),
    ],
)
def test_edge_case_records_get_valid_predictions(spark, awkward_dir, predict, valid):
    for df in (
        read_distinct_records(spark, awkward_dir),
        make_df(spark, [make_record(), {}]),
    ):
        assert predict(df).where(valid).count() == df.count()


@pytest.mark.parametrize(
    ("predict", "neutral"),
    [
        (replacement_risk.score_risk, 0.5),
        (imputation.predict_status, "Unchanged"),
        (imputation.predict_satisfaction, 5.5),
    ],
)
def test_held_out_records_are_excluded_from_training(spark, predict, neutral, caplog):
    held_out = [
        make_record(emp_id, job_status="Replaced", job_satisfaction=1)
        for emp_id in ("E10", "E21")
    ]
    assert [row[-1] for row in predict(make_df(spark, held_out)).collect()] == [
        neutral
    ] * 2
    assert "no labelled records" in caplog.text


def test_explanations_identify_top_risk_factor(spark):
    rows = [make_record(f"S{n}", age=20 + n % 7) for n in range(400)] + [
        make_record(f"R{n}", age=20 + n % 7, job_role="Typist", job_status="Replaced")
        for n in range(60)
    ]
    top_factors = (
        replacement_risk.explain_risk(make_df(spark, rows)).where("place = 1").collect()
    )
    assert sorted(row.employee_id for row in top_factors) == sorted(
        f"R{n}" for n in range(60)
    )
    assert {(row.attribute, row.value) for row in top_factors} == {
        ("job_role", "Typist")
    }
    assert min(row.odds_factor for row in top_factors) > 5


def test_risk_model_distinguishes_high_cardinality_roles(spark):
    rows = [
        make_record(
            f"E{role}-{n}",
            job_role=f"Role {role}",
            job_status=JOB_STATUSES[role % 2 * 2],
        )
        for role in range(5000)
        for n in range(1, 6)
    ]
    _, test_pdf = split(
        replacement_risk.score_risk(make_df(spark, rows)), "job_status", JOB_STATUSES
    )
    assert len(test_pdf) == 5000
    assert (
        area_under_roc(test_pdf.replacement_risk, test_pdf.job_status == "Replaced")
        == 1
    )


def test_fit_scorecards_raises_when_not_converged(edge_records):
    estimator = LogisticRegression(maxIter=1)
    feature_cols = ("job_role", "age")
    with pytest.raises(ConvergenceError):
        fit_scorecards(
            estimator,
            edge_records,
            lit(True),
            feature_cols,
            is_replaced(),
            penalty=0.1,
            classes=2,
        )
