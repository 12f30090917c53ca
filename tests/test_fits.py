"""Check the iterative and least-squares models against direct solutions on dense matrices."""

import math

import numpy as np
import pytest

from staffmart.definitions import get_definition
from staffmart.errors import ConvergenceError
from staffmart.models import mobility, pay_factors, raking
from staffmart.models.regression import salary_change_regression
from staffmart.models.segments import segment_workforce
from staffmart.queries import QUERIES
from staffmart.runtime import create_local_df
from tests.support import (
    assert_same_rows,
    make_changes_df,
    make_df,
    make_record,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_pay_factors_match_ridge_solution(spark, data_dir):
    query = """
        SELECT job_role, industry, ln(salary_after_ai)
        FROM (SELECT DISTINCT * FROM workforce_records)
        WHERE job_role IS NOT NULL AND industry IS NOT NULL
            AND salary_after_ai > 0 AND isfinite(salary_after_ai)
    """
    rows = collect_rows(run_sql(query, data_dir))
    labels = {}
    index_pairs = [
        [
            labels.setdefault(label, len(labels))
            for label in zip(("job_role", "industry"), row)
        ]
        for row in rows
    ]
    mean = np.mean([row[2] for row in rows])
    gram = np.zeros((len(labels), len(labels)))
    sums = np.zeros(len(labels))
    for pair, row in zip(index_pairs, rows):
        gram[np.ix_(pair, pair)] += 1
        sums[pair] += row[2] - mean
    effects = np.linalg.solve(gram + 10 * np.eye(len(labels)), sums)
    assert_same_rows(
        QUERIES["role_industry_pay_factors"](spark, data_dir),
        [
            (*label, int(gram[i, i]), math.exp(effects[i]))
            for label, i in labels.items()
        ],
    )


def test_role_mobility_matches_stationary_distribution(spark, data_dir):
    query = """
        SELECT lag(job_role) OVER (PARTITION BY employee_id ORDER BY changed_at, change_id) AS old,
            job_role
        FROM (SELECT DISTINCT * FROM workforce_changes)
        WHERE employee_id IS NOT NULL AND job_role IS NOT NULL AND change_type <> 'delete'
        QUALIFY old <> job_role
    """
    transitions = collect_rows(run_sql(query, data_dir))
    roles = sorted({role for pair in transitions for role in pair})
    num_roles = len(roles)
    counts = np.zeros((num_roles, num_roles), dtype=int)
    for from_role, to_role in transitions:
        counts[roles.index(from_role), roles.index(to_role)] += 1
    outflow = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        outflow > 0,
        0.85 * counts / np.maximum(outflow, 1) + 0.15 / num_roles,
        1 / num_roles,
    )
    shares = np.linalg.solve(
        np.eye(num_roles) - transition_matrix.T + 1, np.ones(num_roles)
    )
    assert_same_rows(
        QUERIES["role_mobility_rank"](spark, data_dir),
        zip(
            roles,
            counts.sum(axis=0).tolist(),
            counts.sum(axis=1).tolist(),
            shares.tolist(),
        ),
    )


def test_regression_matches_ordinary_least_squares(spark, data_dir):
    query = f"""
        SELECT 1, years_experience, ai_adoption_level = 'Medium', ai_adoption_level = 'High',
            automation_risk = 'Medium', automation_risk = 'High', upskilling_required = 'Yes',
            percent
        FROM ({get_definition("reports.records_with_percent")})
        WHERE percent IS NOT NULL AND years_experience IS NOT NULL
            AND ai_adoption_level IN ('Low', 'Medium', 'High')
            AND automation_risk IN ('Low', 'Medium', 'High')
            AND upskilling_required IN ('Yes', 'No')
    """
    data = np.array(collect_rows(run_sql(query, data_dir)), dtype=float)
    design_matrix, target = data[:, :-1], data[:, -1]
    pseudoinverse = np.linalg.pinv(design_matrix)
    coefficients = pseudoinverse @ target
    residual_variance = np.sum((target - design_matrix @ coefficients) ** 2) / (
        len(data) - 7
    )
    _, *actual = zip(
        *collect_rows(QUERIES["salary_change_regression"](spark, data_dir))
    )
    assert actual[0] == pytest.approx(tuple(coefficients))
    assert actual[1] == pytest.approx(
        tuple(np.sqrt(residual_variance * np.sum(pseudoinverse**2, axis=1)))
    )
    assert set(actual[2]) == {len(data)}


@pytest.mark.parametrize("size", [0, 5, 30])
def test_rank_deficient_regression_returns_null_estimates(spark, size):
    collinear_df = make_df(
        spark, [make_record(years_experience=years) for years in range(size)]
    )
    assert [
        row[1:] for row in collect_rows(salary_change_regression(collinear_df))
    ] == [(None, None, size)] * 7


def test_model_results_match_with_broadcast_disabled(spark, configure):
    records_df = make_df(
        spark,
        [
            make_record(job_role="Clerk", salary_after_ai=30_000.0),
            make_record(industry="Mining", age=20, salary_after_ai=90_000.0),
            make_record(industry=None, ai_adoption_level="Low"),
            make_record(ai_adoption_level="Low", education_level=None),
        ],
    )
    transitions_df = create_local_df(
        spark,
        [("a", "b", 3), ("a", "c", 1), ("b", "a", 1)],
        "from_role string, to_role string, moves bigint",
    )

    def fit_all() -> list[list[tuple]]:
        return [
            collect_rows(raking.adoption_weights(records_df, sweeps=1)),
            collect_rows(pay_factors.role_industry_factors(records_df)),
            collect_rows(
                mobility.stationary_role_distribution(transitions_df, tolerance=0.02)
            ),
        ]

    broadcast_results = fit_all()
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for actual, expected in zip(fit_all(), broadcast_results):
        assert_same_rows(actual, expected)


def test_raking_matches_row_level_reference_after_twenty_sweeps(spark):
    choices = (
        ("Low", "High"),
        ("Mining", "Retail", None),
        ("Master", None),
        (25, 40, 60),
    )
    rng = np.random.default_rng(0)
    people = [
        tuple(values[rng.integers(len(values))] for values in choices)
        for _ in range(14)
    ]
    weights = np.ones(len(people))
    for margin in (1, 2, 3) * 20:
        for level, value in {(person[0], person[margin]) for person in people}:
            in_level = np.array([person[0] == level for person in people])
            has_value = np.array([person[margin] == value for person in people])
            in_cell = in_level & has_value
            weights[in_cell] *= (
                in_level.sum() * has_value.mean() / weights[in_cell].sum()
            )
    columns = ("ai_adoption_level", "industry", "education_level", "age")
    age_groups = {25: "Young", 40: "Mid", 60: "Senior"}
    assert_same_rows(
        raking.adoption_weights(
            make_df(spark, [dict(zip(columns, person)) for person in people])
        ),
        [
            (*p[:3], age_groups[p[3]], people.count(p), w)
            for p, w in dict(zip(people, weights)).items()
        ],
    )


def test_segmentation_raises_when_not_converged(spark):
    rows = [make_record(work_hours_per_week=float(hours**2)) for hours in range(40)]
    with pytest.raises(ConvergenceError):
        segment_workforce(make_df(spark, rows), max_passes=1)


def test_models_return_empty_results_for_empty_input(spark):
    empty_df = make_df(spark, [])
    assert pay_factors.role_industry_factors(empty_df).isEmpty()
    assert raking.adoption_weights(empty_df, sweeps=2).isEmpty()
    assert segment_workforce(empty_df).isEmpty()
    assert mobility.stationary_role_distribution(
        mobility.count_role_transitions(make_changes_df(spark))
    ).isEmpty()


def test_segments_converge_and_beat_mean_split_inertia(spark, data_dir):
    result_df = QUERIES["workforce_segments"](spark, data_dir).drop("employee_id")
    data = np.array(collect_rows(result_df))
    points, segments = data[:, :4], data[:, 4].astype(int)
    points[:, 1] = np.log(points[:, 1])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            points[labels == k].var(axis=0).sum() * np.sum(labels == k)
            for k in set(labels)
        )

    assert set(segments) == set(range(8))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_centroid == segments) >= 0.95
    assert compute_inertia(segments) <= compute_inertia((points[:, :3] > 0) @ [1, 2, 4])


@pytest.mark.parametrize("distinct_points", [3, 9])
def test_segment_count_equals_distinct_points_up_to_limit(spark, distinct_points):
    rows = [
        make_record(work_hours_per_week=0.1 * hours) for hours in range(distinct_points)
    ] * 3
    result_df = segment_workforce(make_df(spark, rows)).select(
        "work_hours_per_week", "segment"
    )
    assignments = set(collect_rows(result_df))
    assert len(assignments) == distinct_points
    assert len({segment for _, segment in assignments}) == min(distinct_points, 8)
