"""Test queries on small tables against hand-calculated results."""

import math
from datetime import date

import pytest

from staffmart.queries import QUERIES
from tests.support import (
    EDGE_LINES,
    FEED_START,
    HEADER,
    assert_same_rows,
    make_record,
    write_tables,
)

DAYS = [date(2024, 3, day) for day in (1, 2, 4)]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name: str, records=(), snapshots=(), lines=()):
        landed_file = {
            "file_id": 1,
            "file_name": "a.csv",
            "landed_at": FEED_START,
            "header_line": HEADER,
        }
        tables = {
            "workforce_records": records,
            "workforce_snapshots": snapshots,
            "landed_files": [landed_file],
            "landed_lines": [
                {"line_id": line_id, "file_id": 1, "line_text": text}
                for line_id, text in enumerate(lines)
            ],
        }
        return QUERIES[name](spark, write_tables(tmp_path, tables))

    return run_query


def test_correlation_does_not_overflow_on_extreme_salary(answer):
    rows = [
        make_record(age=20 + n, salary_before_ai=salary)
        for n, salary in enumerate((1, 2, 3, 1e200))
    ]
    result_df = answer(
        "measure_correlations", [*rows, make_record(age=None, salary_before_ai=1e308)]
    )
    pair_df = result_df.filter("measure_a = 'age' AND measure_b = 'salary_before_ai'")
    assert_same_rows(pair_df.select("records", "correlation"), [(4, math.sqrt(0.6))])


def test_daily_etl_reports_row_counts_for_all_four_tables(answer):
    result_df = answer("daily_etl_run", lines=EDGE_LINES).select(
        "table_name", "row_count"
    )
    assert_same_rows(
        result_df,
        [("dim_employee", 6), ("dim_job", 5), ("dim_ai", 4), ("fact_table", 7)],
    )


def test_rebalance_distributes_distinct_records_evenly(answer):
    result_df = answer(
        "rebalance_records", [make_record(f"E{n % 5}") for n in range(9)]
    )
    assert_same_rows(result_df, [(5, 2, 2, 3)])


def test_duplicate_records_do_not_inflate_role_frequency(answer):
    rows = [make_record(f"E{n}", job_role="Clerk") for n in range(10)] + [
        make_record(job_role="Clerc")
    ] * 10
    assert_same_rows(answer("job_role_typos", rows), [("Clerc", "Clerk", 1, 1, 10)])


def test_risk_is_attributed_only_to_industry_with_replacements(answer):
    retained = [make_record(f"S{n}x") for n in range(300)]
    replaced = [
        make_record(f"R{n}x", industry="Mining", job_status="Replaced")
        for n in range(50)
    ]
    result_df = answer("replacement_risk_explanations", retained + replaced).filter(
        "odds_factor > 1.01"
    )
    assert_same_rows(
        result_df.select("place", "attribute", "value"),
        [(1, "industry", "Mining")] * 50,
    )


def test_master_record_is_selected_by_completeness_then_frequency_then_sort_order(
    answer,
):
    rows = [make_record("A", age=None)] * 3 + [make_record("A", age=60)]
    rows += [make_record("B", age=50)] * 2 + [make_record("B", age=20)]
    rows += [make_record("C", age=None), make_record("C", age=40, gender=None)]
    rows += [
        make_record(None),
        make_record(" "),
        make_record("UNKNOWN"),
        make_record("unknown"),
    ]
    result_df = answer("employee_master_job", rows).select(
        "employee_id", "age", "versions"
    )
    assert_same_rows(
        result_df, [("A", 60, 2), ("B", 50, 2), ("C", 40, 2), ("unknown", 35, 1)]
    )


def test_extract_failing_row_count_check_is_not_published(answer):
    sizes = zip(DAYS, (5, 3, 4))
    rows = [
        make_record(f"E{n}", snapshot_date=day)
        for day, size in sizes
        for n in range(size)
    ]
    assert_same_rows(
        answer("gated_daily_runs", snapshots=rows),
        [
            (DAYS[0], 5, "", True, DAYS[0], 5),
            (DAYS[1], 3, "records", False, DAYS[0], 5),
            (DAYS[2], 4, "", True, DAYS[2], 4),
        ],
    )


def test_drift_equals_total_variation_distance(answer):
    industries = zip(
        DAYS, (("Retail", "Mining"), ("Retail", "Retail", "Farming", None))
    )
    rows = [
        make_record(f"E{n}", snapshot_date=day, industry=industry)
        for day, day_industries in industries
        for n, industry in enumerate(day_industries)
    ]
    result_df = answer("snapshot_drift", snapshots=rows).filter("distance > 0")
    assert_same_rows(result_df, [(DAYS[1], "industry", 0.5, 0.25, 1)])


def test_survival_matches_kaplan_meier_estimate(answer):
    status_histories = {"A": "UR", "B": "UU", "C": "UUR", "D": "UUU", "E": "RRR"}
    rows = [
        make_record(
            employee_id,
            snapshot_date=day,
            job_status={"U": "Unchanged", "R": "Replaced"}[status],
        )
        for employee_id, history in status_histories.items()
        for day, status in zip(DAYS, history)
    ]
    result_df = answer("time_to_replacement", snapshots=rows)
    assert_same_rows(
        result_df, [("Low", 1, 4, 1, 1, 3 / 4), ("Low", 3, 2, 1, 1, 3 / 8)]
    )


def test_industry_that_determines_status_yields_perfect_association_and_rules(answer):
    rows = [make_record(f"S{n}") for n in range(15)]
    rows += [
        make_record(f"R{n}", industry="Mining", job_status="Replaced") for n in range(5)
    ]
    assert_same_rows(
        answer("status_association", rows).dropna(), [("industry", 20, 20.0, 1, 1.0)]
    )
    rules_df = answer("replacement_rules", rows)
    assert_same_rows(
        rules_df.filter("conditions = 1"), [("industry=Mining", 1, 5, 5, 1.0, 4.0)]
    )
    assert rules_df.count() == 1 + 6 + math.comb(6, 2)


def test_pay_gap_is_ratio_of_medians(answer):
    salaries = [("Female", 10, 30), ("Female", 30, 50)]
    salaries += [("Male", 1, 2), ("Male", 40, 32), ("Male", 99, 99)]
    rows = [
        make_record(gender=g, salary_before_ai=old, salary_after_ai=new)
        for g, old, new in salaries
    ]
    assert_same_rows(
        answer("gender_pay_gap", rows), [("Retail", "Mid", 2, 3, 0.5, 1.25)]
    )
