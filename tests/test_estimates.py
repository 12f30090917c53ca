"""Test that sketches and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from staffmart.history import headcount
from staffmart.queries import QUERIES
from staffmart.reports.composition import stratified_sample
from staffmart.reports.pay_change import pay_inequality
from staffmart.sources.tables import read_distinct_records, read_raw_snapshots
from tests.support import assert_same_rows, make_df, make_record, collect_rows, run_sql


@pytest.fixture(params=["awkward", "large"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_approx_headcount_is_within_five_percent(spark, data_dir):
    exact = run_sql(
        """
        SELECT day.snapshot_date, day.industry,
            count(DISTINCT employee_id) FILTER (seen.snapshot_date = day.snapshot_date),
            count(DISTINCT employee_id)
        FROM (
            SELECT DISTINCT snapshot_date, industry FROM workforce_snapshots
            WHERE employee_id IS NOT NULL
        ) AS day
        JOIN workforce_snapshots seen ON seen.industry IS NOT DISTINCT FROM day.industry
            AND seen.snapshot_date <= day.snapshot_date
        GROUP BY ALL
        """,
        data_dir,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(QUERIES["approx_headcount"](spark, data_dir))
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in collect_rows(exact)
    }


def test_stored_sketches_estimate_headcount_for_date_range(
    spark, awkward_dir, tmp_path
):
    snapshots_df = read_raw_snapshots(spark, awkward_dir)
    period = (date(2024, 2, 27), date(2024, 3, 3))
    estimates_df = headcount.headcount_between(
        headcount.store_sketches(snapshots_df, str(tmp_path)), *period
    )
    exact_df = (
        snapshots_df.filter(
            col("snapshot_date").between(*period) & isnotnull("employee_id")
        )
        .groupBy("industry")
        .agg(count_distinct("employee_id"))
    )
    assert dict(collect_rows(estimates_df)) == pytest.approx(
        dict(collect_rows(exact_df)), abs=2
    )


def test_salary_quantile_rank_error_is_within_one_percent(spark, data_dir):
    statement = """
        SELECT job_role, list(salary_after_ai ORDER BY salary_after_ai)
        FROM (SELECT DISTINCT * FROM workforce_records)
        WHERE isfinite(salary_after_ai)
        GROUP BY job_role
    """
    salaries = dict(collect_rows(run_sql(statement, data_dir)))
    estimates = collect_rows(QUERIES["approx_salary_quantiles"](spark, data_dir))
    assert len(estimates) == len(salaries)
    for role, size, *quantiles in estimates:
        assert size == len(salaries[role])
        assert quantiles == sorted(quantiles)
        for probability, quantile in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            lower_rank = bisect_left(salaries[role], quantile)
            upper_rank = bisect_right(salaries[role], quantile)
            assert lower_rank < upper_rank
            assert lower_rank <= (probability + 0.01) * size + 1
            assert upper_rank >= (probability - 0.01) * size - 1


def test_stratified_sample_covers_all_strata_and_ignores_row_order(spark, awkward_dir):
    records_df = read_distinct_records(spark, awkward_dir)
    sample_df = stratified_sample(records_df)
    stratum_counts = Counter(collect_rows(records_df.select("industry", "job_status")))
    assert_same_rows(
        sample_df.groupBy("industry", "job_status", "stratum_records").agg(
            count("*"), F.sum("sample_weight")
        ),
        [
            (*stratum, size, min(size, 20), size)
            for stratum, size in stratum_counts.items()
        ],
    )
    assert sample_df.select(*records_df.columns).exceptAll(records_df).isEmpty()
    assert_same_rows(stratified_sample(records_df.repartition(5)), sample_df)


def test_stratified_sample_is_uniform_and_varies_with_seed(spark):
    rows = [
        make_record(f"E{age}", age=age, industry=str(n))
        for n in range(100)
        for age in range(100)
    ]
    records_df = make_df(spark, rows)
    samples = [stratified_sample(records_df, seed=seed) for seed in (0, 1)]
    age_histograms = [
        Counter(collect_rows(sample_df.selectExpr("age div 25")))
        for sample_df in samples
    ]
    assert age_histograms[0] != age_histograms[1]
    assert all(
        list(counts.values()) == pytest.approx([500] * 4, abs=70)
        for counts in age_histograms
    )


def test_gini_matches_pairwise_difference_formula(spark):
    salaries = [0.0, 10.0, 10.0, 35.5, 80.0, 1000.0]
    records_df = make_df(
        spark,
        [make_record(salary_before_ai=0.1, salary_after_ai=pay) for pay in salaries],
    )
    abs_diff_sum = sum(abs(a - b) for a in salaries for b in salaries)
    total_row = pay_inequality(records_df).filter("grain = 'total'").first()
    assert total_row.gini_after == pytest.approx(
        abs_diff_sum / (2 * len(salaries) * sum(salaries))
    )
    assert total_row.gini_before == 0
