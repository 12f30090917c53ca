import math

import pytest

from staffmart.functions.workforce import band
from staffmart.operators.cleaning import clean, enrich, with_bands
from staffmart.operators.frames import checksum, describe_schema, preview
from staffmart.quality.records import (
    rule_violations,
    cleaning_summary,
    quarantine_records,
)
from staffmart.reports import overview
from tests.support import assert_same_rows, make_df, make_record, collect_rows


def test_enrich_derives_columns_for_edge_records(edge_records):
    enriched_df = enrich(edge_records).select(
        "employee_id",
        "salary_change",
        "salary_change_percent",
        "age_group",
        "experience_level",
    )
    assert_same_rows(
        enriched_df,
        [
            ("E1", 5000.0, 10.0, "Young", "Junior"),
            ("E2", -10000.0, -25.0, "Mid", "Mid"),
            ("E3", 1000.0, None, "Mid", "Mid"),
            ("E4", None, None, "Senior", "Senior"),
            ("E5", 0.0, 0.0, "Senior", "Senior"),
            ("E6", 5000.0, 25.0, "Mid", "Junior"),
            ("E6", 5000.0, 25.0, "Mid", "Junior"),
        ],
    )


def test_deduplicates_before_filling_missing_values(spark):
    values = (None, None, math.nan, math.nan, 0.0, -0.0)
    raw_df = make_df(
        spark, [make_record(productivity_change_pct=value) for value in values]
    )
    assert collect_rows(clean(raw_df).select("productivity_change_pct")) == [(0.0,)] * 3
    assert collect_rows(cleaning_summary(raw_df)) == [(6, 3, 3, 2, 0, 2, 0)]


def test_with_bands_applies_null_label(spark):
    banded_df = with_bands(
        make_df(spark, [make_record(age=None)]), null_label="Unknown"
    )
    assert collect_rows(banded_df.select("age_group", "experience_level")) == [
        ("Unknown", "Mid")
    ]


@pytest.mark.parametrize(("bounds", "labels"), [((1, 2), "ab"), ((2, 1), "abc")])
def test_band_rejects_invalid_bounds_or_labels(bounds, labels):
    with pytest.raises(ValueError, match="banding"):
        band("age", bounds, labels)


def test_overview_of_edge_records(edge_records):
    cleaned_df = clean(edge_records)
    assert collect_rows(overview.row_count(cleaned_df)) == [(7,)]
    assert dict(collect_rows(overview.count_by_status(cleaned_df))) == {
        "Modified": 4,
        "Unchanged": 2,
        "Replaced": 1,
    }
    assert dict(collect_rows(overview.avg_salary_by_industry(cleaned_df))) == {
        "Finance": 26500,
        "Retail": 30000,
        None: 60000,
    }
    assert collect_rows(overview.top_industries(cleaned_df, 2)) == [
        ("Retail", 10.0),
        ("Finance", 3.25),
    ]


def test_preview_and_schema(edge_records):
    assert [row.age for row in preview(edge_records, 3, ["age"]).collect()] == [
        29,
        29,
        30,
    ]
    assert collect_rows(describe_schema(edge_records))[1] == (2, "age", "int", True)


def test_checksum_ignores_row_order_but_not_null_position(spark):
    rows = [make_record(gender=None, education_level="x"), make_record("E3")]
    swapped = [make_record(gender="x", education_level=None), make_record("E3")]
    assert checksum(make_df(spark, rows)) == checksum(make_df(spark, rows[::-1]))
    assert checksum(make_df(spark, rows)) != checksum(make_df(spark, swapped))


def test_lists_all_rule_violations_in_order(spark):
    rows = [
        make_record(
            age=None,
            years_experience=None,
            work_hours_per_week=None,
            salary_after_ai=0.0,
        ),
        make_record(
            "  ",
            job_status="replaced",
            salary_before_ai=0.0,
            age=4,
            work_hours_per_week=169.0,
        ),
    ]
    assert collect_rows(make_df(spark, rows).select(rule_violations())) == [
        ("",),
        ("missing_id,bad_status,bad_salary,bad_age,bad_experience,bad_hours",),
    ]


def test_quarantine_writes_accepted_and_rejected_records(edge_records, tmp_path):
    accepted_df, quarantined_df = quarantine_records(
        edge_records.distinct(), str(tmp_path)
    )
    assert accepted_df.columns == edge_records.columns
    assert accepted_df.count() == 5
    assert_same_rows(
        quarantined_df.select("employee_id", "reasons"),
        [("E3", "bad_salary"), ("E4", "bad_salary")],
    )
