"""Clean and enrich raw employee records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from staffmart.functions import workforce

# Defaults for missing values, by column. No other column is filled.
FILL_DEFAULTS = {"productivity_change_pct": 0, "job_satisfaction": 0}


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns. Null equals null and NaN equals NaN.

    Duplicates are partially aggregated before the shuffle and rows are partitioned by all columns,
    so neither a heavily duplicated row nor a frequent id causes skew.
    """
    return df.distinct()


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, float | str] = FILL_DEFAULTS
) -> DataFrame:
    """Replace null and NaN in the given columns with their defaults."""
    return df.fillna(dict(defaults))


def clean(records: DataFrame) -> DataFrame:
    """Deduplicate, then fill missing values. Duplicates created by the fill are kept."""
    return fill_defaults(drop_duplicate_rows(records))


def with_salary_change(records: DataFrame) -> DataFrame:
    """Add ``salary_change`` and ``salary_change_percent``."""
    return records.withColumns(
        {
            "salary_change": workforce.salary_change(),
            "salary_change_percent": workforce.salary_change_percent(),
        }
    )


def with_bands(records: DataFrame, null_label: str | None = None) -> DataFrame:
    """Add ``age_group`` and ``experience_level``."""
    return records.select(
        "*", workforce.age_group(null_label), workforce.experience_level(null_label)
    )


def enrich_distinct(records: DataFrame) -> DataFrame:
    """Fill missing values and add the four derived columns to already deduplicated records."""
    return (
        records.transform(fill_defaults)
        .transform(with_salary_change)
        .transform(with_bands)
    )


def enrich(records: DataFrame) -> DataFrame:
    """Clean raw records and add salary changes and bands for analysis."""
    return enrich_distinct(drop_duplicate_rows(records))
