"""Extract composition reports: frequent role and industry pairs, and stratified sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit

from staffmart.functions.rows import row_hash
from staffmart.operators.joins import null_safe_join
from staffmart.operators.ordering import top_n_per_group

_STRATUM_COLUMNS = ("industry", "job_status")


def frequent_role_industry_pairs(
    raw_df: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return the role and industry pairs that account for at least ``min_share`` of raw rows.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    total_rows = raw_df.agg(count("*")).scalar()
    return (
        raw_df.groupBy("job_role", "industry")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") / total_rows >= min_share)
    )


def stratified_sample(
    records: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` records per industry and job status, with sampling weights.

    Selecting the lowest seeded hashes gives every record in a stratum the same probability and
    keeps the sample deterministic regardless of row order or task retries.
    """
    sort_keys = [row_hash(records.columns, seed), *records.columns]
    sample_df = top_n_per_group(records, _STRATUM_COLUMNS, sort_keys, sample_size)
    strata_df = records.groupBy(*_STRATUM_COLUMNS).agg(
        count("*").alias("stratum_records")
    )
    weight = col("stratum_records") / least("stratum_records", lit(sample_size))
    return null_safe_join(sample_df, strata_df, _STRATUM_COLUMNS).select(
        *records.columns, "stratum_records", weight.alias("sample_weight")
    )
