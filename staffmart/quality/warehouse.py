"""Star schema checks: table folders, key integrity, length limits and warehouse reconciliation."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    when,
)

from staffmart.errors import MismatchError
from staffmart.functions.numbers import sum_or_zero
from staffmart.operators.frames import row_counts, union_all
from staffmart.operators.star import Star
from staffmart.runtime import create_local_df
from staffmart.schema import (
    DIMENSIONS,
    FACT_TABLE,
    STAR_TABLE_NAMES,
    STAR_TABLES,
    TEXT_LIMITS,
)
from staffmart.sources.star_store import StarStore
from staffmart.sources.warehouse import Warehouse, conform, overlong_columns


def audit_folders(store: StarStore, *, strict: bool = False) -> DataFrame:
    """Report each table's state, row count and Parquet file count.

    If ``strict``, raise unless every table is usable.
    """
    if strict:
        store.require_complete()
    folders = {name: store.inspect(name) for name in STAR_TABLE_NAMES}
    counts = row_counts(
        store.read_all(name for name in folders if folders[name].state == "ok")
    )
    return create_local_df(
        store.spark,
        [
            (name, state, counts.get(name), file_count)
            for name, (state, file_count) in folders.items()
        ],
        "table_name string, state string, row_count bigint, parquet_files bigint",
    )


def find_length_violations(star: Star) -> DataFrame:
    """Report each string column's maximum length and the number of rows over the warehouse limit.

    The two metrics use separate queries to avoid fully computing tables that are not yet stored:
    the maximum is unaffected by duplicates, and the count only deduplicates rows over the limit.
    """
    metric_dfs = []
    for spec in STAR_TABLES:
        table_df = star[spec.name]
        exceeds_limit = {
            name: length(name) > TEXT_LIMITS[name] for name in spec.text_columns
        }
        violations_df = table_df.filter(reduce(operator.or_, exceeds_limit.values()))
        summaries = {
            "longest": table_df.agg(
                *(F.max(length(name)).alias(name) for name in exceeds_limit)
            ),
            "too_long_rows": violations_df.agg(
                *(count_if(exceeds_limit[n]).alias(n) for n in exceeds_limit)
            ),
        }
        for metric, summary_df in summaries.items():
            unpivoted_df = summary_df.unpivot([], None, "column_name", metric)
            metric_dfs.append(unpivoted_df.withColumn("table_name", lit(spec.name)))

    limits = map_from_arrays(lit(list(TEXT_LIMITS)), lit(list(TEXT_LIMITS.values())))
    return (
        union_all(metric_dfs)
        .groupBy("table_name", "column_name")
        .agg(
            limits[col("column_name")].alias("max_allowed"),
            *(F.max(metric).alias(metric) for metric in ("longest", "too_long_rows")),
        )
    )


def audit_keys(star: Star, *, surrogate: bool = False) -> DataFrame:
    """Count primary and foreign key violations for each dimension's declared (or surrogate) key."""
    reports = []
    for spec in DIMENSIONS:
        key = spec.surrogate_key if surrogate else spec.declared_key
        key_counts_df = _count_rows_per_side(
            [key], dim=star[spec.name], facts=star[FACT_TABLE.name]
        )
        has_key = isnotnull(key)
        dim_count = col("dim")
        fact_count = col("facts")
        reports.append(
            key_counts_df.agg(
                lit(spec.name).alias("dimension"),
                sum_or_zero(dim_count).alias("dim_rows"),
                count_if(has_key & (dim_count > 0)).alias("distinct_keys"),
                count_if(has_key & (dim_count > 1)).alias("repeated_keys"),
                sum_or_zero(when(~has_key, dim_count)).alias("null_key_rows"),
                sum_or_zero(when(~has_key, fact_count)).alias("null_key_facts"),
                sum_or_zero(when(has_key & (dim_count == 0), fact_count)).alias(
                    "orphan_facts"
                ),
            )
        )
    return union_all(reports)


def validate_surrogate_keys(keyed_star: Star) -> None:
    """Raise ``MismatchError`` on duplicate or null surrogate keys, or orphaned fact rows."""
    max_violations = greatest(
        "repeated_keys", "null_key_rows", "null_key_facts", "orphan_facts"
    )
    failed_audits = (
        audit_keys(keyed_star, surrogate=True).filter(max_violations > 0).collect()
    )
    if failed_audits:
        raise MismatchError(f"unsound keys: {[row.asDict() for row in failed_audits]}")


def reconcile(store: StarStore, warehouse: Warehouse) -> DataFrame:
    """Compare each stored table with its published copy, by row count and row by row.

    Duplicates are counted: a row stored three times and published once adds 2 to ``only_stored``.
    Stored rows over the warehouse's length limits are not expected there and are excluded.
    """
    reports = []
    for spec in store.table_specs():
        within_limits = overlong_columns(spec, warehouse.text_limits) == ""
        stored_df = conform(store.read(spec.name).filter(within_limits), spec)
        counts_df = _count_rows_per_side(
            stored_df.columns, stored=stored_df, published=warehouse.read(spec)
        )
        count_diff = col("stored") - col("published")
        reports.append(
            counts_df.agg(
                lit(spec.name).alias("table_name"),
                sum_or_zero("stored").alias("stored_rows"),
                sum_or_zero("published").alias("published_rows"),
                sum_or_zero(when(count_diff > 0, count_diff)).alias("only_stored"),
                sum_or_zero(when(count_diff < 0, -count_diff)).alias("only_published"),
                (count_if(count_diff != 0) == 0).alias("in_sync"),
            )
        )
    return union_all(reports)


def _count_rows_per_side(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Count rows per key in each DataFrame, using a union and aggregation to avoid join skew."""
    tagged_df = union_all(
        df.select(*keys, lit(1).alias(side)) for side, df in sides.items()
    )
    return tagged_df.groupBy(*keys).agg(*(count(side).alias(side) for side in sides))
