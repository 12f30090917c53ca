"""Approximate headcount per industry over any date range, using daily HyperLogLog sketches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from staffmart.sources.parquet import overwrite_partitions

# 2**14 registers: a few KiB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def store_sketches(snapshots: DataFrame, path: str) -> DataFrame:
    """Write one ``sketch`` of employee ids per date and industry; return all stored sketches.

    Other date partitions are preserved, so each daily run only needs to write its own.
    """
    sketches = (
        snapshots.dropna(subset="employee_id").groupBy("snapshot_date", "industry")
        # Hash the ids first because the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("employee_id"), _HLL_LG_CONFIG_K).alias("sketch"))
    )
    overwrite_partitions(sketches, path, "snapshot_date")
    return snapshots.sparkSession.read.schema(sketches.schema).parquet(path)


def running_headcount(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct employee counts per industry."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("industry").orderBy("snapshot_date")
    )
    return sketches.select(
        "snapshot_date",
        "industry",
        hll_sketch_estimate("sketch").alias("employees_that_day"),
        hll_sketch_estimate(cumulative_sketch).alias("employees_so_far"),
    )


def headcount_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``employees`` per industry over an inclusive date range."""
    return (
        sketches.filter(col("snapshot_date").between(start_date, end_date))
        .groupBy("industry")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("employees"))
    )
