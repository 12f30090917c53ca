"""Readers for the raw workforce tables, each stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staffmart.operators.cleaning import drop_duplicate_rows
from staffmart.schema import (
    CHANGE_COLUMNS,
    COLUMN_TYPES,
    RECORD_COLUMNS,
    SNAPSHOT_COLUMNS,
)


def read_typed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read and cast the given Parquet columns. A missing one raises instead of reading as null."""
    cast_exprs = (f"CAST({name} AS {COLUMN_TYPES[name]}) AS {name}" for name in columns)
    return spark.read.parquet(path).selectExpr(*cast_exprs)


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full extract with types applied, keeping duplicates and nulls."""
    return read_typed(spark, f"{data_dir}/workforce_records.parquet", RECORD_COLUMNS)


def read_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract and drop exact duplicates, without filling nulls."""
    return drop_duplicate_rows(read_raw_records(spark, data_dir))


def read_raw_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily full snapshots, each identified by its ``snapshot_date``."""
    return read_typed(
        spark, f"{data_dir}/workforce_snapshots.parquet", SNAPSHOT_COLUMNS
    )


def read_raw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of inserts, updates and deletes, including late and duplicate events."""
    return read_typed(spark, f"{data_dir}/workforce_changes.parquet", CHANGE_COLUMNS)
