"""Helpers to inspect, count and union DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, lit

from staffmart.functions.rows import row_hash
from staffmart.runtime import create_local_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows. Without ``order_by`` the result is non-deterministic."""
    return (df.orderBy(*map(asc_nulls_last, order_by)) if order_by else df).limit(
        num_rows
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column, with its position, name, type and nullability."""
    return create_local_df(
        df.sparkSession,
        [
            (position, field.name, field.dataType.simpleString(), field.nullable)
            for position, field in enumerate(df.schema, start=1)
        ],
        "column_no int, column_name string, data_type string, nullable boolean",
    )


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of a small set of tables in a single query."""
    if not tables:
        return {}
    counts = union_all(
        table.agg(lit(name).alias("name"), count("*").alias("rows"))
        for name, table in tables.items()
    )
    counts_by_name = dict(counts.collect())
    return {name: counts_by_name[name] for name in tables}


class Checksum(NamedTuple):
    """A table checksum that is independent of row order and file layout."""

    rows: int
    hash_total: int


def checksum(df: DataFrame) -> Checksum:
    """Compute a table's checksum in one scan, without shuffling its rows."""
    row_count, hash_total = df.agg(
        count("*"), F.sum(row_hash(df.columns).cast("decimal(28,0)"))
    ).first()
    return Checksum(row_count, int(hash_total or 0))
