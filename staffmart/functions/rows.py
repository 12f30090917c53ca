"""Row-level expressions over multiple columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, when, xxhash64


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return col(value) if isinstance(value, str) else value


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the given columns.

    Spark's hash skips nulls, which would make (null, 'a') and ('a', null) collide, so each
    column's null flag is hashed too.
    """
    return xxhash64(lit(seed), *columns, *(isnull(name) for name in columns))


def content_hash(df: DataFrame) -> Column:
    """Compute a 64-bit hash of all columns except maps and variants, which are not hashable."""
    hashable_columns = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return xxhash64(*(f"`{name.replace('`', '``')}`" for name in hashable_columns))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def has_multiple_values(column: str) -> Column:
    """Return whether a group has multiple distinct values. Null is a value; NaN equals NaN."""
    is_partly_null = count(column).between(1, count("*") - 1)
    return is_partly_null | ~F.min(column).eqNullSafe(F.max(column))
