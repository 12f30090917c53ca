"""Helpers for adding result columns to a DataFrame with arbitrary column names."""

import uuid

from pyspark.sql import Column, DataFrame


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name("fields")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: struct_df[temp_col][field] for field in fields}
    ).drop(temp_col)
