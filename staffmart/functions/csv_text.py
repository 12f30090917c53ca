"""Column expressions for CSV field splitting, header matching and strict numeric parsing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

from staffmart.functions.rows import as_column
from staffmart.schema import CSV_HEADER_NAMES

# Matches a comma and captures the following field without any enclosing quotes.
_FIELD = r',"?((?<=")(?:[^"]++|"")*+|[^,]*+)'

# Spark's casts also accept padding, "1d", "0x1p3" and "inf", so validate the format first.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"
)
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
}


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or all spaces."""
    return coalesce(trim(text) == "", lit(True))


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into an array of fields.

    Unlike ``from_csv``, this needs no schema and does not pad or truncate, so the array length
    is the line's actual field count.
    """
    line = as_column(line)
    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD))
    unescaped = transform(fields, lambda field: replace(field, lit('""'), lit('"')))
    return when(line.contains('"'), unescaped).otherwise(split(line, ","))


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a field as string, int, bigint or double; return null if it is empty or invalid."""
    if data_type == "string":
        return when(field != "", field)
    return when(field.rlike(_TYPE_PATTERNS[data_type]), field.try_cast(data_type))


def record_column_positions(header_line: Column | str) -> Column:
    """Return an array of each record column's zero-based index in the header, or -1 if missing."""
    header = coalesce(as_column(header_line), lit(""))
    header_names = split_fields(translate(header, ascii_uppercase, ascii_lowercase))
    expected_names = lit(list(CSV_HEADER_NAMES.values()))
    return transform(
        expected_names, lambda name: array_position(header_names, name).cast("int") - 1
    )
