"""File validation, schema inference and malformed line detection for source CSV files."""

import logging
import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    element_at,
    get,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from staffmart.errors import SourceError
from staffmart.functions.csv_text import is_blank, parse_field, split_fields
from staffmart.operators.joins import lookup_join
from staffmart.quality.quarantine import QuarantineResult, quarantine_rows
from staffmart.runtime import new_scratch_path
from staffmart.schema import NUMBER_COLUMNS, RECORD_COLUMNS
from staffmart.sources import csv_files
from staffmart.sources.landing import Landing

log = logging.getLogger(__name__)

_LOGGED_REFUSALS = 100

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
_INFERRED_TYPES = ("int", "bigint", "double", "string")


def validate_files(files: DataFrame) -> DataFrame:
    """Classify each listed file as no_header, missing_columns, no_rows or ok."""
    missing_names = F.filter(
        lit(list(RECORD_COLUMNS)), lambda _, index: get("positions", index) < 0
    )
    status = (
        when(is_blank("header_line"), "no_header")
        .when(~csv_files.has_all_columns(), "missing_columns")
        .when(col("data_lines") == 0, "no_rows")
        .otherwise("ok")
    )
    missing_columns = array_join(missing_names, ",").alias("missing_columns")
    return files.select(
        "file_id", "file_name", status.alias("verdict"), missing_columns, "data_lines"
    )


def report_rejected_files(validation_results: DataFrame) -> None:
    """Log rejected files with reasons. If there are too many, write the full list to Parquet."""
    rejected = validation_results.filter(col("verdict") != "ok")
    sample = rejected.orderBy("file_id").take(_LOGGED_REFUSALS + 1)
    for file in sample[:_LOGGED_REFUSALS]:
        detail = (
            f" ({file.missing_columns})" if file.verdict == "missing_columns" else ""
        )
        log.warning("refused file %s: %s%s", file.file_id, file.verdict, detail)
    if len(sample) > _LOGGED_REFUSALS:
        path = new_scratch_path(validation_results.sparkSession, "refused-files")
        rejected.write.parquet(path)
        log.warning("there are more refusals; all are stored at %s", path)


def check_files(files: DataFrame) -> DataFrame:
    """Validate the listed files, report rejections, and raise if no file can be loaded."""
    validation_results = validate_files(files)
    report_rejected_files(validation_results)
    if validation_results.filter(col("verdict") == "ok").isEmpty():
        raise SourceError("no delivered file has both a complete header and data")
    return validation_results


def read_checked_source(spark: SparkSession, source: csv_files.Paths) -> DataFrame:
    """Run :func:`check_files` on a CSV source, then read raw records from the same file listing."""
    files = csv_files.list_files(spark, source)
    check_files(files)
    return csv_files.read_records(spark, source, files).drop("file_id")


def infer_schemas(landing: Landing) -> DataFrame:
    """Infer each file's schema, using the narrowest type that fits all values in each column."""
    field = col("field")
    widest_rank = len(_INFERRED_TYPES)
    matching_ranks = [
        when(parse_field(field, type_name).isNotNull(), rank)
        for rank, type_name in enumerate(_INFERRED_TYPES, start=1)
    ]
    column_types = (
        landing.data_lines()
        .select(
            "file_id", posexplode(split_fields("line_text")).alias("index", "field")
        )
        .groupBy("file_id", "index")
        .agg(F.max(coalesce(*matching_ranks)).alias("type_no"))
    )
    header_columns = landing.files.filter(~is_blank("header_line")).select(
        "file_id", posexplode(split_fields("header_line")).alias("index", "column_name")
    )
    data_type = element_at(
        lit(list(_INFERRED_TYPES)), coalesce("type_no", lit(widest_rank))
    )
    return header_columns.join(column_types, ["file_id", "index"], "left").select(
        "file_id",
        (col("index") + 1).alias("column_no"),
        "column_name",
        data_type.alias("data_type"),
        lit(True).alias("nullable"),
    )


def validate_lines(landing: Landing) -> DataFrame:
    """Parse the data lines of loadable files into typed records, with a ``reason`` if malformed."""
    valid_headers = (
        landing.headers().filter(csv_files.has_all_columns()).drop("file_name")
    )
    file_layouts = valid_headers.withColumn("width", size(split_fields("header_line")))
    parse_failures = (
        (col(f"{name}_text") != "") & isnull(name) for name in NUMBER_COLUMNS
    )
    reason = (
        when(col("line_text") == col("header_line"), "repeated_header")
        .when(size("fields") < col("width"), "too_few_fields")
        .when(size("fields") > col("width"), "too_many_fields")
        .when(reduce(operator.or_, parse_failures), "bad_number")
    )
    lines = lookup_join(landing.data_lines(), file_layouts, ["file_id"], "inner")
    records = csv_files.with_record_columns(
        lines.withColumn("fields", split_fields("line_text"))
    )
    return records.withColumn("reason", reason)


def quarantine_lines(landing: Landing, root: str) -> QuarantineResult:
    """Quarantine lines that a permissive read would pad, truncate or null out.

    The remaining lines are written separately as typed records.
    """
    is_malformed = col("reason").isNotNull()
    line_columns = ("line_id", "file_id", "reason", "line_text")
    validated = (
        validate_lines(landing)
        .withColumn("line_text", when(is_malformed, col("line_text")))
        .select(*line_columns, *RECORD_COLUMNS)
    )
    return quarantine_rows(
        validated,
        is_malformed,
        root,
        ("line_id", "file_id", *RECORD_COLUMNS),
        line_columns,
    )
