"""Read a delivery of CSV files with headers and differing column layouts.

Spark maps CSV fields by position and applies one header to all files. Files in a delivery can have
different column orders and extra columns, so each is read as lines and mapped using its own header.
This takes one splittable scan for headers and one for data, regardless of the number of layouts.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count_if,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from staffmart.errors import SourceError
from staffmart.functions.csv_text import (
    is_blank,
    parse_field,
    record_column_positions,
    split_fields,
)
from staffmart.operators.joins import lookup_join
from staffmart.runtime import pin
from staffmart.schema import RECORD_COLUMNS, RECORD_TYPES
from staffmart.sources.filesystem import input_files

Paths = str | Sequence[str]

_CSV_OPTIONS = {"header": True, "escape": '"', "recursiveFileLookup": True}


def read_csv(
    spark: SparkSession, paths: Paths, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files that share an arbitrary header, inferring the schema unless one is given."""
    return spark.read.csv(
        paths, schema=schema, inferSchema=schema is None, **_CSV_OPTIONS
    )


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return one row of metadata per file, with its path as ``file_id``.

    The other columns are ``file_name``, ``header_line``, the number of non-blank ``data_lines``
    and the ``positions`` of the record columns in the header.
    """
    try:
        text_df = spark.read.text(paths, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise SourceError(f"nothing was delivered to {paths}") from error
        raise
    in_first_split = col("_metadata.file_block_start") == 0
    lines = text_df.select(
        col("_metadata.file_path").alias("file_id"),
        (~is_blank("value")).alias("filled"),
        when(in_first_split, col("value")).alias("line"),
        when(in_first_split, monotonically_increasing_id()).alias("position"),
    )
    # Scans skip zero-byte files, so use Spark's file listing to include them.
    file_listing = input_files(text_df).select(
        regexp_replace("value", r"^(\w+):///", "$1:/").alias("file_id"),
        _file_name(col("value")).alias("file_name"),
    )
    header = min_by("line", "position")
    return pin(
        lines.unionByName(file_listing, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            # collect_set makes Spark use hash aggregation instead of sorting all the lines.
            get(collect_set("file_name"), 0).alias("file_name"),
            header.alias("header_line"),
            (count_if("filled") - (~is_blank(header)).cast("int")).alias("data_lines"),
        )
        .withColumn("positions", record_column_positions("header_line"))
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the ``file_id`` and raw text of every non-blank ``line``, excluding headers."""
    # The text source cannot skip headers. The CSV source can, and leaves lines unsplit when
    # quoting is disabled and the delimiter consists of Unicode noncharacters.
    lines = spark.read.csv(
        paths, "line string", sep="\uffff\ufffe", quote="", **_CSV_OPTIONS
    )
    return lines.select(col("_metadata.file_path").alias("file_id"), "line")


def has_all_columns() -> Column:
    """Return a predicate checking that a listed file's header contains every record column."""
    return array_min("positions") >= 0


def read_records(spark: SparkSession, paths: Paths, files: DataFrame) -> DataFrame:
    """Read typed records and their ``file_id`` from the ``files`` that have a complete header.

    ``files`` is the result of :func:`list_files`. Empty, missing and unparsable fields are null.
    Lines from other files are filtered out before splitting, so they cannot fail the read.
    """
    layouts = files.filter(has_all_columns()).select("file_id", "positions")
    lines = lookup_join(read_lines(spark, paths), layouts, ["file_id"], "inner")
    records = with_record_columns(lines.withColumn("fields", split_fields("line")))
    return records.select("file_id", *RECORD_COLUMNS)


def with_record_columns(lines: DataFrame) -> DataFrame:
    """Add the typed record columns using each line's ``fields`` and its file's ``positions``.

    Each raw field is also added as ``<column>_text``. Extracting each field only once keeps
    the generated code small enough for the JVM to compile it.
    """
    raw_cols = {
        f"{name}_text": get("fields", get("positions", index))
        for index, name in enumerate(RECORD_COLUMNS)
    }
    typed_cols = {
        name: parse_field(col(f"{name}_text"), dtype)
        for name, dtype in RECORD_TYPES.items()
    }
    return lines.withColumns(raw_cols).withColumns(typed_cols)


def _file_name(uri: Column) -> Column:
    """Return the URL-decoded last segment of a URI. Plus signs in paths are literal, not spaces."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))
