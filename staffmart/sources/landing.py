"""Landing tables that store a delivery's files and lines, with conversion to and from CSV."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sequence,
    xxhash64,
)

from staffmart.functions.csv_text import is_blank, record_column_positions
from staffmart.operators.joins import lookup_join
from staffmart.runtime import pin
from staffmart.sources.csv_files import Paths, list_files

# A restored file is split into one part per core, subject to these size limits.
_MIN_PART_LINES = 10_000
_MAX_PART_LINES = 1_000_000


@dataclass(frozen=True)
class Landing:
    """``files`` (file_id, file_name, header_line) and ``lines`` (line_id, file_id, line_text)."""

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Landing":
        """Read the delivery archived in ``data_dir``. Its ``files`` also include ``landed_at``."""
        return cls(
            spark.read.parquet(f"{data_dir}/landed_files.parquet"),
            spark.read.parquet(f"{data_dir}/landed_lines.parquet"),
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, paths: Paths) -> "Landing":
        """Ingest CSV files as raw lines, using each file's path as its id."""
        files = list_files(spark, paths).drop("data_lines")
        lines = pin(
            spark.read.text(paths, recursiveFileLookup=True).select(
                monotonically_increasing_id().alias("line_id"),
                col("_metadata.file_path").alias("file_id"),
                col("value").alias("line_text"),
                (col("_metadata.file_block_start") == 0).alias("in_first_split"),
            )
        )
        headers = (
            lines.filter("in_first_split")
            .groupBy("file_id")
            .agg(F.min("line_id").alias("id"))
        )
        header_ids = headers.select(col("id").alias("line_id"))
        return cls(
            files, lines.drop("in_first_split").join(header_ids, "line_id", "left_anti")
        )

    def data_lines(self) -> DataFrame:
        """Return the non-blank lines."""
        return self.lines.filter(~is_blank("line_text"))

    def headers(self) -> DataFrame:
        """Return each file's header with the ``positions`` of the record columns."""
        positions = record_column_positions("header_line").alias("positions")
        return self.files.select("file_id", "file_name", "header_line", positions)

    def list_files(self) -> DataFrame:
        """Return file metadata in the format of :func:`~staffmart.sources.csv_files.list_files`."""
        line_counts = (
            self.data_lines().groupBy("file_id").agg(count("*").alias("data_lines"))
        )
        return pin(
            self.headers()
            .join(line_counts, "file_id", "left")
            .fillna({"data_lines": 0})
        )

    def restore_csv(self, output_dir: str) -> None:
        """Append the delivery to ``output_dir`` as CSV files with headers, under ``file_id=<id>/``.

        Large files are split into parts that each repeat the header, so no single task has to
        write a whole file. Every line is written to exactly one part.
        """
        cores = self.files.sparkSession.sparkContext.defaultParallelism
        line_count = count("*")
        target_parts = least(ceil(line_count / _MIN_PART_LINES), lit(cores))
        num_parts = greatest(target_parts, ceil(line_count / _MAX_PART_LINES)).alias(
            "parts"
        )
        part_counts = self.lines.groupBy("file_id").agg(num_parts)
        files = pin(
            self.files.join(part_counts, "file_id", "left").fillna({"parts": 1})
        )

        headers = files.select(
            "file_id",
            explode(sequence(lit(0), col("parts") - 1)).alias("part"),
            coalesce("header_line", lit("")).alias("line_text"),
        )
        lines = lookup_join(
            self.lines, files.select("file_id", "parts"), ["file_id"], "inner"
        )
        part = pmod(xxhash64("line_id"), "parts").alias("part")
        (
            lines.select("file_id", part, "line_text", "line_id")
            .unionByName(headers, allowMissingColumns=True)
            .repartition("file_id", "part")
            .sortWithinPartitions("file_id", "part", asc_nulls_first("line_id"))
            .drop("line_id")
            .write.mode("append")
            .partitionBy("file_id", "part")
            .text(output_dir)
        )


def restored_file_id(path: Column | str) -> Column:
    """Extract the landed file's numeric id from the path of a restored part."""
    return regexp_extract(path, r"/file_id=(-?\d+)/part=\d+/[^/]+$", 1).cast("bigint")
