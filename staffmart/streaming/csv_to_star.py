"""Incrementally load the star schema from CSV files as they arrive."""

from pyspark.sql import DataFrame

from staffmart.operators.cleaning import enrich_distinct
from staffmart.operators.star import fact_table
from staffmart.quality.delivery import validate_files, report_rejected_files
from staffmart.runtime import cached, run_concurrently
from staffmart.schema import FACT_TABLE, RECORD_COLUMNS, STAR_TABLES, TableSpec, to_ddl
from staffmart.sources import csv_files
from staffmart.sources.batch_log import BatchLog
from staffmart.sources.filesystem import escape_glob
from staffmart.streaming.job import StreamJob

# Fact rows omit columns and have nulls filled, so deduplication must use the raw records.
_SEEN_RECORDS = TableSpec("seen_records", RECORD_COLUMNS)


class CsvToStar(StreamJob):
    """Maintains the four tables under ``root`` to match a batch load of all files received so far.

    Streams file paths rather than lines, because parsing a line requires its file's header.
    """

    def stream(self) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return (
            self._watch()
            .load(self.feed, format="binaryFile", schema=schema)
            .select("path")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: a batch has at most files_per_batch paths.
        paths = [escape_glob(file.path) for file in batch_df.collect()]
        if not paths:
            return
        files = csv_files.list_files(self.spark, paths)
        report_rejected_files(validate_files(files))
        with cached(
            csv_files.read_records(self.spark, paths, files).drop("file_id")
        ) as records:
            new_records = self.table(_SEEN_RECORDS).add_unseen(records, batch_id)

        def load_table(spec: TableSpec) -> None:
            if spec is FACT_TABLE:
                self.table(spec).put(fact_table(enrich_distinct(new_records)), batch_id)
            else:
                self.table(spec).add_unseen(new_records.select(*spec.columns), batch_id)

        run_concurrently(self.spark, load_table, STAR_TABLES)

    def table(self, spec: TableSpec) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/{spec.name}", to_ddl(spec.columns))

    def result(self) -> DataFrame:
        return self.table(FACT_TABLE).read()
