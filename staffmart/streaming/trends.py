"""Incremental reports over the snapshot and change streams. Late data is never dropped."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    try_divide,
)

from staffmart.functions.numbers import finite_or_null
from staffmart.functions.workforce import is_replaced
from staffmart.operators.changes import upserts
from staffmart.operators.cleaning import fill_defaults
from staffmart.schema import CHANGE_COLUMNS, SNAPSHOT_COLUMNS, to_ddl
from staffmart.sources.batch_log import BatchLog
from staffmart.sources.running_totals import add_to_totals
from staffmart.streaming.job import StreamJob, deduplicate_stream


class IncrementalReport(StreamJob):
    """A report built from running totals per group, written to ``root/report`` after each batch."""

    keys: tuple[str, ...]

    @abstractmethod
    def sums(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's partial aggregates: the grouping ``keys`` and additive measures."""

    def report(self, totals: DataFrame) -> DataFrame:
        return totals

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = self.sums(batch_df, batch_id)
        totals = add_to_totals(batch_totals, self.keys, f"{self.root}/totals", batch_id)
        self.report(totals).write.parquet(f"{self.root}/report", mode="overwrite")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/report")


class StatusTrend(IncrementalReport):
    """Record count, average salary and average productivity per snapshot date and job status.

    Deduplication compares entire rows, so streaming state would grow as large as the feed. Seen
    rows are stored in Parquet instead, and each batch reads only those for its own dates.
    """

    keys = ("snapshot_date", "job_status")

    def stream(self) -> DataFrame:
        return self._parquet_feed(SNAPSHOT_COLUMNS)

    def sums(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        dedup_log = BatchLog(
            self.spark, f"{self.root}/seen_rows", to_ddl(SNAPSHOT_COLUMNS)
        )
        salary = finite_or_null("salary_after_ai")
        return (
            fill_defaults(
                dedup_log.add_unseen(batch_df, batch_id, ordered_by="snapshot_date")
            )
            .groupBy(*self.keys)
            .agg(
                count("*").alias("records"),
                count(salary).alias("salaries"),
                F.sum(salary).alias("salary_sum"),
                F.sum("productivity_change_pct").alias("productivity_sum"),
            )
        )

    def report(self, totals: DataFrame) -> DataFrame:
        return totals.select(
            *self.keys,
            "records",
            try_divide("salary_sum", "salaries").alias("avg_salary_after"),
            (col("productivity_sum") / col("records")).alias("avg_productivity"),
        )


class ChangeWindows(IncrementalReport):
    """Counts changes, replaced jobs and late changes per industry in sliding event-time windows.

    Windows slide by one day. Changes are pre-aggregated by day, so only the daily counts are
    exploded into the overlapping windows.
    """

    keys = ("window_start", "industry")
    output_mode = "update"
    window_days = 7
    late_after = timedelta(hours=24)

    def stream(self) -> DataFrame:
        changes = upserts(self._parquet_feed(CHANGE_COLUMNS)).select(
            "change_id",
            "industry",
            col("changed_at").cast("date").alias("day"),
            is_replaced().alias("replaced"),
            (col("arrived_at") > col("changed_at") + self.late_after).alias("late"),
        )
        return deduplicate_stream(changes)

    def sums(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        daily_counts = batch_df.groupBy("day", "industry").agg(
            count("*").alias("change_count"),
            count_if("replaced").alias("replaced_count"),
            count_if("late").alias("late_count"),
        )
        window_starts = array(
            *(date_sub("day", days) for days in range(self.window_days))
        )
        return daily_counts.withColumn("window_start", explode(window_starts)).drop(
            "day"
        )
