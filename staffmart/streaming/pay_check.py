"""Route changes with a suspicious salary to a table for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from staffmart.functions.numbers import is_finite
from staffmart.operators.changes import upserts
from staffmart.operators.joins import lookup_join
from staffmart.reports.pay_in_role import median_salary_by_role
from staffmart.schema import CHANGE_COLUMNS, to_ddl
from staffmart.sources.batch_log import BatchLog
from staffmart.streaming.job import StreamJob

_BENCHMARK_TABLE = "usual_salaries"
_CHECKED_COLUMNS = ("change_id", "employee_id", "job_role", "salary_after_ai")


class PayCheck(StreamJob):
    """Flags salaries that are under half or over twice the role's median, or have no benchmark."""

    tolerated_ratio = 2

    @staticmethod
    def store_benchmark(records: DataFrame, root: str) -> None:
        """Store median salaries by role from deduplicated records. Call before the first run."""
        median_salary_by_role(records).write.parquet(
            f"{root}/{_BENCHMARK_TABLE}", mode="overwrite"
        )

    def stream(self) -> DataFrame:
        changes = upserts(self._parquet_feed(CHANGE_COLUMNS))
        return changes.filter(is_finite("salary_after_ai")).select(*_CHECKED_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        salary = col("salary_after_ai")
        median_salary = col("usual_salary")
        finding = (
            when(median_salary.isNull(), "no_benchmark")
            .when(salary < median_salary / self.tolerated_ratio, "low")
            .when(salary > median_salary * self.tolerated_ratio, "high")
        )
        benchmark = self.spark.read.parquet(f"{self.root}/{_BENCHMARK_TABLE}")
        checked_df = lookup_join(batch_df, benchmark, ["job_role"]).withColumn(
            "finding", finding
        )
        # Deduplicate by change_id, since the benchmark may have changed between deliveries.
        flagged_df = checked_df.dropna(subset="finding").distinct()
        existing_ids = (
            self._doubtful().lookalikes(flagged_df, batch_id).select("change_id")
        )
        self._doubtful().put(
            flagged_df.join(existing_ids, "change_id", "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self._doubtful().read()

    def _doubtful(self) -> BatchLog:
        schema = f"{to_ddl(_CHECKED_COLUMNS)}, usual_salary double, finding string"
        return BatchLog(
            self.spark, f"{self.root}/doubtful_changes", schema, ["change_id"]
        )
