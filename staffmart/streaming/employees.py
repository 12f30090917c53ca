"""Per-employee tables maintained from the change stream, with support for late-arriving changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staffmart.functions.workforce import is_replaced
from staffmart.history.employee_table import EmployeeTable
from staffmart.operators.changes import CHANGE_ORDER, upserts
from staffmart.operators.ordering import with_previous_row
from staffmart.schema import CHANGE_COLUMNS, RECORD_COLUMNS, REPLACED, to_ddl
from staffmart.sources.batch_log import BatchLog
from staffmart.sources.layered_table import LayeredTable
from staffmart.streaming.job import StreamJob

_STATUS_COLUMNS = ("employee_id", *CHANGE_ORDER, "job_role", "job_status")
_PREVIOUS_ROW_COLUMNS = ("change_id", "job_status")
_ALERT_SCHEMA = (
    "change_id bigint, employee_id string, job_role string, "
    "previous_change_id bigint, previous_status string, raised boolean"
)


class CurrentEmployees(StreamJob):
    """Maintains each employee's current record and the ``change_id`` that produced it."""

    def stream(self) -> DataFrame:
        return self._parquet_feed(CHANGE_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table().merge(batch_df)

    def result(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> EmployeeTable:
        return EmployeeTable(self.spark, f"{self.root}/employees", RECORD_COLUMNS)


class ReplacementAlerts(StreamJob):
    """Emits an alert whenever an employee's job transitions from another status to replaced.

    Changes can arrive out of order, so the full status history is retained and each batch
    re-evaluates the employees it contains. The alert table has a row for every change with a
    replaced status; retracting an alert clears its ``raised`` flag.
    """

    def stream(self) -> DataFrame:
        changes = upserts(self._parquet_feed(CHANGE_COLUMNS))
        return changes.dropna(subset=["employee_id", "job_status"]).select(
            *_STATUS_COLUMNS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        schema = to_ddl(_STATUS_COLUMNS)
        status_log = BatchLog(
            self.spark, f"{self.root}/statuses", schema, ["employee_id"]
        )
        new_changes = status_log.put(batch_df, batch_id)
        history = (
            status_log.lookalikes(new_changes, batch_id)
            .unionByName(new_changes)
            .distinct()
        )
        transitions = with_previous_row(
            history, ["employee_id"], CHANGE_ORDER, _PREVIOUS_ROW_COLUMNS
        )
        alert_updates = transitions.filter(is_replaced()).select(
            "change_id",
            "employee_id",
            "job_role",
            col("previous.change_id").alias("previous_change_id"),
            col("previous.job_status").alias("previous_status"),
            (col("previous.job_status") != REPLACED).eqNullSafe(True).alias("raised"),
        )
        self._alerts().replace_keys(alert_updates)

    def result(self) -> DataFrame:
        return self._alerts().read().filter("raised").drop("raised")

    def _alerts(self) -> LayeredTable:
        return LayeredTable(
            self.spark, f"{self.root}/alerts", _ALERT_SCHEMA, "employee_id"
        )
