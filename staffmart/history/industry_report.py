"""Salary and productivity report by industry, updated incrementally from the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from staffmart.functions.numbers import mantissa_and_exponent, finite_or_null
from staffmart.history.employee_table import EmployeeTable
from staffmart.operators.cleaning import drop_duplicate_rows
from staffmart.runtime import cached
from staffmart.sources.running_totals import add_to_totals

_COLUMNS = ("employee_id", "industry", "salary_after_ai", "productivity_change_pct")
_TOTALS_KEYS = ("industry", "measure", "exponent")


class IndustryReport:
    """An incremental report backed by three tables under ``root``: records, totals and report.

    Each batch adds its new records to the totals and subtracts the ones they supersede. Totals
    are integer mantissa sums grouped by binary exponent, so subtraction is exact: rounding errors
    do not accumulate, and removing an extreme outlier leaves no residual error.

    Totals are versioned by the corresponding update to the records table and written before it,
    so an interrupted load or batch can be safely retried.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._records = EmployeeTable(spark, f"{root}/records", _COLUMNS)

    def load(self, raw_df: DataFrame) -> None:
        """Initialize the report from a full extract."""
        self._records.require_new()
        with cached(drop_duplicate_rows(raw_df).select(*_COLUMNS)) as records:
            self._publish(_contributions(records, +1))
            self._records.load(records)

    def merge(self, changes: DataFrame) -> int:
        """Merge a batch of changes into the report and return the number of changed ids."""
        updates = self._records.updates_from(changes)
        additions = _contributions(updates.filter(~col("deleted")), +1)
        retractions = _contributions(
            self._records.read(updates.select("employee_id")), -1
        )
        self._publish(additions.unionByName(retractions))
        return self._records.apply(updates)

    def read(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._root}/report")

    def _publish(self, contributions: DataFrame) -> None:
        version = self._records.storage.next_layer()
        totals = add_to_totals(
            contributions, _TOTALS_KEYS, f"{self._root}/totals", version
        )
        _build_report(totals).write.parquet(f"{self._root}/report", mode="overwrite")


def _contributions(records: DataFrame, sign: int) -> DataFrame:
    """Compute each record's signed contribution to the totals.

    Null or non-finite productivity counts as zero; null or non-finite salaries are skipped.
    """
    measures = [
        finite_or_null("salary_after_ai").alias("salary"),
        coalesce(finite_or_null("productivity_change_pct"), lit(0.0)).alias(
            "productivity"
        ),
    ]
    mantissa, exponent = mantissa_and_exponent("value")
    return (
        records.unpivot("industry", measures, "measure", "value")
        .dropna(subset="value")
        .select(
            "industry",
            "measure",
            exponent.alias("exponent"),
            lit(sign).alias("values"),
            (mantissa * sign).cast("decimal(38,0)").alias("mantissas"),
        )
    )


def _build_report(totals: DataFrame) -> DataFrame:
    def sum_measure(measure: str, amount: Column) -> Column:
        return F.sum(when(col("measure") == measure, amount))

    def average_measure(measure: str) -> Column:
        amount = col("mantissas").cast("double") * F.pow(2.0, "exponent")
        return sum_measure(measure, amount) / sum_measure(measure, col("values"))

    return (
        totals.filter(col("values") > 0)
        .groupBy("industry")
        .agg(
            sum_measure("productivity", col("values")).alias("records"),
            average_measure("salary").alias("avg_salary_after"),
            average_measure("productivity").alias("avg_productivity"),
        )
    )
