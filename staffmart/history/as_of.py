"""Point-in-time workforce counts, based on the changes that arrived before each daily run."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, sequence, stack, struct

from staffmart.operators.calendar import Calendar
from staffmart.operators.changes import CHANGE_ORDER, is_delete


def status_counts_by_run(
    changes: DataFrame, run_time: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Count employees per job status as of each run, with one run per distinct arrival date.

    To avoid expanding every employee to every run, each status is treated as an interval of runs,
    and counts are running sums of interval starts and ends. Each window partition holds at most
    one row per run.
    """
    arrival_date = col("arrived_at").cast("date")
    runs = Calendar.of(changes, arrival_date)
    missed_cutoff = col("arrived_at") >= arrival_date.cast("timestamp_ntz") + run_time
    change = struct(*CHANGE_ORDER, is_delete().alias("deleted"), "job_status")
    latest_per_run = (
        runs.number_days(
            changes.withColumn("arrival_date", arrival_date), "arrival_date"
        )
        .dropna(subset="employee_id")
        .withColumn("first_run", col("day_no") + missed_cutoff.cast("int"))
        .filter(col("first_run") < len(runs))
        .groupBy("employee_id", "first_run")
        .agg(F.max(change).alias("change"))
    )

    employee_window = Window.partitionBy("employee_id").orderBy("first_run")
    intervals = latest_per_run.select(
        "first_run",
        lead("first_run", default=len(runs)).over(employee_window).alias("end_run"),
        F.max("change").over(employee_window).alias("latest"),
    )
    counts = _count_active_intervals(
        intervals.filter(~col("latest.deleted")).select("*", "latest.job_status")
    )
    return counts.select(
        runs.date_of("run").alias("run_date"), "job_status", "employees"
    )


def _count_active_intervals(intervals: DataFrame) -> DataFrame:
    """Count active intervals per job status and ``run``, omitting zero counts."""
    deltas = stack(lit(2), "first_run", lit(1), "end_run", lit(-1)).alias("run", "step")
    status_window = Window.partitionBy("job_status").orderBy("run")
    return (
        intervals.select("job_status", deltas)
        .groupBy("job_status", "run")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "employees": F.sum("step").over(status_window),
                "until": lead("run").over(status_window),
            }
        )
        .filter(col("employees") > 0)
        .withColumn("run", explode(sequence("run", col("until") - 1)))
    )
