"""Change detection and historical analysis across daily full snapshots.

Two dates are consecutive if there is no snapshot between them. Rows are aggregated to one per date
before any window function runs, so window partition size is bounded by the number of dates,
regardless of how many rows share an employee ID.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    min_by,
    product,
    struct,
    transform,
    when,
)

from staffmart.functions.numbers import sum_or_zero
from staffmart.functions.rows import concat_matching_names
from staffmart.functions.workforce import is_replaced
from staffmart.operators.calendar import Calendar
from staffmart.operators.cleaning import drop_duplicate_rows
from staffmart.operators.joins import lookup_join
from staffmart.runtime import pin
from staffmart.schema import DETAIL_COLUMNS, LABEL_COLUMNS, RECORD_COLUMNS

TRACKED_COLUMNS = ("job_role", "industry", "ai_adoption_level", "job_status")


def change_log(snapshots_df: DataFrame) -> DataFrame:
    """Return the employees added, removed or changed on each date since the previous snapshot.

    ``changed_columns`` is set only when the employee has exactly one distinct record on both dates.
    """
    calendar = Calendar.of(snapshots_df)
    # Most records do not change between snapshots, so shuffle each once with an array of its days.
    records_df = (
        calendar.number_days(snapshots_df.dropna(subset="employee_id"))
        .groupBy(*RECORD_COLUMNS)
        .agg(collect_set("day_no").alias("days"))
    )
    comparison_days = array_union("days", transform("days", lambda day: day + 1))
    previous = col("earlier")
    current = col("later")
    presence_df = (
        records_df.withColumn("day_no", explode(comparison_days))
        .filter(col("day_no").between(1, len(calendar) - 1))
        .withColumn("earlier", array_contains("days", col("day_no") - 1))
        .withColumn("later", array_contains("days", col("day_no")))
        .withColumn("unmatched", when(previous != current, struct(*DETAIL_COLUMNS)))
    )
    diff_df = (
        presence_df.groupBy("day_no", "employee_id")
        .agg(
            count_if(previous).alias("earlier"),
            count_if(current).alias("later"),
            F.max(when(previous, col("unmatched"))).alias("gone"),
            F.max(when(current, col("unmatched"))).alias("come"),
        )
        .filter(isnotnull("gone") | isnotnull("come"))
    )
    changed_columns = concat_matching_names(
        {
            name: ~col(f"gone.{name}").eqNullSafe(col(f"come.{name}"))
            for name in DETAIL_COLUMNS
        }
    )
    kind = (
        when(previous == 0, "added").when(current == 0, "removed").otherwise("changed")
    )
    return diff_df.select(
        calendar.date_of("day_no").alias("snapshot_date"),
        "employee_id",
        kind.alias("change_kind"),
        when((previous == 1) & (current == 1), changed_columns).alias(
            "changed_columns"
        ),
    )


def job_history(
    snapshots_df: DataFrame, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per employee and period of unchanged ``columns``.

    ``valid_to`` is the first snapshot date after the period, or null for the current version.
    """
    calendar = Calendar.of(snapshots_df)
    is_start = ~col("state").eqNullSafe(col("state_before"))
    is_end = ~col("state").eqNullSafe(col("state_after"))
    window = Window.partitionBy("employee_id").orderBy("day_no")
    # After filtering to each period's first and last day, its end is on the current or next row.
    last_day = when(is_end, col("day_no")).otherwise(lead("day_no").over(window))
    return (
        _daily_states(snapshots_df, columns, calendar)
        .filter(is_start | is_end)
        .withColumns(
            {"last_day": last_day, "version_no": count_if(is_start).over(window)}
        )
        .filter(is_start)
        .select(
            "employee_id",
            calendar.date_of("day_no").alias("valid_from"),
            calendar.date_of(col("last_day") + 1).alias("valid_to"),
            col("version_no").cast("int"),
            "state.*",
        )
    )


def status_transitions(snapshots_df: DataFrame) -> DataFrame:
    """Compute job status transition counts and probabilities between consecutive snapshots."""
    counts_df = pin(
        _daily_states(snapshots_df, ["job_status"], Calendar.of(snapshots_df))
        .filter(isnotnull("state_before"))
        .groupBy(
            col("state_before.job_status").alias("from_status"),
            col("state.job_status").alias("to_status"),
        )
        .agg(count("*").alias("transitions"))
    )
    totals_df = counts_df.groupBy("from_status").agg(
        F.sum("transitions").alias("departures")
    )
    return lookup_join(counts_df, totals_df, ["from_status"]).select(
        *counts_df.columns,
        (col("transitions") / col("departures")).alias("probability"),
    )


def _daily_states(
    snapshots_df: DataFrame, columns: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Return one row per employee and day, with ``columns`` packed into a ``state`` struct.

    Days on which an employee has conflicting values are dropped. ``state_before`` and
    ``state_after`` hold the employee's state on the adjacent snapshot dates, if any.
    """
    state = struct(*columns)
    consistent_df = (
        calendar.number_days(snapshots_df.dropna(subset="employee_id"))
        .groupBy("employee_id", "day_no")
        .agg(F.min(state).alias("state"), F.max(state).alias("greatest_state"))
        .filter(col("state") == col("greatest_state"))
        .drop("greatest_state")
    )
    window = Window.partitionBy("employee_id").orderBy("day_no")
    adjacent_states = {
        name: when(
            lead("day_no", offset).over(window) == col("day_no") + offset,
            lead("state", offset).over(window),
        )
        for name, offset in (("state_before", -1), ("state_after", 1))
    }
    return consistent_df.withColumns(adjacent_states)


def label_drift(snapshots_df: DataFrame) -> DataFrame:
    """Compute total variation distance from the previous snapshot per date and label column."""
    calendar = Calendar.of(snapshots_df)
    counts_df = pin(
        calendar.number_days(drop_duplicate_rows(snapshots_df))
        .unpivot("day_no", list(LABEL_COLUMNS), "column_name", "value")
        .groupBy("day_no", "column_name", "value")
        .count()
    )
    # Small enough to broadcast: one row per date and column.
    totals_df = counts_df.groupBy("day_no", "column_name").agg(
        F.sum("count").alias("records")
    )
    share = col("count") / col("records")
    shares_df = (
        counts_df.join(broadcast(totals_df), ["day_no", "column_name"])
        .withColumn("days_back", explode(lit([0, 1])))
        .withColumn("day_no", col("day_no") + col("days_back"))
        .filter(col("day_no").between(1, len(calendar) - 1))
        .groupBy("day_no", "column_name", "value")
        .agg(
            sum_or_zero(when(col("days_back") == 0, share)).alias("now"),
            sum_or_zero(when(col("days_back") == 1, share)).alias("before"),
        )
    )
    return shares_df.groupBy(
        calendar.date_of("day_no").alias("snapshot_date"), "column_name"
    ).agg(
        least(F.sum(F.abs(col("now") - col("before"))) / 2, lit(1.0)).alias("distance"),
        sum_or_zero(when(isnull("value"), col("now"))).alias("null_share"),
        count_if(isnotnull("value") & (col("before") == 0)).alias("new_values"),
    )


def time_to_replacement(snapshots_df: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival curves for job replacement, by initial automation risk."""
    day = col("snapshot_date")
    risk = col("automation_risk")
    cohort_df = (
        snapshots_df.dropna(subset="employee_id")
        .groupBy("employee_id")
        .agg(
            F.min(day).alias("first_seen"),
            F.max(day).alias("last_seen"),
            F.min(when(is_replaced(), day)).alias("replaced_on"),
            min_by(risk, struct(day, risk.isNull(), risk)).alias("automation_risk"),
        )
        .filter(~col("replaced_on").eqNullSafe(col("first_seen")))
    )
    duration = datediff(coalesce("replaced_on", "last_seen"), "first_seen")
    outcomes_df = cohort_df.groupBy(
        "automation_risk", duration.alias("duration_days")
    ).agg(
        count("replaced_on").alias("replaced"),
        count_if(isnull("replaced_on")).alias("censored"),
    )
    window = Window.partitionBy("automation_risk")
    exit_count = col("replaced") + col("censored")
    step_survival = 1 - col("replaced") / col("at_risk")
    return outcomes_df.select(
        "automation_risk",
        "duration_days",
        F.sum(exit_count).over(window.orderBy(desc("duration_days"))).alias("at_risk"),
        "replaced",
        "censored",
    ).withColumn(
        "survival", product(step_survival).over(window.orderBy("duration_days"))
    )
