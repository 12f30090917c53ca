"""The distinct dates of a table, in order. Dates without data are skipped and leave no gap."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, lit

from staffmart.functions.rows import as_column
from staffmart.runtime import create_local_df


@dataclass(frozen=True)
class Calendar:
    """Sorted dates indexed from 0. Grows by one entry per day, regardless of data volume."""

    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, date_col: Column | str = "snapshot_date") -> "Calendar":
        return cls(
            tuple(sorted(row[0] for row in df.select(date_col).distinct().collect()))
        )

    def __len__(self) -> int:
        return len(self.dates)

    def number_days(self, df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
        """Replace a date column with its calendar index, ``day_no``."""
        day_numbers = create_local_df(
            df.sparkSession, enumerate(self.dates), f"day_no int, {date_col} date"
        )
        return df.join(broadcast(day_numbers), date_col).drop(date_col)

    def date_of(self, day_no: Column | str) -> Column:
        """Return the date at index ``day_no``, or null if it is out of range."""
        return get(lit(list(self.dates)).cast("array<date>"), as_column(day_no))


def get_snapshot(snapshots: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return the records for one snapshot date. The result is empty if the date is absent."""
    return snapshots.filter(
        col("snapshot_date") == lit(snapshot_date).cast("date")
    ).drop("snapshot_date")


def latest_date(snapshots: DataFrame) -> date | None:
    """Return the latest snapshot date."""
    return snapshots.agg(F.max("snapshot_date")).first()[0]


def split_by_time(df: DataFrame, time_col: str, num_periods: int) -> list[DataFrame]:
    """Split rows into consecutive, equal-length periods by a non-null date or timestamp column."""
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return [df] * num_periods
    data_type = df.schema[time_col].dataType
    remaining = df
    periods = []
    for i in range(1, num_periods):
        # Pass the boundary as a string to avoid time zone conversion.
        end = lit(str(min_time + (max_time - min_time) * i / num_periods)).cast(
            data_type
        )
        periods.append(remaining.filter(col(time_col) <= end))
        remaining = df.filter(col(time_col) > end)
    return [*periods, remaining]
