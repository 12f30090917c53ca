"""The rules of the change feed: which changes count, and which one of an employee's wins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct

from staffmart.operators.sieve import bloom_filter_join
from staffmart.runtime import pin
from staffmart.schema import COLUMN_TYPES

# An employee's changes take effect in this order, whenever they arrive.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Whether a change removes its employee. Any other type carries a whole record."""
    return col("change_type") == "delete"


def upserts(changes: DataFrame) -> DataFrame:
    """The changes that carry a record."""
    return changes.filter(~is_delete())


def get_latest_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per non-null ``employee_id``, its latest change's order, ``deleted`` flag and ``columns``."""
    change = struct(*CHANGE_ORDER, is_delete().alias("deleted"), *columns)
    return (
        changes.dropna(subset="employee_id")
        .groupBy("employee_id")
        .agg(max_by(change, struct(*CHANGE_ORDER)).alias("latest"))
        .select("employee_id", "latest.*")
    )


def as_baseline_changes(rows: DataFrame) -> DataFrame:
    """Rows of a full extract in the form of stored changes: not deleted, and older than any."""
    no_change = {name: lit(None).cast(COLUMN_TYPES[name]) for name in CHANGE_ORDER}
    return rows.withColumns(no_change | {"deleted": lit(False)})


def get_newer_changes(
    changes: DataFrame, columns: Sequence[str], stored: DataFrame
) -> DataFrame:
    """Those :func:`latest_changes` that come after every change of their id in ``stored``."""
    latest = pin(get_latest_changes(changes, columns))
    version = struct(*CHANGE_ORDER)
    # Rows of the extract are older than any change, so their files are skipped.
    changed_before = stored.filter(isnotnull("change_id")).select(
        "employee_id", *CHANGE_ORDER
    )
    applied = (
        bloom_filter_join(
            changed_before, latest.select("employee_id"), ["employee_id"], "left_semi"
        )
        .groupBy("employee_id")
        .agg(F.max(version).alias("applied"))
    )
    is_newer = isnull("applied") | (version > col("applied"))
    return pin(
        latest.join(applied, "employee_id", "left").filter(is_newer).drop("applied")
    )
