"""Tables keyed by employee id and updated incrementally from the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staffmart.errors import SetupError
from staffmart.operators.changes import (
    CHANGE_ORDER,
    as_baseline_changes,
    get_newer_changes,
)
from staffmart.operators.cleaning import enrich, enrich_distinct
from staffmart.schema import FACT_TABLE, to_ddl
from staffmart.sources.layered_table import LayeredTable


class EmployeeTable:
    """A mergeable table with the given ``columns``, which must include ``employee_id``.

    Each row records the change that produced it, and deletes leave tombstones. A merge applies
    only changes newer than the stored version, so the result is the same regardless of batching,
    late arrivals or replays.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str]):
        self.columns = tuple(columns)
        schema = f"{to_ddl((*columns, *CHANGE_ORDER))}, deleted boolean"
        self.storage = LayeredTable(spark, path, schema, "employee_id")

    def require_new(self) -> None:
        if self.storage.next_layer() > 0:
            raise SetupError(f"the table at {self.storage.path} is already loaded")

    def load(self, df: DataFrame) -> None:
        """Initialize a new table from a full extract.

        Ids may be duplicated or null. Any change counts as newer than these rows.
        """
        self.require_new()
        self.storage.replace_keys(as_baseline_changes(df.select(*self.columns)))

    def updates_from(self, changes: DataFrame) -> DataFrame:
        """Return an upsert or ``deleted`` tombstone for each id whose latest change is unapplied."""
        detail_columns = [name for name in self.columns if name != "employee_id"]
        return get_newer_changes(changes, detail_columns, self.storage.all_versions())

    def apply(self, updates: DataFrame) -> int:
        """Write the result of :meth:`updates_from` and return the number of changed ids."""
        changed_count = updates.count()
        if changed_count:
            self.storage.replace_keys(updates)
        return changed_count

    def merge(self, changes: DataFrame) -> int:
        """Replace or delete each id's rows using its latest change; return the changed id count."""
        return self.apply(self.updates_from(changes))

    def read(self, ids: DataFrame | None = None) -> DataFrame:
        """Read current rows, optionally filtered by id. ``change_id`` is null for extract rows."""
        return (
            self.storage.read(ids)
            .filter(~col("deleted"))
            .select(*self.columns, "change_id")
        )


class MergedFacts:
    """A fact table updated incrementally from the change feed instead of being rebuilt."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = EmployeeTable(spark, path, FACT_TABLE.columns)

    def load(self, raw_df: DataFrame) -> None:
        """Initialize the table with one fact per distinct raw record."""
        self._table.load(enrich(raw_df))

    def merge(self, changes: DataFrame) -> int:
        """Apply each employee's latest change to the facts; return the number of changed ids."""
        return self._table.merge(enrich_distinct(changes))

    def read(self) -> DataFrame:
        return self._table.read().drop("change_id")
