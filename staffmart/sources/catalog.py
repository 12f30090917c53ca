"""Publish the star schema as typed tables in the Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from staffmart.errors import require_equal
from staffmart.runtime import new_scratch_path
from staffmart.schema import COLUMN_TYPES, TEXT_LIMITS, TableSpec
from staffmart.sources import filesystem
from staffmart.sources.warehouse import DEFAULT_NAMESPACE, checked_namespace

_ORIGIN_MARKER = "_ORIGIN"


class CatalogWarehouse:
    """A warehouse backed by a catalog namespace, created at ``location`` if it does not exist.

    Each table alternates between two directories (blue/green). A load writes to the inactive one,
    and publishing only updates catalog metadata: no data moves, and in-flight queries on the old
    table can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str = DEFAULT_NAMESPACE,
        location: str | None = None,
        text_limits: Mapping[str, int] = TEXT_LIMITS,
    ):
        self.spark = spark
        self.namespace = checked_namespace(namespace)
        self.location = location
        self.text_limits = text_limits

    @classmethod
    def in_scratch(
        cls,
        spark: SparkSession,
        namespace: str | None = None,
        text_limits: Mapping[str, int] = TEXT_LIMITS,
    ) -> "CatalogWarehouse":
        """Create a warehouse in the shared directory, with a unique namespace by default."""
        location = new_scratch_path(spark, "published")
        unique_name = location.rsplit("/", 1)[1].replace("-", "_")
        return cls(spark, namespace or unique_name, location, text_limits)

    def prepare(self) -> None:
        location_clause = (
            f" LOCATION {_sql_literal(self.location)}" if self.location else ""
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}{location_clause}"
        )

    def stage(
        self,
        spec: TableSpec,
        df: DataFrame,
        expected_rows: int,
        origin: str | None = None,
    ) -> None:
        staging_table = self._staged_name(spec)
        columns_ddl = ", ".join(
            f"{target_col} {self._column_type(source_col)}"
            for source_col, target_col in spec.warehouse_columns.items()
        )
        staging_dir = self._idle_folder(spec)
        filesystem.make_directory(self.spark, staging_dir)
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        self.spark.sql(
            f"CREATE TABLE {staging_table} ({columns_ddl}) USING parquet LOCATION {_sql_literal(staging_dir)}"
        )
        df.write.insertInto(staging_table, overwrite=True)
        require_equal(
            f"rows in {staging_table}",
            expected_rows,
            self.spark.table(staging_table).count(),
        )
        if origin is not None:
            filesystem.write_note(self.spark, f"{staging_dir}/{_ORIGIN_MARKER}", origin)

    def origin(self, spec: TableSpec) -> str | None:
        path = self._published_folder(spec)
        return (
            filesystem.read_text_file(self.spark, f"{path}/{_ORIGIN_MARKER}")
            if path
            else None
        )

    def promote(self, spec: TableSpec) -> None:
        """Point the table at the staging directory, in one statement unless the schema changed."""
        table = self._name(spec)
        staging_table = self._staged_name(spec)
        if not self.spark.catalog.tableExists(table):
            self._rename(staging_table, spec.name)
        elif self._describe(table) == self._describe(staging_table):
            staging_dir = self._location_of(f"TABLE EXTENDED {staging_table}")
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_sql_literal(staging_dir)}"
            )
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}_previous")
            self._rename(table, f"{spec.name}_previous")
            self._rename(staging_table, spec.name)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self._name(spec))

    def count(self, spec: TableSpec) -> int:
        return self.read(spec).count()

    def _name(self, spec: TableSpec) -> str:
        return f"{self.namespace}.{spec.name}"

    def _staged_name(self, spec: TableSpec) -> str:
        return f"{self._name(spec)}_incoming"

    def _column_type(self, column: str) -> str:
        limit = self.text_limits.get(column)
        return COLUMN_TYPES[column] if limit is None else f"varchar({limit})"

    def _published_folder(self, spec: TableSpec) -> str:
        """Return the published table's location, or '' if the table does not exist."""
        if not self.spark.catalog.tableExists(self._name(spec)):
            return ""
        return self._location_of(f"TABLE EXTENDED {self._name(spec)}")

    def _idle_folder(self, spec: TableSpec) -> str:
        suffix = (
            "b" if self._published_folder(spec).endswith(f"/{spec.name}.a") else "a"
        )
        return (
            f"{self._location_of(f'NAMESPACE {self.namespace}')}/{spec.name}.{suffix}"
        )

    def _rename(self, table: str, new_name: str) -> None:
        # The RENAME TO target must not include the catalog name.
        schema = self.namespace.rsplit(".", 1)[-1]
        self.spark.sql(f"ALTER TABLE {table} RENAME TO {schema}.{new_name}")

    def _location_of(self, target: str) -> str:
        return next(row[1] for row in self._describe(target) if row[0] == "Location")

    def _describe(self, target: str) -> list[Row]:
        return self.spark.sql(f"DESCRIBE {target}").collect()


def _sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
