"""Publish the star schema to an external SQL warehouse over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from itertools import pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from staffmart.errors import SetupError, require_equal
from staffmart.functions.numbers import finite_or_null
from staffmart.schema import COLUMN_TYPES, TEXT_LIMITS, TableSpec
from staffmart.sources.warehouse import DEFAULT_NAMESPACE, checked_namespace

URL_SETTING = "spark.staffmart.jdbc.url"

_NUMBER_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE PRECISION"}
# Larger magnitudes are excluded from the means used as partition bounds, to avoid overflow.
_MAX_PARTITION_BOUND = 9 * 10**18
_DERBY_WITHOUT_LOG_FILE = (
    "derby.stream.error.method",
    "java.io.OutputStream.nullOutputStream",
)
_DERBY_DATABASE_DROPPED = "08006"


class _Dialect(NamedTuple):
    rename_statement: str
    units_per_code_point: int


_DEFAULT_DIALECT = _Dialect("ALTER TABLE {old} RENAME TO {table}", 1)
_DIALECTS = {
    # Derby measures string length in UTF-16 code units; a code point can take two.
    "derby": _Dialect("RENAME TABLE {old} TO {table}", 2),
    # Snowflake moves the table to the session's schema if the new name is unqualified.
    "snowflake": _Dialect("ALTER TABLE {old} RENAME TO {schema}.{table}", 1),
}


class JdbcWarehouse:
    """A warehouse in a SQL database schema. ``properties`` holds credentials and JDBC options.

    Executors batch-insert rows with row IDs into a transfer table, using at most ``connections``
    connections per table. A task retried after committing inserts the same IDs again, so the
    database can deduplicate the rows when loading the typed staging table.
    """

    text_limits = TEXT_LIMITS

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str = DEFAULT_NAMESPACE,
        properties: Mapping[str, str] | None = None,
        *,
        connections: int = 16,
        batch_size: int = 10_000,
    ):
        self.spark = spark
        self.schema = checked_namespace(schema)
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections
        self._write_options = {"numPartitions": connections, "batchsize": batch_size}
        self._dialect = _DIALECTS.get(
            url.removeprefix("jdbc:").partition(":")[0], _DEFAULT_DIALECT
        )

    def prepare(self) -> None:
        with self._connect() as connection:
            result_set = connection.getMetaData().getSchemas()
            existing_schemas = set()
            while result_set.next():
                name, database = result_set.getString(1), result_set.getString(2)
                existing_schemas |= {name.lower(), f"{database}.{name}".lower()}
        if self.schema.lower() not in existing_schemas:
            self._execute(f"CREATE SCHEMA {self.schema}")

    def stage(
        self,
        spec: TableSpec,
        df: DataFrame,
        expected_rows: int,
        origin: str | None = None,
    ) -> None:
        """Load ``df`` into the staging table and validate the row count.

        ``df`` must be read from files without a shuffle so task retries assign the same row IDs.
        """
        transfer_table = f"{self._name(spec)}_transfer"
        staging_table = self._staged_name(spec)
        types = {
            dst: self._column_type(src) for src, dst in spec.warehouse_columns.items()
        }
        self._execute(*self._drop_statements(transfer_table, staging_table))
        self._transfer(df, transfer_table)

        casts = ", ".join(
            f"CAST({self._quoted(c)} AS {dtype}) AS {c}" for c, dtype in types.items()
        )
        select_sql = f"SELECT {casts} FROM {transfer_table}"
        if self._count(transfer_table) > expected_rows:
            dedup_sql = f"SELECT DISTINCT {self._quoted('row_no')}, {casts} FROM {transfer_table}"
            select_sql = f"SELECT {', '.join(types)} FROM ({dedup_sql}) once_each"
        columns_ddl = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
        self._execute(f"CREATE TABLE {staging_table} ({columns_ddl})")
        self._execute(f"INSERT INTO {staging_table} {select_sql}")
        self._execute(f"DROP TABLE {transfer_table}")
        require_equal(
            f"rows in {staging_table}", expected_rows, self._count(staging_table)
        )

    def origin(self, spec: TableSpec) -> None:
        """Return None. SQL has no portable table properties, so all tables are always reloaded."""

    def promote(self, spec: TableSpec) -> None:
        """Swap in the staging table, atomically if the database supports transactional DDL."""
        rename_sql = self._dialect.rename_statement.format(
            old=self._staged_name(spec), schema=self.schema, table=spec.name
        )
        self._execute(*self._drop_statements(self._name(spec)), rename_sql)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the published table, range-partitioned on its first numeric column.

        Uses at most ``connections`` parallel connections.
        """
        df = self.spark.read.jdbc(
            self._url,
            self._name(spec),
            predicates=self._ranges(spec),
            properties=self._properties,
        )
        return df.toDF(*spec.warehouse_columns.values())

    def count(self, spec: TableSpec) -> int:
        return self._count(self._name(spec))

    def null_counts(self, spec: TableSpec) -> dict[str, int]:
        """Return the null count of each published column, computed in the database."""
        columns = list(spec.warehouse_columns.values())
        count_exprs = ", ".join(f"COUNT(*) - COUNT({name})" for name in columns)
        return dict(
            zip(
                columns,
                self._first_row(f"SELECT {count_exprs} FROM {self._name(spec)}"),
            )
        )

    def _ranges(self, spec: TableSpec) -> list[str] | None:
        """Return disjoint partition predicates covering all rows, or None if unsplittable.

        Ranges are repeatedly split at their means. With equal-width ranges, a few extreme outliers
        would skew nearly all rows into one partition.
        """
        columns = spec.warehouse_columns.items()
        split_col = next(
            (dst for src, dst in columns if src not in spec.text_columns), None
        )
        if split_col is None or self._connections < 2:
            return None
        bounds = [-_MAX_PARTITION_BOUND, _MAX_PARTITION_BOUND]
        for _ in range(self._connections.bit_length() - 1):
            means = ", ".join(
                f"AVG(CASE WHEN {predicate} THEN CAST({split_col} AS DOUBLE PRECISION) END)"
                for predicate in _build_range_predicates(split_col, bounds)
            )
            bounds = sorted(
                {*bounds, *self._first_row(f"SELECT {means} FROM {self._name(spec)}")}
            )
        splits = bounds[1:-1]
        first_range = f"{split_col} < {splits[0]} OR {split_col} IS NULL"
        last_range = f"{split_col} >= {splits[-1]}"
        return [first_range, *_build_range_predicates(split_col, splits), last_range]

    def _transfer(self, df: DataFrame, table: str) -> None:
        """Insert ``df`` with row IDs. NaN and infinity become null, as some databases lack them."""
        finite_cols = {
            name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"
        }
        numbered_df = df.withColumns(
            finite_cols | {"row_no": monotonically_increasing_id()}
        )
        writer = numbered_df.write.options(**self._write_options)
        writer.jdbc(self._url, table, mode="append", properties=self._properties)

    def _name(self, spec: TableSpec) -> str:
        return f"{self.schema}.{spec.name}"

    def _staged_name(self, spec: TableSpec) -> str:
        return f"{self._name(spec)}_incoming"

    def _column_type(self, column: str) -> str:
        if column in self.text_limits:
            return f"VARCHAR({self.text_limits[column] * self._dialect.units_per_code_point})"
        return _NUMBER_TYPES[COLUMN_TYPES[column]]

    def _quoted(self, column: str) -> str:
        """Quote a column name using Spark's JDBC dialect, to match tables Spark created."""
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self._url).quoteIdentifier(column)

    def _drop_statements(self, *tables: str) -> list[str]:
        return [f"DROP TABLE {table}" for table in tables if self._exists(table)]

    def _exists(self, table: str) -> bool:
        try:
            self._first_row(f"SELECT COUNT(*) FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def _count(self, table: str) -> int:
        return self._first_row(f"SELECT COUNT(*) FROM {table}")[0]

    def _first_row(self, query: str) -> list[int]:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result = statement.executeQuery(query)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def _execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    statement.executeUpdate(sql)
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        props = java.util.Properties()
        for key, value in self._properties.items():
            props.setProperty(key, value)
        driver_class = props.pop("driver", None)
        if driver_class is None:
            return closing(java.sql.DriverManager.getConnection(self._url, props))
        # DriverManager cannot see JARs passed to spark-submit, so use Spark's class loader.
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        return closing(
            loader.loadClass(driver_class).newInstance().connect(self._url, props)
        )


def _build_range_predicates(column: str, bounds: list[int]) -> list[str]:
    return [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]


@contextmanager
def session_database(spark: SparkSession) -> Iterator[str]:
    """Yield ``spark.staffmart.jdbc.url`` if set, or the URL of a temporary embedded database.

    The fallback is the in-memory Derby database bundled with Spark. It is only accessible within
    its own process, so it requires local mode.
    """
    configured_url = spark.conf.get(URL_SETTING, None)
    if configured_url:
        yield configured_url
        return
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise SetupError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(*_DERBY_WITHOUT_LOG_FILE)
    url = f"jdbc:derby:memory:staffmart_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _DERBY_DATABASE_DROPPED:
                raise
