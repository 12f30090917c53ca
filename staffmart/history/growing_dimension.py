"""An append-only dimension with stable surrogate keys, updated from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from staffmart.errors import SetupError
from staffmart.operators.changes import upserts
from staffmart.operators.joins import null_safe_join
from staffmart.operators.ordering import with_row_number
from staffmart.operators.star import build_keyed_dimension
from staffmart.schema import DIM_JOB, DimensionSpec, to_ddl


class IncrementalDimension:
    """A dimension storing each row's surrogate key and the ``first_change_id`` that added it."""

    def __init__(self, spark: SparkSession, path: str, spec: DimensionSpec = DIM_JOB):
        self._spark = spark
        self._path = path
        self._spec = spec

    def load(self, raw_df: DataFrame) -> None:
        """Initialize the dimension from a full extract. Fails if it exists, to protect its keys."""
        dimension = build_keyed_dimension(raw_df, self._spec)
        dimension.withColumn("first_change_id", lit(None).cast("bigint")).write.parquet(
            self._path
        )

    def merge(self, changes: DataFrame) -> int:
        """Append new attribute combinations with keys above the current maximum; return the count."""
        columns = self._spec.columns
        surrogate_key = self._spec.surrogate_key
        if "first_change_id" not in self._spark.read.parquet(self._path).columns:
            raise SetupError(f"{self._path} holds other data than a growing dimension")
        existing = self.read()
        first_change = F.min("change_id").alias("first_change_id")
        incoming = upserts(changes).groupBy(*columns).agg(first_change)
        new_rows = null_safe_join(
            incoming, existing.select(*columns), columns, "left_anti"
        )
        max_key = existing.agg(F.max(surrogate_key)).first()[0] or 0
        keyed_rows = with_row_number(
            new_rows, columns, surrogate_key, start=max_key + 1
        )
        inserted_count = keyed_rows.count()
        if inserted_count:
            keyed_rows.select(*existing.columns).write.parquet(
                self._path, mode="append"
            )
        return inserted_count

    def read(self) -> DataFrame:
        keys_ddl = f"{self._spec.surrogate_key} bigint, first_change_id bigint"
        return self._spark.read.schema(
            f"{to_ddl(self._spec.columns)}, {keys_ddl}"
        ).parquet(self._path)
