"""An archive of daily facts, partitioned by snapshot date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from staffmart.operators.cleaning import enrich
from staffmart.schema import FACT_TABLE, to_ddl
from staffmart.sources.parquet import overwrite_partitions

_COLUMNS = ("snapshot_date", *FACT_TABLE.columns)


def archive_facts(
    snapshots: DataFrame, path: str, snapshot_date: date | None = None
) -> None:
    """Write facts for all snapshots or one ``snapshot_date``, leaving other partitions intact."""
    selected = (
        snapshots
        if snapshot_date is None
        else snapshots.filter(col("snapshot_date") == snapshot_date)
    )
    overwrite_partitions(enrich(selected).select(*_COLUMNS), path, "snapshot_date")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived facts. Filtering on ``snapshot_date`` enables partition pruning."""
    return spark.read.schema(to_ddl(_COLUMNS)).parquet(path).select(*_COLUMNS)
