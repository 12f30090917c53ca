"""Basic queries over a data directory: cleaned records, enriched records and previews."""

from pyspark.sql import DataFrame, SparkSession

from staffmart.operators import cleaning, frames, star
from staffmart.schema import RECORD_COLUMNS
from staffmart.sources.tables import read_raw_records


def read_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the extract, filling missing productivity and satisfaction with zero."""
    return cleaning.clean(read_raw_records(spark, data_dir))


def enriched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned records with salary change, its percentage, age group and experience level."""
    return cleaning.enrich(read_raw_records(spark, data_dir))


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw records, sorted by all record columns."""
    return frames.preview(read_raw_records(spark, data_dir), order_by=RECORD_COLUMNS)


def star_join_declared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fan-out per job status from joining the star schema on its declared keys."""
    return star.declared_key_fanout(star.build_star(read_raw_records(spark, data_dir)))
