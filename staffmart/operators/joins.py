"""Null-safe joins that handle skewed keys."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    transform,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from staffmart.functions.numbers import sum_or_zero
from staffmart.functions.rows import content_hash
from staffmart.runtime import pin, materialize_as_table, get_shuffle_partitions

_ROW_OVERHEAD_BYTES = 16
_SLOT_BYTES = 8
_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}

# Hot keys are detected from a sample. It only affects partitioning; every row is still joined.
_SKEW_SAMPLE_FRACTION = 0.01
_SAMPLED_ROWS_PER_SALT = 50
# A key outside the top 10,000 holds under 1/10,000 of the rows and needs no salting.
_MAX_HOT_KEYS = 10_000
# Frequent keys far outnumber hot keys, so detecting them takes a larger sample.
_FREQUENCY_SAMPLE_FRACTION = 0.1
# Leaves broadcast headroom in case frequent-key rows are wider than the table's average.
_BROADCAST_FILL_RATIO = 0.75


def measure_bytes(df: DataFrame) -> int:
    """Scan a DataFrame to measure its uncompressed in-memory size in bytes."""
    sizes = (_size_in_bytes(col(field.name), field.dataType) for field in df.schema)
    return df.agg(sum_or_zero(sum(sizes, lit(_ROW_OVERHEAD_BYTES)))).first()[0]


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _size_in_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        sizes = transform(
            value, lambda item: _size_in_bytes(item, data_type.elementType)
        )
        payload_bytes = aggregate(sizes, lit(0), lambda total, size: total + size)
    else:
        return lit(_SLOT_BYTES)
    return coalesce(payload_bytes, lit(0)) + _SLOT_BYTES


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative means never."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * _BYTE_UNITS[unit]


def fits_in_broadcast(table: DataFrame) -> bool:
    """Check whether the table's measured (not estimated) size is within the broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    if threshold < 0:
        return False
    # Parquet row counts come from footers, so a clearly oversized table is rejected without a scan.
    estimate = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if (
        estimate > threshold
        and table._jdf.inputFiles()
        and table.count() * _ROW_OVERHEAD_BYTES > threshold
    ):
        return False
    return measure_bytes(table) <= threshold


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality. Supports inner, left, semi and anti."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has few rows per key.

    Uses a broadcast join if the table's measured size allows it, and otherwise a shuffle join
    that salts the hot keys of ``rows``. Either side may be read twice, so pin or materialize
    expensive inputs first.
    """
    return lookup_join_for(table)(rows, table, keys, how)


def lookup_join_for(table: DataFrame) -> Callable[..., DataFrame]:
    """Return the strategy :func:`lookup_join` would use, for reuse with tables up to this size."""
    return _broadcast_join if fits_in_broadcast(table) else salted_join


def popular_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`lookup_join`, optimized for most ``rows`` matching a small set of keys.

    If the table is too large to broadcast, its rows for the most frequent keys are broadcast
    instead, and only the remaining ``rows`` are shuffled. Both sides are read more than once.
    """
    if fits_in_broadcast(table):
        return _broadcast_join(rows, table, keys, how)
    frequent_key_rows = _select_frequent_key_rows(rows, table, keys)
    if frequent_key_rows is None:
        return salted_join(rows, table, keys, how)
    long_tail_joined = salted_join(
        _broadcast_join(rows, frequent_key_rows, keys, "left_anti"), table, keys, how
    )
    if how == "left_anti":
        return long_tail_joined
    return long_tail_joined.union(
        _broadcast_join(
            rows, frequent_key_rows, keys, "inner" if how == "left" else how
        )
    )


def _select_frequent_key_rows(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Filter ``table`` to the most frequent keys in ``rows``. Return None if not broadcastable."""
    budget_bytes = get_broadcast_threshold(table.sparkSession) * _BROADCAST_FILL_RATIO
    if budget_bytes <= 0:
        return None
    key_counts = (
        rows.select(*keys)
        .sample(_FREQUENCY_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .count()
    )
    max_keys = int(budget_bytes * table.count() / measure_bytes(table))
    top_keys = key_counts.orderBy(desc("count"), *keys).limit(max_keys).select(*keys)
    frequent_key_rows = materialize_as_table(
        null_safe_join(table, top_keys, keys, "left_semi")
    )
    return frequent_key_rows if fits_in_broadcast(frequent_key_rows) else None


def _broadcast_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return null_safe_join(rows, broadcast(table), keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Shuffle-join, salting hot keys in ``rows`` and replicating their ``table`` rows per salt."""
    hot_keys = broadcast(_find_hot_keys(rows, keys))
    num_salts = coalesce("_pieces", lit(1))
    # The hash spreads rows from the same partition, and the partition id spreads identical rows.
    # Unlike a random salt, both are stable across task retries.
    salt = pmod(content_hash(rows) % num_salts + spark_partition_id(), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = null_safe_join(rows, hot_keys, keys, "left").select(
        *rows.columns, salt.alias("_piece")
    )
    replicated = null_safe_join(table, hot_keys, keys, "left").select(
        *table.columns, all_salts.alias("_piece")
    )
    # The hint stops Spark from underestimating and broadcasting a table measured as too large.
    return null_safe_join(
        salted, replicated.hint("merge"), [*keys, "_piece"], how
    ).drop("_piece")


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys, each with its number of salt buckets in ``_pieces``."""
    max_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    num_salts = least(ceil(col("count") / _SAMPLED_ROWS_PER_SALT), lit(max_salts))
    return pin(
        rows.select(*keys)
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .count()
        .filter(col("count") > _SAMPLED_ROWS_PER_SALT)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .select(*keys, num_salts.cast("int").alias("_pieces"))
    )
