"""Build a star schema from employee records, and join its facts to its dimensions.

A ``Star`` maps table names to DataFrames, dimensions first. Facts can reference their dimensions
in three ways:

* by the *declared* keys alone. This is the published layout. The keys are not unique in the
  dimensions, so joining on them fans out the facts.
* by *full* keys: a fact includes every dimension column.
* by *surrogate* keys: a fact has one integer key per dimension.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from staffmart.operators.changes import as_baseline_changes
from staffmart.operators.cleaning import enrich, with_salary_change
from staffmart.operators.joins import (
    lookup_join,
    lookup_join_for,
    popular_lookup_join,
    salted_join,
)
from staffmart.operators.ordering import with_row_number
from staffmart.runtime import pin, materialize_as_table, run_concurrently
from staffmart.schema import (
    DIM_AI,
    DIM_EMPLOYEE,
    DIM_JOB,
    DIMENSION_COLUMNS,
    DIMENSIONS,
    FACT_MEASURES,
    FACT_TABLE,
    LEDGER,
    DimensionSpec,
)

Star = Mapping[str, DataFrame]


def build_dimension(records: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the distinct combinations of a dimension's columns, including nulls."""
    return records.select(*spec.columns).distinct()


def fact_table(enriched: DataFrame, *, full_keys: bool = False) -> DataFrame:
    """Return one fact row per enriched record, without deduplicating."""
    columns = (*DIMENSION_COLUMNS, *FACT_MEASURES) if full_keys else FACT_TABLE.columns
    return enriched.select(*columns)


def split_star(enriched: DataFrame, *, full_keys: bool = False) -> Star:
    """Split enriched records into the three dimensions and the fact table."""
    dimensions = {spec.name: build_dimension(enriched, spec) for spec in DIMENSIONS}
    return dimensions | {FACT_TABLE.name: fact_table(enriched, full_keys=full_keys)}


def with_ledger(star: Star, records: DataFrame) -> Star:
    """Add the ledger table needed to merge changes into the star schema."""
    return {**star, LEDGER.name: as_baseline_changes(records.select(*LEDGER.columns))}


def build_star(records: DataFrame, *, full_keys: bool = False) -> Star:
    """Build the star schema from raw records.

    Only the fact table incurs full-row deduplication. Spark optimizes it away for each dimension
    and scans only that dimension's columns.
    """
    return split_star(enrich(records), full_keys=full_keys)


def build_keyed_dimension(records: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build a dimension with sequential surrogate keys, assigned in sort order.

    Unlike hashes, these keys cannot collide. They are also independent of the input order.
    """
    return with_row_number(
        build_dimension(records, spec), spec.columns, spec.surrogate_key
    )


def build_keyed_star(records: DataFrame) -> Star:
    """Build a star schema from raw records, using surrogate keys so that joins never fan out."""
    return split_keyed_star(enrich(records))


def split_keyed_star(enriched: DataFrame) -> Star:
    """Split enriched records into a star schema with surrogate keys."""
    keyed_dimensions = run_concurrently(
        enriched.sparkSession, lambda s: build_keyed_dimension(enriched, s), DIMENSIONS
    )
    dimensions = {spec.name: table for spec, table in zip(DIMENSIONS, keyed_dimensions)}
    # Salary changes compress poorly and are cheaper to recompute than to carry through the joins.
    facts = fact_table(enriched, full_keys=True).drop(
        "salary_change", "salary_change_percent"
    )
    facts = materialize_as_table(facts)
    # Join the employee dimension last: it needs a shuffle, and by then the fact rows are narrow.
    for spec in reversed(DIMENSIONS):
        facts = _choose_join_strategy(spec)(
            facts, dimensions[spec.name], spec.columns
        ).drop(*spec.columns)
    keys = [spec.surrogate_key for spec in DIMENSIONS]
    return dimensions | {
        FACT_TABLE.name: with_salary_change(facts).select(*keys, *FACT_MEASURES)
    }


def _choose_join_strategy(spec: DimensionSpec) -> Callable[..., DataFrame]:
    """Return the join function for a dimension.

    The job dimension's long tail makes it too large to broadcast, but most facts reference a
    common job, so it uses a partial broadcast.
    """
    return popular_lookup_join if spec == DIM_JOB else lookup_join


def join_on_declared_keys(star: Star) -> DataFrame:
    """Left-join facts to the dimensions on the declared keys. Null keys never match.

    Each fact appears once per combination of matching dimension rows. Use
    :func:`declared_key_fanout` to get the resulting row count in advance.
    """
    joined = star[FACT_TABLE.name]
    for spec in DIMENSIONS:
        dimension = star[spec.name].dropna(subset=spec.declared_key)
        joined = lookup_join(joined, dimension, [spec.declared_key])
    return joined


def declared_key_fanout(star: Star) -> DataFrame:
    """Count the rows of :func:`join_on_declared_keys` per job status, without running that join."""

    def count_duplicate_keys(spec: DimensionSpec) -> DataFrame:
        dimension = star[spec.name].dropna(subset=spec.declared_key)
        key_counts = dimension.groupBy(spec.declared_key).agg(
            count("*").alias(spec.name)
        )
        return pin(key_counts.filter(col(spec.name) > 1))

    facts = star[FACT_TABLE.name].select(
        "job_status", *(spec.declared_key for spec in DIMENSIONS)
    )
    duplicate_counts = run_concurrently(
        facts.sparkSession, count_duplicate_keys, DIMENSIONS
    )
    joins = run_concurrently(facts.sparkSession, lookup_join_for, duplicate_counts)
    for spec, key_counts, join in zip(DIMENSIONS, duplicate_counts, joins):
        # A salted join reads the facts twice, and they are expensive to recompute.
        facts = pin(facts) if join is salted_join else facts
        facts = join(facts, key_counts, [spec.declared_key], "left")
    fanout = math.prod(coalesce(spec.name, lit(1)) for spec in DIMENSIONS)
    return facts.groupBy("job_status").agg(
        count("*").alias("fact_rows"),
        F.sum(fanout).alias("joined_rows"),
        F.max(fanout).alias("max_copies"),
    )


def join_on_full_keys(star: Star) -> DataFrame:
    """Inner-join full-key facts to every dimension, using null-safe equality."""
    joined = star[FACT_TABLE.name]
    for spec in DIMENSIONS:
        joined = lookup_join(joined, star[spec.name], spec.columns, "inner")
    return joined


def join_on_surrogate_keys(star: Star) -> DataFrame:
    """Join facts to their dimensions on the surrogate keys."""
    joined = star[FACT_TABLE.name]
    # Join jobs first: that join reads the facts several times, which is cheap before a shuffle.
    for spec in (DIM_JOB, DIM_EMPLOYEE, DIM_AI):
        joined = _choose_join_strategy(spec)(
            joined, star[spec.name], [spec.surrogate_key], "inner"
        )
    columns = (
        name for spec in (FACT_TABLE, *DIMENSIONS) for name in star[spec.name].columns
    )
    return joined.select(*dict.fromkeys(columns))
