"""Entity resolution: find employee ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from staffmart.functions.numbers import is_positive
from staffmart.functions.rows import row_hash
from staffmart.operators.components import component_roots
from staffmart.operators.joins import lookup_join
from staffmart.runtime import pin
from staffmart.schema import DETAIL_COLUMNS, PLACEHOLDER_ID


def find_linked_ids(raw: DataFrame) -> DataFrame:
    """Group directly or transitively linked employee ids into connected components.

    Two ids are linked if they have rows that match on all other columns and have a positive
    ``salary_before_ai``. Each component's smallest id becomes the ``person_id`` of its members.
    """
    members = component_roots(_links(raw)).toDF("employee_id", "person_id")
    group_sizes = pin(
        members.groupBy("person_id").agg((count("*") + 1).alias("group_size"))
    )
    roots = group_sizes.select(
        col("person_id").alias("employee_id"), "person_id", "group_size"
    )
    return roots.unionByName(lookup_join(members, group_sizes, ["person_id"]))


def _links(raw: DataFrame) -> DataFrame:
    """Link each id to the smallest id with the same details: O(n) edges instead of all pairs."""
    records = raw.filter(
        (col("employee_id") != PLACEHOLDER_ID) & is_positive("salary_before_ai")
    )
    records = records.withColumn("details_hash", row_hash(DETAIL_COLUMNS))
    # Use the hash as a cheap blocking key, then match on the actual column values.
    duplicate_hashes = (
        records.groupBy("details_hash")
        .count()
        .filter("count > 1")
        .select("details_hash")
    )
    candidates = pin(
        lookup_join(records, pin(duplicate_hashes), ["details_hash"], "left_semi")
    )
    min_ids = candidates.groupBy(*DETAIL_COLUMNS).agg(
        F.min("employee_id").alias("first_id")
    )
    return lookup_join(candidates, pin(min_ids), DETAIL_COLUMNS).select(
        "employee_id", "first_id"
    )
