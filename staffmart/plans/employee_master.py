"""Deduplicate to one record per employee and build a star schema with unique ``employee_id``."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct

from staffmart.errors import require_equal
from staffmart.functions.csv_text import is_blank
from staffmart.functions.workforce import missing_value_flags
from staffmart.operators.cleaning import enrich_distinct
from staffmart.operators.frames import row_counts, union_all
from staffmart.operators.joins import lookup_join
from staffmart.operators.sieve import bloom_filter_join
from staffmart.operators.star import split_star
from staffmart.runtime import materialize_as_table
from staffmart.schema import DIM_EMPLOYEE, FACT_TABLE, PLACEHOLDER_ID, RECORD_COLUMNS
from staffmart.sources.star_store import StarStore

MASTER = "employee_master"
REJECTED = "set_aside"


def run_employee_master(raw: DataFrame, root: str) -> DataFrame:
    """Write the master table, its star schema and the rejected records; return the master table.

    Survivorship ranks each id's distinct records by fewest missing values, then most duplicates,
    then sort order. ``versions`` is the number of distinct records for the id. Non-surviving
    records are rejected as 'superseded', and those with a blank or placeholder id as
    'unidentified'.
    """
    store = StarStore(raw.sparkSession, root)
    records = materialize_as_table(
        raw.groupBy(*RECORD_COLUMNS).agg(count("*").alias("copies"))
    )
    is_unidentified = is_blank("employee_id") | col("employee_id").eqNullSafe(
        PLACEHOLDER_ID
    )
    survivors, superseded = _resolve_duplicates(records.filter(~is_unidentified))
    run_id = uuid.uuid4().hex
    master = store.spark.read.parquet(store.stage(MASTER, survivors, run_id=run_id))
    rejected_by_reason = {
        "unidentified": records.filter(is_unidentified),
        "superseded": superseded,
    }
    rejected = union_all(
        df.select(*RECORD_COLUMNS, lit(reason).alias("reason"))
        for reason, df in rejected_by_reason.items()
    )
    tables = {**split_star(enrich_distinct(master)), MASTER: master, REJECTED: rejected}
    store.write_all(tables, run_id=run_id)

    keyed_tables = store.read_all((DIM_EMPLOYEE.name, FACT_TABLE.name))
    distinct_ids = {
        f"ids of {name}": table.select("employee_id").dropna().distinct()
        for name, table in keyed_tables.items()
    }
    counts = row_counts(
        {
            "records": records,
            **store.read_all((MASTER, REJECTED)),
            **keyed_tables,
            **distinct_ids,
        }
    )
    require_equal(
        "records accounted for", counts["records"], counts[MASTER] + counts[REJECTED]
    )
    for name in (*keyed_tables, *distinct_ids):
        require_equal(name, counts[MASTER], counts[name])
    return store.read(MASTER)


def _resolve_duplicates(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the surviving and superseded records. Only duplicate ids are shuffled and ranked."""
    join_keys = ["employee_id"]
    duplicate_ids = materialize_as_table(
        records.groupBy(*join_keys).count().filter(col("count") > 1).select(*join_keys)
    )
    candidates = materialize_as_table(
        bloom_filter_join(records, duplicate_ids, join_keys, "left_semi")
    )
    resolved = materialize_as_table(_survivors(candidates))
    unique_records = bloom_filter_join(records, duplicate_ids, join_keys, "left_anti")
    survivors = resolved.union(unique_records.select(*RECORD_COLUMNS, lit(1)))

    record_struct = struct(*RECORD_COLUMNS)
    joined = lookup_join(
        candidates,
        resolved.select(*join_keys, record_struct.alias("survivor")),
        join_keys,
    )
    return survivors, joined.filter(record_struct != col("survivor"))


def _survivors(records: DataFrame) -> DataFrame:
    missing_count = sum(flag.cast("int") for flag in missing_value_flags())
    nulls_last = (
        sort_key for name in RECORD_COLUMNS for sort_key in (isnull(name), col(name))
    )
    best_record = F.min(struct(missing_count, -col("copies"), *nulls_last)).alias(
        "best"
    )
    return (
        records.groupBy("employee_id")
        .agg(best_record, count("*").alias("versions"))
        .select(*(f"best.{name}" for name in RECORD_COLUMNS), "versions")
    )
