"""Merge the change feed into the stored star schema, with the same result as a full rebuild."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staffmart.errors import SetupError
from staffmart.operators import star
from staffmart.operators.changes import get_newer_changes
from staffmart.operators.cleaning import enrich_distinct
from staffmart.operators.sieve import bloom_filter_join
from staffmart.runtime import materialize_as_table
from staffmart.schema import (
    DIM_AI,
    DIM_EMPLOYEE,
    DIM_JOB,
    FACT_TABLE,
    LEDGER,
    STAR_TABLE_NAMES,
)
from staffmart.sources.star_store import StarStore

_TABLES = (*STAR_TABLE_NAMES, LEDGER.name)
_DETAIL_COLUMNS = sorted(
    {*DIM_EMPLOYEE.columns, *FACT_TABLE.columns, *LEDGER.columns} - {"employee_id"}
)


def merge_into_star(store: StarStore, changes: DataFrame) -> int:
    """Replace or delete each id's records using its latest change; return the changed id count.

    The star schema must use the ``mergeable`` layout, whose ledger tracks applied changes and
    which dimension rows are still referenced. The result is the same regardless of batching,
    late arrivals or replays. The tables are plain Parquet, so a merge that changes anything
    rewrites them, but a Bloom filter lets rows of unchanged employees bypass the shuffle.
    """
    store.finish_swaps(_TABLES)
    store.require_complete()
    if store.run_id(LEDGER.name) != store.run_id(FACT_TABLE.name):
        raise SetupError(f"the star at {store.root} was not stored as mergeable")

    stored_tables = store.read_all(_TABLES)
    updates = get_newer_changes(
        enrich_distinct(changes), _DETAIL_COLUMNS, stored_tables[LEDGER.name]
    )
    changed_count = updates.count()
    if not changed_count:
        return 0

    changed_ids = materialize_as_table(updates.select("employee_id"))
    upserts = updates.filter(~col("deleted"))

    def replace_changed_rows(table_name: str, new_rows: DataFrame) -> DataFrame:
        unchanged_rows = bloom_filter_join(
            stored_tables[table_name], changed_ids, ["employee_id"], "left_anti"
        )
        return unchanged_rows.union(new_rows.select(*unchanged_rows.columns))

    # Stage the ledger first so that the two dimensions derived from it do not recompute its join.
    run_id = uuid.uuid4().hex
    staged_path = store.stage(
        LEDGER.name, replace_changed_rows(LEDGER.name, updates), run_id=run_id
    )
    ledger = store.spark.read.parquet(staged_path)
    active_records = ledger.filter(~col("deleted"))
    store.write_all(
        {
            DIM_EMPLOYEE.name: replace_changed_rows(DIM_EMPLOYEE.name, upserts),
            DIM_JOB.name: star.build_dimension(active_records, DIM_JOB),
            DIM_AI.name: star.build_dimension(active_records, DIM_AI),
            FACT_TABLE.name: replace_changed_rows(FACT_TABLE.name, upserts),
            LEDGER.name: ledger,
        },
        run_id=run_id,
    )
    return changed_count
