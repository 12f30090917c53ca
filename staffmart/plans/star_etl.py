"""ETL job that loads raw employee records into a Parquet star schema."""

import logging

from pyspark.sql import DataFrame, SparkSession

from staffmart.errors import SourceError, require_equal
from staffmart.functions.numbers import sum_or_zero
from staffmart.operators import star
from staffmart.operators.calendar import get_snapshot, latest_date
from staffmart.operators.cleaning import enrich
from staffmart.quality.delivery import read_checked_source
from staffmart.quality.warehouse import validate_surrogate_keys
from staffmart.reports.overview import count_by_status
from staffmart.runtime import cached, pin
from staffmart.schema import FACT_TABLE
from staffmart.sources.star_store import StarStore, TableHook

log = logging.getLogger(__name__)

# "declared" uses the published keys, "mergeable" adds a ledger for merging changes, and
# "joinable" uses surrogate keys so facts can be joined to dimensions.
LAYOUTS = {
    "declared": star.split_star,
    "mergeable": lambda enriched: star.with_ledger(star.split_star(enriched), enriched),
    "joinable": star.split_keyed_star,
}


def run_star_etl(
    spark: SparkSession,
    source: str,
    root: str,
    *,
    max_files: int | None = None,
    run_id: str | None = None,
    layout: str = "declared",
) -> DataFrame:
    """Rebuild the star schema under ``root`` from the CSV files at ``source``.

    ``layout`` is a key of ``LAYOUTS``. Returns the stored fact row counts by job status.
    """
    records = read_checked_source(spark, source)
    return store_parsed_records(
        records, StarStore(spark, root), max_files, run_id, layout
    )


def store_parsed_records(
    records: DataFrame,
    store: StarStore,
    max_files: int | None = None,
    run_id: str | None = None,
    layout: str = "declared",
) -> DataFrame:
    """Enrich and cache records for :func:`store_enriched`, so an expensive source is read once."""
    with cached(enrich(records)) as enriched:
        return store_enriched(enriched, store, max_files, run_id, layout)


def store_enriched(
    enriched: DataFrame,
    store: StarStore,
    max_files: int | None = None,
    run_id: str | None = None,
    layout: str = "declared",
) -> DataFrame:
    """Write cached, enriched records as a star schema; return verified fact counts by status."""
    # Materialize the cache with a count before the tables are written from it concurrently.
    record_count = enriched.count()
    store.write_all(LAYOUTS[layout](enriched), max_files=max_files, run_id=run_id)
    status_counts = pin(count_by_status(store.read(FACT_TABLE.name), "fact_rows"))
    require_equal(
        "stored facts",
        record_count,
        status_counts.agg(sum_or_zero("fact_rows")).first()[0],
    )
    return status_counts


def store_star(
    records: DataFrame,
    store: StarStore,
    *,
    full_keys: bool = False,
    run_id: str | None = None,
    after_table: TableHook | None = None,
) -> star.Star:
    """Rebuild the stored star schema from raw records in a columnar source and read it back.

    Nothing is cached, because each dimension scans only the columns it needs. Rerunning an
    interrupted job with the same ``run_id`` writes only the unfinished tables.
    """
    tables = star.build_star(records, full_keys=full_keys)
    store.write_all(tables, run_id=run_id, after_table=after_table)
    store.require_complete()
    return store.read_all()


def store_keyed_star(records: DataFrame, store: StarStore) -> star.Star:
    """Write raw records as a surrogate-key star schema, read it back and validate its keys."""
    store.write_all(star.build_keyed_star(records))
    tables = store.read_all()
    validate_surrogate_keys(tables)
    return tables


def store_latest_extract(snapshots: DataFrame, store: StarStore) -> star.Star:
    """Rebuild the star schema from the latest full extract. Missed days need no backfill."""
    snapshot_date = latest_date(snapshots)
    if snapshot_date is None:
        raise SourceError("there is no extract to load")
    log.info("loading the extract of %s", snapshot_date)
    return store_star(get_snapshot(snapshots, snapshot_date), store)


def wide_table(full_key_star: star.Star) -> DataFrame:
    """Join the fact table to all dimensions. Raises if the join changes the row count."""
    joined = pin(star.join_on_full_keys(full_key_star))
    require_equal(
        "joined facts", full_key_star[FACT_TABLE.name].count(), joined.count()
    )
    return joined
