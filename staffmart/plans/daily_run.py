"""Scheduled daily pipeline: validate the source, build the star schema, validate the output."""

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from staffmart.plans.star_etl import store_parsed_records
from staffmart.quality.delivery import read_checked_source
from staffmart.quality.warehouse import audit_folders
from staffmart.sources.star_store import StarStore

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and delay for failed steps, e.g. to wait for late-arriving source files."""

    retries: int = 2
    delay_seconds: float = 300

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        for attempt in range(1, self.retries + 1):
            try:
                return step()
            except Exception as error:
                log.warning(
                    "%s failed (%s); retry %d of %d", name, error, attempt, self.retries
                )
                time.sleep(self.delay_seconds)
        return step()


def run_daily(
    spark: SparkSession,
    source: str,
    root: str,
    *,
    max_files: int | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Run the source check, star schema job and output check in order.

    A step that exhausts its retries raises, and the remaining steps are skipped.
    Returns the row count and Parquet file count of each stored table.
    """
    store = StarStore(spark, root)
    # Retries reuse this run id so they skip tables that an earlier attempt already wrote.
    run_id = uuid.uuid4().hex

    records = retry.run("source check", lambda: read_checked_source(spark, source))
    retry.run(
        "star job", lambda: store_parsed_records(records, store, max_files, run_id)
    )
    summary = retry.run("output check", lambda: audit_folders(store, strict=True)).drop(
        "state"
    )

    log.info("daily run %s finished; tables under %s:", run_id, store.root)
    for table_stats in summary.collect():
        log.info("  %s: %d rows in %d files", *table_stats)
    return summary
