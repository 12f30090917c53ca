"""Split validated rows into accepted and quarantined tables and reconcile the row counts."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from staffmart.errors import require_equal
from staffmart.operators.frames import row_counts
from staffmart.runtime import cached, run_concurrently
from staffmart.sources.parquet import overwrite_and_read

log = logging.getLogger(__name__)


class QuarantineResult(NamedTuple):
    """Accepted and quarantined rows, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def quarantine_rows(
    df: DataFrame,
    is_invalid: Column,
    root: str,
    accepted_columns: Sequence[Column | str],
    quarantined_columns: Sequence[Column | str],
) -> QuarantineResult:
    """Split rows on ``is_invalid`` and overwrite ``root/accepted`` and ``root/quarantined``.

    ``is_invalid`` must never be null.
    """
    outputs = {
        "accepted": df.filter(~is_invalid).select(*accepted_columns),
        "quarantined": df.filter(is_invalid).select(*quarantined_columns),
    }

    def write_output(name: str) -> DataFrame:
        return overwrite_and_read(outputs[name], f"{root}/{name}")

    with cached(df):
        result = QuarantineResult(
            *run_concurrently(df.sparkSession, write_output, outputs)
        )
        counts = row_counts({"assessed": df, **result._asdict()})
    written_count = counts["accepted"] + counts["quarantined"]
    require_equal(f"rows stored under {root}", counts["assessed"], written_count)
    log.info("accepted %(accepted)d and quarantined %(quarantined)d rows", counts)
    return result
