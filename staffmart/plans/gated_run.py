"""Daily run with a quality gate that compares each extract against the last accepted one."""

import json
import logging
import uuid
from dataclasses import asdict, dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from staffmart.functions.workforce import missing_value_flags
from staffmart.operators.cleaning import drop_duplicate_rows, enrich_distinct
from staffmart.operators.star import split_star
from staffmart.runtime import cached
from staffmart.schema import RECORD_TYPES, STAR_TABLE_NAMES
from staffmart.sources import filesystem
from staffmart.sources.star_store import StarStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """An extract's distinct record count, missing value counts per column, and failed checks."""

    day: str
    records: int
    gaps: dict[str, int]
    failed_checks: list[str]


def run_with_quality_gate(
    extract: DataFrame,
    day: date,
    root: str,
    min_record_ratio: float = 0.8,
    max_missing_rate_increase: float = 0.1,
) -> RunReport:
    """Validate a daily extract and overwrite the star schema only if it passes.

    The baseline is the currently stored extract. Validation fails if the record count is below
    ``min_record_ratio`` of the baseline, or if any column's null/NaN rate exceeds its baseline
    rate by more than ``max_missing_rate_increase``. The first extract always passes.
    The run report is written under ``root/runs`` either way.
    """
    spark = extract.sparkSession
    store = StarStore(extract.sparkSession, root)
    store.finish_swaps(STAR_TABLE_NAMES)
    baseline = read_current_report(spark, root)

    with cached(drop_duplicate_rows(extract)) as records:
        row_count, *counts = records.agg(
            F.count("*"), *map(count_if, missing_value_flags())
        ).first()
        missing_counts = dict(zip(RECORD_TYPES, counts))
        failed_checks = []
        if baseline is not None:
            if row_count < Fraction(str(min_record_ratio)) * baseline.records:
                failed_checks.append("records")
            for name, count in missing_counts.items():
                rate_increase = Fraction(count, row_count or 1) - Fraction(
                    baseline.gaps[name], baseline.records or 1
                )
                if rate_increase > Fraction(str(max_missing_rate_increase)):
                    failed_checks.append(name)

        # Write the report first, because later runs look it up by the run id on the tables.
        report = RunReport(day.isoformat(), row_count, missing_counts, failed_checks)
        run_id = f"{day}-{uuid.uuid4().hex}"
        filesystem.write_note(
            spark, _report_path(store, run_id), json.dumps(asdict(report))
        )
        if failed_checks:
            log.warning("refused the extract of %s: %s", day, ", ".join(failed_checks))
        else:
            store.write_all(split_star(enrich_distinct(records)), run_id=run_id)
    return report


def read_current_report(spark: SparkSession, root: str) -> RunReport | None:
    """Return the run report for the stored star schema, or None if no gated run wrote it."""
    store = StarStore(spark, root)
    run_id = store.run_id(STAR_TABLE_NAMES[-1])
    report_json = run_id and filesystem.read_text_file(
        spark, _report_path(store, run_id)
    )
    return RunReport(**json.loads(report_json)) if report_json else None


def _report_path(store: StarStore, run_id: str) -> str:
    return store.path(f"runs/{run_id}.json")
